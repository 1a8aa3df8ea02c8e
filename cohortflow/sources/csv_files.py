"""Headed CSV extracts, read with their declared types.

Every field is first read as text, so that one bad cell costs neither the
whole read nor the other cells of its row: rows that do not fit the declared
types are set aside as they were written, with the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.sources.extracts import SCHEMAS, SchemaMismatch

#: Exactly these field texts stand for a missing value.
MISSING = ("", "NA")

_RECORD = "_record"


@dataclass(frozen=True)
class CsvExtract:
    """Rows that fit the declared types, and (record, misfits) of those that do not."""

    typed: DataFrame
    set_aside: DataFrame


def _options(reader, header: bool = True):
    """Quotes double inside quoted fields, which may span lines; white space is data."""
    return (
        reader.option("header", header)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def check_header(spark: SparkSession, path: str, declared: T.StructType, table: str) -> None:
    """Raise SchemaMismatch unless the files' header names the declared columns in order."""
    # Read as a plain row, because Spark renames repeated or empty column names.
    row = _options(spark.read, header=False).option("maxColumns", 20480).csv(path).first()
    found, names = list(row or ()), declared.fieldNames()
    if len(found) != len(names):
        raise SchemaMismatch(f"{table}: {len(found)} columns found, {len(names)} declared")
    for got, want in zip(found, names):
        if got != want:
            raise SchemaMismatch(f"{table}: column {got!r} found where {want!r} is declared")


def read_csv_extract(spark: SparkSession, path: str, table: str, schema: T.StructType | None = None) -> CsvExtract:
    """Read one extract from a headed CSV file or a folder of them.

    ``''`` and ``'NA'`` are missing; other text keeps every character. A row
    is set aside if it has too many or too few fields or if a field's text is
    not a value of the declared type. A file is read by one task, because
    fields may hold line breaks, so a large extract should come in many files.
    """
    declared = schema or SCHEMAS[table]
    check_header(spark, path, declared, table)
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in declared.fields] + [T.StructField(_RECORD, T.StringType())])
    raw = (
        _options(spark.read.schema(texts))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _RECORD)
        .option("enforceSchema", False)
        .csv(path)
    )

    def text(field: T.StructField) -> Column:
        return F.when(~F.col(field.name).isin(*MISSING), F.col(field.name))

    def value(field: T.StructField) -> Column:
        return text(field).try_cast(field.dataType)

    def misfit(field: T.StructField) -> Column:
        return F.when(text(field).isNotNull() & value(field).isNull(), F.lit(field.name))

    checked = [f for f in declared.fields if f.dataType != T.StringType()]
    misfits = F.array_compact(F.array(F.when(F.col(_RECORD).isNotNull(), F.lit("number of fields")), *map(misfit, checked)))
    return CsvExtract(
        raw.where(F.size(misfits) == 0).select(*[value(f).alias(f.name) for f in declared.fields]),
        raw.where(F.size(misfits) > 0).select(
            F.coalesce(_RECORD, F.to_json(F.struct(*declared.fieldNames()))).alias("record"), misfits.alias("misfits")
        ),
    )


def column_report(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, missing values and distinct values that are not missing.

    All columns are counted in one pass over cells (column, value).
    """
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns
    ])))
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"),
    )
    # An empty table still reports every column.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(counted, "column_name", "left").fillna(0).select(F.lit(table).alias("table_name"), *counted.columns)
