"""Declared schemas for the study extracts and a validating reader.

Every extract is read with its declared schema. The file's own schema is
checked first (a footer read, not a data scan) so that a missing, extra or
retyped column fails loudly instead of turning into silent nulls.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampNTZType()

# Number of antigen positions in the review extract (pre_NN and during_NN).
ANTIGEN_POSITIONS = 18

ADMISSIONS = _fields(
    ("mrn", L), ("frn", S), ("gender", S), ("race", S), ("age", D), ("event", S),
    ("weight", S), ("blood_type", S), ("pregnancy_status", S), ("admit_dt", S),
    ("discharge_dt", S), ("death_date", S), ("encounter_key", S),
)

TRANSFUSIONS = _fields(
    ("mrn", L), ("unit_no", S), ("content", S), ("ts", TS), ("volume_ml", D),
    ("location", S), ("recorded_ts", TS),
)

SCREEN_ORDERS = _fields(
    ("mrn", L), ("ord", S), ("ord_dt", S), ("cancel_dt", S), ("cancel_r", S),
    ("cancel_p", S), ("complete_dt", S), ("status", S),
)


def flag_columns(prefix: str, n: int = ANTIGEN_POSITIONS) -> list[str]:
    """Positional flag column names such as pre_01 .. pre_18."""
    return [f"{prefix}_{i:02d}" for i in range(1, n + 1)]


ANTIBODY_REVIEWS = _fields(
    ("mrn", L), ("dev", I),
    *[(c, I) for c in flag_columns("pre")],
    ("during_flag", I),
    *[(c, I) for c in flag_columns("during")],
    ("devo_date_1", S), ("devo_date_2", S), ("devo_date_3", S),
)

ANTIBODY_FINDINGS = _fields(
    ("mrn", L), ("description", S), ("result_dt", S), ("comment", S),
)

ANTIGENS = _fields(
    ("antigen_pos", I), ("antigen", S), ("blood_group_system", S),
    ("in_history_sum", T.BooleanType()),
)

TRACE_REQUESTS = _fields(("mrn", L), ("reason", S))

SCHEMAS: dict[str, T.StructType] = {
    "admissions": ADMISSIONS,
    "transfusions": TRANSFUSIONS,
    "screen_orders": SCREEN_ORDERS,
    "antibody_reviews": ANTIBODY_REVIEWS,
    "antibody_findings": ANTIBODY_FINDINGS,
    "antigens": ANTIGENS,
    "trace_requests": TRACE_REQUESTS,
}

# The five patient-level extracts (antigens is a fixed lookup).
EXTRACT_TABLES = ("admissions", "transfusions", "screen_orders", "antibody_reviews", "antibody_findings")

# Text time columns per table, and which rule parses them.
TIME_COLUMNS = {
    "admissions": ("admit_dt", "discharge_dt", "death_date"),
    "screen_orders": ("ord_dt", "cancel_dt", "complete_dt"),
}
DATE_COLUMNS = {
    "antibody_reviews": ("devo_date_1", "devo_date_2", "devo_date_3"),
    "antibody_findings": ("result_dt",),
}


class SchemaMismatch(ValueError):
    """An extract's columns or types differ from its declared schema."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Parquet written without the NTZ annotation reads back as a zoned timestamp.
    return isinstance(declared, T.TimestampNTZType) and isinstance(found, T.TimestampType)


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise SchemaMismatch unless names, order and types agree."""
    f_names, d_names = [f.name for f in found.fields], [f.name for f in declared.fields]
    if len(f_names) != len(d_names):
        raise SchemaMismatch(
            f"{table}: {len(f_names)} columns found, {len(d_names)} declared"
        )
    for got, want in zip(found.fields, declared.fields):
        if got.name != want.name:
            raise SchemaMismatch(f"{table}: column {got.name!r} found where {want.name!r} is declared")
        if not _same_type(got.dataType, want.dataType):
            raise SchemaMismatch(
                f"{table}.{want.name}: {got.dataType.simpleString()} found, "
                f"{want.dataType.simpleString()} declared"
            )


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one Parquet extract with its declared schema after checking the file's own."""
    declared = SCHEMAS[table]
    check_schema(spark.read.parquet(path).schema, declared, table)
    return spark.read.schema(declared).parquet(path)


def extract_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{table}.{fmt}")


def load_extracts(spark: SparkSession, data_dir: str, tables: Iterable[str] = tuple(SCHEMAS)) -> dict[str, DataFrame]:
    """Read the named extracts from one folder, each checked against its schema."""
    return {t: read_extract(spark, extract_path(data_dir, t), t) for t in tables}
