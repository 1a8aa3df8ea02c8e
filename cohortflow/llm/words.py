"""Words and word shingles as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than the space and the ASCII controls
#: tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda evaluates the columns inside it once per element, so an expensive
    array must be bound before a lambda refers to it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_rows(table: DataFrame, key: str, text: str, width: int, shorter: tuple[int, ...] = ()) -> DataFrame:
    """Rows ``(key, shingle)``: a 64-bit hash for each run of ``width`` lower-cased words.

    A text with fewer words has its whole word sequence as only shingle; a
    text without words has none. With ``shorter`` widths, runs of so many
    words are listed too, and runs cut off by the text's end. Repeats within a
    text are not removed.
    """
    words = table.select(F.col(key), words_of(F.lower(F.col(text))).alias("_words"))
    # The position list is built inside explode, so the word array is bound
    # once per text and the hash below is compiled into the same loop.
    least = min(width, *shorter) if shorter else width
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - least, F.lit(0)))
    rows = words.select(key, "_words", F.explode(F.when(F.size("_words") > 0, starts)).alias("_at"))
    # Hashes skip missing words, so a run that the end cuts off has the hash of a shorter one.
    runs = [F.xxhash64(*[F.get(F.col("_words"), F.col("_at") + i) for i in range(n)]) for n in (width, *shorter)]
    return rows.select(key, F.explode(F.array(*runs)).alias("shingle") if shorter else runs[0].alias("shingle"))
