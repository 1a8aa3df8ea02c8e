"""Label and category recodes used by the study tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The race value the study compares against, and its two reporting levels.
AFRICAN_AMERICAN_RACE = "Black or African American"
RACE_LEVELS = ("African American", "Other")

# Gender codes kept by the figure tables and their display names.
GENDER_NAMES = {"F": "Female", "M": "Male"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finding_label(description: Column | str, length: int = 1) -> Column:
    """One-letter label of a hand-typed antibody finding.

    Upper-cases the text (full Unicode case mapping), deletes every ``ANTI-``
    directly followed by an ASCII letter, keeps the first ``length``
    characters, and prefixes ``Anti-`` when the first one is an ASCII letter.
    So ``anti-Jka`` gives ``Anti-J`` and ``?`` stays ``?``. Empty text gives
    ``''`` and null gives null.
    """
    stripped = F.regexp_replace(F.upper(_col(description)), "ANTI-(?=[A-Z])", "")
    head = F.substring(stripped, 1, length)
    return F.when(head.rlike("^[A-Z]"), F.concat(F.lit("Anti-"), head)).otherwise(head)


def two_level_race(race: Column | str) -> Column:
    """'African American' for the exact study value, 'Other' for any other
    known race, null when race is missing (an unknown race is not 'Other')."""
    r = _col(race)
    return F.when(r == AFRICAN_AMERICAN_RACE, F.lit(RACE_LEVELS[0])).when(
        r.isNotNull(), F.lit(RACE_LEVELS[1])
    )


def gender_name(gender: Column | str) -> Column:
    """Display name for 'F' and 'M'; null for anything else."""
    g = _col(gender)
    expr = None
    for code, name in GENDER_NAMES.items():
        expr = F.when(g == code, name) if expr is None else expr.when(g == code, name)
    return expr


def bucketize(value: Column | str, edges: Sequence[int], labels: Sequence[str]) -> Column:
    """Bin a count by upper edges: value <= edges[i] gets labels[i], and
    anything above the last edge gets the final label. Null stays null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    v = _col(value)
    expr = F.when(v <= edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(v <= edge, label)
    return expr.when(v.isNotNull(), labels[-1])


def bin_ordinal(value: Column | str, edges: Sequence[int]) -> Column:
    """1-based position of a value's bin for the edges of ``bucketize``."""
    v = _col(value)
    expr = F.when(v <= edges[0], F.lit(1))
    for i, edge in enumerate(edges[1:], start=2):
        expr = expr.when(v <= edge, F.lit(i))
    return expr.when(v.isNotNull(), F.lit(len(edges) + 1))
