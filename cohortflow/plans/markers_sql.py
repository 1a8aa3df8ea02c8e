"""Reference SQL (DuckDB) for the antibody review and finding queries in ``markers.py``."""

from __future__ import annotations

from cohortflow.plans.sql_common import ADM, COHORT_CTES, d, with_

_POSITIONS = range(1, 19)
_HISTORY = range(1, 17)

# pre_01 + ... + pre_16: null when any of the sixteen is null.
HISTORY_SUM = "(" + " + ".join(f"pre_{i:02d}" for i in _HISTORY) + ")"

_REVIEWS = ("r", f"""
SELECT row_number() OVER () AS rid, *, coalesce({HISTORY_SUM} > 0, false) AS hist FROM antibody_reviews""")

# One row per review row and position, with the position's two flags.
_CELLS = ("cells", "\nUNION ALL\n".join(
    f"SELECT rid, mrn, dev, hist, devo_date_1, {i} AS pos, pre_{i:02d} AS pre, during_{i:02d} AS during FROM r"
    for i in _POSITIONS
))

PRIOR_HISTORY_COUNT_SQL = f"SELECT CAST(count(*) FILTER (WHERE {HISTORY_SUM} > 0) AS BIGINT) AS n FROM antibody_reviews"

OUTCOME_BURDEN_SQL = with_([_REVIEWS, ("h", "SELECT DISTINCT mrn FROM r WHERE hist AND dev > 0"), ("seg", """
SELECT 'all' AS segment, dev, true AS in_total, true AS in_prof FROM r
UNION ALL
SELECT 'with_history', dev, hist, mrn IN (SELECT mrn FROM h) FROM r
UNION ALL
SELECT 'without_history', dev, mrn NOT IN (SELECT mrn FROM h), mrn NOT IN (SELECT mrn FROM h) AND coalesce(dev > 0, false) FROM r
UNION ALL
SELECT 'any_new', dev, coalesce(dev > 0, false), coalesce(dev > 0, false) FROM r""")], """
SELECT segment, CAST(count(*) FILTER (WHERE in_total) AS BIGINT) AS total,
  avg(dev) FILTER (WHERE in_prof) AS mean,
  quantile_cont(CAST(dev AS DOUBLE), 0.25) FILTER (WHERE in_prof) AS q1,
  quantile_cont(CAST(dev AS DOUBLE), 0.5) FILTER (WHERE in_prof) AS median,
  quantile_cont(CAST(dev AS DOUBLE), 0.75) FILTER (WHERE in_prof) AS q3,
  CAST(max(dev) FILTER (WHERE in_prof) AS DOUBLE) AS max, CAST(min(dev) FILTER (WHERE in_prof) AS DOUBLE) AS min,
  CAST(max(dev) FILTER (WHERE in_prof) - min(dev) FILTER (WHERE in_prof) AS DOUBLE) AS range,
  CAST(count(*) FILTER (WHERE in_prof) AS BIGINT) AS n
FROM seg GROUP BY segment""")

MARKER_FREQUENCIES_SQL = with_([_REVIEWS, _CELLS], f"""
SELECT a.antigen, CAST(count(*) FILTER (WHERE c.pre = 1 AND {HISTORY_SUM.replace('pre_', 'x.pre_')} > 0) AS BIGINT) AS pre,
  CAST(count(*) FILTER (WHERE c.during = 1 AND c.dev >= 1) AS BIGINT) AS post
FROM cells c JOIN r x ON x.rid = c.rid JOIN antigens a ON a.antigen_pos = c.pos
GROUP BY a.antigen
HAVING count(*) FILTER (WHERE c.pre = 1 AND {HISTORY_SUM.replace('pre_', 'x.pre_')} > 0) > 0
  OR count(*) FILTER (WHERE c.during = 1 AND c.dev >= 1) > 0""")

MARKER_COOCCURRENCE_SQL = with_([_REVIEWS, _CELLS, ("f", "SELECT rid, pos FROM cells WHERE dev >= 1 AND during = 1")], """
SELECT a1.antigen AS antigen_a, a2.antigen AS antigen_b, CAST(count(*) AS BIGINT) AS rows
FROM f x JOIN f y ON x.rid = y.rid AND x.pos < y.pos
JOIN antigens a1 ON a1.antigen_pos = x.pos JOIN antigens a2 ON a2.antigen_pos = y.pos
GROUP BY a1.antigen, a2.antigen""")

SUBJECT_MARKERS_SQL = with_(COHORT_CTES + [_REVIEWS, _CELLS, ("m", """
SELECT c.mrn, upper(a.antigen) AS marker, CAST(count(DISTINCT a.antigen) AS BIGINT) AS n
FROM cells c JOIN antigens a ON a.antigen_pos = c.pos
WHERE c.dev = 1 AND c.during = 1 GROUP BY c.mrn, upper(a.antigen)""")], """
SELECT c.mrn, c.encounter_key, m.marker, m.n FROM cohort c LEFT JOIN m ON m.mrn = c.mrn""")

ANTIBODY_REGISTRY_UPSERT_SQL = with_([_REVIEWS, _CELLS], f"""
SELECT c.mrn, a.antigen, coalesce(bool_or(c.pre = 1), false) AS history, coalesce(bool_or(c.during = 1), false) AS formed,
  min({d('c.devo_date_1')}) FILTER (WHERE c.during = 1) AS first_formed
FROM cells c JOIN antigens a ON a.antigen_pos = c.pos
WHERE c.pre = 1 OR c.during = 1
GROUP BY c.mrn, a.antigen""")


def label(description: str) -> str:
    """The finding label: the first character left after deleting every
    'ANTI-' that precedes an ASCII letter, with 'Anti-' before a letter."""
    u = f"upper({description})"
    first = f"coalesce(nullif(regexp_extract({u}, '^(?:ANTI-)*ANTI-([A-Z])', 1), ''), substr({u}, 1, 1))"
    return f"(CASE WHEN regexp_matches({first}, '^[A-Z]$') THEN 'Anti-' || {first} ELSE {first} END)"


INGEST_ANTIBODY_FINDINGS_SQL = f"""
SELECT mrn, description, {label('description')} AS label, {d('result_dt')} AS result_date, comment
FROM antibody_findings WHERE mrn IS NOT NULL"""

_PAIRS = ("pairs", f"""
SELECT s.gender, s.race, {label('f.description')} AS label
FROM adm s JOIN antibody_findings f ON f.mrn = s.mrn
WHERE s.age IS NOT NULL AND s.discharge_ts IS NOT NULL AND s.gender IN ('F', 'M')""")

MARKERS_BY_GENDER_SQL = with_([ADM, _PAIRS], """
SELECT l.label, g.gender, CAST(count(p.gender) AS BIGINT) AS n
FROM (SELECT DISTINCT label FROM pairs) l
CROSS JOIN (VALUES ('F', 'Female'), ('M', 'Male')) AS g(code, gender)
LEFT JOIN pairs p ON p.label IS NOT DISTINCT FROM l.label AND p.gender = g.code
GROUP BY l.label, g.gender""")

MARKERS_BY_RACE_SQL = with_([ADM, _PAIRS], """
SELECT l.label, g.race2, CAST(count(p.gender) AS BIGINT) AS n
FROM (SELECT DISTINCT label FROM pairs) l
CROSS JOIN (VALUES ('African American'), ('Other')) AS g(race2)
LEFT JOIN pairs p ON p.label IS NOT DISTINCT FROM l.label AND p.race IS NOT NULL
  AND (CASE WHEN p.race = 'Black or African American' THEN 'African American' ELSE 'Other' END) = g.race2
GROUP BY l.label, g.race2""")

# The long review table with the surrogate review_id replaced by the review
# row's own number (rid): review_id values are open, so a check compares these
# rows and the grouping of rows per review separately.
LONG_REVIEW_CELLS_SQL = with_([_REVIEWS], "\nUNION ALL\n".join(
    f"SELECT r.rid, r.mrn, r.dev, {i} AS antigen_pos, a.antigen, r.pre_{i:02d} AS pre, "
    f"r.during_{i:02d} AS during, {d('r.devo_date_1')} AS onset_1, {d('r.devo_date_2')} AS onset_2, "
    f"{d('r.devo_date_3')} AS onset_3 FROM r LEFT JOIN antigens a ON a.antigen_pos = {i}"
    for i in _POSITIONS
))

_WIDE = "".join(chr(0xFF21 + i) for i in range(26)) + "".join(chr(0xFF41 + i) for i in range(26))

ANTIBODY_SOURCE_RECONCILIATION_SQL = with_([_REVIEWS, _CELLS, ("f", f"""
SELECT mrn, regexp_extract(
  regexp_replace(regexp_replace(upper(translate(description, '{_WIDE}', 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz')),
    '^[\\s\\pZ]+', ''), '^ANTI[\\s\\pZ\\-\u2010\u2011]*', ''), '^[A-Z]*') AS marker
FROM antibody_findings WHERE mrn IS NOT NULL"""), ("nf", """
SELECT mrn, marker, count(*) AS n FROM f WHERE marker IN (SELECT upper(antigen) FROM antigens) GROUP BY mrn, marker"""), ("nr", """
SELECT DISTINCT c.mrn, upper(a.antigen) AS marker FROM cells c JOIN antigens a ON a.antigen_pos = c.pos
WHERE c.pre = 1 OR c.during = 1""")], """
SELECT mrn, marker, CAST(coalesce(nf.n, 0) AS BIGINT) AS n_findings,
  CASE WHEN nf.n IS NULL THEN 'review_only' WHEN nr.mrn IS NULL THEN 'finding_only' ELSE 'both' END AS status
FROM nf FULL JOIN nr USING (mrn, marker)""")
