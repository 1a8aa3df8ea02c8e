"""Reference SQL (DuckDB) for Tables 1 and 3 and the feature profiles in ``tables.py``."""

from __future__ import annotations

from cohortflow.plans.cohort_sql import STAY_EXPOSURE_CTES
from cohortflow.plans.sql_common import chi2_upper, f_upper, features_ctes, profile_select, with_

_FEATURES = features_ctes(script=False)
_NUMERIC = ("age", "los_days", "rbc", "plasma", "cryo", "pp", "n_screens")
_SKEWED = ("los_days", "rbc", "plasma", "cryo", "pp", "n_screens")


def _long(variables, extra: str = "") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{v}' AS variable, CAST({v} AS DOUBLE) AS value{extra} FROM base" for v in variables
    )


_BIN = """CASE WHEN rbc = 0 THEN '0' WHEN rbc <= 5 THEN '1-5' WHEN rbc <= 10 THEN '6-10'
  WHEN rbc <= 20 THEN '11-20' ELSE '>20' END"""

_BINS = ("bins", "SELECT * FROM (VALUES (1, '0'), (2, '1-5'), (3, '6-10'), (4, '11-20'), (5, '>20')) AS b(ordinal, bin)")


def _dose_response(source: str, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    grid = f"(SELECT DISTINCT {by} FROM {source}) g CROSS JOIN bins b" if by else "bins b"
    on = f"c.{by} IS NOT DISTINCT FROM g.{by} AND c.bin = b.bin" if by else "c.bin = b.bin"
    return f"""
SELECT {('g.' + by + ', ') if by else ''}CAST(b.ordinal AS INTEGER) AS ordinal, b.bin,
  CAST(coalesce(c.positive, 0) AS BIGINT) AS positive, CAST(coalesce(c.negative, 0) AS BIGINT) AS negative,
  100.0 * coalesce(c.positive, 0) / NULLIF(coalesce(c.positive, 0) + coalesce(c.negative, 0), 0) AS pct
FROM {grid}
LEFT JOIN (
  SELECT {keys}{_BIN} AS bin, count(*) FILTER (WHERE antibody = 'Anti+') AS positive,
    count(*) FILTER (WHERE antibody = 'Anti-') AS negative
  FROM {source} WHERE rbc IS NOT NULL GROUP BY ALL
) c ON {on}"""


DOSE_RESPONSE_SQL = with_(_FEATURES + [_BINS], _dose_response("features"))

DOSE_RESPONSE_SCRIPT_RULES_SQL = with_(features_ctes(script=True) + [_BINS], _dose_response("features"))

DOSE_RESPONSE_BY_GENDER_SQL = with_(_FEATURES + [_BINS], _dose_response("features", "gender"))

DOSE_RESPONSE_CHI_SQUARE_SQL = with_(_FEATURES + [_BINS, ("t3", _dose_response("features")), ("kept", """
SELECT bin, positive, negative, positive + negative AS total FROM t3 WHERE positive + negative > 0"""), ("dims", """
SELECT count(*) AS bins, sum(positive) AS pos, sum(negative) AS neg, sum(total) AS n FROM kept"""), ("terms", """
SELECT k.bin, o, e FROM kept k CROSS JOIN dims d,
  LATERAL (VALUES (CAST(k.positive AS DOUBLE), 1.0 * k.total * d.pos / d.n),
                  (CAST(k.negative AS DOUBLE), 1.0 * k.total * d.neg / d.n)) AS v(o, e)"""), ("stat", """
SELECT sum(power(abs(o - e) - CASE WHEN (SELECT bins FROM dims) = 2 THEN least(0.5, abs(o - e)) ELSE 0 END, 2) / e) AS s
FROM terms"""), ("res", """
SELECT CASE WHEN d.bins >= 2 AND d.pos > 0 AND d.neg > 0 THEN s.s END AS statistic,
  CASE WHEN d.bins >= 2 AND d.pos > 0 AND d.neg > 0 THEN CAST(d.bins - 1 AS INTEGER) END AS df
FROM dims d CROSS JOIN stat s""")], f"SELECT statistic, df, {chi2_upper('statistic', 'df')} AS p_value FROM res")

COHORT_NUMERIC_PROFILE_SQL = with_(_FEATURES + [("base", "SELECT * FROM features"), ("long", _long(_NUMERIC))], f"""
SELECT p.variable, p.mean, p.q1, p.median, p.q3, p.max, p.min, p.max - p.min AS range, CAST(p.n AS BIGINT) AS n
FROM ({profile_select('long', 'value', 'variable', ', count(*) AS n')}) p""")

_ANOVA = [
    ("age_g", """
SELECT antibody, count(*) AS ng, avg(age) AS mean_g, var_pop(age) AS var_g, stddev_samp(age) AS sd
FROM base WHERE age IS NOT NULL GROUP BY antibody"""),
    ("age_f", """
SELECT k, total, ssb, ssw,
  CASE WHEN k >= 2 AND total - k > 0 AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (total - k)) END AS f
FROM (
  SELECT count(*) AS k, sum(ng) AS total,
    sum(ng * power(mean_g - (SELECT sum(ng * mean_g) / sum(ng) FROM age_g), 2)) AS ssb,
    sum(ng * var_g) AS ssw
  FROM age_g)"""),
    ("age_p", f"SELECT {f_upper('f', 'CAST(k - 1 AS DOUBLE)', 'CAST(total - k AS DOUBLE)')} AS p FROM age_f"),
]

_KRUSKAL = [
    ("kw_v", _long(_SKEWED, ", antibody")),
    ("kw_r", """
SELECT variable, antibody, value,
  rank() OVER (PARTITION BY variable ORDER BY value) + (count(*) OVER (PARTITION BY variable, value) - 1) / 2.0 AS r
FROM kw_v WHERE value IS NOT NULL"""),
    ("kw_g", "SELECT variable, antibody, sum(r) AS rs, count(*) AS ng FROM kw_r GROUP BY variable, antibody"),
    ("kw_t", """
SELECT variable, sum(t * t * t - t) AS ties
FROM (SELECT variable, value, CAST(count(*) AS DOUBLE) AS t FROM kw_r GROUP BY variable, value) GROUP BY variable"""),
    ("kw_h", """
SELECT g.variable, count(*) AS k, CAST(sum(g.ng) AS DOUBLE) AS nn, sum(g.rs * g.rs / g.ng) AS sr, any_value(t.ties) AS ties
FROM kw_g g JOIN kw_t t ON g.variable = t.variable GROUP BY g.variable"""),
    ("kw_s", """
SELECT variable, k,
  CASE WHEN k >= 2 AND nn > 1 AND 1 - ties / (nn * nn * nn - nn) > 0
    THEN (12.0 / (nn * (nn + 1)) * sr - 3 * (nn + 1)) / (1 - ties / (nn * nn * nn - nn)) END AS h
FROM kw_h"""),
    ("kw_p", f"SELECT variable, {chi2_upper('h', 'CAST(k - 1 AS DOUBLE)')} AS p FROM kw_s"),
]

_CATEGORICAL = [
    ("cat", """
SELECT 'gender' AS variable, gender AS level, antibody FROM base
UNION ALL SELECT 'race2', race2, antibody FROM base
UNION ALL SELECT 'death', CAST(death AS VARCHAR), antibody FROM base"""),
    ("cells", "SELECT variable, level, antibody, count(*) AS n FROM cat WHERE level IS NOT NULL GROUP BY ALL"),
    ("rowt", "SELECT variable, level, sum(n) AS rt FROM cells GROUP BY ALL"),
    ("colt", "SELECT variable, antibody, sum(n) AS ct FROM cells GROUP BY ALL"),
    ("dims", """
SELECT variable, count(DISTINCT level) AS r, count(DISTINCT antibody) AS c, sum(n) AS total FROM cells GROUP BY variable"""),
    ("chi_terms", """
SELECT r.variable, d.r, d.c, CAST(coalesce(x.n, 0) AS DOUBLE) AS o, 1.0 * r.rt * c.ct / d.total AS e
FROM rowt r JOIN colt c ON r.variable = c.variable JOIN dims d ON d.variable = r.variable
LEFT JOIN cells x ON x.variable = r.variable AND x.level = r.level AND x.antibody = c.antibody"""),
    ("chi_s", """
SELECT variable, any_value(r) AS r, any_value(c) AS c,
  sum(power(abs(o - e) - CASE WHEN r = 2 AND c = 2 THEN least(0.5, abs(o - e)) ELSE 0 END, 2) / e) AS s
FROM chi_terms GROUP BY variable"""),
    ("chi_p", f"""
SELECT variable, {chi2_upper('s', 'CAST((r - 1) * (c - 1) AS DOUBLE)')} AS p FROM chi_s WHERE r >= 2 AND c >= 2"""),
]

BASELINE_TABLE_SQL = with_(_FEATURES + [("base", "SELECT * FROM features")] + _ANOVA + _KRUSKAL + _CATEGORICAL, f"""
SELECT 'n' AS variable, 'all' AS level, antibody AS stratum, CAST(count(*) AS BIGINT) AS n, NULL::DOUBLE AS pct,
  NULL::DOUBLE AS mean, NULL::DOUBLE AS sd, NULL::DOUBLE AS median, NULL::DOUBLE AS q1, NULL::DOUBLE AS q3,
  NULL::DOUBLE AS p_value
FROM base GROUP BY antibody
UNION ALL
SELECT 'age', 'all', g.antibody, CAST(g.ng AS BIGINT), NULL, g.mean_g, g.sd, NULL, NULL, NULL, (SELECT p FROM age_p)
FROM age_g g
UNION ALL
SELECT v.variable, 'all', v.antibody, CAST(count(*) AS BIGINT), NULL, NULL, NULL,
  quantile_cont(v.value, 0.5), quantile_cont(v.value, 0.25), quantile_cont(v.value, 0.75), any_value(p.p)
FROM kw_v v LEFT JOIN kw_p p ON p.variable = v.variable
WHERE v.value IS NOT NULL GROUP BY v.variable, v.antibody
UNION ALL
SELECT l.variable, l.level, s.antibody, CAST(coalesce(x.n, 0) AS BIGINT),
  coalesce(100.0 * coalesce(x.n, 0) / NULLIF(c.ct, 0), 0.0), NULL, NULL, NULL, NULL, NULL, p.p
FROM (SELECT DISTINCT variable, level FROM cells) l
CROSS JOIN (SELECT DISTINCT antibody FROM base) s
LEFT JOIN cells x ON x.variable = l.variable AND x.level = l.level AND x.antibody = s.antibody
LEFT JOIN colt c ON c.variable = l.variable AND c.antibody = s.antibody
LEFT JOIN chi_p p ON p.variable = l.variable""")

DOSE_RESPONSE_BY_STAY_SQL = with_(STAY_EXPOSURE_CTES + [
    ("posf", "SELECT mrn, bool_or(dev >= 1) AS p FROM antibody_reviews GROUP BY mrn"),
    ("stay_features", """
SELECT k.rbc, CASE WHEN coalesce(p.p, false) THEN 'Anti+' ELSE 'Anti-' END AS antibody
FROM stay_counts k LEFT JOIN posf p ON k.mrn = p.mrn"""),
    _BINS,
], _dose_response("stay_features"))


def _printed(value: str, decimals: int) -> str:
    return f"CAST(CAST(round(CAST({value} AS DECIMAL(30, 12)), {decimals}) AS DECIMAL(30, {decimals})) AS VARCHAR)"


PRINTED_BASELINE_TABLE_SQL = f"""
SELECT variable, level,
  CASE variable WHEN 'age' THEN 'Age (years)' WHEN 'gender' THEN 'Gender' WHEN 'race2' THEN 'Ethnicity'
    WHEN 'death' THEN 'Mortality' WHEN 'los_days' THEN 'Median length of admission' WHEN 'rbc' THEN 'Median RBC transfusion'
    WHEN 'n_screens' THEN 'Median number of type and screen tests performed' ELSE variable END AS label,
  max(cell) FILTER (WHERE stratum = 'Anti-') AS negative, max(cell) FILTER (WHERE stratum = 'Anti+') AS positive, max(p) AS p
FROM (
  SELECT variable, level, stratum, CASE WHEN p_value < 0.001 THEN '<0.001' ELSE {_printed('p_value', 3)} END AS p,
    CASE WHEN variable = 'n' THEN '(n = ' || n || ')'
      WHEN variable = 'age' THEN {_printed('mean', 2)} || ' (' || {_printed('sd', 2)} || ')'
      WHEN variable IN ('gender', 'race2', 'death') THEN n || ' (' || {_printed('pct', 1)} || ')'
      ELSE {_printed('median', 2)} || ' [' || {_printed('q1', 2)} || ', ' || {_printed('q3', 2)} || ']' END AS cell
  FROM ({BASELINE_TABLE_SQL}))
GROUP BY variable, level"""
