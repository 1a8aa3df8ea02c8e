"""Shared pieces of the DuckDB reference SQL for the study queries.

The reference SQL restates each query in its plain form (all pairs, OR
predicates, one join per window), over the raw extracts registered as views
under their own names. It exists to check the Spark plans independently.
"""

from __future__ import annotations

from collections.abc import Sequence

TIME_RX = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}"
DATE_RX = r"^\d{1,2}/\d{1,2}/\d{4}"


def t(col: str) -> str:
    """DuckDB expression for the time rule."""
    return (
        f"(CASE WHEN regexp_matches({col}, '{TIME_RX}') "
        f"THEN try_strptime(regexp_extract({col}, '{TIME_RX}'), '%m/%d/%Y %H:%M') END)"
    )


def d(col: str) -> str:
    """DuckDB expression for the date rule."""
    return (
        f"(CASE WHEN regexp_matches({col}, '{DATE_RX}') "
        f"THEN try_strptime(regexp_extract({col}, '{DATE_RX}'), '%m/%d/%Y') END)"
    )


def missing(col: str) -> str:
    return f"({col} IS NULL OR trim({col}) IN ('', 'NA'))"


def days(end: str, start: str) -> str:
    return f"(date_diff('microsecond', {start}, {end}) / 86400000000.0)"


def hours(end: str, start: str) -> str:
    return f"(date_diff('microsecond', {start}, {end}) / 3600000000.0)"


def strict(ts: str, c: str) -> str:
    return f"({ts} >= {c}.admit_ts AND {ts} <= {c}.discharge_ts + INTERVAL 12 HOUR)"


def ending(ts: str, c: str, end: str) -> str:
    return (
        f"coalesce({ts} <= {c}.{end} + INTERVAL 12 HOUR AND "
        f"({ts} >= {c}.admit_ts OR {ts} >= {c}.{end} - INTERVAL 12 HOUR), false)"
    )


def last(ts: str, c: str) -> str:
    return ending(ts, c, "last_ts")


def discharge(ts: str, c: str) -> str:
    return ending(ts, c, "discharge_ts")


def any_set(prefix: str, positions: Sequence[int] = range(1, 19)) -> str:
    return "(" + " OR ".join(f"coalesce({prefix}_{i:02d} = 1, false)" for i in positions) + ")"


def with_(ctes: Sequence[tuple[str, str]], select: str) -> str:
    seen, parts = set(), []
    for name, body in ctes:
        if name not in seen:
            seen.add(name)
            parts.append(f"{name} AS ({body})")
    return "WITH " + ",\n".join(parts) + "\n" + select if parts else select


ADM = ("adm", f"""
SELECT mrn, frn, gender, race, age, event, weight, blood_type, pregnancy_status,
  {t('admit_dt')} AS admit_ts, {t('discharge_dt')} AS discharge_ts, {t('death_date')} AS death_ts,
  encounter_key
FROM admissions""")

COHORT = ("cohort", """
SELECT mrn, encounter_key, age, gender, race, admit_ts, discharge_ts, death_ts,
  CAST(CASE WHEN death_ts IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS death,
  CASE WHEN death_ts IS NULL THEN discharge_ts ELSE greatest(death_ts, discharge_ts) END AS last_ts
FROM adm
WHERE age IS NOT NULL AND discharge_ts IS NOT NULL AND gender IS NOT NULL AND gender <> 'U'""")

COHORT_CTES = [ADM, COHORT]

ONSET = ("onset", f"""
SELECT mrn, min({d('devo_date_1')}) AS onset_ts
FROM antibody_reviews
WHERE dev > 0 AND {any_set('during')}
GROUP BY mrn
HAVING min({d('devo_date_1')}) IS NOT NULL""")

RBC = ("rbc", "SELECT mrn, ts FROM transfusions WHERE content = 'RBC' AND ts IS NOT NULL")

SCR = ("scr", f"SELECT mrn, ord, {t('ord_dt')} AS ord_ts, status, {t('complete_dt')} AS complete_ts FROM screen_orders")

TTO_CTES = COHORT_CTES + [ONSET, RBC, ("tto", f"""
SELECT o.mrn, {days('o.onset_ts', 'max(r.ts)')} AS days, max(r.ts) AS exposure_ts, o.onset_ts
FROM onset o JOIN rbc r ON r.mrn = o.mrn AND r.ts < o.onset_ts - INTERVAL 12 HOUR
WHERE EXISTS (SELECT 1 FROM cohort c WHERE c.mrn = r.mrn AND {last('r.ts', 'c')})
GROUP BY o.mrn, o.onset_ts""")]

PAIRS = ("pairs", """
SELECT s.mrn, CAST(count(*) AS BIGINT) AS pairs
FROM scr s JOIN rbc r ON s.mrn = r.mrn
WHERE s.ord_ts IS NOT NULL AND r.ts + INTERVAL 12 HOUR < s.ord_ts
GROUP BY s.mrn""")

ELIGIBLE_CTES = COHORT_CTES + [RBC, SCR, PAIRS, ("pos", "SELECT DISTINCT mrn FROM antibody_reviews WHERE dev >= 1"), ("arms", """
SELECT mrn, 'positive' AS arm FROM pos
UNION ALL
SELECT DISTINCT c.mrn, 'negative' AS arm FROM cohort c WHERE NOT EXISTS (SELECT 1 FROM pos p WHERE p.mrn = c.mrn)"""),
    ("elig", "SELECT a.mrn, a.arm, p.pairs FROM arms a JOIN pairs p ON a.mrn = p.mrn WHERE p.pairs > 1")]


def intervals_ctes(censor: bool) -> list[tuple[str, str]]:
    """CTEs ending in ``nsi``: the follow-up screen interval matches."""
    cut = ""
    if censor:
        cut = "WHERE tl0.kind = 'onset' OR o.onset_ts IS NULL OR tl0.event_ts <= o.onset_ts"
    return ELIGIBLE_CTES + [ONSET, ("tl0", """
SELECT s.mrn, s.ord_ts AS event_ts, 'screen' AS kind, 1 AS kind_rank FROM scr s
WHERE s.ord_ts IS NOT NULL AND s.mrn IN (SELECT mrn FROM elig)
UNION ALL
SELECT x.mrn, x.ts, 'transfusion', 2 FROM transfusions x
WHERE x.ts IS NOT NULL AND x.mrn IN (SELECT mrn FROM elig)
UNION ALL
SELECT o.mrn, o.onset_ts, 'onset', 3 FROM onset o JOIN elig e ON o.mrn = e.mrn AND e.arm = 'positive'"""),
        ("tl", f"SELECT tl0.* FROM tl0 LEFT JOIN onset o ON tl0.mrn = o.mrn {cut}"),
        ("nx", """
SELECT *, lead(kind, 1) OVER w AS k1, lead(event_ts, 1) OVER w AS t1,
  lead(kind, 2) OVER w AS k2, lead(event_ts, 2) OVER w AS t2
FROM tl WINDOW w AS (PARTITION BY mrn ORDER BY event_ts, kind_rank)"""),
        ("nsi", f"""
SELECT nx.mrn, e.arm, nx.event_ts AS exposure_ts, nx.t1 AS first_screen_ts, nx.t2 AS second_screen_ts,
  {days('nx.t1', 'nx.event_ts')} AS days_to_first, {days('nx.t2', 'nx.event_ts')} AS days_to_second,
  {days('nx.t2', 'nx.t1')} AS days_between
FROM nx JOIN elig e ON nx.mrn = e.mrn
WHERE nx.kind = 'transfusion' AND nx.k1 = 'screen' AND nx.k2 = 'screen'
  AND nx.event_ts + INTERVAL 12 HOUR < nx.t1 AND nx.t1 + INTERVAL 12 HOUR < nx.t2""")]


def features_ctes(script: bool = False) -> list[tuple[str, str]]:
    """CTEs ending in ``features``: the cohort feature table."""
    if script:
        windows = {"rbc": last, "plasma": last, "cryo": last, "pp": last}
        positive = "dev = 1"
    else:
        windows = {"rbc": strict, "plasma": strict, "cryo": strict, "pp": discharge}
        positive = "dev >= 1"
    products = {"rbc": "RBC", "plasma": "SPEC PLASMA-MOD", "cryo": "CRYO-TH", "pp": "PP"}
    counts = ",\n  ".join(
        f"count(*) FILTER (WHERE x.content = '{products[n]}' AND {w('x.ts', 'c')}) AS {n}"
        for n, w in windows.items()
    )
    return COHORT_CTES + [
        ("wcounts", f"""
SELECT c.mrn, {counts}
FROM cohort c JOIN transfusions x ON c.mrn = x.mrn AND x.ts IS NOT NULL
GROUP BY c.mrn"""),
        ("nscr", "SELECT mrn, count(*) AS n_screens FROM screen_orders WHERE status IS NOT NULL GROUP BY mrn"),
        ("posf", f"SELECT mrn, bool_or({positive}) AS p FROM antibody_reviews GROUP BY mrn"),
        ("features", f"""
SELECT c.mrn, c.encounter_key, c.age, c.gender,
  CASE WHEN c.race = 'Black or African American' THEN 'African American' WHEN c.race IS NOT NULL THEN 'Other' END AS race2,
  c.death, {days('c.discharge_ts', 'c.admit_ts')} AS los_days,
  CAST(coalesce(k.rbc, 0) AS BIGINT) AS rbc, CAST(coalesce(k.plasma, 0) AS BIGINT) AS plasma,
  CAST(coalesce(k.cryo, 0) AS BIGINT) AS cryo, CAST(coalesce(k.pp, 0) AS BIGINT) AS pp,
  CAST(coalesce(s.n_screens, 0) AS BIGINT) AS n_screens,
  CASE WHEN coalesce(p.p, false) THEN 'Anti+' ELSE 'Anti-' END AS antibody
FROM cohort c LEFT JOIN wcounts k ON c.mrn = k.mrn LEFT JOIN nscr s ON c.mrn = s.mrn LEFT JOIN posf p ON c.mrn = p.mrn"""),
    ]


def profile_select(source: str, value: str, group: str, extra: str = "") -> str:
    """mean, q1, median, q3, max, min of ``value`` per ``group`` with type-7 quantiles."""
    return (
        f"SELECT {group}, avg({value}) AS mean, quantile_cont({value}, 0.25) AS q1, "
        f"quantile_cont({value}, 0.5) AS median, quantile_cont({value}, 0.75) AS q3, "
        f"max({value}) AS max, min({value}) AS min{extra} FROM {source} GROUP BY {group}"
    )


def chi2_upper(stat: str, dof: str) -> str:
    """Upper tail of a chi-square by the lower incomplete gamma series (20000 terms)."""
    return (
        f"(CASE WHEN {stat} IS NULL OR {dof} IS NULL THEN NULL WHEN {stat} <= 0 THEN 1.0 ELSE greatest(0.0, 1 - ("
        f"SELECT sum(exp(({dof} / 2.0 + term) * ln({stat} / 2.0) - {stat} / 2.0 - lgamma({dof} / 2.0 + term + 1))) "
        f"FROM range(20000) AS series(term))) END)"
    )


def f_upper(f: str, d1: str, d2: str) -> str:
    """Upper tail of an F distribution by the incomplete beta series (20000 terms)."""
    y = f"({d1} * {f} / ({d1} * {f} + {d2}))"
    a, b = f"({d1} / 2.0)", f"({d2} / 2.0)"
    return (
        f"(CASE WHEN {f} IS NULL THEN NULL WHEN {f} <= 0 THEN 1.0 ELSE greatest(0.0, 1 - ("
        f"SELECT sum(exp(lgamma({a} + {b} + term) - lgamma({a} + term + 1) - lgamma({b}) "
        f"+ ({a} + term) * ln({y}) + {b} * ln(1 - {y}))) FROM range(20000) AS series(term))) END)"
    )
