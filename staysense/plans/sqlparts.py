"""Shared DuckDB SQL fragments that state what the stay jobs return.

They are composed into per-job reference queries used by the test suite; the jobs
themselves run on Spark and never execute this SQL.
"""

# The latest version of each stay, then the 1-300 day cohort.
COHORT_CTE_SQL = """
WITH current_stays AS (
  SELECT * FROM stay_records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
), cohort AS (
  SELECT * FROM current_stays WHERE stay_days BETWEEN 1 AND 300
)"""

# Stay rows with exact repeats counted once.
DISTINCT_ROWS_CTE_SQL = """
WITH distinct_rows AS (
  SELECT * FROM stay_records
  QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY extracted_at) = 1
)"""

CLASS_SQL = (
    "CASE WHEN stay_days < 12 THEN 1 WHEN stay_days < 42 THEN 2 "
    "WHEN stay_days < 71 THEN 3 ELSE 4 END"
)

CLASS_NAME_SQL = (
    "CASE {c} WHEN 1 THEN 'less than 12 days' WHEN 2 THEN 'between 12 and 41 days' "
    "WHEN 3 THEN 'between 42 to 70 days' WHEN 4 THEN 'more than 70 days' END"
)

WHITESPACE_SQL = r"'[ \t\n\v\f\r]'"


def stripped_sql(col: str) -> str:
    return f"regexp_replace({col}, {WHITESPACE_SQL}, '', 'g')"


def defaulted_sql(col: str) -> str:
    s = stripped_sql(col)
    return f"(CASE WHEN {col} IS NULL OR {s} = '' THEN '0' ELSE {s} END)"


def tokens_sql(col: str) -> str:
    return f"list_filter(string_split(lower({defaulted_sql(col)}), ','), lambda t: t <> '')"


def hash_sql(salt: str, key: str = "id") -> str:
    return f"CAST('0x' || substr(md5('{salt}' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT)"


def filled_sql(col: str, is_float: bool) -> str:
    if is_float:
        return f"(CASE WHEN {col} IS NULL OR isnan({col}) THEN -1000.0 ELSE {col} END)"
    return f"coalesce({col}, -1000)"


def bucket_sql(col: str, splits, is_float: bool) -> str:
    v = f"CAST({filled_sql(col, is_float)} AS DOUBLE)"
    steps = " + ".join(f"CAST({v} >= CAST({s!r} AS DOUBLE) AS INTEGER)" for s in splits)
    return f"(CASE WHEN {v} < -999.0 THEN 0 ELSE 1 + {steps} END)"


def utc_month_sql(col: str) -> str:
    return f"CAST(date_trunc('month', timezone('UTC', {col})) AS DATE)"


LIST_NAMES = ["dx_primary", "dx_secondary", "proc_primary", "proc_secondary", "external_causes"]


def token_rows_sql(source: str = "cohort", extra: str = "") -> str:
    """One row per (id, list, token occurrence) of the five lists of ``source``."""
    parts = []
    for c in LIST_NAMES:
        parts.append(
            f"SELECT id{extra}, '{c}' AS list_name, unnest({tokens_sql(c)}) AS token FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


BUCKETED = {
    "hemoglobin": [12.0],
    "creatinine": [1.12],
    "albumin": [3.5, 5.1],
    "barthel": [20.0, 61.0, 91.0, 99.0],
    "pfeiffer": [2.0, 4.0, 8.0],
    "barthel_delta": [-20.0, 21.0],
    "pfeiffer_delta": [-2.0, 3.0],
}
FLOATS = {"barthel", "pfeiffer", "hemoglobin", "creatinine", "albumin"}
INDICATOR_NAMES = ["dementia", "constipation", "deafness", "visual_impairment"]


def recoded_sql(col: str) -> str:
    if col == "dementia":
        return "(CASE WHEN coalesce(dementia, -1000) > -1000 THEN dementia + 1 ELSE 0 END)"
    return f"(CASE WHEN coalesce({col}, -1000) = -1000 THEN 0 ELSE {col} END)"


def one_hot_categories_sql(source: str = "cohort") -> str:
    """(id, position, column_name, category, m) for the twelve one-hot columns."""
    parts, pos = [], 1
    for c, s in BUCKETED.items():
        parts.append(
            f"SELECT id, {pos} AS position, '{c}' AS column_name, {bucket_sql(c, s, c in FLOATS)} AS category, "
            f"{len(s) + 2} AS m FROM {source}"
        )
        pos += 1
    parts.append(
        f"SELECT id, {pos} AS position, 'readmission' AS column_name, readmission AS category, "
        f"(SELECT max(readmission) + 1 FROM {source}) AS m FROM {source}"
    )
    pos += 1
    for c in INDICATOR_NAMES:
        parts.append(
            f"SELECT id, {pos} AS position, '{c}' AS column_name, {recoded_sql(c)} AS category, "
            f"(SELECT max({recoded_sql(c)}) + 1 FROM {source}) AS m FROM {source}"
        )
        pos += 1
    return "\nUNION ALL\n".join(parts)


# Fitted cohort features: one-hot categories, top-1000 vocabularies, block layout,
# per-stay non-zero slots (allv) with offsets.
FEATURES_CTE_SQL = COHORT_CTE_SQL + f"""
, cats AS ({one_hot_categories_sql()})
, toks AS ({token_rows_sql()})
, freq AS (SELECT list_name, token, count(*) AS occ FROM toks GROUP BY ALL)
, vocab AS (
  SELECT * FROM (SELECT list_name, token, occ,
                        row_number() OVER (PARTITION BY list_name ORDER BY occ DESC, token) - 1 AS slot FROM freq)
  WHERE slot < 1000
)
, blocks AS (
  SELECT DISTINCT position, column_name AS block, 'one_hot' AS kind, m - 1 AS width FROM cats
  UNION ALL
  SELECT 13 + idx, l.name, 'count', (SELECT count(*) FROM vocab v WHERE v.list_name = l.name)
  FROM (VALUES (0, 'dx_primary'), (1, 'dx_secondary'), (2, 'proc_primary'), (3, 'proc_secondary'),
               (4, 'external_causes')) AS l(idx, name)
)
, layout AS (
  SELECT *, coalesce(sum(width) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
    AS first_slot FROM blocks
)
, lv AS (
  SELECT t.id, t.list_name, v.slot, CAST(count(*) AS DOUBLE) AS cnt
  FROM toks t JOIN vocab v USING (list_name, token) GROUP BY ALL
)
, allv AS (
  SELECT c.id, l.first_slot + c.category AS slot, 1.0::DOUBLE AS val
  FROM cats c JOIN layout l ON l.block = c.column_name WHERE c.category < c.m - 1
  UNION ALL
  SELECT lv.id, l.first_slot + lv.slot, lv.cnt FROM lv JOIN layout l ON l.block = lv.list_name
)"""
