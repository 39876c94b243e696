"""Jobs over single stay rows: filters, missing values, indicators, lists, buckets.

Each job is a function of ``(spark, tables_dir)`` that reads ``stay_records`` with its
declared schema and returns a DataFrame. Inputs are the distinct rows of the table
(exact repeats once), identified by ``(id, extracted_at)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysense.functions.buckets import class_name, stay_class
from staysense.operators import prepare, versions
from staysense.plans import sqlparts as q
from staysense.schema import (
    BUCKET_SPLITS,
    EXTRACT_TYPES,
    INDICATORS,
    KEY,
    LIST_COLUMNS,
    STAY_COLUMNS,
    TARGET,
    VERSION,
)
from staysense.sources import tables

FLOAT_COLUMNS = [c for c, t in EXTRACT_TYPES.items() if t.typeName() == "float"]


def _distinct(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    stays = tables.stay_records(spark, tables_dir)
    if columns:
        stays = stays.select(*dict.fromkeys([KEY, VERSION] + list(columns)))
    return versions.distinct_rows(stays)


def range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stay rows whose length of stay lies in 1-300 days, all columns as stored."""
    return prepare.range_filter(_distinct(spark, tables_dir)).select(*STAY_COLUMNS)


RANGE_FILTER_SQL = q.DISTINCT_ROWS_CTE_SQL + """
SELECT * FROM distinct_rows WHERE stay_days > 0 AND stay_days <= 300"""


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range distinct rows with all four indicators present."""
    rows = _distinct(spark, tables_dir, INDICATORS + [TARGET])
    return prepare.complete_cases(rows).select(KEY, VERSION, *INDICATORS)


COMPLETE_CASES_SQL = q.DISTINCT_ROWS_CTE_SQL + """
SELECT id, extracted_at, dementia, constipation, deafness, visual_impairment
FROM distinct_rows
WHERE stay_days > 0 AND stay_days <= 300
  AND dementia IS NOT NULL AND constipation IS NOT NULL
  AND deafness IS NOT NULL AND visual_impairment IS NOT NULL"""


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows with numeric nulls (and float NaN) replaced by -1000."""
    return prepare.fill_missing(_distinct(spark, tables_dir)).select(*STAY_COLUMNS)


FILL_MISSING_SQL = q.DISTINCT_ROWS_CTE_SQL + "\nSELECT " + ", ".join(
    (
        f"CAST({q.filled_sql(c, c in FLOAT_COLUMNS)} AS {'FLOAT' if c in FLOAT_COLUMNS else ('BIGINT' if c == 'id' else 'INTEGER')}) AS {c}"
        if EXTRACT_TYPES.get(c) is not None and EXTRACT_TYPES[c].typeName() != "string"
        else c
    )
    for c in STAY_COLUMNS
) + "\nFROM distinct_rows"


def shift_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dementia moved from 0/1 to 1/2 after filling; missing stays -1000."""
    rows = _distinct(spark, tables_dir, ["dementia"])
    return rows.select(KEY, VERSION, prepare.shifted_dementia("dementia").alias("dementia_shifted"))


SHIFT_INDICATOR_SQL = q.DISTINCT_ROWS_CTE_SQL + """
SELECT id, extracted_at,
       CAST(CASE WHEN coalesce(dementia, -1000) > -1000 THEN dementia + 1 ELSE -1000 END AS INTEGER)
         AS dementia_shifted
FROM distinct_rows"""


def recode_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four indicators with missing values as category 0."""
    rows = _distinct(spark, tables_dir, INDICATORS)
    recoded = prepare.recoded_indicators()
    return rows.select(KEY, VERSION, *[recoded[c].alias(c) for c in INDICATORS])


RECODE_MISSING_SQL = q.DISTINCT_ROWS_CTE_SQL + """
SELECT id, extracted_at,
       CAST(CASE WHEN coalesce(dementia, -1000) > -1000 THEN dementia + 1 ELSE 0 END AS INTEGER) AS dementia,
       CAST(CASE WHEN coalesce(constipation, -1000) = -1000 THEN 0 ELSE constipation END AS INTEGER) AS constipation,
       CAST(CASE WHEN coalesce(deafness, -1000) = -1000 THEN 0 ELSE deafness END AS INTEGER) AS deafness,
       CAST(CASE WHEN coalesce(visual_impairment, -1000) = -1000 THEN 0 ELSE visual_impairment END AS INTEGER)
         AS visual_impairment
FROM distinct_rows"""


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five code lists with every space, tab, LF, VT, FF and CR removed."""
    return prepare.strip_lists(_distinct(spark, tables_dir, LIST_COLUMNS))


STRIP_WHITESPACE_SQL = q.DISTINCT_ROWS_CTE_SQL + "\nSELECT id, extracted_at, " + ", ".join(
    f"{q.stripped_sql(c)} AS {c}" for c in LIST_COLUMNS
) + "\nFROM distinct_rows"


def default_empty_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five code lists stripped, with '0' for empty or null lists."""
    return prepare.default_lists(_distinct(spark, tables_dir, LIST_COLUMNS))


DEFAULT_EMPTY_LIST_SQL = q.DISTINCT_ROWS_CTE_SQL + "\nSELECT id, extracted_at, " + ", ".join(
    f"{q.defaulted_sql(c)} AS {c}" for c in LIST_COLUMNS
) + "\nFROM distinct_rows"


def tokenize_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept token of the five lists, with its 0-based position."""
    return prepare.list_tokens(_distinct(spark, tables_dir, LIST_COLUMNS))


TOKENIZE_LIST_SQL = q.DISTINCT_ROWS_CTE_SQL + "\n" + "\nUNION ALL\n".join(
    f"""SELECT id, extracted_at, '{c}' AS list_name,
       CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token
FROM (SELECT id, extracted_at, {q.tokens_sql(c)} AS toks FROM distinct_rows)"""
    for c in LIST_COLUMNS
)


def bucketize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket indices (doubles) of stay length and seven predictors; bucket 0 = missing."""
    rows = _distinct(spark, tables_dir, list(BUCKET_SPLITS))
    return prepare.bucketize(rows)


BUCKETIZE_SQL = q.DISTINCT_ROWS_CTE_SQL + "\nSELECT id, extracted_at, " + ", ".join(
    f"CAST({q.bucket_sql(c, s, c in FLOAT_COLUMNS)} AS DOUBLE) AS {c}_bucket"
    for c, s in BUCKET_SPLITS.items()
) + "\nFROM distinct_rows"


def target_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cohort stay's class label (double) and class name."""
    cohort = versions.cohort(tables.stay_records(spark, tables_dir), [KEY, TARGET])
    label = stay_class(TARGET)
    return cohort.select(KEY, label.cast("double").alias("label"), class_name(label).alias("class_name"))


TARGET_CLASSES_SQL = q.COHORT_CTE_SQL + f"""
SELECT id, CAST({q.CLASS_SQL} AS DOUBLE) AS label, {q.CLASS_NAME_SQL.format(c=q.CLASS_SQL)} AS class_name
FROM cohort"""


def select_predictors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictor columns of stay_records in table order (reads the schema only)."""
    stays = spark.read.parquet(tables.table_path(tables_dir, "stay_records"))
    names = prepare.predictor_columns(stays)
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "position int, column_name string"
    )


def minmax_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range of the four indicators over complete cohort rows, before recoding."""
    cohort = versions.cohort(tables.stay_records(spark, tables_dir), [KEY, TARGET] + INDICATORS)
    return prepare.minmax_profile(cohort)


MINMAX_PROFILE_SQL = q.COHORT_CTE_SQL + """
SELECT min(dementia) AS dementia_min, max(dementia) AS dementia_max,
       min(constipation) AS constipation_min, max(constipation) AS constipation_max,
       min(deafness) AS deafness_min, max(deafness) AS deafness_max,
       min(visual_impairment) AS visual_impairment_min, max(visual_impairment) AS visual_impairment_max
FROM cohort
WHERE dementia IS NOT NULL AND constipation IS NOT NULL
  AND deafness IS NOT NULL AND visual_impairment IS NOT NULL"""


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` cohort stays with the smallest ids, as stored (a distributed top-k)."""
    cohort = versions.cohort(tables.stay_records(spark, tables_dir))
    return cohort.orderBy(KEY).limit(n).select(*STAY_COLUMNS)


PREVIEW_ROWS_SQL = q.COHORT_CTE_SQL + "\nSELECT * FROM cohort ORDER BY id LIMIT 100"
