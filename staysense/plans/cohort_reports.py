"""Cohort-level reports: class balance, buckets, tokens, versions, splits and baselines.

Each job is a function of ``(spark, tables_dir)``. The cohort is the latest version of
each stay (by ``extracted_at``) whose length of stay lies in 1-300 days.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.functions import codes
from staysense.functions.buckets import stay_class
from staysense.functions.hashing import is_test
from staysense.operators import features, profiles, split, versions
from staysense.plans import sqlparts as q
from staysense.schema import (
    BUCKET_SPLITS,
    BUCKETED_PREDICTORS,
    EXTRACT_COLUMNS,
    EXTRACT_TYPES,
    INDICATORS,
    KEY,
    LIST_COLUMNS,
    SCORE_AND_LAB_COLUMNS,
    TARGET,
    VERSION,
)
from staysense.sources import tables

FLOAT_COLUMNS = [c for c, t in EXTRACT_TYPES.items() if t.typeName() == "float"]


def _stays(spark, tables_dir):
    return tables.stay_records(spark, tables_dir)


def _cohort(spark, tables_dir, columns):
    return versions.cohort(_stays(spark, tables_dir), [KEY, TARGET] + list(columns))


def stay_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cohort stays fall in each length-of-stay class (empty classes as 0)."""
    return profiles.stay_class_counts(_cohort(spark, tables_dir, []))


STAY_CLASS_COUNTS_SQL = q.COHORT_CTE_SQL + f"""
SELECT k AS class_label, {q.CLASS_NAME_SQL.format(c="k")} AS class_name,
       CAST(count(c.id) AS BIGINT) AS stays
FROM (VALUES (1), (2), (3), (4)) AS t(k)
LEFT JOIN (SELECT id, {q.CLASS_SQL} AS cls FROM cohort) AS c ON c.cls = t.k
GROUP BY k ORDER BY k"""


def class_balance_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class mix of cohort stays per UTC admission month (null month kept)."""
    return profiles.class_balance_by_month(_cohort(spark, tables_dir, ["admitted_at"]))


CLASS_BALANCE_BY_MONTH_SQL = q.COHORT_CTE_SQL + f"""
, per AS (
  SELECT {q.utc_month_sql('admitted_at')} AS month, {q.CLASS_SQL} AS class_label, count(*) AS stays
  FROM cohort GROUP BY ALL
)
SELECT month, CAST(class_label AS INTEGER) AS class_label, CAST(stays AS BIGINT) AS stays,
       stays / sum(stays) OVER (PARTITION BY month) AS share
FROM per"""


def bucket_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort stays per bucket of the eight bucketed columns, empty buckets included."""
    return profiles.bucket_distribution(_cohort(spark, tables_dir, list(BUCKET_SPLITS)))


BUCKET_DISTRIBUTION_SQL = q.COHORT_CTE_SQL + ", buckets AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {q.bucket_sql(c, s, c in FLOAT_COLUMNS)} AS bucket FROM cohort"
    for c, s in BUCKET_SPLITS.items()
) + "\n), grid AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(range AS INTEGER) AS bucket FROM range({len(s) + 2})"
    for c, s in BUCKET_SPLITS.items()
) + """
)
SELECT g.column_name, g.bucket, CAST(count(b.bucket) AS BIGINT) AS stays
FROM grid g LEFT JOIN buckets b ON b.column_name = g.column_name AND b.bucket = g.bucket
GROUP BY ALL"""


def class_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulation of each bucketed predictor against the class."""
    return profiles.class_by_bucket(_cohort(spark, tables_dir, BUCKETED_PREDICTORS))


CLASS_BY_BUCKET_SQL = q.COHORT_CTE_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({q.bucket_sql(c, BUCKET_SPLITS[c], c in FLOAT_COLUMNS)} AS INTEGER) AS bucket, "
    f"CAST({q.CLASS_SQL} AS INTEGER) AS class_label, CAST(count(*) AS BIGINT) AS stays FROM cohort GROUP BY ALL"
    for c in BUCKETED_PREDICTORS
)


def token_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token per list over the cohort: total occurrences and stays holding it."""
    return profiles.token_frequency(_cohort(spark, tables_dir, LIST_COLUMNS))


TOKEN_FREQUENCY_SQL = q.COHORT_CTE_SQL + f"""
, toks AS ({q.token_rows_sql()})
SELECT list_name, token, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT id) AS BIGINT) AS stays
FROM toks GROUP BY ALL"""


def token_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token per list and length-of-stay class."""
    return profiles.token_class_counts(_cohort(spark, tables_dir, LIST_COLUMNS))


TOKEN_CLASS_COUNTS_SQL = q.COHORT_CTE_SQL + f"""
, labelled AS (SELECT *, {q.CLASS_SQL} AS class_label FROM cohort)
, toks AS ({q.token_rows_sql('labelled', ', class_label')})
SELECT list_name, token, CAST(class_label AS INTEGER) AS class_label, CAST(count(*) AS BIGINT) AS occurrences
FROM toks GROUP BY ALL"""


def list_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays per list column and number of tokens."""
    return profiles.list_length_profile(_cohort(spark, tables_dir, LIST_COLUMNS))


LIST_LENGTH_PROFILE_SQL = q.COHORT_CTE_SQL + "\nSELECT list_name, CAST(tokens AS INTEGER) AS tokens, CAST(count(*) AS BIGINT) AS stays FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS list_name, len({q.tokens_sql(c)}) AS tokens FROM cohort" for c in LIST_COLUMNS
) + "\n) GROUP BY ALL"


def readmission_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of readmissions among cohort stays per class."""
    return profiles.readmission_rate_by_class(_cohort(spark, tables_dir, ["readmission"]))


READMISSION_RATE_BY_CLASS_SQL = q.COHORT_CTE_SQL + f"""
SELECT CAST({q.CLASS_SQL} AS INTEGER) AS class_label, CAST(count(*) AS BIGINT) AS stays,
       CAST(count(*) FILTER (WHERE readmission = 1) AS BIGINT) AS readmissions,
       count(*) FILTER (WHERE readmission = 1) / count(*) AS rate
FROM cohort GROUP BY ALL"""


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract column: nulls, NaNs and blank lists over the distinct rows."""
    rows = versions.distinct_rows(_stays(spark, tables_dir).select(*dict.fromkeys([KEY, VERSION] + EXTRACT_COLUMNS)))
    return profiles.missing_value_profile(rows)


def _missing_sql_row(c: str) -> str:
    t = EXTRACT_TYPES[c].typeName()
    nans = f"count(*) FILTER (WHERE isnan({c}))" if t == "float" else "0"
    blanks = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {q.stripped_sql(c)} = '')" if t == "string" else "0"
    return (
        f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, CAST({nans} AS BIGINT) AS nans, "
        f"CAST({blanks} AS BIGINT) AS blanks FROM distinct_rows"
    )


MISSING_VALUE_PROFILE_SQL = q.DISTINCT_ROWS_CTE_SQL + "\n" + "\nUNION ALL\n".join(
    _missing_sql_row(c) for c in EXTRACT_COLUMNS
)


def stay_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays sent more than once: copies, versions, time span and length changes."""
    return versions.version_history(_stays(spark, tables_dir).select(KEY, VERSION, TARGET))


STAY_VERSION_HISTORY_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT extracted_at) AS BIGINT) AS versions,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       (count(DISTINCT stay_days) > 1 OR (count(stay_days) > 0 AND count(stay_days) < count(*)))
         AS stay_days_changed
FROM stay_records GROUP BY id HAVING count(*) > 1"""


def extract_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: rows, exact repeats, stays, still-current rows, time range."""
    return versions.extract_file_summary(_stays(spark, tables_dir))


EXTRACT_FILE_SUMMARY_SQL = """
WITH latest AS (SELECT id, max(extracted_at) AS latest_at FROM stay_records GROUP BY id),
d AS (SELECT DISTINCT extract_file, id, extracted_at FROM stay_records)
SELECT s.extract_file, CAST(s.rows AS BIGINT) AS rows, CAST(x.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(x.stays AS BIGINT) AS stays, CAST(x.current_rows AS BIGINT) AS current_rows,
       s.first_extracted_at, s.last_extracted_at
FROM (SELECT extract_file, count(*) AS rows, min(extracted_at) AS first_extracted_at,
             max(extracted_at) AS last_extracted_at FROM stay_records GROUP BY 1) s
JOIN (SELECT d.extract_file, count(*) AS distinct_rows, count(DISTINCT d.id) AS stays,
             count(*) FILTER (WHERE d.extracted_at = l.latest_at) AS current_rows
      FROM d JOIN latest l USING (id) GROUP BY 1) x USING (extract_file)"""


def extract_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after discharge stays reach the extracts, per admission month."""
    return versions.extract_lateness(_stays(spark, tables_dir))


EXTRACT_LATENESS_SQL = q.DISTINCT_ROWS_CTE_SQL + f"""
, l AS (
  SELECT {q.utc_month_sql('admitted_at')} AS month,
         CAST(floor((epoch(extracted_at) - epoch(admitted_at) - stay_days * 86400.0) / 86400.0) AS BIGINT)
           AS lateness_days
  FROM distinct_rows WHERE admitted_at IS NOT NULL AND stay_days >= 0
)
SELECT month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lateness_days > 60) AS BIGINT) AS late_rows,
       CAST(max(lateness_days) AS BIGINT) AS max_lateness_days
FROM l GROUP BY month"""


def cohort_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each step from raw extract rows to the modelling cohort."""
    return versions.cohort_funnel(_stays(spark, tables_dir).select(KEY, VERSION, TARGET, *INDICATORS))


COHORT_FUNNEL_SQL = """
WITH current_stays AS (
  SELECT * FROM stay_records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
)
SELECT * FROM (
  SELECT 1 AS position, 'rows' AS stage, CAST(count(*) AS BIGINT) AS rows FROM stay_records
  UNION ALL SELECT 2, 'distinct_rows', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT id, extracted_at FROM stay_records)
  UNION ALL SELECT 3, 'current_stays', CAST(count(*) AS BIGINT) FROM current_stays
  UNION ALL SELECT 4, 'known_length', CAST(count(stay_days) AS BIGINT) FROM current_stays
  UNION ALL SELECT 5, 'cohort', CAST(count(*) AS BIGINT) FROM current_stays WHERE stay_days BETWEEN 1 AND 300
  UNION ALL SELECT 6, 'complete_indicators', CAST(count(*) AS BIGINT) FROM current_stays
    WHERE stay_days BETWEEN 1 AND 300 AND dementia IS NOT NULL AND constipation IS NOT NULL
      AND deafness IS NOT NULL AND visual_impairment IS NOT NULL
) ORDER BY position"""

DEFAULT_AS_OF = datetime(2025, 6, 30, tzinfo=timezone.utc)


def cohort_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The cohort as known at ``as_of``: latest version extracted by then, 1-300 days."""
    cohort = versions.cohort_as_of(_stays(spark, tables_dir).select(KEY, VERSION, TARGET), as_of, [KEY, TARGET, VERSION])
    return cohort.select(KEY, TARGET, stay_class(TARGET).alias("class_label"), VERSION)


COHORT_AS_OF_SQL = f"""
WITH known AS (
  SELECT * FROM stay_records WHERE extracted_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1
)
SELECT id, stay_days, CAST({q.CLASS_SQL} AS INTEGER) AS class_label, extracted_at
FROM known WHERE stay_days BETWEEN 1 AND 300"""


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 30/70 hash split of the cohort into test and training stays."""
    return split.train_test_split(_cohort(spark, tables_dir, []))


TRAIN_TEST_SPLIT_SQL = q.COHORT_CTE_SQL + f"""
SELECT id, CASE WHEN {q.hash_sql('42:')} % 100 < 30 THEN 'test' ELSE 'train' END AS split FROM cohort"""


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort stays in the training and test sets of the hash split."""
    return split.split_counts(_cohort(spark, tables_dir, []))


SPLIT_COUNTS_SQL = q.COHORT_CTE_SQL + f"""
SELECT s.split, CAST(count(c.id) AS BIGINT) AS stays
FROM (VALUES ('train'), ('test')) AS s(split)
LEFT JOIN (SELECT id, CASE WHEN {q.hash_sql('42:')} % 100 < 30 THEN 'test' ELSE 'train' END AS split FROM cohort) c
  ON c.split = s.split
GROUP BY s.split"""


def fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training stays assigned to five folds by a salted hash of the id."""
    return split.fold_assignment(_cohort(spark, tables_dir, []))


FOLD_ASSIGNMENT_SQL = q.COHORT_CTE_SQL + f"""
SELECT id, CAST({q.hash_sql('fold:')} % 5 AS INTEGER) AS fold
FROM cohort WHERE {q.hash_sql('42:')} % 100 >= 30"""


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random 30/70 split of the cohort (membership depends on partitioning)."""
    return split.random_split(_cohort(spark, tables_dir, []))


def label_indexing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training class labels mapped to consecutive indices 0..k-1, with row counts."""
    cohort = _cohort(spark, tables_dir, [])
    labelled = split.training_rows(cohort).select(stay_class(TARGET).cast("double").alias("label"))
    return split.label_index(labelled)


LABEL_INDEXING_SQL = q.COHORT_CTE_SQL + f"""
SELECT CAST(label AS DOUBLE) AS label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS index,
       CAST(rows AS BIGINT) AS rows
FROM (SELECT {q.CLASS_SQL} AS label, count(*) AS rows FROM cohort
      WHERE {q.hash_sql('42:')} % 100 >= 30 GROUP BY 1)"""


def _modal_class(cond):
    """Class with the most stays among rows where ``cond`` holds, ties to the lower class."""
    return F.max_by(
        F.when(cond, F.col("class_label")), F.when(cond, F.struct(F.col("stays"), -F.col("class_label")))
    )


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on test stays of always predicting the most common training class."""
    cohort = _cohort(spark, tables_dir, [])
    per = cohort.groupBy(
        is_test(KEY).alias("is_test"), stay_class(TARGET).alias("class_label")
    ).agg(F.count(F.lit(1)).alias("stays"))
    train, test = ~F.col("is_test"), F.col("is_test")
    summary = per.agg(
        _modal_class(train).alias("majority_class"),
        F.sum(F.when(train, F.col("stays"))).alias("train_rows"),
        F.max(F.when(train, F.col("stays"))).alias("majority_rows"),
        F.sum(F.when(test, F.col("stays"))).alias("test_rows"),
        *[F.sum(F.when(test & (F.col("class_label") == k), F.col("stays"))).alias(f"test_{k}") for k in range(1, 5)],
    )
    hit = F.coalesce(
        *[F.when(F.col("majority_class") == k, F.col(f"test_{k}")) for k in range(1, 5)], F.lit(0)
    )
    return summary.select(
        F.col("majority_class").cast("int"),
        (F.col("majority_rows") / F.col("train_rows")).alias("train_share"),
        F.try_divide(F.coalesce(hit, F.lit(0)).cast("double"), F.col("test_rows").cast("double")).alias(
            "test_accuracy"
        ),
    )


MAJORITY_BASELINE_SQL = q.COHORT_CTE_SQL + f"""
, s AS (SELECT {q.CLASS_SQL} AS cls, {q.hash_sql('42:')} % 100 < 30 AS is_test FROM cohort),
tr AS (SELECT cls, count(*) AS n FROM s WHERE NOT is_test GROUP BY cls),
best AS (SELECT cls, n FROM tr ORDER BY n DESC, cls ASC LIMIT 1)
SELECT CAST(best.cls AS INTEGER) AS majority_class, best.n / (SELECT sum(n) FROM tr) AS train_share,
       (SELECT count(*) FILTER (WHERE cls = best.cls) / count(*) FROM s WHERE is_test) AS test_accuracy
FROM best"""


def dx_lookup_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of predicting, from the first primary-diagnosis token, its modal class."""
    cohort = _cohort(spark, tables_dir, ["dx_primary"])
    first = F.coalesce(F.try_element_at(codes.tokenize("dx_primary"), F.lit(1)), F.lit(codes.EMPTY_LIST_TOKEN))
    rows = cohort.select(
        first.alias("dx_key"), stay_class(TARGET).alias("class_label"), is_test(KEY).alias("is_test")
    )
    train = rows.where(~F.col("is_test"))
    per_key_class = train.groupBy("dx_key", "class_label").agg(F.count(F.lit(1)).alias("n"))
    modal = per_key_class.groupBy("dx_key").agg(
        F.max_by("class_label", F.struct(F.col("n"), -F.col("class_label"))).alias("predicted")
    )
    test = rows.where(F.col("is_test")).groupBy("dx_key", "class_label").agg(F.count(F.lit(1)).alias("stays"))
    scored = test.join(modal, "dx_key", "left").select(
        F.lit(True).alias("is_test"), "class_label", "stays", "predicted"
    )
    train_classes = per_key_class.groupBy("class_label").agg(F.sum("n").alias("stays")).select(
        F.lit(False).alias("is_test"), "class_label", "stays", F.lit(None).cast("int").alias("predicted")
    )
    both = scored.unionByName(train_classes)
    t = F.col("is_test")
    unseen = t & F.col("predicted").isNull()
    summary = both.agg(
        F.sum(F.when(t, F.col("stays"))).alias("test_rows"),
        F.sum(F.when(t & (F.col("predicted") == F.col("class_label")), F.col("stays"))).alias("seen_correct"),
        *[F.sum(F.when(unseen & (F.col("class_label") == k), F.col("stays"))).alias(f"unseen_{k}") for k in range(1, 5)],
        _modal_class(~t).alias("fallback"),
    )
    fallback_hits = F.coalesce(
        *[F.when(F.col("fallback") == k, F.col(f"unseen_{k}")) for k in range(1, 5)], F.lit(0)
    )
    correct = F.coalesce(F.col("seen_correct"), F.lit(0)) + F.coalesce(fallback_hits, F.lit(0))
    return summary.select(
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("test_rows"),
        correct.cast("long").alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("test_rows").cast("double")))


DX_LOOKUP_BASELINE_SQL = q.COHORT_CTE_SQL + f"""
, s AS (
  SELECT coalesce(({q.tokens_sql('dx_primary')})[1], '0') AS dx_key, {q.CLASS_SQL} AS cls,
         {q.hash_sql('42:')} % 100 < 30 AS is_test FROM cohort
), kc AS (SELECT dx_key, cls, count(*) AS n FROM s WHERE NOT is_test GROUP BY ALL),
modal AS (SELECT dx_key, cls AS predicted FROM kc
          QUALIFY row_number() OVER (PARTITION BY dx_key ORDER BY n DESC, cls) = 1),
fallback AS (SELECT cls FROM (SELECT cls, sum(n) AS n FROM kc GROUP BY cls) ORDER BY n DESC, cls LIMIT 1)
SELECT CAST(count(*) AS BIGINT) AS test_rows,
       CAST(count(*) FILTER (WHERE coalesce(m.predicted, (SELECT cls FROM fallback)) = s.cls) AS BIGINT) AS correct,
       count(*) FILTER (WHERE coalesce(m.predicted, (SELECT cls FROM fallback)) = s.cls) / count(*) AS accuracy
FROM s LEFT JOIN modal m USING (dx_key) WHERE s.is_test"""


def top_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code list's 1000 most frequent cohort tokens; ties by token ascending."""
    return features.top_vocabulary(_cohort(spark, tables_dir, LIST_COLUMNS))


TOP_VOCABULARY_SQL = q.COHORT_CTE_SQL + f"""
, toks AS ({q.token_rows_sql()}),
freq AS (SELECT list_name, token, count(*) AS occurrences FROM toks GROUP BY ALL)
SELECT list_name, CAST(slot AS INTEGER) AS slot, token, CAST(occurrences AS BIGINT) AS occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY occurrences DESC, token) - 1 AS slot FROM freq
) WHERE slot < 1000"""


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct tokens per code list."""
    return profiles.approx_distinct_tokens(_cohort(spark, tables_dir, LIST_COLUMNS))


def approx_lab_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the scores and lab values over the cohort."""
    return profiles.approx_lab_quantiles(_cohort(spark, tables_dir, SCORE_AND_LAB_COLUMNS))


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 1% of their list's occurrences."""
    return profiles.approx_top_tokens(_cohort(spark, tables_dir, LIST_COLUMNS))
