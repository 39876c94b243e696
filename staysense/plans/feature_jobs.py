"""Feature jobs: encoder layout, one-hot and count blocks, assembled sparse vectors.

Encoders and vocabularies are fitted on the whole cohort (the latest version of each
stay with 1-300 days). Vectors are exposed as ``(slots, vals)`` arrays: the non-zero
positions in ascending order and their values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.functions.hashing import is_test
from staysense.operators import features, profiles, versions
from staysense.plans import sqlparts as _q
from staysense.schema import CLASS_LABELS, KEY, LIST_COLUMNS, STAY_COLUMNS, TARGET
from staysense.session import run_output_dir, shared_dir
from staysense.sources import tables

SAVED_MODEL_VERSION = "lsvc-v8"


def _cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.cohort(tables.stay_records(spark, tables_dir), STAY_COLUMNS)


def fitted(spark: SparkSession, tables_dir: str):
    """(inputs, pipeline, layout, vocabulary table) fitted on the cohort.

    The cohort is checkpointed to the shared folder first: fitting the vocabularies,
    fitting the encoder and encoding each read it, and the checkpoint replaces two
    recomputations of the per-stay aggregation with reads of the stored cohort.
    """
    shared_dir(spark)
    return features.fit_cohort_features(_cohort(spark, tables_dir).checkpoint(eager=True))


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort stay and encoded column: category, block width and hot slot."""
    inputs = features.feature_inputs(_cohort(spark, tables_dir))
    _, layout = features.fit_features(inputs, {})
    return features.one_hot_long(inputs, layout)


def feature_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted layout: each block's kind, width and first slot, in order."""
    _, _, layout, _ = fitted(spark, tables_dir)
    return features.fitted_layout_frame(spark, layout)


def vectorize_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort stay and list: vocabulary slots present and their counts."""
    inputs, model, _, _ = fitted(spark, tables_dir)
    return features.list_vectors_long(model, inputs)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort stay: label, feature width and the sparse feature vector."""
    inputs, model, _, _ = fitted(spark, tables_dir)
    return features.assembled_rows(model, inputs)


def saved_vocabulary(spark: SparkSession, tables_dir: str, model_version: str = SAVED_MODEL_VERSION) -> DataFrame:
    vocab = tables.model_vocab(spark, tables_dir).where(F.col("model_version") == model_version)
    return vocab.select("list_name", "slot", "token").dropDuplicates(["list_name", "slot"])


def count_vectors(spark: SparkSession, tables_dir: str, model_version: str = SAVED_MODEL_VERSION) -> DataFrame:
    """Per cohort stay, list and saved-vocabulary slot: how often its token occurs."""
    occ = profiles.token_occurrences(versions.cohort(tables.stay_records(spark, tables_dir), [KEY, TARGET] + LIST_COLUMNS))
    vocab = saved_vocabulary(spark, tables_dir, model_version)
    return occ.join(vocab, ["list_name", "token"]).select(
        KEY, "list_name", "slot", "token", F.col("occurrences").cast("long").alias("count")
    )


def stand_in_weight(c: int, slot: Column) -> Column:
    """Fixed stand-in weight of class ``c`` at ``slot``: ((31c + 17s) mod 23 - 11) / 8."""
    return ((F.lit(31 * c) + F.lit(17) * slot) % 23 - 11).cast("double") / F.lit(8.0)


def sparse_margin(intercept: Column, weight_of, slots: Column, vals: Column) -> Column:
    """intercept + sum of weight(slot) * value over the non-zero slots, inside the row."""
    pairs = F.arrays_zip(slots.alias("s"), vals.alias("v"))
    return F.aggregate(pairs, intercept.cast("double"), lambda acc, p: acc + weight_of(p["s"]) * p["v"])


def argmax_class(margins: Column) -> Column:
    """1-based position of the largest non-null margin; ties go to the lower class."""
    return F.array_position(margins, F.array_max(margins)).cast("int")


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every cohort stay with the fixed stand-in one-vs-rest weights."""
    rows = assemble_features(spark, tables_dir)
    margins = F.array(
        *[
            sparse_margin(F.lit(c / 16.0), lambda s, c=c: stand_in_weight(c, s), F.col("slots"), F.col("vals"))
            for c in CLASS_LABELS
        ]
    )
    return rows.select(KEY, "label", margins.alias("margins")).withColumn(
        "prediction", argmax_class(F.col("margins")).cast("double")
    )


def feature_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature slot: mean and sample standard deviation over the training stays."""
    inputs, model, layout, _ = fitted(spark, tables_dir)
    train = model.transform(inputs.where(~is_test(KEY))).select("features")
    return features.standard_scale_stats(train, layout.width)


def unknown_token_share(spark: SparkSession, tables_dir: str, model_version: str = SAVED_MODEL_VERSION) -> DataFrame:
    """Per list: token occurrences, those the saved vocabulary knows, unknown share."""
    occ = profiles.token_occurrences(versions.cohort(tables.stay_records(spark, tables_dir), [KEY, TARGET] + LIST_COLUMNS))
    per_token = occ.groupBy("list_name", "token").agg(F.sum("occurrences").alias("occurrences"))
    vocab = saved_vocabulary(spark, tables_dir, model_version).select("list_name", "token").distinct()
    known = vocab.withColumn("known", F.lit(True))
    joined = per_token.join(known, ["list_name", "token"], "left")
    return joined.groupBy("list_name").agg(
        F.sum("occurrences").cast("long").alias("occurrences"),
        F.sum(F.when(F.col("known"), F.col("occurrences")).otherwise(0)).cast("long").alias("known"),
    ).withColumn("unknown_share", F.lit(1.0) - F.col("known") / F.col("occurrences"))


def vocabulary_drift(spark: SparkSession, tables_dir: str, model_version: str = SAVED_MODEL_VERSION) -> DataFrame:
    """Tokens that entered or left each list's top vocabulary since the saved model."""
    current = features.top_vocabulary(versions.cohort(tables.stay_records(spark, tables_dir), [KEY, TARGET] + LIST_COLUMNS))
    cur = current.select("list_name", "token", F.col("slot").alias("current_slot"))
    saved = saved_vocabulary(spark, tables_dir, model_version).select(
        "list_name", "token", F.col("slot").alias("saved_slot")
    )
    both = cur.join(saved, ["list_name", "token"], "full_outer")
    return both.where(F.col("current_slot").isNull() | F.col("saved_slot").isNull()).select(
        "list_name",
        "token",
        F.when(F.col("saved_slot").isNull(), F.lit("added")).otherwise(F.lit("dropped")).alias("status"),
        F.coalesce("current_slot", "saved_slot").cast("int").alias("slot"),
    )


FEATURE_TABLE_COLUMNS = ["id", "label", "width", "slots", "vals"]


def stay_feature_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds and stores the cohort feature table with its fitted widths and vocabularies."""
    out_dir = out_dir or run_output_dir(spark, "stay_feature_build")
    inputs, model, layout, vocab = fitted(spark, tables_dir)
    features_path = os.path.join(out_dir, "features")
    features.assembled_rows(model, inputs).select(*FEATURE_TABLE_COLUMNS).write.mode("errorifexists").parquet(
        features_path
    )
    features.vocabulary_frame(spark, layout.vocabularies).write.mode("errorifexists").parquet(
        os.path.join(out_dir, "vocabularies")
    )
    features.fitted_layout_frame(spark, layout).write.mode("errorifexists").parquet(os.path.join(out_dir, "layout"))
    return spark.read.parquet(features_path).select(*FEATURE_TABLE_COLUMNS)


# Reference SQL (DuckDB) for the feature jobs.

ONE_HOT_SQL = _q.FEATURES_CTE_SQL + """
SELECT id, column_name, CAST(category AS INTEGER) AS category, CAST(m - 1 AS INTEGER) AS width,
       CAST(CASE WHEN category < m - 1 THEN category END AS INTEGER) AS hot_slot
FROM cats"""

FEATURE_STAGES_SQL = _q.FEATURES_CTE_SQL + """
SELECT CAST(position AS INTEGER) AS position, block, kind, CAST(width AS INTEGER) AS width,
       CAST(first_slot AS INTEGER) AS first_slot
FROM layout ORDER BY position"""

VECTORIZE_LISTS_SQL = _q.FEATURES_CTE_SQL + """
, grid AS (
  SELECT c.id, l.name AS list_name FROM cohort c
  CROSS JOIN (VALUES ('dx_primary'), ('dx_secondary'), ('proc_primary'), ('proc_secondary'), ('external_causes')) l(name)
)
SELECT g.id, g.list_name,
       CAST(coalesce(list(lv.slot ORDER BY lv.slot) FILTER (WHERE lv.slot IS NOT NULL), []) AS INTEGER[]) AS slots,
       CAST(coalesce(list(lv.cnt ORDER BY lv.slot) FILTER (WHERE lv.slot IS NOT NULL), []) AS DOUBLE[]) AS counts
FROM grid g LEFT JOIN lv ON lv.id = g.id AND lv.list_name = g.list_name
GROUP BY g.id, g.list_name"""

ASSEMBLE_FEATURES_SQL = _q.FEATURES_CTE_SQL + f"""
SELECT c.id, CAST({_q.CLASS_SQL} AS DOUBLE) AS label,
       CAST((SELECT max(first_slot + width) FROM layout) AS INTEGER) AS width,
       CAST(coalesce(list(a.slot ORDER BY a.slot) FILTER (WHERE a.slot IS NOT NULL), []) AS INTEGER[]) AS slots,
       CAST(coalesce(list(a.val ORDER BY a.slot) FILTER (WHERE a.slot IS NOT NULL), []) AS DOUBLE[]) AS vals
FROM cohort c LEFT JOIN allv a ON a.id = c.id
GROUP BY c.id, c.stay_days"""

BATCH_PREDICT_SQL = _q.FEATURES_CTE_SQL + f"""
, m AS (
  SELECT c.id, CAST({_q.CLASS_SQL} AS DOUBLE) AS label, k.k AS cls,
         k.k / 16.0 + coalesce(sum(((31 * k.k + 17 * a.slot) % 23 - 11) / 8.0 * a.val), 0) AS margin
  FROM cohort c CROSS JOIN (VALUES (1), (2), (3), (4)) k(k) LEFT JOIN allv a ON a.id = c.id
  GROUP BY c.id, c.stay_days, k.k
)
SELECT id, label, list(margin ORDER BY cls) AS margins,
       CAST(list(cls ORDER BY margin DESC, cls)[1] AS DOUBLE) AS prediction
FROM m GROUP BY id, label"""

FEATURE_STD_SQL = _q.FEATURES_CTE_SQL + f"""
, tr AS (SELECT id FROM cohort WHERE {_q.hash_sql('42:')} % 100 >= 30)
, nn AS (SELECT count(*) AS n FROM tr)
, s AS (SELECT slot, sum(val) AS s1, sum(val * val) AS s2 FROM allv WHERE id IN (SELECT id FROM tr) GROUP BY slot)
SELECT CAST(r.range AS INTEGER) AS slot, coalesce(s.s1, 0) / nn.n AS mean,
       CASE WHEN nn.n > 1 THEN sqrt(greatest((coalesce(s.s2, 0) - coalesce(s.s1, 0) ^ 2 / nn.n) / (nn.n - 1), 0))
            ELSE 0.0 END AS std
FROM range(CAST((SELECT max(first_slot + width) FROM layout) AS BIGINT)) r CROSS JOIN nn LEFT JOIN s ON s.slot = r.range"""

SAVED_VOCAB_CTE_SQL = """
, saved AS (SELECT DISTINCT list_name, slot, token FROM model_vocab WHERE model_version = 'lsvc-v8')"""

COUNT_VECTORS_SQL = _q.FEATURES_CTE_SQL + SAVED_VOCAB_CTE_SQL + """
SELECT t.id, t.list_name, v.slot, t.token, CAST(count(*) AS BIGINT) AS count
FROM toks t JOIN saved v USING (list_name, token) GROUP BY ALL"""

UNKNOWN_TOKEN_SHARE_SQL = _q.FEATURES_CTE_SQL + SAVED_VOCAB_CTE_SQL + """
SELECT t.list_name, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(*) FILTER (WHERE t.token IN (SELECT token FROM saved s WHERE s.list_name = t.list_name)) AS BIGINT)
         AS known,
       1 - count(*) FILTER (WHERE t.token IN (SELECT token FROM saved s WHERE s.list_name = t.list_name)) / count(*)
         AS unknown_share
FROM toks t GROUP BY t.list_name"""

VOCABULARY_DRIFT_SQL = _q.FEATURES_CTE_SQL + SAVED_VOCAB_CTE_SQL + """
SELECT coalesce(v.list_name, s.list_name) AS list_name, coalesce(v.token, s.token) AS token,
       CASE WHEN s.token IS NULL THEN 'added' ELSE 'dropped' END AS status,
       CAST(coalesce(v.slot, s.slot) AS INTEGER) AS slot
FROM vocab v FULL OUTER JOIN saved s ON s.list_name = v.list_name AND s.token = v.token
WHERE v.token IS NULL OR s.token IS NULL"""

STAY_FEATURE_BUILD_SQL = ASSEMBLE_FEATURES_SQL
