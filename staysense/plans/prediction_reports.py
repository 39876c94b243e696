"""Evaluation of deployed models from the prediction log against actual stay classes.

Scored pairs: per (model_version, stay_id) the latest successful score (ties to the
larger score_id) of a stay in the cohort; the actual class comes from the stay's
current length of stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.functions.timeparts import utc_month
from staysense.operators import metrics, versions
from staysense.plans import sqlparts as q
from staysense.schema import KEY, TARGET
from staysense.session import run_output_dir
from staysense.sources import tables


def pairs_for(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    log = tables.prediction_log(spark, tables_dir)
    cohort = versions.cohort(tables.stay_records(spark, tables_dir), [KEY, TARGET])
    return metrics.scored_pairs(log, cohort, extra)


def counts_for(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_counts(pairs_for(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct logged predictions per deployed model version."""
    return metrics.accuracy(counts_for(spark, tables_dir))


def class_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.class_metrics(counts_for(spark, tables_dir)).select("model_version", "class_label", "precision")


def class_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.class_metrics(counts_for(spark, tables_dir)).select("model_version", "class_label", "recall")


def class_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.class_metrics(counts_for(spark, tables_dir)).select("model_version", "class_label", "f1")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(counts_for(spark, tables_dir))


def confusion_matrix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix_wide(counts_for(spark, tables_dir))


def metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = metrics.with_intervals(metrics.metric_rows(metrics.class_metrics(counts_for(spark, tables_dir))))
    return rows.select("model_version", "class_label", "metric", "value", "lower", "upper")


REPORT_COLUMNS = ["model_version", "metric", "class_label", "class_name", "value", "lower", "upper", "n"]


def classification_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per model version: accuracy and per-class metrics with intervals, written as a table."""
    out_dir = out_dir or run_output_dir(spark, "classification_report")
    report = metrics.report(counts_for(spark, tables_dir)).select(*REPORT_COLUMNS)
    path = os.path.join(out_dir, "report")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def prediction_monitoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of logged predictions per model version and UTC month, written by both."""
    out_dir = out_dir or run_output_dir(spark, "prediction_monitoring")
    pairs = pairs_for(spark, tables_dir).withColumn("month", utc_month("scored_at"))
    table = pairs.groupBy("model_version", "month").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), 1).otherwise(0)).cast("long").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("n"))
    path = os.path.join(out_dir, "monitoring")
    table.write.mode("errorifexists").partitionBy("model_version", "month").parquet(path)
    back = spark.read.schema(
        "n bigint, correct bigint, accuracy double, model_version string, month date"
    ).parquet(path)
    return back.select("model_version", "month", "n", "correct", "accuracy")


def margin_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version, how accurate its logged predictions are by how clearly the winning class led."""
    return metrics.margin_reliability(pairs_for(spark, tables_dir, ["margins"]))


def score_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version: repeated deliveries, failed scores, orphans and re-scored stays."""
    log = tables.prediction_log(spark, tables_dir)
    stay_ids = tables.stay_records(spark, tables_dir).select(F.col(KEY).alias("stay_id")).distinct()
    events = log.groupBy("model_version", "score_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("stay_id").alias("stay_id"),
        F.max(F.col("predicted_class").isNull().cast("int")).alias("failed"),
    )
    known = stay_ids.withColumn("known", F.lit(1))
    flagged = events.join(known, "stay_id", "left").withColumn(
        "orphan", F.when(F.col("known").isNull(), 1).otherwise(0)
    )
    per_version = flagged.groupBy("model_version").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("events"),
        F.sum("failed").cast("long").alias("failed"),
        F.sum("orphan").cast("long").alias("orphans"),
    )
    rescored = (
        events.groupBy("model_version", "stay_id")
        .agg(F.count(F.lit(1)).alias("scores"))
        .groupBy("model_version")
        .agg(F.sum(F.when(F.col("scores") > 1, 1).otherwise(0)).cast("long").alias("rescored_stays"))
    )
    return per_version.join(rescored, "model_version", "left").select(
        "model_version",
        "rows",
        "events",
        (F.col("rows") - F.col("events")).alias("repeated_rows"),
        "failed",
        "orphans",
        F.coalesce("rescored_stays", F.lit(0)).cast("long").alias("rescored_stays"),
    )


# Scored pairs and their confusion counts, stated in SQL.
PAIRS_CTE_SQL = q.COHORT_CTE_SQL + f"""
, latest AS (
  SELECT * FROM prediction_log WHERE predicted_class IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY model_version, stay_id ORDER BY scored_at DESC, score_id DESC) = 1
), pairs AS (
  SELECT l.model_version, l.stay_id, l.predicted_class AS predicted, {q.CLASS_SQL} AS actual, l.scored_at
  FROM latest l JOIN cohort c ON c.id = l.stay_id
), counts AS (
  SELECT model_version, actual, predicted, count(*) AS pairs FROM pairs GROUP BY ALL
), per_class AS (
  SELECT v.model_version, k.k AS class_label,
         sum(CASE WHEN c.actual = k.k AND c.predicted = k.k THEN c.pairs ELSE 0 END) AS tp,
         sum(CASE WHEN c.predicted = k.k THEN c.pairs ELSE 0 END) AS pn,
         sum(CASE WHEN c.actual = k.k THEN c.pairs ELSE 0 END) AS an,
         sum(c.pairs) AS n
  FROM (SELECT DISTINCT model_version FROM counts) v
  CROSS JOIN (VALUES (1), (2), (3), (4)) k(k)
  JOIN counts c ON c.model_version = v.model_version
  GROUP BY ALL
), pr AS (
  SELECT model_version, class_label, n,
         CASE WHEN pn = 0 THEN 0.0 ELSE tp / pn END AS precision,
         CASE WHEN an = 0 THEN 0.0 ELSE tp / an END AS recall
  FROM per_class
), prf AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM pr
)"""

ACCURACY_SQL = PAIRS_CTE_SQL + """
SELECT model_version, CAST(count(*) AS BIGINT) AS n, avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pairs GROUP BY model_version"""

CLASS_PRECISION_SQL = PAIRS_CTE_SQL + "\nSELECT model_version, CAST(class_label AS INTEGER) AS class_label, precision FROM prf"
CLASS_RECALL_SQL = PAIRS_CTE_SQL + "\nSELECT model_version, CAST(class_label AS INTEGER) AS class_label, recall FROM prf"
CLASS_F1_SQL = PAIRS_CTE_SQL + "\nSELECT model_version, CAST(class_label AS INTEGER) AS class_label, f1 FROM prf"

CONFUSION_MATRIX_SQL = PAIRS_CTE_SQL + """
SELECT v.model_version, CAST(a.k AS INTEGER) AS actual, CAST(p.k AS INTEGER) AS predicted,
       CAST(coalesce(c.pairs, 0) AS BIGINT) AS pairs
FROM (SELECT DISTINCT model_version FROM counts) v
CROSS JOIN (VALUES (1), (2), (3), (4)) a(k) CROSS JOIN (VALUES (1), (2), (3), (4)) p(k)
LEFT JOIN counts c ON c.model_version = v.model_version AND c.actual = a.k AND c.predicted = p.k"""

CONFUSION_MATRIX_WIDE_SQL = PAIRS_CTE_SQL + """
SELECT v.model_version, CAST(a.k AS INTEGER) AS actual,
       CAST(coalesce(sum(c.pairs) FILTER (WHERE c.predicted = 1), 0) AS BIGINT) AS predicted_1,
       CAST(coalesce(sum(c.pairs) FILTER (WHERE c.predicted = 2), 0) AS BIGINT) AS predicted_2,
       CAST(coalesce(sum(c.pairs) FILTER (WHERE c.predicted = 3), 0) AS BIGINT) AS predicted_3,
       CAST(coalesce(sum(c.pairs) FILTER (WHERE c.predicted = 4), 0) AS BIGINT) AS predicted_4
FROM (SELECT DISTINCT model_version FROM counts) v
CROSS JOIN (VALUES (1), (2), (3), (4)) a(k)
LEFT JOIN counts c ON c.model_version = v.model_version AND c.actual = a.k
GROUP BY ALL"""

_PCT = "floor(({x}) * 10000 + 0.5) / 100"
_E = "1.967 * sqrt(m * (1 - m) / n)"

METRIC_INTERVALS_SQL = PAIRS_CTE_SQL + f"""
, long AS (
  SELECT model_version, class_label, 'precision' AS metric, precision AS m, n FROM prf
  UNION ALL SELECT model_version, class_label, 'recall', recall, n FROM prf
  UNION ALL SELECT model_version, class_label, 'f1', f1, n FROM prf
)
SELECT model_version, CAST(class_label AS INTEGER) AS class_label, metric,
       {_PCT.format(x='m')} AS value, {_PCT.format(x='m - ' + _E)} AS lower, {_PCT.format(x='m + ' + _E)} AS upper
FROM long"""

CLASSIFICATION_REPORT_SQL = PAIRS_CTE_SQL + f"""
, long AS (
  SELECT model_version, class_label, 'precision' AS metric, precision AS m, n FROM prf
  UNION ALL SELECT model_version, class_label, 'recall', recall, n FROM prf
  UNION ALL SELECT model_version, class_label, 'f1', f1, n FROM prf
)
SELECT model_version, 'accuracy' AS metric, CAST(NULL AS INTEGER) AS class_label, CAST(NULL AS VARCHAR) AS class_name,
       {_PCT.format(x='avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END)')} AS value,
       CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, CAST(count(*) AS BIGINT) AS n
FROM pairs GROUP BY model_version
UNION ALL
SELECT model_version, metric, CAST(class_label AS INTEGER), {q.CLASS_NAME_SQL.format(c='class_label')},
       {_PCT.format(x='m')}, {_PCT.format(x='m - ' + _E)}, {_PCT.format(x='m + ' + _E)}, CAST(n AS BIGINT)
FROM long"""

PREDICTION_MONITORING_SQL = PAIRS_CTE_SQL + f"""
SELECT model_version, {q.utc_month_sql('scored_at')} AS month, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE predicted = actual) AS BIGINT) AS correct,
       count(*) FILTER (WHERE predicted = actual) / count(*) AS accuracy
FROM pairs GROUP BY ALL"""

MARGIN_RELIABILITY_SQL = q.COHORT_CTE_SQL + f"""
, latest AS (
  SELECT * FROM prediction_log WHERE predicted_class IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY model_version, stay_id ORDER BY scored_at DESC, score_id DESC) = 1
), leads AS (
  SELECT l.model_version, l.predicted_class = {q.CLASS_SQL} AS correct, list_reverse_sort(l.margins) AS m
  FROM latest l JOIN cohort c ON c.id = l.stay_id
  WHERE len(l.margins) = 4 AND len(list_filter(l.margins, lambda x: isfinite(x))) = 4
), bands AS (
  SELECT model_version, CAST(floor((m[1] - m[2]) / 0.25) AS INTEGER) AS band, count(*) AS n, count(*) FILTER (WHERE correct) AS correct
  FROM leads GROUP BY ALL
)
SELECT a.model_version, a.band, a.n, a.correct, a.correct / a.n AS accuracy,
       sum(b.n) FILTER (WHERE b.band >= a.band) / sum(b.n) AS kept_share,
       sum(b.correct) FILTER (WHERE b.band >= a.band) / sum(b.n) FILTER (WHERE b.band >= a.band) AS kept_accuracy
FROM bands a JOIN bands b USING (model_version) GROUP BY ALL"""

SCORE_DELIVERY_AUDIT_SQL = """
WITH ev AS (
  SELECT model_version, score_id, count(*) AS rows, any_value(stay_id) AS stay_id,
         bool_or(predicted_class IS NULL) AS failed
  FROM prediction_log GROUP BY ALL
), ids AS (SELECT DISTINCT id FROM stay_records),
resc AS (
  SELECT model_version, count(*) AS rescored_stays FROM (
    SELECT model_version, stay_id FROM ev GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL
)
SELECT ev.model_version, CAST(sum(rows) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(rows) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE ids.id IS NULL) AS BIGINT) AS orphans,
       CAST(coalesce(any_value(resc.rescored_stays), 0) AS BIGINT) AS rescored_stays
FROM ev LEFT JOIN ids ON ids.id = ev.stay_id LEFT JOIN resc USING (model_version)
GROUP BY ev.model_version"""
