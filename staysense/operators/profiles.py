"""Cohort profiles: class balance, buckets, tokens, list lengths and missing values.

All are grouped aggregates with map-side partial aggregation; grouping keys are small
(classes, buckets, months, tokens), so one hot key only makes its partial rows larger,
never a single task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysense.functions import codes
from staysense.functions.buckets import bucket_index, class_name, fill_missing, stay_class
from staysense.functions.timeparts import utc_month
from staysense.operators.prepare import list_token_arrays
from staysense.schema import (
    BUCKET_SPLITS,
    BUCKETED_PREDICTORS,
    CLASS_LABELS,
    EXTRACT_COLUMNS,
    KEY,
    TARGET,
)


def _labels_frame(spark) -> DataFrame:
    return spark.createDataFrame([(k,) for k in CLASS_LABELS], "class_label int")


def stay_class_counts(cohort: DataFrame) -> DataFrame:
    """Cohort stays per class 1-4, empty classes included."""
    counts = cohort.groupBy(stay_class(TARGET).alias("class_label")).agg(
        F.count(F.lit(1)).alias("stays")
    )
    return (
        _labels_frame(cohort.sparkSession)
        .join(counts, "class_label", "left")
        .select(
            "class_label",
            class_name("class_label").alias("class_name"),
            F.coalesce("stays", F.lit(0)).cast("long").alias("stays"),
        )
    )


def class_balance_by_month(cohort: DataFrame) -> DataFrame:
    """Per UTC admission month and class: stays and share of the month's stays."""
    per = cohort.groupBy(
        utc_month("admitted_at").alias("month"), stay_class(TARGET).alias("class_label")
    ).agg(F.count(F.lit(1)).alias("stays"))
    from pyspark.sql import Window

    # The window runs over the aggregate (at most four rows per month), not the stays.
    month_total = F.sum("stays").over(Window.partitionBy("month"))
    return per.select(
        "month", "class_label", F.col("stays").cast("long"), (F.col("stays") / month_total).alias("share")
    )


def _bucket_long(cohort: DataFrame, columns) -> DataFrame:
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            bucket_index(fill_missing(F.col(c), cohort.schema[c].dataType), BUCKET_SPLITS[c])
            .cast("int")
            .alias("bucket"),
        )
        for c in columns
    ]
    return cohort.select(stay_class(TARGET).alias("class_label"), F.explode(F.array(*entries)).alias("b"))


def bucket_distribution(cohort: DataFrame) -> DataFrame:
    """Stays per bucket of the eight bucketed columns, empty buckets included."""
    spark = cohort.sparkSession
    counts = (
        _bucket_long(cohort, list(BUCKET_SPLITS))
        .groupBy("b.column_name", "b.bucket")
        .agg(F.count(F.lit(1)).alias("stays"))
    )
    grid = spark.createDataFrame(
        [(c, b) for c, s in BUCKET_SPLITS.items() for b in range(len(s) + 2)],
        "column_name string, bucket int",
    )
    return grid.join(counts, ["column_name", "bucket"], "left").select(
        "column_name", "bucket", F.coalesce("stays", F.lit(0)).cast("long").alias("stays")
    )


def class_by_bucket(cohort: DataFrame) -> DataFrame:
    """Stays per bucketed predictor, bucket and class (non-empty cells only)."""
    return (
        _bucket_long(cohort, BUCKETED_PREDICTORS)
        .groupBy("b.column_name", "b.bucket", "class_label")
        .agg(F.count(F.lit(1)).cast("long").alias("stays"))
    )


def token_occurrences(cohort: DataFrame, extra=()) -> DataFrame:
    """Per stay, list and distinct token: occurrences in the list (map-side, no shuffle)."""
    arrays = list_token_arrays(cohort, keys=(KEY,), extra=extra)
    return arrays.select(
        KEY, *extra, "list_name", F.explode(codes.token_counts("tokens")).alias("t")
    ).select(KEY, *extra, "list_name", "t.token", F.col("t.count").alias("occurrences"))


def token_frequency(cohort: DataFrame) -> DataFrame:
    """Every token per list: total occurrences and stays holding it."""
    return (
        token_occurrences(cohort)
        .groupBy("list_name", "token")
        .agg(
            F.sum("occurrences").cast("long").alias("occurrences"),
            F.count(F.lit(1)).cast("long").alias("stays"),
        )
    )


def token_class_counts(cohort: DataFrame) -> DataFrame:
    """Occurrences of each token per list and class."""
    with_class = cohort.withColumn("class_label", stay_class(TARGET))
    return (
        token_occurrences(with_class, extra=("class_label",))
        .groupBy("list_name", "token", "class_label")
        .agg(F.sum("occurrences").cast("long").alias("occurrences"))
    )


def list_length_profile(cohort: DataFrame) -> DataFrame:
    """Stays per list and number of tokens."""
    return (
        list_token_arrays(cohort)
        .groupBy("list_name", F.size("tokens").cast("int").alias("tokens"))
        .agg(F.count(F.lit(1)).cast("long").alias("stays"))
    )


def readmission_rate_by_class(cohort: DataFrame) -> DataFrame:
    return (
        cohort.groupBy(stay_class(TARGET).alias("class_label"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("stays"),
            F.sum(F.when(F.col("readmission") == 1, 1).otherwise(0)).cast("long").alias("readmissions"),
        )
        .withColumn("rate", F.col("readmissions") / F.col("stays"))
    )


def missing_value_profile(rows: DataFrame) -> DataFrame:
    """Per extract column: rows, nulls, NaNs (float columns) and blank lists (strings)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in EXTRACT_COLUMNS:
        dt = rows.schema[c].dataType
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"{c}__nulls"))
        if isinstance(dt, (T.FloatType, T.DoubleType)):
            aggs.append(F.sum(F.when(F.isnan(c), 1).otherwise(0)).alias(f"{c}__nans"))
        else:
            aggs.append(F.lit(0).alias(f"{c}__nans"))
        if isinstance(dt, T.StringType):
            blank = F.col(c).isNotNull() & (codes.strip_whitespace(c) == "")
            aggs.append(F.sum(F.when(blank, 1).otherwise(0)).alias(f"{c}__blanks"))
        else:
            aggs.append(F.lit(0).alias(f"{c}__blanks"))
    wide = rows.agg(*aggs)
    parts = ", ".join(
        f"'{c}', CAST(coalesce(`{c}__nulls`, 0) AS BIGINT), CAST(coalesce(`{c}__nans`, 0) AS BIGINT), "
        f"CAST(coalesce(`{c}__blanks`, 0) AS BIGINT)"
        for c in EXTRACT_COLUMNS
    )
    return wide.selectExpr(
        "rows", f"stack({len(EXTRACT_COLUMNS)}, {parts}) AS (column_name, nulls, nans, blanks)"
    ).select(
        "column_name",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.col("nans").cast("long"),
        F.col("blanks").cast("long"),
    )


def approx_distinct_tokens(cohort: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per list."""
    return (
        token_occurrences(cohort)
        .groupBy("list_name")
        .agg(F.approx_count_distinct("token", rsd).cast("long").alias("distinct_tokens"))
    )


def approx_lab_quantiles(cohort: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the scores and lab values, missing values ignored."""
    from staysense.schema import SCORE_AND_LAB_COLUMNS

    qs = [0.25, 0.5, 0.75]
    aggs = []
    for c in SCORE_AND_LAB_COLUMNS:
        v = F.when(~F.isnan(c), F.col(c).cast("double"))
        aggs.append(F.percentile_approx(v, qs, accuracy).alias(c))
    wide = cohort.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(c)[i].alias("value")
        )
        for c in SCORE_AND_LAB_COLUMNS
        for i, q in enumerate(qs)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_top_tokens(cohort: DataFrame, share: float = 0.01) -> DataFrame:
    """Tokens making up at least ``share`` of their list's occurrences.

    Counts are exact partial aggregates; only the small per-list totals are joined back.
    """
    freq = token_occurrences(cohort).groupBy("list_name", "token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    totals = freq.groupBy("list_name").agg(F.sum("occurrences").alias("total"))
    return (
        freq.join(totals, "list_name")
        .where(F.col("occurrences") >= F.lit(share) * F.col("total"))
        .select("list_name", "token", F.col("occurrences").cast("long"))
    )
