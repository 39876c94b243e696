"""Train/test split, cross-validation folds and label indexing.

The hash split and folds depend only on the stay id, so they are repeatable and do
not move when the data is repartitioned; ``random_split`` is Spark's seeded sampler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysense.functions.buckets import stay_class
from staysense.functions.hashing import fold_of, is_test, split_name
from staysense.schema import KEY, NUM_FOLDS, TARGET


def with_split(df: DataFrame, key: str = KEY) -> DataFrame:
    return df.withColumn("split", split_name(key))


def train_test_split(cohort: DataFrame, key: str = KEY) -> DataFrame:
    return cohort.select(key, split_name(key).alias("split"))


def training_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    return df.where(~is_test(key))


def test_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    return df.where(is_test(key))


def fold_assignment(cohort: DataFrame, key: str = KEY, num_folds: int = NUM_FOLDS) -> DataFrame:
    return training_rows(cohort, key).select(key, fold_of(key, num_folds).alias("fold"))


def split_counts(cohort: DataFrame, key: str = KEY) -> DataFrame:
    counts = cohort.groupBy(split_name(key).alias("split")).agg(F.count(F.lit(1)).alias("stays"))
    both = cohort.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return both.join(counts, "split", "left").select(
        "split", F.coalesce("stays", F.lit(0)).cast("long").alias("stays")
    )


def random_split(cohort: DataFrame, weights=(0.3, 0.7), seed: int = 42) -> DataFrame:
    """Spark's seeded random split; the first piece is the test set."""
    test, train = cohort.randomSplit(list(weights), seed)
    return test.select(KEY, F.lit("test").alias("split")).unionByName(
        train.select(KEY, F.lit("train").alias("split"))
    )


def label_index(training: DataFrame, label_col: str = "label") -> DataFrame:
    """Labels present in training with consecutive indices 0..k-1 and their row counts.

    The input to the ranking is one row per distinct label, so the window is tiny.
    """
    from pyspark.sql import Window

    counts = training.groupBy(F.col(label_col).cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    w = Window.orderBy("label")
    return counts.select(
        "label", (F.row_number().over(w) - 1).cast("int").alias("index"), "rows"
    )


def class_labels(cohort: DataFrame) -> DataFrame:
    return cohort.select(KEY, stay_class(TARGET).cast("double").alias("label"))
