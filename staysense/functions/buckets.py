"""Bucket, class and missing-value expressions for numeric stay columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysense.schema import BUCKET_SPLITS, CLASS_NAMES, MAX_STAY_DAYS, MIN_STAY_DAYS, SENTINEL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing(c, data_type: T.DataType) -> Column:
    """Replace null (and NaN for floating types) by the sentinel, keeping the type."""
    c = _col(c)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.when(c.isNull() | F.isnan(c), F.lit(SENTINEL).cast(data_type)).otherwise(c)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.coalesce(c, F.lit(SENTINEL).cast(data_type))
    return c


def bucket_index(c, inner_splits: list[float]) -> Column:
    """Bucket of a value: 0 below -999, else 1 + number of inner splits <= value.

    The value is widened to double before comparing, so a stored FLOAT 5.1 lies just
    below the split 5.1. Intervals are closed on the left.
    """
    v = _col(c).cast("double")
    above = None
    for split in inner_splits:
        step = F.when(v >= F.lit(float(split)), 1).otherwise(0)
        above = step if above is None else above + step
    if above is None:
        above = F.lit(0)
    return F.when(v.isNull(), F.lit(None)).when(v < F.lit(-999.0), 0).otherwise(above + 1)


def bucket_metadata(name: str, num_buckets: int) -> dict:
    """ML attribute metadata declaring a nominal column with ``num_buckets`` values."""
    return {"ml_attr": {"type": "nominal", "name": name, "num_vals": int(num_buckets)}}


def bucket_column(c, name: str, inner_splits: list[float] | None = None) -> Column:
    """Bucket index as a double, carrying its bucket count as ML metadata."""
    splits = BUCKET_SPLITS[name] if inner_splits is None else inner_splits
    return bucket_index(c, splits).cast("double").alias(
        f"{name}_bucket", metadata=bucket_metadata(f"{name}_bucket", len(splits) + 2)
    )


def in_stay_range(c) -> Column:
    """True when the length of stay lies in the modelling range (null drops out)."""
    c = _col(c)
    return (c >= MIN_STAY_DAYS) & (c <= MAX_STAY_DAYS)


def stay_class(c) -> Column:
    """Length-of-stay class 1-4 (1-11, 12-41, 42-70, 71+ days) of an in-range stay."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c < 12, 1)
        .when(c < 42, 2)
        .when(c < 71, 3)
        .otherwise(4)
        .cast("int")
    )


def class_name(label) -> Column:
    """Report name of a class label 1-4."""
    label = _col(label).cast("int")
    expr = None
    for k, name in CLASS_NAMES.items():
        expr = (F.when(label == k, name) if expr is None else expr.when(label == k, name))
    return expr
