"""Row-level preparation steps: range filter, missing values, indicators, code lists.

Every step here is a projection or filter of built-in expressions, so Catalyst fuses a
chain of them into one whole-stage-codegen stage and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysense.functions import codes
from staysense.functions.buckets import bucket_column, fill_missing as fill_expr, in_stay_range
from staysense.schema import (
    BUCKET_SPLITS,
    INDICATORS,
    KEY,
    LIST_COLUMNS,
    SENTINEL,
    TARGET,
    VERSION,
)

BOOKKEEPING = ["admitted_at", "extract_file", "extracted_at"]


def range_filter(df: DataFrame, column: str = TARGET) -> DataFrame:
    """Keep rows with 0 < stay_days <= 300; null lengths drop out."""
    return df.where(in_stay_range(F.col(column)))


def fill_missing(df: DataFrame) -> DataFrame:
    """Numeric nulls (and float NaN) become the sentinel -1000; other types are kept."""
    return df.select(
        *[fill_expr(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    )


def complete_indicator_condition():
    cond = F.lit(True)
    for c in INDICATORS:
        cond = cond & (F.coalesce(F.col(c), F.lit(SENTINEL)) > SENTINEL)
    return cond


def complete_cases(df: DataFrame) -> DataFrame:
    """In-range rows whose four indicators are all present."""
    return range_filter(df).where(complete_indicator_condition())


def shifted_dementia(c="dementia"):
    """0/1 dementia moved to 1/2 after filling, so code 0 is free for 'missing'."""
    filled = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(SENTINEL))
    return F.when(filled > SENTINEL, filled + 1).otherwise(filled).cast("int")


def recoded_indicators() -> dict:
    """The four indicators with missing as category 0 (dementia shifted first)."""
    out = {}
    for c in INDICATORS:
        filled = shifted_dementia(c) if c == "dementia" else F.coalesce(F.col(c), F.lit(SENTINEL))
        out[c] = F.when(filled == SENTINEL, 0).otherwise(filled).cast("int")
    return out


def recode_missing(df: DataFrame) -> DataFrame:
    return df.withColumns(recoded_indicators())


def minmax_profile(df: DataFrame) -> DataFrame:
    """Min and max of the four indicators over rows where all four are present."""
    complete = df.where(complete_indicator_condition())
    aggs = []
    for c in INDICATORS:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return complete.agg(*aggs)


def predictor_columns(df: DataFrame) -> list[str]:
    """Predictors in table order: all columns except key, target and bookkeeping."""
    skip = {KEY, TARGET, *BOOKKEEPING}
    return [c for c in df.columns if c not in skip]


def strip_lists(df: DataFrame) -> DataFrame:
    return df.select(KEY, VERSION, *[codes.strip_whitespace(c).alias(c) for c in LIST_COLUMNS])


def default_lists(df: DataFrame) -> DataFrame:
    return df.select(KEY, VERSION, *[codes.default_empty_list(c).alias(c) for c in LIST_COLUMNS])


def list_tokens(df: DataFrame, keys=(KEY, VERSION)) -> DataFrame:
    """Long form of the five tokenized lists: one row per kept token with its position."""
    keys = list(keys)
    lists = F.array(
        *[F.struct(F.lit(c).alias("list_name"), codes.tokenize(c).alias("tokens")) for c in LIST_COLUMNS]
    )
    per_list = df.select(*keys, F.explode(lists).alias("l")).select(*keys, "l.list_name", "l.tokens")
    return per_list.select(
        *keys, "list_name", F.posexplode("tokens").alias("position", "token")
    ).select(*keys, "list_name", F.col("position").cast("int"), "token")


def list_token_arrays(df: DataFrame, keys=(KEY,), extra=()) -> DataFrame:
    """One row per stay and list with its token array (no shuffle)."""
    keys = list(keys) + list(extra)
    lists = F.array(
        *[F.struct(F.lit(c).alias("list_name"), codes.tokenize(c).alias("tokens")) for c in LIST_COLUMNS]
    )
    return df.select(*keys, F.explode(lists).alias("l")).select(*keys, "l.list_name", "l.tokens")


def bucketize(df: DataFrame, fill_first: bool = True) -> DataFrame:
    """The eight bucket indices (doubles with bucket-count metadata), missing -> bucket 0."""
    cols = []
    for name in BUCKET_SPLITS:
        src = F.col(name)
        if fill_first:
            src = fill_expr(src, df.schema[name].dataType)
        cols.append(bucket_column(src, name))
    return df.select(KEY, VERSION, *cols) if VERSION in df.columns else df.select(KEY, *cols)
