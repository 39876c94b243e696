"""Stay versions: exact repeats, the current version of each stay, and the cohort.

A stay is re-sent in later extracts, sometimes corrected. Rows with the same id and
extracted_at are identical copies, so ``(id, extracted_at)`` identifies a row and the row
with the latest ``extracted_at`` is the current version of a stay.

The current version is picked with one shuffle by id. Before it, every task keeps only its
latest row of each id, so even a stay id holding a large share of all rows is collapsed to
one row per map task, and no task ever holds a whole id group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysense.functions.buckets import in_stay_range
from staysense.functions.timeparts import SECONDS_PER_DAY, utc_month
from staysense.schema import INDICATORS, KEY, TARGET, VERSION

FIXED_WIDTH = (T.IntegralType, T.FractionalType, T.BooleanType, T.DateType, T.TimestampType)


def distinct_rows(stays: DataFrame) -> DataFrame:
    """Stay rows with exact repeats counted once.

    Rows equal in ``(id, extracted_at)`` are copies, so a plain ``distinct`` over the
    selected columns gives one row per version; it runs as a hash aggregate on the
    row values (NaN and nulls group together) with map-side combine.
    """
    return stays.distinct()


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order_col: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Per ``key``, the row with the largest ``order_col`` (ties must be identical rows).

    ``columns`` limits the carried columns so that the scan reads only what is needed.
    Fixed-width columns are aggregated by hash, with one ``max_by`` per column. Spark would have to
    sort strings and arrays for that, and carry ``order_col`` once for each, so rows with such
    columns are ranked; every task then passes on at most one row per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in dict.fromkeys(columns or df.columns) if c not in (*keys, order_col)]
    if all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in payload):
        aggs = [F.max(order_col).alias(order_col)] + [F.max_by(c, order_col).alias(c) for c in payload]
        return df.groupBy(*keys).agg(*aggs)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(order_col)))
    ranked = df.select(*keys, order_col, *payload, place.alias("place_by_age"))
    return ranked.where("place_by_age = 1").drop("place_by_age")


def current_versions(stays: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest version of every stay id."""
    columns = list(columns or stays.columns)
    cur = latest_per_key(stays, KEY, VERSION, columns)
    keep = [KEY] + [c for c in columns if c != KEY]
    return cur.select(*keep)


def cohort(stays: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current stays whose length of stay lies in 1-300 days: the modelling cohort."""
    columns = list(columns or stays.columns)
    needed = list(dict.fromkeys(columns + [TARGET]))
    cur = current_versions(stays, needed)
    return cur.where(in_stay_range(F.col(TARGET))).select(
        *([KEY] + [c for c in columns if c != KEY])
    )


def cohort_as_of(stays: DataFrame, as_of, columns: Sequence[str] | None = None) -> DataFrame:
    """The cohort as it was known at ``as_of``: only versions extracted by then count."""
    known = stays.where(F.col(VERSION) <= F.lit(as_of).cast("timestamp"))
    return cohort(known, columns)


def version_history(stays: DataFrame) -> DataFrame:
    """Per stay sent more than once: rows, distinct versions, time span, length changes.

    Two partial aggregates (per version, then per id) keep a hot id from landing
    whole in one task. ``stay_days_changed`` treats a null as different from any value.
    """
    per_version = stays.groupBy(KEY, VERSION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(TARGET).alias("min_days"),
        F.max(TARGET).alias("max_days"),
        F.count(TARGET).alias("known_days"),
    )
    per_id = per_version.groupBy(KEY).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min(VERSION).alias("first_extracted_at"),
        F.max(VERSION).alias("last_extracted_at"),
        F.min("min_days").alias("min_days"),
        F.max("max_days").alias("max_days"),
        F.sum("known_days").alias("known_days"),
    )
    changed = (F.col("min_days") != F.col("max_days")) | (
        (F.col("known_days") > 0) & (F.col("known_days") < F.col("rows"))
    )
    return per_id.where(F.col("rows") > 1).select(
        KEY,
        F.col("rows").cast("long").alias("rows"),
        F.col("versions").cast("long").alias("versions"),
        "first_extracted_at",
        "last_extracted_at",
        F.coalesce(changed, F.lit(False)).alias("stay_days_changed"),
    )


def extract_file_summary(stays: DataFrame) -> DataFrame:
    """Per extract file: rows, distinct rows, stays, still-current rows, time range."""
    rows = stays.select("extract_file", KEY, VERSION)
    per_row = rows.groupBy("extract_file", KEY, VERSION).agg(F.count(F.lit(1)).alias("n"))
    latest = rows.groupBy(KEY).agg(F.max(VERSION).alias("latest_at"))
    flagged = per_row.join(latest, KEY).withColumn(
        "is_current", (F.col(VERSION) == F.col("latest_at")).cast("long")
    )
    per_stay = flagged.groupBy("extract_file", KEY).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("is_current").alias("current_rows"),
        F.min(VERSION).alias("first_extracted_at"),
        F.max(VERSION).alias("last_extracted_at"),
    )
    return per_stay.groupBy("extract_file").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("stays"),
        F.sum("current_rows").cast("long").alias("current_rows"),
        F.min("first_extracted_at").alias("first_extracted_at"),
        F.max("last_extracted_at").alias("last_extracted_at"),
    )


def extract_lateness(stays: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Per UTC admission month: rows, rows arriving over ``late_after_days`` after discharge."""
    d = distinct_rows(stays.select(KEY, VERSION, "admitted_at", TARGET))
    d = d.where(F.col("admitted_at").isNotNull() & (F.col(TARGET) >= 0))
    seconds = (
        F.unix_seconds(F.col(VERSION))
        - F.unix_seconds(F.col("admitted_at"))
        - F.col(TARGET).cast("long") * F.lit(SECONDS_PER_DAY)
    )
    lateness = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("long")
    return (
        d.select(utc_month("admitted_at").alias("month"), lateness.alias("lateness_days"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.sum(F.when(F.col("lateness_days") > late_after_days, 1).otherwise(0))
            .cast("long")
            .alias("late_rows"),
            F.max("lateness_days").cast("long").alias("max_lateness_days"),
        )
    )


def cohort_funnel(stays: DataFrame) -> DataFrame:
    """Row counts from raw extract rows to the cohort, one row per step in order."""
    in_range = in_stay_range(F.col(TARGET))
    complete = F.lit(True)
    for c in INDICATORS:
        complete = complete & F.col(c).isNotNull()
    raw = stays.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(1).alias("position"), F.lit("rows").alias("stage"), F.col("n").alias("rows")
    )
    distinct = (
        stays.groupBy(KEY, VERSION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(2).alias("position"), F.lit("distinct_rows").alias("stage"), F.col("n").alias("rows"))
    )
    current = current_versions(stays, [KEY, TARGET] + INDICATORS).agg(
        F.count(F.lit(1)).alias("current_stays"),
        F.count(TARGET).alias("known_length"),
        F.sum(F.when(in_range, 1).otherwise(0)).alias("cohort"),
        F.sum(F.when(in_range & complete, 1).otherwise(0)).alias("complete_indicators"),
    )
    later = current.selectExpr(
        "stack(4, 3, 'current_stays', current_stays, 4, 'known_length', known_length, "
        "5, 'cohort', coalesce(cohort, 0), 6, 'complete_indicators', coalesce(complete_indicators, 0))"
        " AS (position, stage, rows)"
    )
    return (
        raw.unionByName(distinct)
        .unionByName(later)
        .select(F.col("position").cast("int"), "stage", F.col("rows").cast("long"))
    )
