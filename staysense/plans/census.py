"""How many patients are, and will be, in hospital on each day, for bed planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysense.functions.buckets import stay_class
from staysense.functions.timeparts import utc_date
from staysense.operators import versions
from staysense.plans import sqlparts as q
from staysense.schema import CLASS_LABELS, KEY, MAX_STAY_DAYS, TARGET
from staysense.sources import tables


def daily_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions, discharges and present patients per UTC day and length-of-stay class.

    A cohort stay is present from its admission date to the day before its discharge. Every day
    from the first admission to the last discharge has a row for each class. Stays are summed to
    daily moves first, so the running total sees one row per day and class.
    """
    stays = versions.cohort(tables.stay_records(spark, tables_dir), [KEY, TARGET, "admitted_at"])
    admitted = utc_date("admitted_at")
    move = lambda day, came, left: F.struct(day.alias("day"), F.lit(came).alias("came"), F.lit(left).alias("left"))
    both = F.array(move(admitted, 1, 0), move(F.date_add(admitted, F.col(TARGET)), 0, 1))
    moves = (
        stays.where(F.col("admitted_at").isNotNull())
        .select(stay_class(TARGET).alias("class_label"), F.inline(both))
        .groupBy("day", "class_label")
        .agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
    )
    days = moves.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    calendar = days.select("day", F.explode(F.array(*[F.lit(int(c)) for c in CLASS_LABELS])).alias("class_label"))
    filled = calendar.join(moves, ["day", "class_label"], "left").select(
        "day", "class_label", F.coalesce("came", F.lit(0)).alias("admissions"), F.coalesce("left", F.lit(0)).alias("discharges")
    )
    so_far = Window.partitionBy("class_label").orderBy("day")
    return filled.withColumn("present", F.sum(F.col("admissions") - F.col("discharges")).over(so_far))


DAILY_CENSUS_SQL = q.COHORT_CTE_SQL + f"""
, spans AS (
  SELECT {q.CLASS_SQL} AS class_label, CAST(timezone('UTC', admitted_at) AS DATE) AS first,
         CAST(timezone('UTC', admitted_at) AS DATE) + stay_days AS last
  FROM cohort WHERE admitted_at IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(first), max(last), INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), classes AS (SELECT unnest([1, 2, 3, 4]) AS class_label)
SELECT day, CAST(c.class_label AS INTEGER) AS class_label, count(*) FILTER (WHERE first = day) AS admissions,
       count(*) FILTER (WHERE last = day) AS discharges, count(*) FILTER (WHERE first <= day AND day < last) AS present
FROM days CROSS JOIN classes c
LEFT JOIN spans s ON s.class_label = c.class_label AND first <= day AND day <= last
GROUP BY day, c.class_label"""


TODAY = date(2025, 6, 30)
DAYS_AHEAD = 90


def bed_forecast(spark: SparkSession, tables_dir: str, today: date = TODAY, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Expected and actual number of today's patients still in hospital on each coming day, per predicted class.

    A class's leaving rate for a day of stay is the share that left on it among the stays known, by
    today, to have reached it. A patient's class is the latest one logged by the end of today, or 0.
    After one join, stays are counted by class, days since admission and length, at most a few
    hundred values each; everything else works on these counts.
    """
    stays = versions.cohort(tables.stay_records(spark, tables_dir), [KEY, TARGET, "admitted_at"]).where("admitted_at IS NOT NULL")
    log = tables.prediction_log(spark, tables_dir).where(F.col("predicted_class").isNotNull() & (utc_date("scored_at") <= F.lit(today)))
    latest = log.groupBy(F.col("stay_id").alias(KEY)).agg(F.max_by("predicted_class", F.struct("scored_at", "score_id")).alias("predicted_class"))
    elapsed = F.datediff(F.lit(today), utc_date("admitted_at"))
    counts = (
        stays.join(latest, KEY, "left")
        .where(elapsed >= 0)
        .groupBy(F.coalesce("predicted_class", F.lit(0)).alias("predicted_class"), F.least(elapsed, F.lit(MAX_STAY_DAYS)).alias("elapsed"), TARGET)
        .agg(F.count("*").alias("n"))
    )
    reached = F.least("elapsed", TARGET)
    longest_first = Window.partitionBy("predicted_class").orderBy(F.desc("reached"))
    rates = (
        counts.groupBy("predicted_class", reached.alias("reached"))
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col(TARGET) <= F.col("elapsed"), F.col("n")).otherwise(0)).alias("left"))
        .select("predicted_class", "reached", (F.col("left") / F.sum("n").over(longest_first)).alias("rate"))
        .groupBy("predicted_class")
        .agg(F.map_from_entries(F.collect_list(F.struct("reached", "rate"))).alias("rates"))
    )

    def one_more_day(shares, h):
        rate = F.coalesce(F.element_at("rates", F.col("elapsed") + h), F.lit(0.0))
        return F.concat(shares, F.array(F.element_at(shares, -1) * (1 - rate)))

    staying = F.aggregate(F.sequence(F.lit(1), F.lit(days_ahead)), F.array(F.lit(1.0)), one_more_day)
    patients = counts.where(F.col("elapsed") < F.col(TARGET)).join(rates, "predicted_class")
    return (
        patients.select("predicted_class", "n", (F.col(TARGET) - F.col("elapsed")).alias("days_left"), F.posexplode(staying).alias("h", "share"))
        .groupBy(F.date_add(F.lit(today), F.col("h")).alias("day"), "predicted_class")
        .agg(F.sum(F.col("n") * F.col("share")).alias("expected"), F.sum(F.when(F.col("days_left") > F.col("h"), F.col("n")).otherwise(0)).alias("actual"))
    )


BED_FORECAST_SQL = q.COHORT_CTE_SQL + f"""
, logged AS (
  SELECT stay_id, predicted_class FROM prediction_log
  WHERE predicted_class IS NOT NULL AND CAST(timezone('UTC', scored_at) AS DATE) <= DATE '{TODAY}'
  QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY scored_at DESC, score_id DESC) = 1
), stays AS (
  SELECT id, stay_days, DATE '{TODAY}' - CAST(timezone('UTC', admitted_at) AS DATE) AS elapsed, coalesce(predicted_class, 0) AS predicted_class
  FROM cohort LEFT JOIN logged ON stay_id = id WHERE admitted_at IS NOT NULL
), rates AS (
  SELECT predicted_class, k, count(*) FILTER (WHERE stay_days = k) / count(*) AS rate
  FROM stays JOIN range(1, 301) days(k) ON k <= elapsed AND k <= stay_days GROUP BY ALL
), patients AS (
  SELECT s.*, h FROM stays s CROSS JOIN range(0, {DAYS_AHEAD + 1}) ahead(h) WHERE elapsed >= 0 AND elapsed < stay_days
), shares AS (
  SELECT p.id, p.predicted_class, h, elapsed + h < stay_days AS present, coalesce(product(1 - rate), 1) AS share
  FROM patients p LEFT JOIN rates r ON r.predicted_class = p.predicted_class AND k > elapsed AND k <= elapsed + h GROUP BY ALL
)
SELECT DATE '{TODAY}' + CAST(h AS INTEGER) AS day, predicted_class, sum(share) AS expected, count(*) FILTER (WHERE present) AS actual
FROM shares GROUP BY ALL"""
