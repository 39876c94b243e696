"""Diagnoses that often occur together in a stay.

Codes that are too rare alone are dropped before any pair is formed: a frequent pair consists of
frequent codes. At most 1000 times the mean number of codes in a stay can be frequent, so their list
has a bounded size and is applied inside each row, where the pairs are formed too. Counting pairs is
the only shuffle of the size of the data, after partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.functions import codes
from staysense.operators import versions
from staysense.plans import sqlparts as q
from staysense.schema import BUCKET_SPLITS, KEY, TARGET
from staysense.session import shared_dir
from staysense.sources import tables

#: A pair is frequent if it occurs in one of so many stays.
ONE_IN = 1000
DIAGNOSIS_LISTS = ["dx_primary", "dx_secondary"]


def frequent_pairs(cohort: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Pairs of diagnosis codes in at least one of ``one_in`` stays, with lift and share of long stays."""
    both = F.concat(*(codes.tokenize(c) for c in DIAGNOSIS_LISTS))
    held = F.array_remove(F.array_distinct(both), codes.EMPTY_LIST_TOKEN)
    is_long = (F.col(TARGET) >= BUCKET_SPLITS[TARGET][-1]).cast("long").alias("is_long")
    stays = cohort.select(KEY, is_long, held.alias("codes")).checkpoint()
    n = stays.count()
    single = stays.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("stays")).where(F.col("stays") * one_in >= n)
    single = single.checkpoint()
    frequent = F.lit([r["code"] for r in single.select("code").collect()]).cast("array<string>")
    kept = stays.select("is_long", F.array_sort(F.array_intersect("codes", frequent)).alias("codes"))
    with_later = F.transform("codes", lambda a, i: F.transform(F.slice("codes", i + 2, F.size("codes")), lambda b: F.struct(a.alias("token_a"), b.alias("token_b"))))
    pairs = kept.select("is_long", F.explode(F.flatten(with_later)).alias("pair")).groupBy("pair.token_a", "pair.token_b")
    counted = pairs.agg(F.count("*").alias("stays"), F.sum("is_long").alias("long")).where(F.col("stays") * one_in >= n)
    for side in ("a", "b"):
        counted = counted.join(single.select(F.col("code").alias(f"token_{side}"), F.col("stays").alias(f"stays_{side}")), f"token_{side}")
    lift = F.col("stays").cast("double") * n / (F.col("stays_a").cast("double") * F.col("stays_b"))
    return counted.select("token_a", "token_b", "stays", lift.alias("lift"), (F.col("long") / F.col("stays")).alias("long_share"))


def frequent_dx_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnoses that at least 0.1% of the cohort's stays hold together."""
    shared_dir(spark)
    return frequent_pairs(versions.cohort(tables.stay_records(spark, tables_dir), [KEY, TARGET, *DIAGNOSIS_LISTS]))


FREQUENT_DX_PAIRS_SQL = q.COHORT_CTE_SQL + f"""
, held AS (
  SELECT DISTINCT id, stay_days, unnest(list_concat({q.tokens_sql('dx_primary')}, {q.tokens_sql('dx_secondary')})) AS token FROM cohort
), codes AS (SELECT * FROM held WHERE token <> '0'
), single AS (SELECT token, count(*) AS stays FROM codes GROUP BY token
), pairs AS (
  SELECT a.token AS token_a, b.token AS token_b, count(*) AS stays, count(*) FILTER (WHERE a.stay_days > 70) AS long
  FROM codes a JOIN codes b ON a.id = b.id AND a.token < b.token GROUP BY ALL
)
SELECT token_a, token_b, p.stays, p.stays * (SELECT count(*) FROM cohort) / (sa.stays * sb.stays) AS lift, p.long / p.stays AS long_share
FROM pairs p JOIN single sa ON sa.token = token_a JOIN single sb ON sb.token = token_b
WHERE p.stays * 1000 >= (SELECT count(*) FROM cohort)"""
