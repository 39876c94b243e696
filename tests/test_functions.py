"""Edge cases of the column expressions and metric arithmetic on hand-written rows."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysense.functions import codes
from staysense.functions.buckets import bucket_index, fill_missing, stay_class
from staysense.functions.hashing import key_hash
from staysense.operators.prepare import recoded_indicators, shifted_dementia


def test_tokens(spark):
    rows = [("A 1,, b2 ,a1",), ("",), (" ",), (None,), (",",), ("\tK52.7\r\n,\x0bk52.7\x0c",), ("a b",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.t for r in df.select(codes.tokenize("s").alias("t")).collect()]
    assert got == [["a1", "b2", "a1"], ["0"], ["0"], ["0"], [], ["k52.7", "k52.7"], ["a b"]]
    stripped = [r.s for r in df.select(codes.strip_whitespace("s").alias("s")).collect()]
    assert stripped == ["A1,,b2,a1", "", "", None, ",", "K52.7,k52.7", "a b"]
    defaulted = [r.s for r in df.select(codes.default_empty_list("s").alias("s")).collect()]
    assert defaulted[:5] == ["A1,,b2,a1", "0", "0", "0", ","]


def test_token_counts(spark):
    df = spark.createDataFrame([(["a", "z", "a"],)], "t array<string>")
    got = df.select(F.explode(codes.token_counts("t")).alias("c")).select("c.*").collect()
    assert sorted((r.token, r["count"]) for r in got) == [("a", 2), ("z", 1)]


def test_buckets_widen_floats(spark):
    schema = T.StructType([T.StructField("albumin", T.FloatType()), T.StructField("creatinine", T.FloatType())])
    rows = [(-1000.0, 1.11), (3.4, 1.12), (3.5, None), (5.1, float("nan")), (5.2, 2.0), (None, 1.0)]
    df = spark.createDataFrame(rows, schema)
    out = df.select(
        bucket_index(fill_missing(F.col("albumin"), T.FloatType()), [3.5, 5.1]).alias("a"),
        bucket_index(fill_missing(F.col("creatinine"), T.FloatType()), [1.12]).alias("c"),
    ).collect()
    assert [r.a for r in out] == [0, 1, 2, 2, 3, 0]
    assert [r.c for r in out] == [1, 2, 0, 0, 2, 1]


def test_stay_classes(spark):
    df = spark.createDataFrame([(d,) for d in [1, 11, 12, 41, 42, 70, 71, 300]], "d int")
    assert [r.c for r in df.select(stay_class("d").alias("c")).collect()] == [1, 1, 2, 2, 3, 3, 4, 4]


def test_indicator_recoding(spark):
    df = spark.createDataFrame([(0, 1), (1, 2), (None, None)], "dementia int, deafness int")
    for c in ["constipation", "visual_impairment"]:
        df = df.withColumn(c, F.lit(1))
    rec = recoded_indicators()
    out = df.select(shifted_dementia().alias("s"), rec["dementia"].alias("d"), rec["deafness"].alias("f")).collect()
    assert [(r.s, r.d, r.f) for r in out] == [(1, 1, 1), (2, 2, 2), (-1000, 0, 0)]


def test_hash_split_is_md5_prefix(spark):
    import hashlib

    df = spark.createDataFrame([(i,) for i in [0, 1, 7000000002, 123456789]], "id bigint")
    got = [r.h for r in df.select(key_hash("42:", "id").alias("h")).collect()]
    exp = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) for i in [0, 1, 7000000002, 123456789]]
    assert got == exp
