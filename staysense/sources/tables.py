"""Reading the stay tables with declared schemas (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staysense.schema import STAY_RECORDS_SCHEMA

EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType(), True),
        T.StructField("stay_id", T.LongType(), True),
        T.StructField("model_version", T.StringType(), True),
        T.StructField("predicted_class", T.IntegerType(), True),
        T.StructField("margins", T.ArrayType(T.DoubleType()), True),
        T.StructField("scored_at", T.TimestampType(), True),
    ]
)

MODEL_VOCAB_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType(), True),
        T.StructField("list_name", T.StringType(), True),
        T.StructField("slot", T.IntegerType(), True),
        T.StructField("token", T.StringType(), True),
    ]
)

MODEL_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType(), True),
        T.StructField("class_label", T.IntegerType(), True),
        T.StructField("intercept", T.DoubleType(), True),
        T.StructField("weights", T.ArrayType(T.DoubleType()), True),
        T.StructField("trained_at", T.TimestampType(), True),
    ]
)

SCHEMAS = {
    "stay_records": STAY_RECORDS_SCHEMA,
    "extract_lines": EXTRACT_LINES_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "model_vocab": MODEL_VOCAB_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stay_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stay_records")


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_lines")


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def model_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_vocab")


def model_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_weights")
