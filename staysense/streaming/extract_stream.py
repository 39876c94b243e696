"""Streaming ingest of extract files: parse, validate and split into typed rows and
quarantine, exactly once across stops and restarts.

Each arriving file of raw lines is parsed by the same expressions as the batch ingest.
Valid and invalid records go to one file sink partitioned by ``outcome``; the sink's
commit log makes the output exactly-once, and readers of the sink root only see
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staysense.sources import extracts
from staysense.sources.tables import EXTRACT_LINES_SCHEMA
from staysense.streaming.common import file_stream, to_file_sink

def start_extract_ingest(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Start (or resume) the ingest stream over ``landing_dir``; runs until caught up."""
    lines = file_stream(spark, landing_dir, EXTRACT_LINES_SCHEMA, files_per_trigger)
    return to_file_sink(extracts.checked_records(lines), sink_dir, checkpoint_dir, partition_by=("outcome",))


def ingested_rows(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Typed valid records from the sink."""
    return extracts.valid_rows(spark.read.parquet(sink_dir))


def quarantined_rows(spark: SparkSession, sink_dir: str) -> DataFrame:
    return extracts.quarantine_rows(spark.read.parquet(sink_dir))
