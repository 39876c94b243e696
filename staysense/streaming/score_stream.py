"""Streaming scoring of stay extract rows with a saved model.

Every arriving stay row is scored map-side (the saved model is shipped to the tasks as
constants) and appended, with its ``extracted_at``, to an exactly-once file sink. The
current score of a stay is its row with the latest ``extracted_at``: a later version
replaces the stored score, an older or repeated one changes nothing, whatever order
the rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staysense.operators import scoring, versions
from staysense.schema import KEY, STAY_RECORDS_SCHEMA, VERSION
from staysense.streaming.common import file_stream, to_file_sink


def start_stay_scoring(
    spark: SparkSession,
    landing_dir: str,
    models: list[scoring.SavedModel],
    sink_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    stays = file_stream(spark, landing_dir, STAY_RECORDS_SCHEMA, files_per_trigger)
    scored = scoring.score_models(stays, models, keep=(VERSION,))
    return to_file_sink(scored, sink_dir, checkpoint_dir)


def current_scores(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per (stay, model version): the score of its latest extracted version."""
    latest = versions.latest_per_key(spark.read.parquet(sink_dir), [KEY, "model_version"], VERSION)
    return latest.select(KEY, "model_version", "margins", "predicted_class")
