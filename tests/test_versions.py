"""The current version of each stay: which row it is, and how it is found."""

from datetime import datetime

from staysense.functions import codes
from staysense.operators import versions
from staysense.streaming import score_stream

# Made-up stays: one sent three times, one sent twice alike, and one without a list.
ROWS = [
    (1, datetime(2025, 1, 1), "a", 5), (1, datetime(2025, 3, 1), None, 7), (1, datetime(2025, 2, 1), "c", 6),
    (2, datetime(2025, 1, 1), "b", 8), (2, datetime(2025, 1, 1), "b", 8), (3, datetime(2025, 1, 1), None, None),
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_with_lists_are_ranked_and_not_aggregated_by_sorting(spark):
    stays = spark.createDataFrame(ROWS, "id long, extracted_at timestamp, dx_primary string, stay_days int").repartition(3)
    whole = versions.current_versions(stays, ["id", "dx_primary", "stay_days"])
    assert "SortAggregate" not in _plan(whole) and _plan(whole).count("WindowGroupLimit") == 2
    assert sorted(map(tuple, whole.collect())) == [(1, None, 7), (2, "b", 8), (3, None, None)]
    numbers = versions.current_versions(stays, ["id", "stay_days"])
    assert sorted(map(tuple, numbers.collect())) == [(1, 7), (2, 8), (3, None)]
    assert "HashAggregate" in _plan(numbers) and "Window" not in _plan(numbers)


def test_tokens_are_taken_in_compiled_code(spark):
    """Spark interprets functions with a lambda, and everything that they are applied to."""
    tokens = spark.createDataFrame([(" A,,b\t",), (",",), ("",), (None,)], "s string").select(codes.tokenize("s").alias("t"))
    assert [r.t for r in tokens.collect()] == [["a", "b"], [], ["0"], ["0"]]
    assert "lambda" not in _plan(tokens)


def test_current_scores_are_not_aggregated_by_sorting(spark, scratch):
    rows = [(1, "m", datetime(2025, 1, 1), [0.5, 1.0], 2), (1, "m", datetime(2025, 2, 1), [1.0, 0.5], 1), (1, "n", datetime(2025, 1, 1), None, None)]
    schema = "id long, model_version string, extracted_at timestamp, margins array<double>, predicted_class int"
    spark.createDataFrame(rows, schema).write.parquet(scratch + "/sink")
    current = score_stream.current_scores(spark, scratch + "/sink")
    assert "SortAggregate" not in _plan(current)
    assert sorted(map(tuple, current.collect())) == [(1, "m", [1.0, 0.5], 1), (1, "n", None, None)]
