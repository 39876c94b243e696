"""SVMs that are fitted together: fitted as they would be alone, in no more passes than the slowest needs."""

import timeit

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from staysense.operators import features, versions
from staysense.schema import EXTRACT_COLUMNS
from staysense.sources import tables


@pytest.fixture(scope="module")
def training(spark):
    draw = np.random.default_rng(7)
    rows = []
    for i in range(600):
        label = 1 + i % 3
        slots = sorted({int(s) for s in (label * 2 + draw.integers(0, 3), draw.integers(0, 10))})
        rows.append((Vectors.sparse(10, slots, [1.0 + i % 2] * len(slots)), float(label), i % 4))
    return spark.createDataFrame(rows, ["features", "label", "fold"]).coalesce(2)


def test_stays_are_encoded_in_batches_as_by_the_fitted_pipeline(spark, sf_small):
    cohort = versions.cohort(tables.stay_records(spark, sf_small), EXTRACT_COLUMNS)
    inputs, pipeline, layout, _ = features.fit_cohort_features(cohort, vocab_size=40)
    both = pipeline.transform(inputs).withColumn("batch", features.vectors(layout)).select("features", "batch")
    assert both.count() > 100 and all(r.features.size == r.batch.size and r.features == r.batch for r in both.collect())
    plan = both.select("batch")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("UDF(") == 0
    with pytest.raises(PythonException, match="readmission has a category"):
        inputs.withColumn("readmission_cat", F.lit(7.0)).select(features.vectors(layout)).collect()
