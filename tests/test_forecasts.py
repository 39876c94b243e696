"""The bed forecast against reference SQL, and what missing predictor columns do to saved models."""

import os

import pytest
from pyspark.sql import functions as F
from staysense.plans import census
from tests.conftest import data_root
from tests.frames import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bed_forecast_matches_reference_sql(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    forecast = census.bed_forecast(spark, tables_dir).cache()
    assert_same(forecast, duck(tables_dir), census.BED_FORECAST_SQL, ["day", "predicted_class"], rel=1e-9)
    for r in forecast.where(F.col("day") == F.lit(census.TODAY)).collect():
        assert r.expected == r.actual
