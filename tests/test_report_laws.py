"""Reports without one fixed result are held to what must be true of them."""

import os
from collections import Counter

import pytest

from staysense.plans import census, cohort_reports, stay_tables
from tests.conftest import data_root
from tests.frames import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_census_counts_each_day(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    assert_same(census.daily_census(spark, tables_dir), duck(tables_dir), census.DAILY_CENSUS_SQL, ["day", "class_label"])


def test_predictors_are_the_columns_from_dementia_to_readmission(spark, sf_small):
    rows = sorted(stay_tables.select_predictors(spark, sf_small).collect())
    names = [r["column_name"] for r in rows]
    assert [r["position"] for r in rows] == list(range(1, 18))
    assert (names[0], names[-1]) == ("dementia", "readmission")
    assert not {"id", "stay_days", "admitted_at", "extract_file", "extracted_at"} & set(names)


def test_random_split_holds_every_cohort_stay_once(spark, sf_mid):
    split = cohort_reports.random_split(spark, sf_mid).toPandas()
    cohort = cohort_reports.train_test_split(spark, sf_mid).toPandas()
    assert sorted(split["id"]) == sorted(cohort["id"])
    assert abs((split["split"] == "test").mean() - 0.3) < 0.03


def test_approximate_token_reports_are_near_the_exact_counts(spark, sf_mid):
    exact = cohort_reports.token_frequency(spark, sf_mid).collect()
    distinct, total = Counter(r["list_name"] for r in exact), Counter()
    for r in exact:
        total[r["list_name"]] += r["occurrences"]
    near = {r["list_name"]: r["distinct_tokens"] for r in cohort_reports.approx_distinct_tokens(spark, sf_mid).collect()}
    assert near.keys() == distinct.keys()
    assert all(abs(near[name] - n) <= 0.1 * n + 1 for name, n in distinct.items())
    found = {(r["list_name"], r["token"]) for r in cohort_reports.approx_top_tokens(spark, sf_mid).collect()}
    assert {(r["list_name"], r["token"]) for r in exact if r["occurrences"] >= 0.012 * total[r["list_name"]]} <= found


def test_approximate_quartiles_rise(spark, sf_mid):
    rows = sorted(cohort_reports.approx_lab_quantiles(spark, sf_mid).collect())
    assert len(rows) == 15
    assert all(a["value"] <= b["value"] for a, b in zip(rows, rows[1:]) if a["column_name"] == b["column_name"])
