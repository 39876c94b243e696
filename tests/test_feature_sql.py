"""Feature jobs compared with DuckDB reference SQL."""

import os

import pytest

from staysense.plans import feature_jobs as fj
from tests.conftest import data_root
from tests.frames import assert_same, duck

CASES = [
    (fj.one_hot, fj.ONE_HOT_SQL, ["id", "column_name"], 1e-9),
    (fj.feature_stages, fj.FEATURE_STAGES_SQL, ["position"], 1e-9),
    (fj.vectorize_lists, fj.VECTORIZE_LISTS_SQL, ["id", "list_name"], 1e-9),
    (fj.assemble_features, fj.ASSEMBLE_FEATURES_SQL, ["id"], 1e-9),
    (fj.batch_predict, fj.BATCH_PREDICT_SQL, ["id"], 1e-12),
    (fj.feature_std, fj.FEATURE_STD_SQL, ["slot"], 1e-6),
    (fj.count_vectors, fj.COUNT_VECTORS_SQL, ["id", "list_name", "slot"], 1e-9),
    (fj.unknown_token_share, fj.UNKNOWN_TOKEN_SHARE_SQL, ["list_name"], 1e-9),
    (fj.vocabulary_drift, fj.VOCABULARY_DRIFT_SQL, ["list_name", "token"], 1e-9),
    (fj.stay_feature_build, fj.STAY_FEATURE_BUILD_SQL, ["id"], 1e-9),
]


@pytest.mark.parametrize("job,sql,key,rel", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_job_matches_reference_sql(spark, job, sql, key, rel, scale):
    tables_dir = os.path.join(data_root(), scale)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, key, rel=rel)
