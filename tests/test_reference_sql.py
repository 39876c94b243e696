"""Jobs whose result is fully defined are compared with DuckDB reference SQL."""

import pytest

from staysense.plans import cohort_reports as cr
from staysense.plans import diagnosis_pairs as dp
from staysense.plans import stay_tables as st
from tests.frames import assert_same, duck

CASES = [
    (st.range_filter, st.RANGE_FILTER_SQL, ["id", "extracted_at"]),
    (st.complete_cases, st.COMPLETE_CASES_SQL, ["id", "extracted_at"]),
    (st.fill_missing, st.FILL_MISSING_SQL, ["id", "extracted_at"]),
    (st.shift_indicator, st.SHIFT_INDICATOR_SQL, ["id", "extracted_at"]),
    (st.recode_missing, st.RECODE_MISSING_SQL, ["id", "extracted_at"]),
    (st.strip_whitespace, st.STRIP_WHITESPACE_SQL, ["id", "extracted_at"]),
    (st.default_empty_list, st.DEFAULT_EMPTY_LIST_SQL, ["id", "extracted_at"]),
    (st.tokenize_list, st.TOKENIZE_LIST_SQL, ["id", "extracted_at", "list_name", "position"]),
    (st.bucketize, st.BUCKETIZE_SQL, ["id", "extracted_at"]),
    (st.target_classes, st.TARGET_CLASSES_SQL, ["id"]),
    (st.minmax_profile, st.MINMAX_PROFILE_SQL, None),
    (st.preview_rows, st.PREVIEW_ROWS_SQL, ["id"]),
    (cr.stay_class_counts, cr.STAY_CLASS_COUNTS_SQL, ["class_label"]),
    (cr.class_balance_by_month, cr.CLASS_BALANCE_BY_MONTH_SQL, ["month", "class_label"]),
    (cr.bucket_distribution, cr.BUCKET_DISTRIBUTION_SQL, ["column_name", "bucket"]),
    (cr.class_by_bucket, cr.CLASS_BY_BUCKET_SQL, ["column_name", "bucket", "class_label"]),
    (cr.token_frequency, cr.TOKEN_FREQUENCY_SQL, ["list_name", "token"]),
    (cr.token_class_counts, cr.TOKEN_CLASS_COUNTS_SQL, ["list_name", "token", "class_label"]),
    (cr.list_length_profile, cr.LIST_LENGTH_PROFILE_SQL, ["list_name", "tokens"]),
    (cr.readmission_rate_by_class, cr.READMISSION_RATE_BY_CLASS_SQL, ["class_label"]),
    (cr.missing_value_profile, cr.MISSING_VALUE_PROFILE_SQL, ["column_name"]),
    (cr.stay_version_history, cr.STAY_VERSION_HISTORY_SQL, ["id"]),
    (cr.extract_file_summary, cr.EXTRACT_FILE_SUMMARY_SQL, ["extract_file"]),
    (cr.extract_lateness, cr.EXTRACT_LATENESS_SQL, ["month"]),
    (cr.cohort_funnel, cr.COHORT_FUNNEL_SQL, ["position"]),
    (cr.cohort_as_of, cr.COHORT_AS_OF_SQL, ["id"]),
    (cr.train_test_split, cr.TRAIN_TEST_SPLIT_SQL, ["id"]),
    (cr.split_counts, cr.SPLIT_COUNTS_SQL, ["split"]),
    (cr.fold_assignment, cr.FOLD_ASSIGNMENT_SQL, ["id"]),
    (cr.label_indexing, cr.LABEL_INDEXING_SQL, ["label"]),
    (cr.majority_baseline, cr.MAJORITY_BASELINE_SQL, None),
    (cr.dx_lookup_baseline, cr.DX_LOOKUP_BASELINE_SQL, None),
    (dp.frequent_dx_pairs, dp.FREQUENT_DX_PAIRS_SQL, ["token_a", "token_b"]),
    (cr.top_vocabulary, cr.TOP_VOCABULARY_SQL, ["list_name", "slot"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "odd"])
def test_job_matches_reference_sql(spark, request, job, sql, key, scale):
    import os

    from tests.conftest import data_root

    tables_dir = request.getfixturevalue(scale) if scale != "odd" else os.path.join(data_root(), "odd")
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, key)


from staysense.plans import prediction_reports as pr

PREDICTION_CASES = [
    (pr.accuracy, pr.ACCURACY_SQL, ["model_version"]),
    (pr.class_precision, pr.CLASS_PRECISION_SQL, ["model_version", "class_label"]),
    (pr.class_recall, pr.CLASS_RECALL_SQL, ["model_version", "class_label"]),
    (pr.class_f1, pr.CLASS_F1_SQL, ["model_version", "class_label"]),
    (pr.confusion_matrix, pr.CONFUSION_MATRIX_SQL, ["model_version", "actual", "predicted"]),
    (pr.confusion_matrix_wide, pr.CONFUSION_MATRIX_WIDE_SQL, ["model_version", "actual"]),
    (pr.metric_intervals, pr.METRIC_INTERVALS_SQL, ["model_version", "class_label", "metric"]),
    (pr.classification_report, pr.CLASSIFICATION_REPORT_SQL, ["model_version", "metric", "class_label"]),
    (pr.prediction_monitoring, pr.PREDICTION_MONITORING_SQL, ["model_version", "month"]),
    (pr.margin_reliability, pr.MARGIN_RELIABILITY_SQL, ["model_version", "band"]),
    (pr.score_delivery_audit, pr.SCORE_DELIVERY_AUDIT_SQL, ["model_version"]),
]


@pytest.mark.parametrize("job,sql,key", PREDICTION_CASES, ids=[c[0].__name__ for c in PREDICTION_CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "odd"])
def test_prediction_job_matches_reference_sql(spark, request, job, sql, key, scale):
    import os

    from tests.conftest import data_root

    tables_dir = request.getfixturevalue(scale) if scale != "odd" else os.path.join(data_root(), "odd")
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, key)
