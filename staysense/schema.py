"""Names, declared types and fixed parameters of the stay data model."""

from pyspark.sql import types as T

# The 19 columns of a stay extract file, in file order, with their declared types.
EXTRACT_FIELDS = [
    ("id", T.LongType()),
    ("dementia", T.IntegerType()),
    ("constipation", T.IntegerType()),
    ("deafness", T.IntegerType()),
    ("visual_impairment", T.IntegerType()),
    ("barthel", T.FloatType()),
    ("pfeiffer", T.FloatType()),
    ("barthel_delta", T.IntegerType()),
    ("pfeiffer_delta", T.IntegerType()),
    ("hemoglobin", T.FloatType()),
    ("creatinine", T.FloatType()),
    ("albumin", T.FloatType()),
    ("dx_primary", T.StringType()),
    ("dx_secondary", T.StringType()),
    ("proc_primary", T.StringType()),
    ("proc_secondary", T.StringType()),
    ("external_causes", T.StringType()),
    ("readmission", T.IntegerType()),
    ("stay_days", T.IntegerType()),
]
EXTRACT_COLUMNS = [name for name, _ in EXTRACT_FIELDS]
EXTRACT_TYPES = dict(EXTRACT_FIELDS)

# Bookkeeping columns that stay_records adds to the extract columns.
BOOKKEEPING_FIELDS = [
    ("admitted_at", T.TimestampType()),
    ("extract_file", T.StringType()),
    ("extracted_at", T.TimestampType()),
]

STAY_RECORDS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EXTRACT_FIELDS + BOOKKEEPING_FIELDS]
)
STAY_COLUMNS = STAY_RECORDS_SCHEMA.fieldNames()

KEY = "id"
VERSION = "extracted_at"
TARGET = "stay_days"

INDICATORS = ["dementia", "constipation", "deafness", "visual_impairment"]
LIST_COLUMNS = ["dx_primary", "dx_secondary", "proc_primary", "proc_secondary", "external_causes"]
SCORE_AND_LAB_COLUMNS = ["barthel", "pfeiffer", "hemoglobin", "creatinine", "albumin"]

# Missing numbers become this sentinel so that missingness is a category of its own.
SENTINEL = -1000

# Length-of-stay values kept in the modelling cohort (inclusive).
MIN_STAY_DAYS = 1
MAX_STAY_DAYS = 300

# Inner bucket splits per bucketed column; every column also gets a bucket 0 for
# values below -999 (the missing sentinel). Order is the order of the bucket output.
BUCKET_SPLITS = {
    "stay_days": [12.0, 42.0, 71.0],
    "hemoglobin": [12.0],
    "creatinine": [1.12],
    "albumin": [3.5, 5.1],
    "barthel": [20.0, 61.0, 91.0, 99.0],
    "pfeiffer": [2.0, 4.0, 8.0],
    "barthel_delta": [-20.0, 21.0],
    "pfeiffer_delta": [-2.0, 3.0],
}
BUCKETED_PREDICTORS = [c for c in BUCKET_SPLITS if c != TARGET]

# Length-of-stay classes 1-4 and their report names.
CLASS_LABELS = [1, 2, 3, 4]
CLASS_NAMES = {
    1: "less than 12 days",
    2: "between 12 and 41 days",
    3: "between 42 to 70 days",
    4: "more than 70 days",
}

# One-hot blocks in feature layout order: seven bucketed predictors, readmission,
# then the four recoded indicators.
ONE_HOT_COLUMNS = BUCKETED_PREDICTORS + ["readmission"] + INDICATORS

# Hash split: a stay is a test stay when h('42:', id) mod 100 < 30.
SPLIT_SALT = "42:"
TEST_PERCENT = 30
FOLD_SALT = "fold:"
NUM_FOLDS = 5

# Normal-approximation interval constant used by the reports.
INTERVAL_Z = 1.967

# Vocabulary size per code-list column.
VOCAB_SIZE = 1000

# Tuning grid of the one-vs-rest linear SVM, in candidate order.
REG_PARAMS = [100.0, 10.0, 1.0, 0.1, 0.01]
STANDARDIZATION = [True, False]
MAX_ITER = 20
