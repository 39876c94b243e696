"""Repeatable hash assignment of stays to splits and folds.

``h(salt, id)`` is the first 8 hex digits of the MD5 of ``salt`` followed by the decimal
id, read as an unsigned integer. It depends only on the id, so the assignment does not
change with partitioning, row order or the features.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysense.schema import FOLD_SALT, NUM_FOLDS, SPLIT_SALT, TEST_PERCENT


def key_hash(salt: str, key) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test(key, salt: str = SPLIT_SALT, test_percent: int = TEST_PERCENT) -> Column:
    return (key_hash(salt, key) % 100) < test_percent


def split_name(key, salt: str = SPLIT_SALT, test_percent: int = TEST_PERCENT) -> Column:
    return F.when(is_test(key, salt, test_percent), F.lit("test")).otherwise(F.lit("train"))


def fold_of(key, num_folds: int = NUM_FOLDS, salt: str = FOLD_SALT) -> Column:
    return (key_hash(salt, key) % num_folds).cast("int")
