"""Code-list expressions: whitespace removal, the empty-list placeholder and tokens.

A code list is a comma-separated string such as ``"K52.7, k52.7,,E11"``. Whitespace is
removed everywhere (not only at the ends), an empty or null list becomes the placeholder
token ``"0"``, tokens are lower-cased, and empty pieces between commas are dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters removed from code lists: space, tab, LF, VT, FF and CR.
# A no-break space is not among them and is kept.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Token that stands for an empty or missing code list.
EMPTY_LIST_TOKEN = "0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove every space, tab, LF, VT, FF and CR; null stays null."""
    return F.regexp_replace(_col(c), WHITESPACE_CLASS, "")


def default_empty_list(c) -> Column:
    """Stripped list, or ``"0"`` when the value is null or empty after stripping."""
    stripped = strip_whitespace(c)
    return F.when(stripped.isNull() | (stripped == ""), F.lit(EMPTY_LIST_TOKEN)).otherwise(stripped)


def tokenize(c) -> Column:
    """Lower-case tokens of a code list in order, repeats kept, empty pieces dropped."""
    return F.array_remove(F.split(F.lower(default_empty_list(c)), ","), "")


def token_counts(tokens) -> Column:
    """Distinct tokens of an array with their number of occurrences, as structs.

    Works inside the row, so counting needs no shuffle.
    """
    tokens = _col(tokens)
    return F.transform(
        F.array_distinct(tokens),
        lambda t: F.struct(
            t.alias("token"),
            F.size(F.filter(tokens, lambda x: x == t)).cast("long").alias("count"),
        ),
    )
