"""Finding secrets in texts with column expressions only.

Three kinds are found by pattern: assigned passwords and tokens, access keys, and long
hexadecimal strings. A fourth kind, ``entropy``, covers secrets without a known form: a window
slides over each long unbroken string, its character counts change by one character in and one
out, and the string is reported when some window's Shannon entropy reaches the threshold of the
string's character class. Strings on the allow-list, and those inside a span found by pattern,
are left out.

Spans count code points from 0 and exclude their end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.llm.tables import corpus_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")
LEAST_VALUE = 12

WINDOW = 20
ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"
SPANS = "array<struct<start:int,kind:int,end:int>>"
#: Spans that are gathered together.
PART = 64
#: Bits of a character's count in a window, and counts in one integer.
BITS, PACKED = 5, 10
#: Character classes, tried in order, with the entropy in bits that a window must reach.
#: Letters of one case reach 3.75 in three of four random strings of 32, and in few long plain words.
CLASSES = (
    ("^[0-9]+$", 4.0),
    ("^([0-9a-f]+|[0-9A-F]+)$", 3.0),
    ("^([a-z]+|[A-Z]+)$", 3.75),
    ("^[A-Za-z]+$", 4.1),
    ("", 3.75),
)
#: Strings that look random but are no secrets: identifiers in UUID form, placeholders, sequences.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|changeme|your[_-]",
    r"(?i)abcdefgh|01234567|12345678",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _gathered(items: Column, carried: Column, step: Callable[[Column, Column], tuple[Column, Column]], rest: Callable[[Column], Column]) -> Column:
    """The spans that a walk over ``items`` gives, and at its end the ``rest``.

    ``step`` takes what is carried along and an item; it gives what is carried on, and an array of spans.
    They are gathered in parts, so that no growing array is copied at every step.
    """
    none = F.array().cast(SPANS)

    def one(state: Column, item: Column) -> Column:
        carry, spans = step(state["carry"], item)
        return F.struct(carry.alias("carry"), F.concat(state["spans"], spans).alias("spans"))

    def part(state: Column, k: Column) -> Column:
        walked = F.aggregate(F.slice(state["items"], k * PART + 1, PART), F.struct(state["carry"].alias("carry"), none.alias("spans")), one)
        return _let(walked, lambda w: F.struct(state["items"].alias("items"), w["carry"].alias("carry"), F.concat(state["parts"], F.array(w["spans"])).alias("parts")))

    def whole(items: Column) -> Column:
        start = F.struct(items.alias("items"), carried.alias("carry"), F.array().cast(f"array<{SPANS}>").alias("parts"))
        parts = F.sequence(F.lit(0), F.floor(F.size(items) / PART).cast("int"))
        return F.aggregate(parts, start, part, lambda state: F.concat(F.flatten(state["parts"]), rest(state["carry"])))

    return _let(items, whole)


def _spans(text: Column, pattern: str, kind: str, valid: Callable[[Column], Column]) -> Column:
    """``(start, kind, end)`` of the leftmost matches that are ``valid``; ``kind`` is its place in ``KINDS``."""
    none = F.array().cast(SPANS)

    def step(at: Column, m: Column) -> tuple[Column, Column]:
        start = at + F.length(m["gap"])
        end = start + F.length(m["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return end, F.when(valid(m["match"]), F.array(span)).otherwise(none)

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text after the last match is paired with null and gives no span.
    steps = F.filter(F.zip_with(F.split(text, pattern, -1), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match"))), lambda m: m["match"].isNotNull())
    return F.when(text.rlike(pattern), _gathered(steps, F.lit(0), step, lambda at: none)).otherwise(none)


def window_entropy(string: Column, window: int = WINDOW, enough: Column | None = None) -> Column:
    """The highest Shannon entropy, in bits, of a window of ``string``; 0 if it is shorter than a window.

    Each character is paired with the one that leaves the window as it enters. The window's counts are
    packed into a few integers, so that a step changes two of them. With ``enough`` bits reached, the
    rest of the string is passed over.
    """
    characters = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    entering = F.filter(characters, lambda c: c >= 0)
    leaving = F.slice(F.concat(F.array_repeat(F.lit(-1), window), entering), 1, F.size(entering))
    steps = F.zip_with(entering, leaving, lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    packs = F.array_repeat(F.lit(0).cast("long"), -(-len(ALPHABET) // PACKED))
    # What a step needs is in its arguments; an expression over the string would be worked out at every step.
    goal = (F.lit(float("inf")) if enough is None else enough).alias("enough")
    start = F.struct(packs.alias("counts"), F.lit(0).alias("at"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"), goal)
    place = lambda c: F.floor(c / PACKED).cast("int")
    unit = lambda c: F.element_at(F.array(*[F.lit(1 << BITS * k) for k in range(PACKED)]).cast("array<long>"), c % PACKED + 1)
    count = lambda counts, c: (F.floor(F.get(counts, place(c)) / unit(c)) % (1 << BITS)).cast("int")

    def step(state: Column, c: Column) -> Column:
        full = c["old"] >= 0
        left = F.when(full, count(state["counts"], c["old"])).otherwise(0)
        met = count(state["counts"], c["new"]) - F.when(c["old"] == c["new"], 1).otherwise(0)
        total = state["sum"] - F.when(full, F.get(weight, left) - F.get(weight, left - 1)).otherwise(0.0)
        total = total + F.get(weight, met + 1) - F.get(weight, met)
        change = lambda n, i: n + F.when(i == place(c["new"]), unit(c["new"])).otherwise(0) - F.when(full & (i == place(c["old"])), unit(c["old"])).otherwise(0)
        entropy = F.when(state["at"] >= window - 1, math.log2(window) - total / window).otherwise(0.0)
        moved = F.struct(
            F.transform(state["counts"], change).alias("counts"), (state["at"] + 1).alias("at"), total.alias("sum"), F.greatest(state["best"], entropy).alias("best"), state["enough"].alias("enough")
        )
        return F.when(state["best"] >= state["enough"], state).otherwise(moved)

    return F.aggregate(steps, start, step, lambda state: state["best"])


def looks_random(string: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a window of ``string`` reaches the entropy of its character class, and no allow-list entry matches."""
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(string.rlike(pattern), bits).otherwise(least)
    suppressed = F.lit(False)
    for pattern in allowed:
        suppressed = suppressed | string.rlike(pattern)
    return ~suppressed & (window_entropy(string, enough=least) >= least)


def _apart(random: Column, base: Column) -> Column:
    """The spans of ``random`` that don't overlap any of ``base``, in one walk over all of them by start.

    The last one met is held back until a span shows that nothing overlaps its end.
    """
    none = F.array().cast(SPANS)

    def step(held: Column, span: Column) -> tuple[Column, Column]:
        is_random, taken = span["kind"] == KINDS.index("entropy"), held["reach"] > span["start"]
        last = F.when(is_random & taken, held["last"]).when(is_random, F.array(span)).otherwise(F.filter(held["last"], lambda s: s["end"] <= span["start"]))
        reach = F.when(is_random, held["reach"]).otherwise(F.greatest(held["reach"], span["end"]))
        return F.struct(reach.alias("reach"), last.alias("last")), F.when(is_random & ~taken, held["last"]).otherwise(none)

    start = F.struct(F.lit(0).alias("reach"), none.alias("last"))
    walked = _gathered(F.array_sort(F.concat(base, random)), start, step, lambda held: held["last"])
    return F.when(F.size(random) > 0, walked).otherwise(random)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans of every document.

    Spans are sorted by start, then kind. A null or empty text has none. Repeated rows stay
    repeated; further columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    value = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= LEAST_VALUE
    always = lambda m: F.lit(True)
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.array_sort(
            F.concat(
                _spans(F.col("text"), ASSIGN, "assign", value),
                _spans(F.col("text"), ACCESS, "access", always),
                _spans(F.col("text"), HEX, "hex", always),
            )
        ).alias("base"),
        _spans(F.col("text"), CANDIDATE, "entropy", lambda m: looks_random(m, allowed)).alias("random"),
    )
    return found.select("doc_id", "base", _apart(F.col("random"), F.col("base")).alias("added"))


def written(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document, with a digest of those found by pattern."""
    found = find_secrets(corpus_table(spark, tables_dir, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    return found.select(
        "doc_id",
        *[count(k) for k in KINDS[:3]],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", "added"))).alias("spans"),
        F.size("added").cast("long").alias("n_entropy"),
    )
