"""Finding personal data by weak supervision.

Mail addresses, network addresses, payment cards and international phone numbers are found by fixed
patterns and always reported. Looser candidates (numbers that may be phones or identity numbers,
account numbers, disguised mail addresses, names of persons, street addresses) are judged by labelers that may vote for, against, or
not at all: strict patterns, gazetteers of codes, domains, first names and kinds of streets, and cue words in the context.

Expectation-maximisation over the counts of all vote combinations estimates how reliable each
labeler is, and with it the probability that each kind of candidate is personal data. These
probabilities train a logistic classifier on the candidates' features, which makes the final
decision. Votes and features have few distinct combinations, so the driver sees their counts only.

Spans count code points from 0 and exclude their end.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from staysense.llm.tables import corpus_table, stored, with_findings

KINDS = ("email", "ip", "card", "phone", "number", "account", "mail", "person", "address")
BASE = 4

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![\w-]|\.[0-9])")
ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
MAIL = re.compile(r"(?i)[a-z0-9._-]+ ?[(\[]at[)\]] ?[a-z0-9-]+(?: ?(?:[(\[]dot[)\]]|\.) ?[a-z0-9-]+)+")
NAME = r"[^\W\d_a-z][^\W\d_A-Z]{1,20}"
PERSON = re.compile(rf"(?:(?:Mr|Mrs|Ms|Miss|Dr|Prof)\.? {NAME}(?: [A-Z]\.)?(?: {NAME}){{0,2}}|{NAME}(?: [A-Z]\.)?(?: {NAME}){{1,2}})\b")
ADDRESS = re.compile(r"[0-9](?<![\w.,-][0-9])[0-9]{0,4}[A-Za-z]?(?: [A-Z][a-z]{1,20}){1,4}\b\.?(?:, (?:Apt|Unit|Suite) [0-9]{1,4}\b)?")

STRICT_NUMBER = re.compile(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
DATE = re.compile(r"(?:19|20)[0-9]{2}[ .-][0-9]{2}[ .-][0-9]{2}|[0-9]{2}[ .-][0-9]{2}[ .-](?:19|20)[0-9]{2}")
FIRST_OR_TITLE = re.compile(r"[A-Z](?<!\w[A-Z])[a-z]{1,11}\b(?=\.? [^\W\d_a-z])")
TITLE = re.compile(r"(?:Mr|Mrs|Ms|Miss|Dr|Prof)\b")
#: Gazetteers: codes of countries that use account numbers of this form, common mail domains, kinds of streets,
#: common first names of several countries, and capitalised words that follow each other without being names.
ACCOUNT_COUNTRIES = frozenset("AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE SK".split())
MAIL_NAMES = ("mail", "outlook", "hotmail", "yahoo", "proton", "icloud", "gmx", "example")
STREETS = frozenset("Street St Road Rd Avenue Ave Lane Ln Drive Dr Boulevard Blvd Court Ct Square Terrace Way Close Crescent Highway".split())
FIRST_NAMES = frozenset(
    """Aisha Alexander Ali Alice Amanda Amy Ana Andrea Andrew Angela Anna Anne Anthony Antonio Barbara Benjamin Brian Carlos Carol
    Catherine Charles Christine Christopher Claudia Daniel David Deborah Diana Donald Dorothy Edward Elena Elizabeth Emily Emma
    Eric Fatima Francesco Frank Gary George Giulia Hannah Hans Hassan Helen Ibrahim Ines Ingrid Ivan Jacob James Jane Jason Javier
    Jean Jennifer Jessica Joan John Jonathan Jorge Jose Joseph Joshua Juan Julia Karen Katarzyna Kenji Kenneth Kevin Klaus Laura
    Lars Linda Lisa Lucas Luis Maria Marie Mary Matthew Mehmet Melissa Michael Michelle Miguel Mohammed Nancy Nicholas Nicole
    Olga Oliver Omar Pamela Patricia Patrick Paul Pedro Peter Pierre Priya Rachel Raj Rebecca Richard Robert Ronald Ruth Ryan
    Samuel Sandra Sarah Scott Sofia Sophie Stefan Stephanie Stephen Steven Susan Thomas Timothy Ursula Victoria William Yuki""".split()
)
NO_NAMES = frozenset("The This That These And For From With New North South East West United Street Road Avenue University Company".split())
TOLL_CODES = frozenset(("800", "888", "877", "866", "900"))
FOR_CUES = re.compile(r"(?i)\b(?:call|phone|tel|telephone|mobile|cell|fax|contact|dear|name|patient|signed|born|lives|address|ssn|social security|iban|account|mail|e-mail|reach)\b")
AGAINST_CUES = re.compile(r"(?i)\b(?:isbn|issn|version|order|invoice|page|pages|figure|table|serial|part|model|patent|lines?)\b")
CONTEXT = 32

FOUND = StructType([StructField(n, IntegerType()) for n in ("kind", "start", "end")] + [StructField(n, StringType()) for n in ("votes", "features")])


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """The leftmost matches of ``EMAIL``, found from each @ outwards rather than from each word."""
    spans, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and LOCAL_PART.match(text, start - 1, start):
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            spans.append(match.span())
            after = match.end()
        at = text.find("@", max(at + 1, after))
    return spans


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of what the fixed patterns find, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def names(text: str) -> list[tuple[int, int, int]]:
    """Runs of capitalised words from a title or a known first name on."""
    spans, after = [], 0
    for m in FIRST_OR_TITLE.finditer(text):
        whole = PERSON.match(text, m.start()) if m.start() >= after and (m[0] in FIRST_NAMES or TITLE.fullmatch(m[0])) else None
        if whole:
            spans.append((7, *whole.span()))
            after = whole.end()
    return spans


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    found = [(4, *m.span()) for m in NUMBER.finditer(text) if 7 <= sum(c.isdigit() for c in m[0]) <= 12]
    found += [(5, *m.span()) for m in ACCOUNT.finditer(text)]
    if "at)" in text.lower() or "at]" in text.lower():
        found += [(6, *m.span()) for m in MAIL.finditer(text)]
    streets = [m.span() for m in ADDRESS.finditer(text) if STREETS & set(re.findall("[A-Za-z]+", m[0])[1:])]
    return found + [(8, *span) for span in streets]


def judge(text: str, kind: int, start: int, end: int) -> tuple[str, str]:
    """The votes of the labelers (``+``, ``-`` or ``0`` each) and the classifier's features."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    vote = lambda yes, no: "+" if yes else "-" if no else "0"
    form = vote(kind < BASE or kind == 6 or bool(STRICT_NUMBER.fullmatch(span) or TITLE.match(span)) or kind == 8, bool(DATE.fullmatch(span)) or span.isdigit() and kind == 4)
    words = re.findall(r"[^\W\d_]+", span) if kind >= 7 else []
    known = {
        0: (any(n in span.lower() for n in MAIL_NAMES), False),
        1: (False, span.startswith(("0.", "127.", "255."))),
        2: (span[0] in "3456", span[0] in "0179"),
        4: (False, re.sub("[^0-9]", "", span)[:3] in TOLL_CODES),
        5: (span[:2] in ACCOUNT_COUNTRIES, span[:2] not in ACCOUNT_COUNTRIES),
        6: (any(n in span.lower() for n in MAIL_NAMES), False),
        7: (NO_NAMES.isdisjoint(words) and not FIRST_NAMES.isdisjoint(words), not NO_NAMES.isdisjoint(words)),
        8: (not STREETS.isdisjoint(words[-1:]), STREETS.isdisjoint(words)),
    }.get(kind, (True, False))
    context = vote(bool(FOR_CUES.search(before)), bool(AGAINST_CUES.search(before) or AGAINST_CUES.match(after.lstrip())))
    if kind >= 7:
        shape = vote(*known)
    else:
        shape = re.sub("[0-9]+", "9", re.sub("[A-Za-z]+", "a", span))[:8] if kind >= BASE else KINDS[kind]
    digits = sum(c.isdigit() for c in span)
    return form + vote(*known) + context, f"{KINDS[kind]}|shape {shape}|digits {min(digits, 20)}|cue {context}"


def candidates(text: str) -> list[tuple]:
    """Spans by pattern, then the looser ones that touch none of them, each with votes and features."""
    numbered = bool(re.search("[0-9@]|[(\\[][aA][tT]", text))
    base = base_spans(text) if numbered else []
    taken = sorted((s, e) for _, s, e in base)
    starts, reach = [s for s, _ in taken], [0, *accumulate((e for _, e in taken), max)]
    free = [c for c in (loose_spans(text) if numbered else []) + names(text) if reach[bisect_left(starts, c[2])] <= c[1]]
    return [(*c, *judge(text, *c)) for c in [*base, *free]]


def reliabilities(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """For each vote combination, the probability of personal data, by expectation-maximisation."""
    cast = np.array([[{"+": 0, "-": 1, "0": 2}[v] for v in combination] for combination in votes])
    lean = (cast == 0).sum(axis=1) - (cast == 1).sum(axis=1)
    p = 1 / (1 + np.exp(-2.0 * lean))
    for _ in range(rounds):
        log_odds = np.log((counts @ p + 1) / (counts @ (1 - p) + 1))
        total = np.full(len(votes), log_odds)
        for labeler in cast.T:
            yes = np.bincount(labeler, counts * p, 3) + np.array([2.0, 0.5, 1.0])
            no = np.bincount(labeler, counts * (1 - p), 3) + np.array([0.5, 2.0, 1.0])
            total += np.log(yes / yes.sum())[labeler] - np.log(no / no.sum())[labeler]
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return p


@dataclass
class SpanClassifier:
    """Logistic regression over the features of a candidate."""

    weights: dict[str, float]

    def accepts(self, features: str) -> bool:
        return sum(self.weights.get(f, 0.0) for f in ["", *features.split("|")]) > 0

    @classmethod
    def train(cls, features: list[str], share: np.ndarray, counts: np.ndarray, rounds: int = 300) -> SpanClassifier:
        names = sorted({"", *(f for row in features for f in row.split("|"))})
        place = {f: i for i, f in enumerate(names)}
        x = np.zeros((len(features), len(names)))
        for row, text in zip(x, features):
            row[[place[f] for f in ["", *text.split("|")]]] = 1
        importance, w, past = counts / counts.sum(), np.zeros(len(names)), np.full(len(names), 1e-12)
        for _ in range(rounds):
            step = x.T @ (importance * (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - share)) + 1e-5 * w
            past += step**2
            w -= 0.5 * step / np.sqrt(past)
        return cls(dict(zip(names, w.tolist())))


def _find(texts: list[bytes | None]) -> list[pa.Array]:
    rows = [[dict(zip(FOUND.names, c)) for c in candidates((t or b"").decode(errors="replace"))] for t in texts]
    kinds = {"kind": pa.int32(), "start": pa.int32(), "end": pa.int32(), "votes": pa.string(), "features": pa.string()}
    return [pa.array(rows, pa.list_(pa.struct(list(kinds.items()))))]


def find_candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """A struct ``doc`` of the ``keep`` columns, with the ``found`` candidates of each text."""
    return with_findings(docs, keep, StructType([StructField("found", ArrayType(FOUND))]), _find)


def fit(found: DataFrame) -> set[str]:
    """Train the classifier on the candidates of a whole table (column ``found``), in one pass over it.

    The result has the features of the candidates without a fixed pattern that it accepts.
    """
    counts = found.select(F.explode("found").alias("c")).groupBy("c.votes", "c.features").count().orderBy("votes", "features").collect()
    if not counts:
        return set()
    n = np.array([r["count"] for r in counts], float)
    model = SpanClassifier.train([r.features for r in counts], reliabilities([r.votes for r in counts], n), n)
    return {r.features for r in counts if KINDS.index(r.features.split("|")[0]) >= BASE and model.accepts(r.features)}


def masked(text: str, good: set[str]) -> str:
    """``text`` with its personal data replaced by the kind in brackets. Of overlapping spans the first gives the name."""
    parts, at = [], 0
    for start, end, kind in sorted((c[1], c[2], c[0]) for c in candidates(text) if c[0] < BASE or c[4] in good):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """All documents and columns, each span of personal data replaced by its kind in brackets.

    Where spans overlap, the first one names the replacement of all. Null and empty texts stay.
    """
    good = fit(find_candidates(docs, ["doc_id"]))

    def mask(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([t and masked(t.decode(errors="replace"), good) for t in texts], pa.string())]

    done = with_findings(docs, docs.columns, StructType([StructField("masked", StringType())]), mask)
    return done.select(F.col("doc").withField("text", F.coalesce("masked", "doc.text")).alias("doc")).select("doc.*")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document, with a digest of the fixed patterns' spans."""
    found = find_candidates(corpus_table(spark, tables_dir, "documents"), ["doc_id"])
    found = stored(found.select("doc.doc_id", "found"), "personal_data")
    accepted = F.filter("found", lambda c: (c["kind"] < BASE) | c["features"].isin(fit(found)))
    spans = found.select("doc_id", accepted.alias("spans"))
    names = F.array(*[F.lit(k) for k in KINDS])
    written = lambda s: F.array_join(F.transform(s, lambda c: F.concat_ws(":", F.get(names, c["kind"]), c["start"], c["end"])), ",")
    of = lambda k: F.size(F.filter("spans", lambda c: c["kind"] == k)).cast("long")
    return spans.withColumn("spans", F.array_sort("spans")).select(
        "doc_id",
        *[of(k).alias(f"n_{KINDS[k]}") for k in range(BASE)],
        F.sha2(written(F.filter("spans", lambda c: c["kind"] < BASE)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
