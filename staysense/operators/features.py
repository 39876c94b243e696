"""Feature stages: one-hot blocks, code-list vocabularies, count vectors and assembly.

The feature vector of a stay is, in order: twelve one-hot blocks (seven bucketed
predictors, readmission and four recoded indicators, each dropping its highest
category), then one token-count block per code list. The fitted state is small and
bounded: one category count per one-hot column and at most ``vocab_size`` tokens per
list. Encoding runs map-side through Spark ML transformers (the vocabulary is
broadcast by ``CountVectorizerModel``), so building features needs no shuffle once the
state is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysense.functions import codes
from staysense.functions.buckets import bucket_column, bucket_metadata, fill_missing, stay_class
from staysense.operators import linear
from staysense.operators.prepare import recoded_indicators
from staysense.schema import (
    BUCKET_SPLITS,
    BUCKETED_PREDICTORS,
    INDICATORS,
    KEY,
    LIST_COLUMNS,
    ONE_HOT_COLUMNS,
    TARGET,
    VOCAB_SIZE,
)

# Category counts of the fixed layout used by saved models: bucket counts, then
# readmission 0/1 and indicators 0/1/2.
SAVED_LAYOUT_SIZES = [len(BUCKET_SPLITS[c]) + 2 for c in BUCKETED_PREDICTORS] + [2] + [3] * len(INDICATORS)


def category_col(name: str) -> str:
    return f"{name}_bucket" if name in BUCKETED_PREDICTORS else f"{name}_cat"


def onehot_col(name: str) -> str:
    return f"{name}_vec"


def tokens_col(name: str) -> str:
    return f"{name}_tokens"


def counts_col(name: str) -> str:
    return f"{name}_counts"


def feature_inputs(cohort: DataFrame, fixed_sizes: list[int] | None = None, extra=()) -> DataFrame:
    """Encoder inputs per stay: id, label, twelve categories and five token arrays.

    Bucket columns carry their bucket count as ML metadata, so the encoder never scans
    for them. With ``fixed_sizes`` every category column carries the given count.
    """
    cols: list[Column] = [F.col(KEY)]
    if TARGET in cohort.columns:
        cols.append(stay_class(TARGET).cast("double").alias("label"))
    recoded = recoded_indicators()
    for i, name in enumerate(ONE_HOT_COLUMNS):
        if name in BUCKETED_PREDICTORS:
            c = bucket_column(fill_missing(F.col(name), cohort.schema[name].dataType), name)
        elif name == "readmission":
            c = F.col(name).cast("double").alias(category_col(name))
        else:
            c = recoded[name].cast("double").alias(category_col(name))
        if fixed_sizes is not None:
            c = c.alias(category_col(name), metadata=bucket_metadata(category_col(name), fixed_sizes[i]))
        cols.append(c)
    for name in LIST_COLUMNS:
        cols.append(codes.tokenize(name).alias(tokens_col(name)))
    cols += [F.col(c) for c in extra]
    return cohort.select(*cols)


def top_vocabulary(cohort: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Per list, the ``vocab_size`` most frequent tokens (count desc, token asc).

    Tokens are counted for whole batches of rows, then summed; the ranking window is limited per partition before
    its shuffle (Spark's window group limit), so a list ships at most ``vocab_size``
    rows per map task to the final ranking.
    """
    tokens = cohort.select(*[codes.tokenize(name).alias(name) for name in LIST_COLUMNS])
    counts = tokens.mapInArrow(_batch_counts, "list_name string, token string, occurrences long")
    return vocabulary_from_counts(counts.groupBy("list_name", "token").agg(F.sum("occurrences").alias("occurrences")), vocab_size)


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs in each list column of a batch."""
    for batch in batches:
        for name, lists in zip(batch.schema.names, batch.columns):
            token, n = lists.flatten().value_counts().flatten()
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), token, n], ["list_name", "token", "occurrences"])


def vocabulary_from_counts(freq: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    w = Window.partitionBy("list_name").orderBy(F.desc("occurrences"), F.asc("token"))
    ranked = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= vocab_size)
    return ranked.select(
        "list_name",
        (F.col("rank") - 1).cast("int").alias("slot"),
        "token",
        F.col("occurrences").cast("long"),
    )


def collect_vocabularies(vocab: DataFrame, vocab_size: int | None = VOCAB_SIZE) -> dict[str, list[str]]:
    """Vocabulary tables (list_name, slot, token) as token lists in slot order.

    The result is model state bounded by the vocabulary size per list.
    """
    if vocab_size is not None:
        vocab = vocab.where(F.col("slot") < vocab_size)
    rows = vocab.select("list_name", "slot", "token").dropDuplicates(["list_name", "slot"]).collect()
    out: dict[str, list[tuple[int, str]]] = {c: [] for c in LIST_COLUMNS}
    for r in rows:
        out.setdefault(r["list_name"], []).append((r["slot"], r["token"]))
    result = {}
    for name, pairs in out.items():
        pairs.sort()
        if [s for s, _ in pairs] != list(range(len(pairs))):
            raise ValueError(f"vocabulary slots of {name} are not 0..n-1")
        result[name] = [t for _, t in pairs]
    return result


@dataclass
class FeatureLayout:
    """Fitted feature state: category counts of the one-hot columns and vocabularies."""

    category_sizes: list[int]
    vocabularies: dict[str, list[str]] = field(default_factory=dict)

    def blocks(self) -> list[tuple[str, str, int, int]]:
        """(block, kind, width, first_slot) in layout order."""
        out, start = [], 0
        for name, m in zip(ONE_HOT_COLUMNS, self.category_sizes):
            width = max(int(m) - 1, 0)
            out.append((name, "one_hot", width, start))
            start += width
        for name in LIST_COLUMNS:
            width = len(self.vocabularies.get(name, []))
            out.append((name, "count", width, start))
            start += width
        return out

    @property
    def width(self) -> int:
        name, kind, width, start = self.blocks()[-1]
        return start + width


def fit_features(inputs: DataFrame, vocabularies: dict[str, list[str]]) -> tuple[PipelineModel, FeatureLayout]:
    """Fit the one-hot encoder on ``inputs`` and assemble a feature pipeline.

    Columns without size metadata (readmission, indicators) take max + 1 from the data;
    a negative category makes the fit fail, as the encoder requires.
    """
    encoder = OneHotEncoder(
        inputCols=[category_col(c) for c in ONE_HOT_COLUMNS],
        outputCols=[onehot_col(c) for c in ONE_HOT_COLUMNS],
        dropLast=True,
        handleInvalid="error",
    )
    encoder_model = encoder.fit(inputs)
    stages = [encoder_model]
    vector_cols = [onehot_col(c) for c in ONE_HOT_COLUMNS]
    for name in LIST_COLUMNS:
        vocab = vocabularies.get(name, [])
        if vocab:
            stages.append(
                CountVectorizerModel.from_vocabulary(vocab, inputCol=tokens_col(name), outputCol=counts_col(name))
            )
            vector_cols.append(counts_col(name))
    stages.append(VectorAssembler(inputCols=vector_cols, outputCol="features", handleInvalid="error"))
    layout = FeatureLayout(list(encoder_model.categorySizes), vocabularies)
    return PipelineModel(stages=stages), layout


def vectors(layout: FeatureLayout) -> Column:
    """The feature vector of each row of ``feature_inputs``, encoded for whole batches of rows at a time.

    It is the vector that the fitted pipeline assembles, without a vector for each column in between.
    """
    blocks, width = layout.blocks(), layout.width
    vocabularies = {name: pa.array(tokens, pa.string()) for name, tokens in layout.vocabularies.items()}

    @F.arrow_udf(VectorUDT())
    def of_rows(*columns: pa.Array) -> pa.Array:
        n, places = len(columns[0]), []
        for column, (name, kind, size, start) in zip(columns, blocks):
            if kind == "one_hot":
                row, slot = np.arange(n), column.to_numpy(zero_copy_only=False)
                if not ((slot >= 0) & (slot <= size)).all():
                    raise ValueError(f"{name} has a category outside 0 to {size}")
            elif size:
                row = np.repeat(np.arange(n), np.diff(column.offsets.to_numpy()))
                slot = pc.fill_null(pc.index_in(column.flatten(), value_set=vocabularies[name]), size).to_numpy()
            else:
                continue
            known = slot < size
            places.append(row[known] * width + start + slot[known].astype(np.int64))
        place, counts = np.unique(np.concatenate(places), return_counts=True)
        return linear.sparse(n, width, place // width, place % width, counts)

    return of_rows(*(category_col(c) for c in ONE_HOT_COLUMNS), *(tokens_col(c) for c in LIST_COLUMNS))


def sparse_slots(vec) -> tuple[Column, Column]:
    """Non-zero positions (ascending) and values of a vector column, as arrays."""
    u = F.unwrap_udt(F.col(vec) if isinstance(vec, str) else vec)
    dense_slots = F.filter(F.sequence(F.lit(0), u["size"] - 1), lambda i: F.element_at(u["values"], i + 1) != 0)
    slots = F.when(u["type"] == 0, u["indices"]).otherwise(
        F.when(u["size"] > 0, dense_slots).otherwise(F.array().cast("array<int>"))
    )
    vals = F.when(u["type"] == 0, u["values"]).otherwise(F.filter(u["values"], lambda v: v != 0))
    return slots.cast("array<int>"), vals.cast("array<double>")


def vector_width(vec) -> Column:
    return F.unwrap_udt(F.col(vec) if isinstance(vec, str) else vec)["size"]


def one_hot_long(inputs: DataFrame, layout: FeatureLayout) -> DataFrame:
    """One row per stay and encoded column: category, block width and hot slot."""
    entries = []
    for name, m in zip(ONE_HOT_COLUMNS, layout.category_sizes):
        cat = F.col(category_col(name)).cast("int")
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                cat.alias("category"),
                F.lit(int(m) - 1).alias("width"),
                F.when(cat < int(m) - 1, cat).alias("hot_slot"),
            )
        )
    return inputs.select(KEY, F.explode(F.array(*entries)).alias("e")).select(KEY, "e.*")


def assembled_rows(model: PipelineModel, inputs: DataFrame, keep=("label",)) -> DataFrame:
    """(id, label, width, slots, vals) per stay from a fitted feature pipeline."""
    feats = model.transform(inputs)
    slots, vals = sparse_slots("features")
    cols = [KEY] + [c for c in keep if c in feats.columns]
    return feats.select(*cols, vector_width("features").cast("int").alias("width"), slots.alias("slots"), vals.alias("vals"))


def list_vectors_long(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """(id, list_name, slots, counts) per stay and list from the fitted count vectors."""
    feats = model.transform(inputs)
    entries = []
    for name in LIST_COLUMNS:
        if counts_col(name) in feats.columns:
            s, v = sparse_slots(counts_col(name))
        else:
            s, v = F.array().cast("array<int>"), F.array().cast("array<double>")
        entries.append(F.struct(F.lit(name).alias("list_name"), s.alias("slots"), v.alias("counts")))
    return feats.select(KEY, F.explode(F.array(*entries)).alias("e")).select(KEY, "e.*")


def fitted_layout_frame(spark, layout: FeatureLayout) -> DataFrame:
    """The fitted layout as rows (position, block, kind, width, first_slot)."""
    rows = [(i + 1, b, k, w, s) for i, (b, k, w, s) in enumerate(layout.blocks())]
    return spark.createDataFrame(rows, "position int, block string, kind string, width int, first_slot int")


def vocabulary_frame(spark, vocabularies: dict[str, list[str]]) -> DataFrame:
    rows = [(name, i, t) for name, toks in vocabularies.items() for i, t in enumerate(toks)]
    return spark.createDataFrame(rows, "list_name string, slot int, token string")


def fit_cohort_features(cohort: DataFrame, vocab_size: int = VOCAB_SIZE):
    """Fit encoders and vocabularies on the cohort: (inputs, pipeline, layout, vocab table)."""
    inputs = feature_inputs(cohort)
    vocab = top_vocabulary(cohort, vocab_size)
    vocabularies = collect_vocabularies(vocab, vocab_size)
    model, layout = fit_features(inputs, vocabularies)
    return inputs, model, layout, vocab


def standard_scale_stats(features: DataFrame, width: int) -> DataFrame:
    """Per slot mean and sample standard deviation over all rows, zeros included."""
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.stat import Summarizer

    stats = features.select(Summarizer.metrics("mean", "std").summary(F.col("features")).alias("s"))
    arrays = stats.select(
        vector_to_array(F.col("s.mean")).alias("mean"), vector_to_array(F.col("s.std")).alias("std")
    )
    return arrays.select(
        F.posexplode(F.arrays_zip("mean", "std")).alias("slot", "m")
    ).select(F.col("slot").cast("int"), F.col("m.mean").alias("mean"), F.coalesce(F.col("m.std"), F.lit(0.0)).alias("std"))
