"""Cleaning a corpus for language-model training, from raw documents to token ids.

Each stage reads what the stage before it stored, and its decisions take effect: toxic documents go,
one document of each near-duplicate group stays, documents with benchmark passages go, personal data
is masked, and the remaining texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysense.llm import decontaminate, personal_data, simhash, toxicity, unigram
from staysense.llm.tables import corpus_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, corpus_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.without_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal_data.without_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    tokenizer = unigram.UnigramTokenizer.load(unigram.tokenizer_path())
    return unigram.encode_documents(docs, tokenizer, ["doc_id"]).select("doc.doc_id", "token_ids", "restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the result has the token ids of each document kept."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
