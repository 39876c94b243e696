"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (or embeddings) and the report
that applies it to a folder of tables: secret scanning, repeated-passage removal, sharding,
subword encoding, personal data, exact vector search, near-duplicate groups, benchmark
decontamination, sequence packing and toxicity.
"""
