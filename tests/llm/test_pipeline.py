"""The cleaning pipeline over a small corpus, stage by stage. All texts are made up for the test."""

import os

import numpy as np

import corpus_pipeline
from staysense.llm import unigram
from staysense.llm.tables import stored

RNG = np.random.default_rng(8)
WORDS = ["".join(RNG.choice(list("abcdefghijklmnoprstu"), RNG.integers(3, 9))) for _ in range(400)]


def prose(n, *more):
    return " ".join(RNG.permutation([*RNG.choice(WORDS, n), *more]))


def test_every_stage_takes_effect(spark, scratch):
    question = prose(15)
    texts = {i: prose(60) for i in range(120)} | {i: prose(50, *["grubvile", "vilegrub"] * 5) for i in range(200, 230)}
    texts |= {400: texts[1], 401: texts[1], 402: f"{prose(30)} {question} {prose(30)}", 403: prose(40) + " write to a.b@mail.example " + prose(5), 404: None, 405: ""}
    rows = [(i, t, "en", "s", len(t or ""), "kept") for i, t in texts.items()] + [(403, texts[403], "en", "s", 0, "kept")]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string"),
        "labels": spark.createDataFrame([(i, 1, int(i >= 200)) for i in texts if i < 228], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    docs, left = tables["documents"], []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, scratch), "pipeline_test")
        left.append(docs)
        assert name == "encoding" or docs.columns == tables["documents"].columns
    ids = [sorted(r.doc_id for r in d.select("doc_id").collect()) for d in left]
    clean = {*range(120), *range(400, 406)}
    assert set(ids[0]) == clean and len(ids[0]) == len(clean) + 1
    assert set(ids[1]) == clean - {400, 401, 405} and len(ids[1]) == len(set(ids[1]))
    assert set(ids[2]) == set(ids[1]) - {402} and ids[3] == ids[4] == ids[2]
    masked = {r.doc_id: r.text for r in left[3].collect()}
    assert masked[403] == texts[403].replace("a.b@mail.example", "[EMAIL]") and masked[404] is None
    tokenizer = unigram.UnigramTokenizer.load(unigram.tokenizer_path())
    assert {r.doc_id: r.text for r in unigram.decode_documents(left[4], tokenizer).collect()} == masked
    assert corpus_pipeline.run(spark, scratch).count() == len(ids[4])
