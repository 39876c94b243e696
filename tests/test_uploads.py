"""Uploaded extract files merged into the curated table. All records are made up for the test."""

import os
from datetime import datetime

import pytest

from staysense.plans import uploads, upsert
from staysense.schema import EXTRACT_COLUMNS, STAY_RECORDS_SCHEMA

HEADER = ";".join(EXTRACT_COLUMNS)


def record(stay_id, days, dx="K52.7", dementia="1"):
    return f'{stay_id};{dementia};1;1;1;55;3;0;0;12.5;1.0;NA;{dx};"";;NA;;0;{days}'


@pytest.fixture()
def folder(scratch):
    files = {
        "b 1+0%20[é].csv": ["﻿" + HEADER, record(1, 20), record(2, 5), record(1, 21, dementia="NA") + "\r", "", record(9, 7, '"A;B"')],
        "a.csv": [HEADER, record(1, 99), record(3, 30), HEADER, record("NA", 4), record(4, "9.0"), record(5, 6) + ";x"],
    }
    os.makedirs(os.path.join(scratch, "in"))
    for name, lines in files.items():
        with open(os.path.join(scratch, "in", name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    return scratch


def stay(spark, rows):
    values = [{"id": i, "stay_days": d, "extract_file": f, "readmission": 0, "dementia": 1, "extracted_at": t} for i, d, f, t in rows]
    return spark.createDataFrame([tuple(v.get(n) for n in STAY_RECORDS_SCHEMA.fieldNames()) for v in values], STAY_RECORDS_SCHEMA)


def test_uploads_replace_stays_by_file_name_and_line(spark, folder):
    at = datetime(2025, 1, 1)
    curated = upsert.CuratedTable(spark, os.path.join(folder, "curated"))
    curated.merge(stay(spark, [(1, 3, "x", at), (7, 8, "x", at)]), "x")
    log = uploads.UploadLog(spark, os.path.join(folder, "log"))
    assert uploads.with_uploads(curated.current(), log).count() == 2
    assert log.load(os.path.join(folder, "in")) == ["a.csv", "b 1+0%20[é].csv"]
    merged = {r.id: r for r in uploads.with_uploads(curated.current(), log).collect()}
    later = "b 1+0%20[é].csv"
    assert {i: (r.stay_days, r.source) for i, r in merged.items()} == {1: (21, later), 2: (5, later), 3: (30, "a.csv"), 7: (8, "x"), 9: (7, later)}
    assert merged[1].dementia is None and merged[9].dx_primary == "A;B" and merged[3].dx_secondary == ""
    bad = {(r.file_name, r.line_no): r.reason for r in log.records().where("outcome = 'quarantine'").collect()}
    assert bad == {("a.csv", 4): "bad_id", ("a.csv", 5): "bad_id", ("a.csv", 6): "bad_value", ("a.csv", 7): "field_count"}


def test_loading_again_changes_nothing_and_late_files_keep_their_order(spark, folder):
    log = uploads.UploadLog(spark, os.path.join(folder, "log"))
    log.load(os.path.join(folder, "in"))
    before = sorted(map(str, log.latest().collect()))
    again = uploads.UploadLog(spark, os.path.join(folder, "log"))
    assert again.load(os.path.join(folder, "in")) == []
    with open(os.path.join(folder, "in", "a0.csv"), "w") as f:
        f.write(f"{HEADER}\n{record(1, 50)}\n{record(3, 51)}\n")
    assert sorted(map(str, again.latest().collect())) == before
    assert again.load(os.path.join(folder, "in")) == ["a0.csv"]
    assert {r.id: r.upload.stay_days for r in again.latest().collect()} == {1: 21, 2: 5, 3: 51, 9: 7}


def test_lines_of_files_read_in_parts_are_numbered(spark, scratch):
    lines = [f"line {i}" for i in range(3000)]
    for name in ("one.csv", "two.csv"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = uploads.upload_lines(spark, scratch, ["one.csv", "two.csv"], os.path.join(scratch, "work")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_name, r.line_no, r.line) for r in found) == sorted((n, i + 1, t) for n in ("one.csv", "two.csv") for i, t in enumerate(lines))
