"""Curated upsert: current version per id, replay is a no-op, batch order does not matter."""

import os

from pyspark.sql import functions as F

from staysense.plans import upsert
from staysense.sources import tables
from tests.conftest import data_root
from tests.frames import assert_same, duck


def test_upsert_gives_latest_version_and_ignores_replays(spark, scratch):
    tables_dir = os.path.join(data_root(), "odd")
    stays = tables.stay_records(spark, tables_dir)
    files = upsert.extract_batches(stays)[:40]
    subset = stays.where(F.col("extract_file").isin(files))
    forward = upsert.CuratedTable(spark, os.path.join(scratch, "fwd"))
    for name in files:
        assert forward.merge(subset.where(F.col("extract_file") == name), name)
    assert not forward.merge(subset.where(F.col("extract_file") == files[0]), files[0])
    backward = upsert.CuratedTable(spark, os.path.join(scratch, "bwd"))
    for name in reversed(files):
        backward.merge(subset.where(F.col("extract_file") == name), name)
    a = {r.id: tuple(r) for r in forward.current().collect()}
    b = {r.id: tuple(r) for r in backward.current().collect()}
    assert a.keys() == b.keys()
    assert all(str(a[k]) == str(b[k]) for k in a)
    resumed = upsert.CuratedTable(spark, os.path.join(scratch, "fwd"))
    assert resumed.merged == set(files) and not resumed.merge(subset.where(F.col("extract_file") == files[1]), files[1])
    last = subset.agg(F.max("extracted_at")).first()[0]
    assert forward.last_merged_at() == last


def test_full_upsert_matches_sql(spark, scratch):
    tables_dir = os.path.join(data_root(), "sf0.001")
    got = upsert.stay_upsert(spark, tables_dir, os.path.join(scratch, "t"))
    assert_same(got, duck(tables_dir), upsert.STAY_UPSERT_SQL, ["id"])


def test_compaction_keeps_the_table(spark, scratch):
    tables_dir = os.path.join(data_root(), "odd")
    stays = tables.stay_records(spark, tables_dir)
    files = upsert.extract_batches(stays)[:30]
    plain = upsert.CuratedTable(spark, os.path.join(scratch, "plain"))
    compacted = upsert.CuratedTable(spark, os.path.join(scratch, "compacted"))
    for i, name in enumerate(files):
        batch = stays.where(F.col("extract_file") == name)
        plain.merge(batch, name)
        compacted.merge(batch, name)
        if i in (9, 19):
            compacted.compact()
    a = {r.id: str(tuple(r)) for r in plain.current().collect()}
    b = {r.id: str(tuple(r)) for r in compacted.current().collect()}
    assert a == b


def test_empty_batches_half_written_batches_and_repeated_compaction(spark, scratch):
    stays = tables.stay_records(spark, os.path.join(data_root(), "sf0.001"))
    where = os.path.join(scratch, "t")
    table = upsert.CuratedTable(spark, where)
    assert table.current().count() == 0 and table.merge(stays.limit(0), "empty")
    stays.write.parquet(os.path.join(where, "batches", "00000002-stopped"))
    reopened = upsert.CuratedTable(spark, where)
    assert not reopened.merge(stays.limit(0), "empty") and reopened.current().count() == 0
    assert reopened.merge(stays.where("id % 50 = 0"), "some")
    assert reopened.compact().endswith(os.path.basename(reopened.compact()))
    expected = stays.where("id % 50 = 0").select("id").distinct().count()
    assert upsert.CuratedTable(spark, where).current().count() == expected


def test_extract_files_with_odd_names_keep_their_stays(spark, scratch):
    stays = tables.stay_records(spark, os.path.join(data_root(), "sf0.001")).where("id % 3 = 0").drop("extract_file")
    names = F.array(*map(F.lit, ["", " ", "a/b", "a%2Fb", "x=1"]), F.lit(None))
    named = stays.withColumn("extract_file", names[(F.col("id") % 6).cast("int")]).select(*tables.STAY_RECORDS_SCHEMA.fieldNames())
    where = os.path.join(scratch, "tables")
    named.write.parquet(tables.table_path(where, "stay_records"))
    expected = sorted(str(tuple(r)) for r in upsert.versions.current_versions(named).select(*named.columns).collect())
    for job in (upsert.stay_upsert, upsert.compacted_stays):
        assert sorted(str(tuple(r)) for r in job(spark, where).collect()) == expected


def test_backlog_equals_single_merges_and_survives_compaction(spark, scratch):
    stays = tables.stay_records(spark, os.path.join(data_root(), "odd"))
    files = upsert.extract_batches(stays)
    table = upsert.CuratedTable(spark, os.path.join(scratch, "t"))
    assert table.merge(stays.where(F.col("extract_file") == files[3]), files[3])
    assert table.merge_backlog(stays, files[:9]) == 8
    first = table.compact()
    assert table.merge_backlog(stays, files) == len(files) - 9 and table.merge_backlog(stays, files) == 0
    reopened = upsert.CuratedTable(spark, os.path.join(scratch, "t"))
    assert reopened.merged == set(files) and not reopened.merge(stays, files[0])
    assert reopened.compact() != first and reopened.merge(stays.limit(0), "empty")
    got = spark.read.schema(tables.STAY_RECORDS_SCHEMA).parquet(reopened.compact())
    assert_same(got, duck(os.path.join(data_root(), "odd")), upsert.STAY_UPSERT_SQL, ["id"])
    assert reopened.last_merged_at() == stays.agg(F.max("extracted_at")).first()[0]
