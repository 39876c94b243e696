"""Merging stay extracts into a curated table holding the current version of each stay.

The curated table is a log of merged batches resolved by id: a stay's current row is its row
with the latest ``extracted_at``. Merging is therefore idempotent and commutative: a replayed
batch is recognised by name and skipped, an older or repeated row never wins, and the same
batches in any order give the same table.

Each merge writes the batch to a folder of its own and then one manifest row that names it. A
batch counts from its manifest row on, so a write that stopped halfway leaves nothing behind
that a reader or the next merge could meet.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staysense.operators import versions
from staysense.schema import KEY, STAY_COLUMNS, STAY_RECORDS_SCHEMA, VERSION
from staysense.session import run_output_dir
from staysense.sources import tables

MANIFEST_SCHEMA = "merge_seq long, batch_name string, rows long, last_extracted_at timestamp, folder string"


def merged_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """One manifest row for every merged batch, empty batches included."""
    path = os.path.join(table_dir, "manifest")
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _rename(spark: SparkSession, path: str, to: str) -> None:
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(to)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"{path} could not be renamed to {to}")


def numbered(rows: DataFrame, names: Sequence[str | None], name_column: str, first: int = 1) -> tuple[DataFrame, DataFrame]:
    """``rows`` of the named batches with their ``batch`` number, and the table of numbers and names.

    Folders are named by number, since a blank name would be read back as null.
    """
    numbers = rows.sparkSession.createDataFrame(list(enumerate(names, first)), "batch long, name string")
    return rows.join(numbers, rows[name_column].eqNullSafe(numbers["name"])).drop("name"), numbers


class CuratedTable:
    """A curated stay table at ``table_dir`` that batches are merged into."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir
        done = merged_batches(spark, table_dir).select("merge_seq", "batch_name", "folder").collect()
        self.merged = {r["batch_name"] for r in done}
        self.folders = {r["merge_seq"]: r["folder"] for r in done}

    def merge(self, batch: DataFrame, batch_name: str) -> bool:
        """Merge one batch; returns False when the batch was merged before (a no-op)."""
        if batch_name in self.merged:
            return False
        # Copies inside a batch collapse when the table is read, so the merge itself
        # is a map-only write of the batch.
        seq = 1 + max(self.folders, default=0)
        folder = f"{seq:08d}-{uuid.uuid4().hex[:8]}"
        seen = Observation()
        rows = batch.select(*STAY_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows"), F.max(VERSION).alias("last"))
        rows.write.parquet(self._batch(folder))
        found = seen.get
        entry = self.spark.range(0, 1, 1, 1).select(
            F.lit(seq).cast("long").alias("merge_seq"),
            F.lit(batch_name).alias("batch_name"),
            F.lit(found["rows"]).cast("long").alias("rows"),
            F.lit(found["last"]).cast("timestamp").alias("last_extracted_at"),
            F.lit(folder).alias("folder"),
        )
        entry.write.mode("append").parquet(os.path.join(self.table_dir, "manifest"))
        self.merged.add(batch_name)
        self.folders[seq] = folder
        return True

    def merge_backlog(self, rows: DataFrame, batches: Sequence[str | None], name_column: str = "extract_file") -> int:
        """Merge all ``batches`` of ``rows`` in the given order; the number that were new.

        Every batch keeps a folder and a manifest row of its own, as if merged alone, but all are
        written in one pass. Names may be blank or null, and hold any characters.
        """
        first = 1 + max(self.folders, default=0)
        new = [b for b in dict.fromkeys(batches) if b not in self.merged]
        if not new:
            return 0
        run = f"{first:08d}-{uuid.uuid4().hex[:8]}"
        dealt, numbers = numbered(rows, new, name_column, first)
        seen = dealt.groupBy("batch").agg(F.count("*").alias("rows"), F.max(VERSION).alias("last_extracted_at"))
        dealt.select(*STAY_COLUMNS, "batch").write.partitionBy("batch").parquet(self._batch(run))
        entries = numbers.join(seen, "batch", "left").where("rows > 0").select(
            F.col("batch").alias("merge_seq"), F.col("name").alias("batch_name"), "rows", "last_extracted_at",
            F.concat(F.lit(f"{run}/batch="), F.col("batch").cast("string")).alias("folder"),
        )
        entries.coalesce(1).write.mode("append").parquet(os.path.join(self.table_dir, "manifest"))
        done = merged_batches(self.spark, self.table_dir).where(F.col("merge_seq") >= first).collect()
        self.merged |= {r["batch_name"] for r in done}
        self.folders |= {r["merge_seq"]: r["folder"] for r in done}
        return len(done)

    def _batch(self, folder: str) -> str:
        return os.path.join(self.table_dir, "batches", folder)

    def current(self) -> DataFrame:
        """The current version of every stay merged so far.

        Reads the latest compacted snapshot, if any, plus the batches merged after it.
        """
        return versions.current_versions(self._log(), STAY_COLUMNS).select(*STAY_COLUMNS)

    def _log(self) -> DataFrame:
        upto, snapshot = self._latest_snapshot()
        paths = [self._batch(folder) for seq, folder in self.folders.items() if seq > upto]
        paths += [snapshot] if snapshot else []
        if not paths:
            return self.spark.createDataFrame([], STAY_RECORDS_SCHEMA).select(*STAY_COLUMNS)
        return self.spark.read.schema(STAY_RECORDS_SCHEMA).parquet(*paths).select(*STAY_COLUMNS)

    def compact(self) -> str:
        """Store the resolved table as a snapshot, so reads skip the batches before it.

        With nothing merged since the last snapshot, that one is returned. The snapshot must have one
        row for each stay merged so far. It is written aside and only then named, so readers never meet
        one that stopped halfway or has lost stays.
        """
        upto = max(self.folders, default=0)
        done, snapshot = self._latest_snapshot()
        if snapshot and done == upto:
            return snapshot
        path = os.path.join(self.table_dir, "snapshots", f"upto={upto:08d}-{uuid.uuid4().hex[:8]}")
        aside = os.path.join(self.table_dir, "unchecked", os.path.basename(path))
        self.current().write.parquet(aside)
        expected = self._log().select(KEY).distinct().count()
        rows = self.spark.read.schema(STAY_RECORDS_SCHEMA).parquet(aside).count()
        if rows != expected:
            raise RuntimeError(f"the snapshot {aside} has {rows} stays instead of {expected}")
        _rename(self.spark, aside, path)
        return path

    def _latest_snapshot(self):
        root = os.path.join(self.table_dir, "snapshots")
        if not path_exists(self.spark, root):
            return 0, None
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(root)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append((int(name[len("upto=") :].split("-")[0]), status.getPath().toString()))
        return max(done) if done else (0, None)

    def last_merged_at(self):
        row = merged_batches(self.spark, self.table_dir).agg(F.max("last_extracted_at")).first()
        return row[0]


def extract_batches(stays: DataFrame) -> list[str]:
    """Extract files in extraction order (the list of names is small metadata)."""
    order = stays.groupBy("extract_file").agg(F.min(VERSION).alias("first"), F.max(VERSION).alias("last"))
    return [r["extract_file"] for r in order.orderBy("first", "last", "extract_file").collect()]


def stay_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merges the stay extracts one extract file at a time, in extraction order."""
    table_dir = table_dir or run_output_dir(spark, "stay_upsert")
    stays = tables.stay_records(spark, tables_dir)
    table = CuratedTable(spark, table_dir)
    # One pass deals the source out by extract file; each merge then reads its own folder only.
    arrived = os.path.join(run_output_dir(spark, "stay_arrivals"), "by_file")
    names = extract_batches(stays)
    numbered(stays, names, "extract_file")[0].write.partitionBy("batch").parquet(arrived)
    by_file = spark.read.schema(StructType([*STAY_RECORDS_SCHEMA, StructField("batch", LongType())])).parquet(arrived)
    for batch, name in enumerate(names, 1):
        table.merge(by_file.where(F.col("batch") == batch), name)
    return table.current()


def compacted_stays(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The snapshot that compaction leaves of the curated table once all stay extracts are merged."""
    table_dir = table_dir or run_output_dir(spark, "compacted_stays")
    stays = tables.stay_records(spark, tables_dir)
    table = CuratedTable(spark, table_dir)
    table.merge_backlog(stays, extract_batches(stays))
    return spark.read.schema(STAY_RECORDS_SCHEMA).parquet(table.compact()).select(*STAY_COLUMNS)


STAY_UPSERT_SQL = """
SELECT * FROM stay_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1"""
