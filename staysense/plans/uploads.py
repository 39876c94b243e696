"""Merging uploaded extract files into the curated stay table.

Uploads are text files in a folder. Their lines are read with their place in the file, and every
record is parsed and validated by the rules of the extract ingest. All records go to an append-only
log, valid ones beside quarantined ones, and a manifest names the files that are in it. A file
counts from its manifest row on, and loading it again does nothing.

An upload is newer than any stay extract, and a file with a later name is newer than one with an
earlier name, whatever the order in which they were loaded. So the log is resolved when it is read.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staysense.plans.upsert import CuratedTable, extract_batches, path_exists
from staysense.schema import EXTRACT_COLUMNS, KEY
from staysense.session import run_output_dir
from staysense.sources import extracts, tables

MANIFEST_SCHEMA = "file_name string, run string"


def upload_names(spark: SparkSession, uploads_dir: str) -> list[str]:
    """The names of the files in ``uploads_dir``, but for hidden ones."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(uploads_dir)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found if status.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def upload_lines(spark: SparkSession, uploads_dir: str, names: list[str], work_dir: str) -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` of every line of the named files in ``uploads_dir``.

    A large file is read in several parts, each by one task and in order. The lines are stored in
    ``work_dir`` as they are read, and then numbered: within their part, after the lines of the parts before.
    """
    paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", os.path.join(uploads_dir, name)) for name in names]
    text = spark.read.option("lineSep", "\n").text(paths)
    part, at = F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("at")
    # Spark gives file names as they stand in addresses, where a plus sign means itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name")
    text.select(name, part, at, F.col("value").alias("line")).write.parquet(work_dir)
    lines = spark.read.parquet(work_dir)
    parts = lines.groupBy("file_name", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("file_name", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(shifts, ["file_name", "part"]).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line")


class UploadLog:
    """The records of all uploads loaded so far, in ``log_dir``."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self.spark = spark
        self.manifest, self.stored, self.read = (os.path.join(log_dir, k) for k in ("manifest", "records", "lines"))

    def loaded(self) -> dict[str, str]:
        """Each loaded file's name, and the run that loaded it."""
        if not path_exists(self.spark, self.manifest):
            return {}
        return dict(self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest).collect())

    def load(self, uploads_dir: str) -> list[str]:
        """Add the files of ``uploads_dir`` whose names are new, and return these names."""
        known = self.loaded()
        new = [name for name in upload_names(self.spark, uploads_dir) if name not in known]
        if new:
            run = f"r-{uuid.uuid4().hex}"
            lines = upload_lines(self.spark, uploads_dir, new, os.path.join(self.read, run))
            extracts.checked_records(lines).write.partitionBy("outcome").parquet(os.path.join(self.stored, f"run={run}"))
            entries = self.spark.createDataFrame([(name, run) for name in new], MANIFEST_SCHEMA)
            entries.coalesce(1).write.mode("append").parquet(self.manifest)
        return new

    def records(self) -> DataFrame:
        """All loaded records, typed, with their ``outcome`` and the reason if they are quarantined."""
        schema = extracts.checked_records(self.spark.createDataFrame([], tables.EXTRACT_LINES_SCHEMA)).schema
        runs = sorted(set(self.loaded().values()))
        if not runs:
            return self.spark.createDataFrame([], schema)
        log = self.spark.read.schema(schema.add("run", StringType())).parquet(self.stored)
        return log.where(F.col("run").isin(runs)).drop("run")

    def latest(self) -> DataFrame:
        """For each uploaded stay its valid record in the last file, and there in the last line."""
        record = F.struct(*EXTRACT_COLUMNS, F.col("file_name").alias("source"))
        newest = F.max_by(record, F.struct("file_name", "line_no")).alias("upload")
        return extracts.valid_rows(self.records()).groupBy(KEY).agg(newest)


def with_uploads(stays: DataFrame, log: UploadLog) -> DataFrame:
    """The extract columns of every stay and the ``source`` file they come from.

    An uploaded record replaces all columns of its stay, nulls included, and adds stays that are new.
    """
    curated = stays.select(KEY, F.struct(*EXTRACT_COLUMNS, F.col("extract_file").alias("source")).alias("stay"))
    both = curated.join(log.latest(), KEY, "full")
    return both.select(F.coalesce("upload", "stay").alias("row")).select("row.*")


def merge_uploads(spark: SparkSession, tables_dir: str, uploads_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the stay extracts, then the uploaded files, and store the table that results."""
    out_dir = out_dir or run_output_dir(spark, "upload_merge")
    stays = tables.stay_records(spark, tables_dir)
    curated = CuratedTable(spark, os.path.join(out_dir, "curated"))
    curated.merge_backlog(stays, extract_batches(stays))
    log = UploadLog(spark, os.path.join(out_dir, "uploads"))
    log.load(uploads_dir)
    path = os.path.join(out_dir, "merged", uuid.uuid4().hex)
    merged = with_uploads(curated.current(), log)
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)
