"""Reading corpus tables, storing intermediate results, and running text code inside tasks."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from staysense.session import run_output_dir
from staysense.sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    This cuts the lineage, survives lost executors, and tells Spark the real size of the
    table, so that it broadcasts the table only when it is small.
    """
    spark = df.sparkSession
    path = run_output_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_findings(
    docs: DataFrame,
    keep: Sequence[str],
    findings: StructType,
    find: Callable[[list[bytes | None]], list[pa.Array]],
    rows_per_batch: int = 500,
) -> DataFrame:
    """Run ``find`` over the UTF-8 texts of ``docs``, a bounded slice of rows at a time.

    The result has a struct ``doc`` with the ``keep`` columns, whatever their names, beside
    the columns of ``findings``.
    """
    inner = docs.select(*keep).schema
    carried = [*keep, *(["text"] if "text" not in keep else [])]
    schema = StructType([StructField("doc", inner), *findings])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_batch):
                rows = batch.column(0).slice(start, rows_per_batch)
                texts = rows.field("text").cast(pa.binary()).to_pylist()
                doc = pa.StructArray.from_arrays([rows.field(name) for name in keep], names=list(keep))
                yield pa.RecordBatch.from_arrays([doc, *find(texts)], names=schema.names)

    return docs.select(F.struct(*carried).alias("doc")).mapInArrow(run, schema)


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few rows known to the driver, as a table that Spark knows to be small."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def without_bytes(text: Column, spans: Column) -> Column:
    """``text`` without the byte ranges ``spans``, which are in order and apart."""
    data = text.cast("binary")
    starts = F.transform(spans, lambda s: s["start"].cast("int"))
    ends = F.transform(spans, lambda s: s["end"].cast("int"))
    kept = F.zip_with(
        F.concat(F.array(F.lit(0)), ends),
        F.concat(starts, F.array(F.octet_length(text))),
        lambda a, b: F.substring(data, a + 1, b - a).cast("string"),
    )
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)
