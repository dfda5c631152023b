"""Shared steps of the corpus operators: reading and writing tables, slicing
Arrow batches by text size, and running totals without a single-task sort."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctsentry.session import job_dir
from acctsentry.sources.tables import read_table

SLICE_TEXT_BYTES = 4 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Writes ``df`` once below the shared checkpoint folder and reads it
    back, so that later steps neither repeat its work nor depend on the
    executors that did it."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_place(docs: DataFrame) -> Column:
    """A number that puts the rows of a table that Spark wrote as Parquet in
    the order in which they were written.  ``docs`` must be the table as read."""

    def number(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(docs["_metadata.file_name"], pattern, 1).try_cast("long"), F.lit(0))

    file = F.shiftleft(number(r"^part-(\d+)"), 10) + number(r"-c(\d+)\.")
    return F.shiftleft(file, 33) + docs["_metadata.row_index"]


def with_own_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """The columns of ``docs`` after a ``step`` that adds the columns ``added``:
    columns of the input with such names come out as they went in."""
    aside = {name: f"_own_{i}_{name}" for i, name in enumerate(added) if name in docs.columns}
    return step(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(name, name)).alias(name) for name in docs.columns])


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches with at most ``size`` bytes of text each, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column).cast(pa.large_string())
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        at = 0
        while at < len(text):
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def running_total(df: DataFrame, within: list[str], order: list[str], amount: Column, name: str, rows_per_range: int = 200_000) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows that come before
    this one in its group, in a fixed pseudo-random order.

    A group of any size is cut into ranges of about ``rows_per_range`` rows.
    Only the ranges' totals are summed along the whole group; the rows are
    summed within their range.  ``df`` is read three times, so it should be a
    stored table.  The ``within`` columns must not be null; ``order`` columns
    may be.
    """
    ranges = max(1, -(-df.count() // rows_per_range))
    marked = df.withColumns({"_amount": amount.cast("long"), "_place": F.xxhash64(*order)})
    marked = marked.withColumn("_range", F.pmod("_place", F.lit(ranges)))
    keys = [*within, "_range"]
    totals = marked.groupBy(*keys).agg(F.sum("_amount").alias("_total"))
    before = totals.select(*keys, (F.sum("_total").over(Window.partitionBy(*within).orderBy("_range")) - F.col("_total")).alias("_before"))
    inside = F.sum("_amount").over(Window.partitionBy(*keys).orderBy("_place", *order).rowsBetween(Window.unboundedPreceding, 0))
    return (
        marked.withColumn("_inside", inside - F.col("_amount"))
        .join(before, keys)
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .select(*df.columns, name)
    )
