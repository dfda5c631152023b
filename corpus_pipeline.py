"""Prepares a text corpus for training, from raw documents to packed sequences.

Every stage reads the table that the stage before it wrote.  A run that has a
name can go on after a stop: stages that it has finished are read back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctsentry.llm.language_id import keep_clear_languages
from acctsentry.llm.line_dedup import remove_shared_lines
from acctsentry.llm.near_duplicates import keep_one_of_each
from acctsentry.llm.sequence_packing import pack_in_order
from acctsentry.llm.source_mixing import mix_sources
from acctsentry.llm.tables import documents, stored_place, with_own_columns
from acctsentry.session import checkpoint_base, job_dir

# Documents that share this much of their shingles are near duplicates.
ALIKE_PERCENT = 80


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a clear language."""
    return keep_clear_languages(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes passages that an earlier document holds, and documents of which
    nothing is left."""
    return remove_shared_lines(docs).where(F.col("text").rlike(r"[^ \t-\r]"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs, ALIKE_PERCENT)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts the documents in an order in which every source has its target
    share throughout."""
    return with_own_columns(docs, mix_sources, "mix_slot", "mix_offset")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into training sequences that follow the order of
    the stored mixture, so that the sources keep their shares."""
    return pack_in_order(docs, stored_place(docs))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_repeated_passages),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def finished(spark: SparkSession, note: str) -> DataFrame | None:
    """The table that the ``note`` of a finished stage names, if there is one."""
    try:
        (path,) = spark.read.schema("path string").parquet(note).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.parquet(path)


def run(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table of a folder.  With the ``name`` of
    an earlier run over the same table, only what that run hasn't finished."""
    folder = f"{checkpoint_base(spark)}/corpus-{name}" if name else job_dir(spark, "corpus")
    docs = documents(spark, tables_dir)
    for title, stage in STAGES:
        note = f"{folder}/{title.replace(' ', '-')}"
        done = finished(spark, note)
        if done is None:
            path = job_dir(spark, title.replace(" ", "-"))
            stage(spark, docs, tables_dir).write.parquet(path)
            # Written last, so a note never names a table that isn't whole.
            spark.createDataFrame([(path,)], "path string").coalesce(1).write.parquet(note)
            done = spark.read.parquet(path)
        docs = done
    return docs
