"""Counts the tokens of texts and remembers the counts in a cache.

The cache is a table of content digests, tokenizer digests and counts that
grows by appending.  Texts that differ only in white space share a digest, and
only texts that the cache doesn't know for this tokenizer are encoded, each
distinct one once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctsentry.llm.byte_spans import words
from acctsentry.llm.tables import documents, text_slices
from acctsentry.session import job_dir

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
# Names a folder in which counts are kept from run to run.
CACHE_CONF = "spark.acctsentry.tokenCounts"
TOKEN_LIMIT = 2048
# Words whose counts a worker remembers before it starts anew.
REMEMBERED = 3_000_000


class WordCounter:
    """Counts tokens by a vocabulary that drops white space, so that the words
    between white space can be encoded one by one."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, column: pa.Array) -> np.ndarray:
        data, starts, ends, hashes, offsets = words(column, lower=False)
        distinct, example, entry = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known, self.counts = self.known[:0], self.counts[:0]
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(starts[example[new]], ends[example[new]])]
            sizes = [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            at = np.searchsorted(self.known, distinct[new])
            self.known, self.counts = np.insert(self.known, at, distinct[new]), np.insert(self.counts, at, sizes)
        before = np.concatenate([[0], np.cumsum(self.counts[np.searchsorted(self.known, distinct)][entry])])
        return np.diff(before[offsets])


@lru_cache(maxsize=2)
def word_counter(vocabulary: str) -> WordCounter:
    """One counter for each vocabulary file and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCounter(vocabulary)


def tokenizer_digest(vocabulary: str) -> str:
    """The version of a tokenizer: its file's SHA-256."""
    with open(vocabulary, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _plain(text: Column) -> Column:
    """A text with one space for every run of white space: all else that a
    vocabulary might treat alike stays as it is."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "))


def _stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """The cache's counts for one tokenizer.  Runs that started at the same time
    may both have added a text; it then has the same count twice."""
    try:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], CACHE_SCHEMA)
    return table.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, vocabulary: str, cache: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``
    (``doc_id, text``): UTF-8 bytes, tokens without begin or end tokens, and
    whether these are more than ``limit``.

    ``vocabulary`` is a tokenizer's JSON file, at the same path on all machines,
    that gives no tokens for white space.  ``cache`` is a shared folder; it is
    made where it is missing, and counts of new texts are added to it.  Null
    counts as an empty text, which has no tokens.  Repeated rows and ids are
    counted each.
    """
    spark, version = docs.sparkSession, tokenizer_digest(vocabulary)
    plain = docs.select(_plain(docs["text"]).alias("text")).withColumn("content", F.sha2("text", 256))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = word_counter(vocabulary).count(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array([version] * len(counts)), pa.array(counts)], ["content", "tokenizer", "n_tokens"])

    missing = plain.dropDuplicates(["content"]).join(_stored_counts(spark, cache, version), "content", "left_anti")
    missing.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.sha2(_plain(docs["text"]), 256).alias("content"))
    counted = rows.join(_stored_counts(spark, cache, version), "content")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def count_corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table.  The setting
    ``spark.acctsentry.tokenCounts`` may name the cache; otherwise it is new."""
    cache = spark.conf.get(CACHE_CONF, None) or job_dir(spark, "token-counts")
    return count_tokens(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), cache)
