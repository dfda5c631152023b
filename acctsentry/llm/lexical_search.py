"""Ranks documents for short texts by the weight of the terms they share.

An index row holds a document's terms.  A task cuts its part of the index into
slices and makes one impact list for each term of a slice, sorted by what the
term adds to a document's score.  Every query then reads its lists side by side
from the top and looks each document up in all of its lists.  A list's best
position is the last one up to which all of its entries have been seen, by
reading or by looking up; no unseen document can score more than the entries at
the best positions do together (Akbarinia et al.'s Best Position Algorithm).
Reading stops when that bound is below the last score that still counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctsentry.llm.byte_spans import text_buffer, words
from acctsentry.llm.tables import documents, stored, text_slices
from acctsentry.sources.tables import read_table

TOP = 20
# Terms of the queries that are searched at once: what each task holds of them.
QUERY_TERMS = 1_000_000
# Entries of the impact lists that a task holds at once.
SLICE_ENTRIES = 2_000_000
# Entries read from every list between two looks at the bound.
FIRST_READ = 16
# The filter for terms that some query holds has this many bits.
FILTER_BITS = 1 << 24

# Terms are runs of ASCII letters and digits and of characters beyond ASCII.
AS_TERM = np.arange(256, dtype=np.uint8)
AS_TERM[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of a text column, A-Z as a-z, and the n + 1
    offsets of each text's terms."""
    data, offsets = text_buffer(column)
    plain = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(AS_TERM[data])])
    *_, hashes, bounds = words(plain)
    return hashes, bounds


def _counted(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of row and hash in order, and how often each occurs."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(first)
    return rows[at], hashes[at], np.diff(np.append(at, len(rows)))


def _query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        hashes, bounds = _terms(batch.column("text"))
        rows, terms, times = _counted(np.repeat(np.arange(batch.num_rows), np.diff(bounds)), hashes)
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows)), pa.array(terms.view(np.int64)), pa.array(times)], ["item_id", "term", "times"])


def _index(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``doc_id, n_terms, terms, times``: the number of a document's terms, and
    those that the filter ``wanted`` lets pass with their counts."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, bounds = _terms(batch.column("text"))
            hit = np.flatnonzero(wanted[hashes & np.uint64(FILTER_BITS - 1)])
            rows, terms, times = _counted(np.searchsorted(bounds, hit, "right") - 1, hashes[hit])
            ends = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(ends, pa.array(terms.view(np.int64))), pa.ListArray.from_arrays(ends, pa.array(times))],
                ["doc_id", "n_terms", "terms", "times"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, "doc_id long, n_terms long, terms array<long>, times array<long>")


def _term_filter(queries: DataFrame) -> np.ndarray:
    """A bit for every ending that a query term's hash has."""
    bit = F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))
    parts = queries.groupBy(F.shiftright(bit, 5).alias("at")).agg(F.bit_or(bits).alias("bits")).toPandas()
    packed = np.zeros(FILTER_BITS // 32, np.uint32)
    packed[parts["at"].to_numpy()] = parts["bits"].to_numpy()
    return np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)


class ImpactLists:
    """The impact lists of one slice of the index."""

    def __init__(self, doc_ids: np.ndarray, damp: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray):
        rows = np.repeat(np.arange(len(doc_ids)), sizes)
        gains = 1_000_000_000 * times // (1000 * times + 12 * damp[rows])
        self.doc_ids = doc_ids
        order = np.lexsort((-gains, terms))
        self.rows, self.gains = rows[order], gains[order]
        self.terms, first = np.unique(terms[order], return_index=True)
        self.bounds = np.append(first, len(terms))
        # For looking up: every list's entries by document.
        width = max(1, len(doc_ids))
        keys = np.repeat(np.arange(len(self.terms)), np.diff(self.bounds)) * width + self.rows
        self.entries = np.argsort(keys)
        self.keys = keys[self.entries]

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``top`` best for a query, equal scores by
        ascending id; ``least`` is a score below which none counts."""
        lists = np.searchsorted(self.terms, terms)
        here = lists < len(self.terms)
        here[here] = self.terms[lists[here]] == terms[here]
        lists, weights = lists[here], weights[here]
        starts, sizes = self.bounds[lists], self.bounds[lists + 1] - self.bounds[lists]
        seen = [np.zeros(n + 1, bool) for n in sizes]
        best = np.zeros(len(lists), np.int64)
        known = np.zeros(len(self.doc_ids), bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step = 0, FIRST_READ
        while True:
            bound = sum(int(w * self.gains[s + b]) for w, s, b, n in zip(weights, starts, best, sizes) if b < n)
            if not bound or bound < least:
                return self.doc_ids[rows], scores
            read = np.unique(np.concatenate([self.rows[s + at : s + min(at + step, n)] for s, n in zip(starts, sizes)]))
            read = read[~known[read]]
            known[read] = True
            found = np.zeros(len(read), np.int64)
            for i, (number, start, weight) in enumerate(zip(lists, starts, weights)):
                wanted = number * len(self.doc_ids) + read
                place = np.searchsorted(self.keys, wanted)
                place[place == len(self.keys)] = 0
                hit = self.keys[place] == wanted
                entry = self.entries[place[hit]]
                found[hit] += weight * self.gains[entry]
                seen[i][entry - start] = True
                best[i] += int(np.argmin(seen[i][best[i] :]))
            rows, scores = np.concatenate([rows, read]), np.concatenate([scores, found])
            keep = np.lexsort((self.doc_ids[rows], -scores))[:top]
            rows, scores = rows[keep], scores[keep]
            if len(rows) == top:
                least = max(least, int(scores[-1]))
            at, step = at + step, 2 * step


def _search(index: DataFrame, queries: list, total_docs: int, total_terms: int, top: int) -> DataFrame:
    """The ``top`` documents of each part of the index for each query of
    ``queries``: id, terms and weights."""

    def lists(batch: pa.RecordBatch) -> ImpactLists:
        n_terms, which = np.unique(batch.column("n_terms").to_numpy(), return_inverse=True)
        damp = np.array([75 + 25 * int(n) * total_docs // total_terms for n in n_terms], np.int64)[which]
        terms, times = batch.column("terms"), batch.column("times")
        sizes = np.diff(terms.offsets.to_numpy())
        return ImpactLists(batch.column("doc_id").to_numpy(), damp, sizes, terms.flatten().to_numpy(), times.flatten().to_numpy())

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = [0] * len(queries)
        for batch in _by_entries(batches):
            part = lists(batch)
            for i, (item_id, terms, weights) in enumerate(queries):
                docs, scores = part.search(terms, weights, top, least[i])
                if len(docs) == top:
                    least[i] = max(least[i], int(scores[-1]))
                if len(docs):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), item_id)), pa.array(docs), pa.array(scores)], ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def _by_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins small batches until they hold ``SLICE_ENTRIES`` entries."""
    held: list[pa.RecordBatch] = []
    entries = 0
    for batch in batches:
        held.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= SLICE_ENTRIES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, entries = [], 0
    if entries:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def rank_documents(items: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (``doc_id, text``) for each of ``items``
    (``item_id, text``): ``item_id, rank`` (from 1), ``doc_id, score``.

    A term counts for more the fewer documents hold it, and for less the longer
    the document; scores are whole numbers and documents that share no term with
    an item aren't listed.  Equal scores go by ascending ``doc_id``.  Null texts
    have no terms.  Rows without an id can't be found or searched for, though
    such documents count in the statistics.  Texts of equal ``item_id`` are one
    item.  Repeated documents are listed each.
    """
    queries = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(_query_terms, "item_id long, term long, times long")
    queries = stored(queries.groupBy("item_id", "term").agg(F.sum("times").alias("times")), "query-terms")
    index = stored(_index(docs, _term_filter(queries)), "term-index")
    n_docs, n_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequency = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("docs") + 1)))
    weighted = queries.join(frequency, "term").withColumn("weight", F.col("times") * weight).where("weight > 0")
    blocks = max(1, -(-queries.count() // QUERY_TERMS))
    weighted = stored(weighted.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))), "query-weights")
    searched = index.where("doc_id is not null and size(terms) > 0")
    found = None
    for block in range(blocks):
        rows = weighted.where(F.col("block") == block).select("item_id", "term", "weight").orderBy("item_id", "term").toPandas()
        wanted = [(int(item), part["term"].to_numpy(), part["weight"].to_numpy()) for item, part in rows.groupby("item_id")]
        part = _search(searched, wanted, n_docs, max(1, n_terms), top)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def rank_benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_documents(read_table(spark, tables_dir, "benchmark"), documents(spark, tables_dir))
