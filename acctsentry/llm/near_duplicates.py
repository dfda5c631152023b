"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles.  Minima of the set under many hash
functions are grouped into bands; documents that agree in a whole band are
candidates.  Of each minimum only the low bits are then kept, packed into a
short signature; the share of equal bits, corrected for chance agreement,
estimates a pair's similarity.  Pairs that can reach the threshold are decided
on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctsentry.llm.byte_spans import mix
from acctsentry.llm.components import components, smallest_reachable
from acctsentry.llm.shingles import shingle_sets
from acctsentry.llm.tables import documents, running_total, stored, text_slices

THRESHOLD_PERCENT = 85
MINIMA = 196
# The probability that two documents at the threshold share no band.
MISSED = 2e-5
KEPT_BITS = 4
# A pair is decided on its full sets unless its estimate lies this many
# standard errors below the threshold.
SAFE_ERRORS = 5
# Candidates are compared in blocks of at most this many documents and
# shingles, which bounds a task's memory for groups of any size.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 1_000_000

_SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _ADDENDS = _SEEDS[:MINIMA] | np.uint32(1), _SEEDS[MINIMA:]


def banding(percent: int) -> tuple[int, int]:
    """The number of bands and of minima in each: the longest bands of which
    there are enough to miss at most ``MISSED`` of the pairs at the threshold.
    At 85 percent these are 28 bands of 7, at 80 percent 28 of 5."""
    alike = min(percent, 99) / 100
    for rows in range(MINIMA, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-(alike**rows)))
        if bands * rows <= MINIMA:
            return bands, rows
    raise ValueError(f"{MINIMA} minima are too few to find pairs that are {percent} percent alike")


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each hash function."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(least, (values[at : at + 2048] * _FACTORS + _ADDENDS).min(0), out=least)
    # The high bits order the values; mixing spreads them to the low ones.
    return mix(least).astype(np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Packed low bits of each set's minima, 16 of them in a 64-bit word."""
    low = np.zeros((len(sets), -(-MINIMA // 16) * 16), np.uint64)
    for row, shingles in enumerate(sets):
        low[row, :MINIMA] = minima(shingles) & np.uint32((1 << KEPT_BITS) - 1)
    places = np.arange(16, dtype=np.uint64) * np.uint64(KEPT_BITS)
    return (low.reshape(len(sets), -1, 16) << places).sum(-1, dtype=np.uint64)


def unequal_minima(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """In how many kept minima a signature differs from each of many."""
    x = one ^ many
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    return np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(-1, dtype=np.int64)


def most_unequal(percent: int) -> float:
    """The number of unequal minima beyond which a pair is safely below the
    threshold."""
    by_chance = 0.5**KEPT_BITS
    differs = (1 - percent / 100) * (1 - by_chance)
    return MINIMA * differs + SAFE_ERRORS * (MINIMA * differs * (1 - differs)) ** 0.5


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(b, a)
    both = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def link_block(ids: np.ndarray, sets: list[np.ndarray], old: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all documents of a block that are linked within it,
    most similar pairs first; pairs already joined are passed over.  Pairs of
    ``old`` rows among themselves are left to the block they come from."""
    packed, most = signatures(sets), most_unequal(percent)
    found = []
    for i in range(len(ids) - 1):
        unequal = unequal_minima(packed[i], packed[i + 1 :])
        near = np.flatnonzero(unequal <= most)
        near = near[old[near + i + 1] != old[i]] if old.any() and not old.all() else near
        found.append(np.stack([unequal[near], np.full(len(near), i), near + i + 1]))
    pairs = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
    pairs = pairs[1:, np.argsort(pairs[0], kind="stable")]
    label = np.arange(len(ids))
    links: list[tuple[int, int]] = []
    for at in range(0, pairs.shape[1], 4096):
        some = pairs[:, at : at + 4096]
        for i, j in some[:, label[some[0]] != label[some[1]]].T.tolist():
            if label[i] != label[j] and _linked(sets[i], sets[j], percent):
                links.append((i, j))
                label[label == label[j]] = label[i]
    rows = np.array(links, np.int64).reshape(-1, 2)
    return ids[rows[:, 0]], ids[rows[:, 1]]


def near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``
    (``doc_id, text``; other columns are ignored).

    Documents are linked if their shingle sets' intersection is at least
    ``percent`` of their union.  ``component_id`` is the smallest doc_id
    reachable by links; that document is ``kept``.  Texts without words, null
    texts and rows without doc_id link with nothing.

    Documents with equal sets are one document from the start.  The others are
    gathered into families, the components of documents that share a band,
    and each family is compared in blocks, every two blocks in a task of their
    own.  A task reports only links that join documents not joined yet.
    """
    n_bands, n_rows = banding(percent)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, prints, bands = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                prints.append(shingles.sum(dtype=np.uint64).tobytes() + mix(shingles).sum(dtype=np.uint64).tobytes())
                if len(shingles):
                    rows = minima(shingles)[: n_bands * n_rows].reshape(n_bands, n_rows).astype(np.uint64)
                    keys = mix((rows * _FACTORS[:n_rows]).sum(1, dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64))
                    bands.append(keys.view(np.int64))
                else:
                    bands.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()), "print": pa.array(prints, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(texts.mapInArrow(sketch, "doc_id long, n_shingles long, print binary, bands array<long>"), "sketches")
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = usable.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    first = stored(first, "first-documents")

    banded = first.select("first_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    sharing = banded.join(hubs, "band").select(F.col("first_id").alias("a"), F.col("hub").alias("b"))
    families = components(sharing.distinct()).withColumnsRenamed({"node": "first_id", "component_id": "family"})
    members = stored(families.join(first.select("first_id", "n_shingles"), "first_id"), "families")

    links = components(_family_links(texts, members, percent)).withColumnsRenamed({"node": "first_id", "component_id": "linked"})
    labels = first.join(links, "first_id", "left").select("print", "n_shingles", F.coalesce("linked", "first_id").alias("label"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id"))
    return sketches.drop("bands").join(labels, ["print", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _family_links(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [shingles.tobytes() for shingles in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("first_id", "family", "block", "blocks")), pa.array(sets, pa.binary())], ["first_id", "family", "block", "blocks", "shingles"])

    def compare(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
        low, high, block = (group[c].to_numpy() for c in ("low", "high", "block"))
        # Within one block all pairs count; between two only those across.
        a, b = link_block(group["first_id"].to_numpy(), sets, (block == high) & (low != high), percent)
        return pa.table({"a": a, "b": b})

    weight = F.greatest(F.col("n_shingles"), F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    placed = running_total(members, ["family"], ["first_id"], weight, "before")
    placed = placed.withColumn("block", F.floor(F.col("before") / BLOCK_SHINGLES).cast("int"))
    blocks = placed.groupBy("family").agg((F.max("block") + 1).alias("blocks"))
    placed = placed.join(blocks, "family").select("first_id", "family", "block", "blocks")
    # The families grow with the corpus, so they are shuffled at any size.
    sets = texts.join(placed.hint("merge"), texts["doc_id"] == placed["first_id"]).select("first_id", "family", "block", "blocks", "text")
    sets = sets.mapInArrow(gather, "first_id long, family long, block int, blocks int, shingles binary")
    paired = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return paired.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_duplicates(documents(spark, tables_dir))


def keep_one_of_each(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a
    smaller doc_id in their group."""
    dropped = near_duplicates(docs, percent).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
