"""Packing documents into as few fixed-length training sequences as possible.

Only how many pieces there are of each length matters for the packing, so the
instance has at most ``capacity`` kinds of items however large the corpus is.
The plan fixes every set of pieces that dominates all others (Martello and
Toth's reduction), packs the rest best-fit in decreasing length, and is written
as runs of equal sequences.  The pieces then find their places in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctsentry.llm.tables import documents, running_total, stored, text_slices
from acctsentry.llm.token_ids import ENCODED_BYTES, encoder

CAPACITY = 2048
# Documents in a given order are packed in windows of so many ids.  Each may
# need one sequence more than packing all at once: at most 1 in 512.
WINDOW_IDS = 1 << 20
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Plan:
    """Sequences as runs.  A row (length, first, count, sequence, offset)
    says: the pieces of this length numbered from ``first`` go into the
    sequences numbered from ``sequence``, one each, at ``offset``."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.total = self.left.copy()
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._fix_dominating()
        self._best_fit()

    def _put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.rows.append((length, int(self.total[length] - self.left[length]), count, sequence, offset))
        self.left[length] -= count

    def _open(self, lengths: list[int], count: int) -> int:
        """``count`` new sequences that each begin with pieces of these lengths."""
        first, offset = self.sequences, 0
        for length in lengths:
            self._put(length, count, first, offset)
            offset += length
        self.sequences += count
        return first

    def _fix_dominating(self) -> None:
        """A piece goes with the largest other piece that fits beside it if
        that fills the sequence or no two pieces fit there together: any
        packing can be changed to hold this pair without more sequences."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                room = self.capacity - length
                self.left[length] -= 1  # what is left beside one piece of this length
                beside = np.flatnonzero(self.left[: room + 1])
                self.left[length] += 1
                if not len(beside):
                    self._open([length], int(self.left[length]))
                    break
                best, least = int(beside[-1]), int(beside[0])
                second = least if self.left[least] - (least == length) > 1 else int(beside[1]) if len(beside) > 1 else room
                if best != room and least + second <= room:
                    break
                count = self.left[length] // 2 if best == length else min(self.left[length], self.left[best])
                self._open([length, best], int(count))

    def _best_fit(self) -> None:
        """Longest pieces first, each into the fullest open sequence with room."""
        open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        rooms = np.zeros(self.capacity + 1, bool)
        for length in range(self.capacity, 0, -1):
            while count := int(self.left[length]):
                fits = np.flatnonzero(rooms[length:])
                if len(fits):
                    room = length + int(fits[0])
                    sequence, run = open_runs[room].pop()
                    placed = min(run, count)
                    if run > placed:
                        open_runs[room].append((sequence + placed, run - placed))
                    rooms[room] = bool(open_runs[room])
                    self._put(length, placed, sequence, self.capacity - room)
                    room -= length
                else:
                    each = min(self.capacity // length, count)
                    placed = count // each
                    sequence, room = self._open([length] * each, placed), self.capacity - each * length
                if room:
                    open_runs[room].append((sequence, placed))
                    rooms[room] = True

    def table(self) -> np.ndarray:
        """The rows, ordered by length and first piece."""
        return np.array(sorted(self.rows), np.int64).reshape(-1, 5)


def find_places(plan: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences and offsets of pieces, given by their lengths and their
    numbers among the pieces of the same length."""
    lengths, first, _, sequence, offset = plan.T
    shift = np.int64(1) << 48
    at = np.searchsorted(lengths * shift + first, length * shift + number, "right") - 1
    return sequence[at] + number - first[at], offset[at]


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, place: Column | None = None) -> DataFrame:
    """Each document's ids and one end id, cut into pieces of at most
    ``capacity`` ids; only the first piece of a longer one may be shorter.
    ``place`` is added to each of the document's pieces."""
    places = [] if place is None else ["place"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in text_slices(batches, size=ENCODED_BYTES):
            ids, bounds = encode(batch.column("text"))
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = sizes - (pieces - 1) * capacity
            start = np.where(piece > 0, head[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, head[row])
            wide, first = ids.astype("<u4"), bounds[row] + start
            crc = np.fromiter((zlib.crc32(wide[a:b]) for a, b in zip(first, first + length)), np.int64, len(row))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc),
                 *(batch.column(c).take(pa.array(row)) for c in places)],
                ["doc_id", "piece", "start", "length", "ids_crc32", *places],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *(place.cast("long").alias(c) for c in places))
    return texts.mapInArrow(cut, PIECE_SCHEMA + "".join(f", {c} long" for c in places))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: its document, number, start, length and the CRC-32
    of its ids, and the sequence and offset where it stands.

    A null or empty text is its end id alone.  Repeated rows are packed as
    often as they occur.  The driver holds the number of pieces of each
    length and the plan, both bounded by ``capacity``.
    """
    pieces = stored(cut_pieces(docs, vocabulary or default_vocabulary(), capacity), "pieces")
    counts = {int(length): int(n) for length, n in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.sparkContext.broadcast(Plan(counts, capacity).table())

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = find_places(plan.value, batch.column("length").to_numpy(), batch.column("_number").to_numpy())
            columns = [batch.column(i) for i in range(5)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    numbered = running_total(pieces, ["length"], ["doc_id", "piece"], F.lit(1), "_number")
    return numbered.mapInArrow(place, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_in_order(docs: DataFrame, place: Column, vocabulary: str | None = None, capacity: int = CAPACITY, window_ids: int = WINDOW_IDS) -> DataFrame:
    """Like ``pack_documents``, but the sequences follow the documents' order
    by ``place``, a number of its own for each row.

    The pieces in this order are cut into windows of ``window_ids`` ids.  Each
    window is packed by itself and its sequences come after those of the windows
    before it, so what the documents hold at any point of their order, the
    sequences hold there too, within one window.  Inside a window, sequences
    are ordered by the mean place of their ids.
    """
    pieces = stored(cut_pieces(docs, vocabulary or default_vocabulary(), capacity, place), "ordered-pieces")
    pieces = pieces.withColumn("_range", F.shiftright("place", 13))
    totals = pieces.groupBy("_range").agg(F.sum("length").alias("_ids"))
    before = totals.select("_range", (F.sum("_ids").over(Window.orderBy("_range")) - F.col("_ids")).alias("_before"))
    up_to = Window.partitionBy("_range").orderBy("place", "piece").rowsBetween(Window.unboundedPreceding, 0)
    pieces = pieces.withColumn("_inside", F.sum("length").over(up_to) - F.col("length")).join(before, "_range")
    pieces = pieces.withColumn("window", F.floor((F.col("_before") + F.col("_inside")) / window_ids)).drop("_range", "_before", "_inside")

    def pack(window: pa.Table) -> pa.Table:
        window = window.sort_by([("place", "ascending"), ("piece", "ascending")])
        length = window["length"].to_numpy()
        counts = np.bincount(length)
        number = np.empty(len(length), np.int64)
        by_length = np.argsort(length, kind="stable")
        number[by_length] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
        plan = Plan({int(n): int(counts[n]) for n in np.flatnonzero(counts)}, capacity)
        sequence, offset = find_places(plan.table(), length, number)
        middle = np.bincount(sequence, (np.cumsum(length) - length / 2) * length) / np.bincount(sequence, length)
        rank = np.empty(plan.sequences, np.int64)
        rank[np.argsort(middle, kind="stable")] = np.arange(plan.sequences)
        return window.drop_columns(["place"]).append_column("sequence", pa.array(rank[sequence])).append_column("offset", pa.array(offset))

    packed = stored(pieces.groupBy("window").applyInArrow(pack, PIECE_SCHEMA + ", window long, sequence long, offset long"), "packed-windows")
    sizes = packed.groupBy("window").agg((F.max("sequence") + 1).alias("_n"))
    earlier = sizes.select("window", (F.sum("_n").over(Window.orderBy("window")) - F.col("_n")).alias("_earlier"))
    return packed.join(earlier, "window").select(*packed.columns[:5], (F.col("_earlier") + F.col("sequence")).alias("sequence_id"), "offset")


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs the whole corpus into sequences of 2048 tokens."""
    return pack_documents(documents(spark, tables_dir))
