"""Writing token ids in training order.

The documents' ids, joined end to end, are cut into sequences of equal length.
A keyed Feistel permutation gives each sequence its slot in training order;
values outside the number of sequences walk on along their cycle until they
fall inside, so slots are a permutation without gaps and need no shuffled list.
Each shard file holds a range of slots as records of equal size: the record of
any slot is found by arithmetic, and a stopped run reads on from there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctsentry.llm.byte_spans import mix
from acctsentry.llm.sequence_packing import default_vocabulary
from acctsentry.llm.tables import documents, text_slices
from acctsentry.llm.token_ids import ENCODED_BYTES, END_ID, encoder
from acctsentry.session import output_dir

SEQUENCE_IDS = 2048
SHARD_SEQUENCES = 4096
ID_BYTES = 2
# Every record ends with one more end id, which is what the writer puts
# between records.
RECORD_END = "\0\0"
ROUNDS = 6


class SlotPermutation:
    """A keyed permutation of 0 .. n - 1."""

    def __init__(self, n: int, key: int):
        self.n = n
        self.half = np.uint64(max(1, -(-max(1, n - 1).bit_length() // 2)))
        self.low = (np.uint64(1) << self.half) - np.uint64(1)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + (np.uint64(key) << np.uint64(8)))

    def _walk(self, values: np.ndarray, once) -> np.ndarray:
        values = once(np.asarray(values, np.uint64))
        while (outside := values >= self.n).any():
            values[outside] = once(values[outside])
        return values.astype(np.int64)

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.low
        for key in self.keys:
            left, right = right, left ^ (mix(right + key) & self.low)
        return (left << self.half) | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.low
        for key in self.keys[::-1]:
            left, right = right ^ (mix(left + key) & self.low), left
        return (left << self.half) | right

    def slots(self, sequences: np.ndarray) -> np.ndarray:
        return self._walk(sequences, self._forward)

    def sequences(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots, self._backward)


def write_training_shards(docs: DataFrame, path: str, key: int, vocabulary: str | None = None, length: int = SEQUENCE_IDS, per_shard: int = SHARD_SEQUENCES) -> int:
    """Writes all documents' ids in training order below ``path`` and returns
    the number of sequences.

    Shard ``slot // per_shard`` is the file ``part-<shard>...``; the record of
    ``slot`` begins at ``slot % per_shard * record_bytes(length)`` and holds
    ``length`` little-endian 16-bit ids and one end id.  Null and empty texts
    are an end id alone; end ids fill up the last sequence.  An empty table
    gives no records.

    ``docs`` is read twice, first to learn how many ids come before each
    partition, and must give the same partitions both times, as tables on
    storage do; the job fails if it doesn't.  This costs a second encoding and
    saves storing all ids once more.  The driver holds one number for each
    partition.
    """
    vocabulary = vocabulary or default_vocabulary()
    texts = docs.select(F.col("text").cast("string"))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, check = 0, 0
        for batch in text_slices(batches, size=ENCODED_BYTES):
            counts = encoder(vocabulary).count(batch.column("text"))
            ids, check = ids + int(counts.sum()), zlib.crc32(counts, check)
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "ids": [ids], "check": [check]})

    parts = sorted(texts.mapInArrow(measure, "part int, ids long, check long").collect())
    total = sum(part["ids"] for part in parts)
    n = -(-total // length)
    if not n:
        return 0
    before = np.cumsum([0, *(part["ids"] for part in parts)])
    starts = docs.sparkSession.sparkContext.broadcast({part["part"]: (int(start), part["ids"], part["check"]) for part, start in zip(parts, before)})
    permutation = SlotPermutation(n, key)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        start, expected, expected_check = starts.value.get(part, (0, 0, 0))
        end, check, at = start + expected, 0, start
        for batch in text_slices(batches, size=ENCODED_BYTES):
            ids, bounds = encoder(vocabulary).encode(batch.column("text"))
            check = zlib.crc32(np.diff(bounds), check)
            if at + len(ids) == total and total % length:
                ids = np.concatenate([ids, np.full(length - total % length, END_ID, ids.dtype)])
            cuts = np.unique([at, *range(-(-at // length) * length, at + len(ids), length), at + len(ids)])
            raw = ids.astype("<u2").tobytes()
            slots = permutation.slots(cuts[:-1] // length)
            yield pa.RecordBatch.from_arrays(
                [pa.array((slots // per_shard).astype(np.int32)), pa.array(slots), pa.array(cuts[:-1] % length),
                 pa.array([raw[a:b] for a, b in zip((cuts[:-1] - at) * ID_BYTES, (cuts[1:] - at) * ID_BYTES)], pa.binary())],
                ["shard", "slot", "offset", "ids"],
            )
            at += int(np.diff(bounds).sum())
        if (at, check) != (end, expected_check):
            raise RuntimeError("the documents' partitions changed between two reads; write them to a table first")

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, parts = -1, []
        for batch in batches:
            done = []
            for next_slot, ids in zip(batch.column("slot").to_pylist(), batch.column("ids").to_pylist()):
                if next_slot != slot and parts:
                    done.append(b"".join(parts))
                    parts = []
                slot = next_slot
                parts.append(ids)
            yield pa.RecordBatch.from_pydict({"record": pa.array(done, pa.binary())})
        yield pa.RecordBatch.from_pydict({"record": pa.array([b"".join(parts)] if parts else [], pa.binary())})

    (
        texts.mapInArrow(cut, "shard int, slot long, offset long, ids binary")
        .repartitionById(-(-n // per_shard), F.col("shard"))
        .sortWithinPartitions("slot", "offset")
        .mapInArrow(join, "record binary")
        .select(F.col("record").cast("string"))
        .write.text(path, lineSep=RECORD_END)
    )
    return n


def record_bytes(length: int = SEQUENCE_IDS) -> int:
    return length * ID_BYTES + len(RECORD_END)


def describe_shards(spark: SparkSession, path: str, n: int, key: int, length: int = SEQUENCE_IDS, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Reads written shards back: one row per slot with its shard, place in
    the file, place in the corpus, and the CRC-32 of its ids."""
    schema = "slot long, shard int, byte_offset long, sequence long, ids_crc32 long"
    if not n:
        return spark.createDataFrame([], schema)
    permutation, stride = SlotPermutation(n, key), record_bytes(length)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                data = memoryview(content.as_buffer())
                places = np.arange(0, len(data), stride)
                slots = shard * per_shard + np.arange(len(places))
                crc = [zlib.crc32(data[a : a + length * ID_BYTES]) for a in places.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots), pa.array(np.full(len(slots), shard, np.int32)), pa.array(places), pa.array(permutation.sequences(slots)), pa.array(crc, pa.int64())],
                    ["slot", "shard", "byte_offset", "sequence", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    shard = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")
    return files.select(shard.alias("shard"), "content").mapInArrow(read, schema)


def write_corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the whole corpus as shards in training order and lists every
    sequence with its place."""
    path = output_dir(spark, "training-shards")
    n = write_training_shards(documents(spark, tables_dir), path, key=42)
    return describe_shards(spark, path, n, key=42)
