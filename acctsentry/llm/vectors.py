"""Embedding columns as matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, dims, vector`` of the rows whose ``embedding`` can be
    compared: not null, not zero, and without null or non-finite components.
    The vector is the doubles' bytes."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = np.diff(column.offsets.to_numpy())
            values = column.flatten().to_numpy(zero_copy_only=False).astype("<f8")
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            good = [np.isfinite(values[a:b]).all() and values[a:b].any() for a, b in zip(bounds, bounds[1:])]
            rows = np.flatnonzero(good)
            raw = values.tobytes()
            vectors = [raw[8 * a : 8 * b] for a, b in zip(bounds[rows], bounds[rows + 1])]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), pa.array(sizes[rows].astype(np.int32)), pa.array(vectors, pa.binary())], ["vec_id", "dims", "vector"])

    rows = table.where("vec_id IS NOT NULL AND size(embedding) > 0").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(read, "vec_id long, dims int, vector binary")


def matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """The vectors of a binary column as rows of doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, dims)
