"""Near-duplicate embeddings by int8 tile products.

Unit vectors are rounded to 8-bit components.  Products of whole tiles of them
are exact integers, and each vector's rounding error is known, so that a
product bounds the true cosine from above.  Only pairs whose bound reaches the
threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctsentry.llm.components import components, smallest_reachable
from acctsentry.llm.tables import running_total, stored
from acctsentry.llm.vectors import matrix, usable_vectors
from acctsentry.sources.tables import read_table

THRESHOLD = 0.9
TILE = 8192
# Rows of a tile multiplied at once.
STRIP = 256


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components (kept as floats, whose products are exact), each
    vector's step, and the length of what rounding took from it."""
    step = np.abs(unit).max(1) / 127
    parts = np.rint(unit / step[:, None])
    lost = np.linalg.norm(unit - parts * step[:, None], axis=1)
    exact = np.float32 if unit.shape[1] * 127 * 127 < 1 << 24 else np.float64
    return parts.astype(exact), step, lost


def tile_links(ids: np.ndarray, vectors: np.ndarray, first: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the ``first`` rows and the others, or among all rows if
    all are ``first``: the linked ids, how many links each has here, and the
    smallest id that each reaches."""
    unit = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps squares in range
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    parts, step, lost = quantise(unit)
    within = bool(first.all())
    left, right = np.flatnonzero(first), np.arange(len(ids)) if within else np.flatnonzero(~first)
    counts = np.zeros(len(ids), np.int64)
    ends = [np.zeros((2, 0), np.int64)]
    widest, most_lost = step[right].max(initial=0), lost[right].max(initial=0)
    others = np.ascontiguousarray(parts[right].T)
    for at in range(0, len(left), STRIP):
        rows = left[at : at + STRIP]
        margin = lost[rows] + (1 + lost[rows]) * most_lost + 1e-6
        least = np.maximum(0, threshold - margin) / (step[rows] * widest)
        i, j = np.nonzero(parts[rows] @ others >= least[:, None].astype(parts.dtype))
        i, j = rows[i], right[j]
        product = np.einsum("ij,ij->i", parts[i], parts[j], dtype=np.float64) if len(i) < 1 << 16 else np.full(len(i), np.inf)
        possible = product * step[i] * step[j] + lost[i] + (1 + lost[i]) * lost[j] + 1e-9 >= threshold
        possible &= (ids[i] < ids[j]) if within else (ids[i] != ids[j])
        i, j = i[possible], j[possible]
        linked = np.zeros(len(i), bool)
        for k in range(0, len(i), 1 << 15):
            a, b = i[k : k + (1 << 15)], j[k : k + (1 << 15)]
            linked[k : k + (1 << 15)] = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
        i, j = i[linked], j[linked]
        counts += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
        if len(i):
            ends.append(np.stack(smallest_reachable(ids[i], ids[j])))
    nodes, least_id = smallest_reachable(*np.concatenate(ends, 1))
    order = np.argsort(ids, kind="stable")
    return nodes, counts[order[np.searchsorted(ids[order], nodes)]], least_id


def link_vectors(table: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table``
    (``vec_id, embedding``; other columns are ignored).

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold`` (which must be positive), ``component_id`` is the smallest
    vec_id reachable by such links.  Vectors that are null, zero or hold null
    or non-finite components link with nothing, and neither do vectors of
    different length.  A repeated vec_id stands for one vector, its smallest.
    """
    def compare(group: pa.Table) -> pa.Table:
        ids, tile, low, high = (group[c].to_numpy() for c in ("vec_id", "tile", "low", "high"))
        if low[0] != high[0] and len(np.unique(tile)) == 1:
            ids = ids[:0]
        if not len(ids):
            return pa.table({"vec_id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "least": pa.array([], pa.int64())})
        nodes, counts, least = tile_links(ids, matrix(group["vector"], group["dims"][0].as_py()), tile == low, threshold)
        return pa.table({"vec_id": nodes, "n": counts, "least": least})

    vectors = usable_vectors(table).groupBy("vec_id").agg(F.min(F.struct("dims", "vector")).alias("one")).select("vec_id", "one.*")
    numbered = running_total(stored(vectors, "vectors"), ["dims"], ["vec_id"], F.lit(1), "number")
    tiled = stored(numbered.withColumn("tile", F.floor(F.col("number") / TILE).cast("int")).drop("number"), "tiles")
    tiles = tiled.groupBy("dims").agg(F.max("tile").alias("last"))
    paired = tiled.join(tiles, "dims").withColumn("other", F.explode(F.sequence(F.lit(0), "last"))).drop("last")
    paired = paired.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other")
    found = stored(paired.groupBy("dims", "low", "high").applyInArrow(compare, "vec_id long, n long, least long"), "vector-links")

    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component_id", "vec_id")
    return table.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
