"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctsentry.llm.tables import stored


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a - b`` in memory, sorted, and for each the
    smallest node that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = label.copy()
        np.minimum.at(least, label[left], label[right])
        np.minimum.at(least, label[right], label[left])
        least = np.minimum(least, least[label])
        least = least[least]
        if (least == label).all():
            return nodes, nodes[label]
        label = least


def _shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a partition's links by stars around the smallest node, so many
    links at a time."""
    for batch in batches:
        nodes, least = smallest_reachable(batch.column("a").to_numpy(), batch.column("b").to_numpy())
        keep = nodes != least
        yield pa.RecordBatch.from_pydict({"a": nodes[keep], "b": least[keep]})


def components(links: DataFrame) -> DataFrame:
    """``node, component_id`` for every node that has a link in ``links``
    (``a, b`` long); the component is the smallest node reachable.

    Every round joins each node's larger neighbours, then its smaller ones, to
    the smallest of them (Kiveris et al.'s alternating stars).  Rounds are
    written to storage and end when all links are stars.  Groups are only
    reduced to their minimum, so a node may have any number of links.
    """
    links = stored(links.where("a <> b").mapInArrow(_shorten, "a long, b long").distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a <> b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        small = large.join(least, "a")
        turned = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(turned.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        # Stars: no node has two links to smaller ones, and no centre has any.
        inner = links.join(links.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        if inner.isEmpty():
            centres = links.select(F.col("b").alias("node")).distinct().withColumn("component_id", F.col("node"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(centres)
