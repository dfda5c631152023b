"""Mixing sources to target weights by Pfair scheduling.

Each source's documents are laid out one after another and cut into blocks of
equal text size.  Block k of a source with weight w is released at slot
floor(k / w) and due by slot ceil((k + 1) / w); taking the released block with
the earliest deadline for each slot keeps every source within one block of
its target share at every point of the mixture.  With integer weights the
schedule repeats, so one period of it is computed and every block of the
corpus finds its slot by arithmetic.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctsentry.llm.tables import documents, running_total, stored

BLOCK_CHARS = 65_536
PERIOD = 10_000
FLATTENING = 0.5


def one_period(weights: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks in one period of sum(weights) slots."""
    period = sum(weights.values())
    slots: dict[str, list[int]] = {source: [] for source in weights}
    released: list[tuple[int, str]] = []
    coming = [(0, source) for source in weights]
    heapq.heapify(coming)
    for slot in range(period):
        while coming and coming[0][0] <= slot:
            _, source = heapq.heappop(coming)
            heapq.heappush(released, (-(-(len(slots[source]) + 1) * period // weights[source]), source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        if len(slots[source]) < weights[source]:
            heapq.heappush(coming, (len(slots[source]) * period // weights[source], source))
    return slots


def whole_weights(shares: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Shares as positive integers that add up to about ``period``."""
    total = math.fsum(shares.values())
    return {source: max(1, round(period * share / total)) for source, share in sorted(shares.items())}


def mix_sources(docs: DataFrame, shares: dict[str | None, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows and columns of ``docs``, with ``mix_slot`` and ``mix_offset``
    (existing columns of these names are replaced), sorted by them: the
    mixture is the documents in this order.

    ``shares`` gives each source's target share of the text; sources that it
    doesn't name get the smallest share named.  By default a source's share
    is in proportion to the square root of its text, which gives small
    sources more room than their size.  Null counts as a source of its own.
    The target shares hold until the first source has no text left; the
    others go on in their own slots, so that no document is lost.  Empty and
    null texts count as one character.  The list of sources and their weights
    is the only thing that the driver holds.
    """
    docs = docs.drop("mix_slot", "mix_offset")
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    sized = stored(docs.select("doc_id", source.alias("_source"), F.greatest(F.lit(1), F.coalesce(F.length("text"), F.lit(1))).alias("_chars")), "mixing-sizes")
    totals = {row[0]: float(row[1]) for row in sized.groupBy("_source").agg(F.sum("_chars")).collect()}
    if shares is None:
        weights = {name: chars**FLATTENING for name, chars in totals.items()}
    else:
        named = {"null" if name is None else f"={name}": share for name, share in shares.items()}
        weights = {name: named.get(name, min(named.values())) for name in totals}
    plan = one_period(whole_weights(weights)) if weights else {}
    period = sum(map(len, plan.values()))
    rows = json.dumps([{"_source": name, "_slots": slots} for name, slots in plan.items()])
    period_slots = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(rows), "array<struct<_source:string,_slots:array<int>>>")))

    placed = running_total(sized, ["_source"], ["doc_id"], F.col("_chars"), "_start")
    block = F.floor(F.col("_start") / block_chars)
    each = F.size("_slots")
    placed = placed.join(F.broadcast(period_slots), "_source").select(
        "doc_id",
        (F.floor(block / each) * period + F.element_at("_slots", (block % each + 1).cast("int"))).alias("mix_slot"),
        F.pmod("_start", F.lit(block_chars)).alias("mix_offset"),
    )
    # A repeated doc_id would otherwise multiply its rows.
    placed = placed.groupBy("doc_id").agg(F.min_by(F.struct("mix_slot", "mix_offset"), F.struct("mix_slot", "mix_offset")).alias("_at"))
    placed = placed.withColumnRenamed("doc_id", "_doc")
    mixed = docs.join(placed, docs["doc_id"].eqNullSafe(placed["_doc"])).select(*docs.columns, "_at.mix_slot", "_at.mix_offset")
    return mixed.sort("mix_slot", "mix_offset")


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus in mixed order."""
    return mix_sources(documents(spark, tables_dir))
