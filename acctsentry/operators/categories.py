"""Integer codes for string features, fitted once and applied unchanged.

Each distinct non-null value of a column gets its 0-based rank among the
fitted values in code-point order (Spark compares strings by their UTF-8
bytes, which orders them by code point).  Values are ranked with
:func:`acctsentry.operators.ordering.add_positions`, so no single task
sorts them all.  Applying the codes is a join on (column, value); adaptive
execution broadcasts the code table when it is small.  Null or unseen
values get -1.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctsentry.operators.ordering import add_positions

# String columns coded for the model, with the name of their code column.
CODED_COLUMNS = {"branch_no": "branch_code", "day_of_week": "weekday_code"}
UNSEEN = -1


def fit_codes(rows: DataFrame, columns: Mapping[str, str] | list[str]) -> DataFrame:
    """The code table: column, value, code."""
    names = list(columns)
    values = None
    for name in names:
        part = rows.select(F.lit(name).alias("column"), F.col(name).cast("string").alias("value")).where(
            F.col("value").isNotNull()
        ).distinct()
        values = part if values is None else values.unionByName(part)
    counts = values.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, acc = {}, 0
    for r in sorted(counts, key=lambda r: r["column"]):
        offsets[r["column"]] = acc
        acc += r["n"]
    ranked = add_positions(values, [("column", True), ("value", True)], "_pos", n=acc)
    start = F.lit(0)
    for name, off in offsets.items():
        start = F.when(F.col("column") == F.lit(name), F.lit(off)).otherwise(start)
    return ranked.select("column", "value", (F.col("_pos") - start - F.lit(1)).cast("int").alias("code"))


def apply_codes(rows: DataFrame, codes: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add one code column per coded column; null or unseen values get -1."""
    out = rows
    for name, code_name in columns.items():
        table = codes.where(F.col("column") == F.lit(name)).select(
            F.col("value").alias(f"_v_{name}"), F.col("code").alias(code_name)
        )
        out = out.join(table, out[name] == F.col(f"_v_{name}"), "left").drop(f"_v_{name}")
        out = out.withColumn(code_name, F.coalesce(F.col(code_name), F.lit(UNSEEN)).cast("int"))
    return out
