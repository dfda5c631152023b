"""Reading the bank extract tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("txn_detail", "acct_list", "cust_profile", "alert_list", "answer_roster", "llm_replies")
# Files that a stream takes in one micro-batch, in bytes: every batch costs the
# same planning, state commits and log entries, however little it reads.
BATCH_BYTES = 1 << 30


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of extract tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Table ``name`` as a stream's source: a pattern that finds the table
    whether it is one file or a folder of part files."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame (columns pruned and
    filters pushed into the scan by Catalyst)."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the extract tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
