"""Reading transaction CSV extracts whose files differ in text encoding and in
the order of their columns.

Bank exports arrive as UTF-8 or as Big5 (Traditional Chinese).  Each file is
decoded with the first of ``ENCODINGS`` that decodes all of its bytes without
a replacement.  The check reads the files as lines, so a large file is checked
by many tasks, and decodes with the Java charsets that the CSV reader uses;
one row per file, its encoding and header line, comes back to the driver.
Files with the same encoding and header are then read together by Spark's CSV
reader, as text columns that are cast by name to the declared types.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctsentry.operators.ingest import cast_declared, require_columns, trim_headers

# Java charsets tried in order; the last one is known as CP950.
ENCODINGS = ("UTF-8", "Big5", "x-windows-950")
# What decoding puts in place of bytes that a charset doesn't have.
REPLACEMENT = "�"
# ``decode`` fails on such bytes unless this setting asks for replacements.
REPLACING_CONF = "spark.sql.legacy.codingErrorAction"


class UndecodableFileError(ValueError):
    """Raised with the files no listed encoding decodes."""


@contextmanager
def _replacing(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(REPLACING_CONF, None)
    spark.conf.set(REPLACING_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REPLACING_CONF)
        else:
            spark.conf.set(REPLACING_CONF, before)


def file_encodings(spark: SparkSession, path: str, file_glob: str = "*.csv") -> list[tuple[str, str | None, bytes]]:
    """(file path, charset or None, bytes of the header line) of every matching
    file that isn't empty."""
    text = spark.read.option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true").text(path)
    # The rows of a file's first part are numbered in the order of its lines.
    first = F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id())
    lines = text.select("value", F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("path"), first.alias("first"))
    with _replacing(spark):
        decodes = [F.bool_and(F.is_valid_utf8("value"))]
        decodes += [F.bool_and(~F.contains(F.decode("line", charset), F.lit(REPLACEMENT))) for charset in ENCODINGS[1:]]
        charset = F.coalesce(*[F.when(ok, F.lit(name)) for ok, name in zip(decodes, ENCODINGS)])
        files = lines.groupBy("path").agg(charset.alias("charset"), F.min_by("line", "first").alias("header"))
        return sorted((r["path"], r["charset"], bytes(r["header"])) for r in files.collect())


def csv_parts(spark: SparkSession, path: str, file_glob: str = "*.csv") -> list[DataFrame]:
    """The CSV files under ``path`` as text columns with trimmed names, one table
    for each encoding and header line.  A quote inside a quoted field is doubled;
    a field holds no line break.  Fails naming every file that no encoding decodes."""
    found = file_encodings(spark, path, file_glob)
    bad = [p for p, charset, _ in found if charset is None]
    if bad:
        raise UndecodableFileError("no encoding decodes: " + ", ".join(bad))
    alike = defaultdict(list)
    for file, charset, header in found:
        alike[charset, header].append(file)
    options = {"header": "true", "escape": '"', "inferSchema": "false", "mode": "FAILFAST"}
    return [trim_headers(spark.read.options(encoding=charset, **options).csv(files)) for (charset, _), files in sorted(alike.items())]


def read_csv_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Sequence[str] | None = None,
    file_glob: str = "*.csv",
) -> DataFrame:
    """All CSV files under ``path`` in their detected encodings, typed by header
    name whatever the order of a file's columns (see :func:`csv_parts`)."""
    out = None
    for part in csv_parts(spark, path, file_glob):
        require_columns(part, list(required or [f.name for f in schema.fields]))
        typed = cast_declared(part, schema)
        out = typed if out is None else out.unionByName(typed)
    return spark.createDataFrame([], schema) if out is None else out
