"""URL filtering against a list of hosts and paths.

Every address is looked up under the keys a listed entry could have: its host
or a parent domain, followed by a beginning of its path.  A blocked Bloom
filter over the list lets nearly only real hits through to an exact join with
the list, which removes the filter's false positives.  The work is DataFrame
expressions throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctsentry.sources.tables import read_table

# One 64-bit word of the filter serves this many listed keys on average; a
# key sets five bits of its word.
KEYS_PER_WORD = 4
MAX_WORDS = 1 << 22  # 32 MB; a longer list only lets more false positives through to the join
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PRODUCTION_RULES = """
    SELECT * FROM VALUES
        ('com/', 'allow'),
        ('example.com/en/', 'block'),
        ('www.example.com/en/', 'allow'),
        ('net/es/', 'block'),
        ('net/fr/', 'block')
    AS rules(rule, verdict)
"""


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; empty without ``://`` or url."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _bits(key: Column) -> Column:
    h = F.xxhash64(key, F.lit(1))
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3)).bitwiseOR(bit(4))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``
    (``page_id, url``; other columns are ignored, repeated rows are kept).

    ``rules`` holds ``rule`` (a host in lower case, then the beginning of a
    path) and ``verdict``.  A rule fits its host and all subdomains if the
    path starts with the rule's; the longest one wins.  An address without a
    fitting rule is not on the list: its rule is null and its verdict
    ``allow``.  Null and malformed urls have an empty host and path.
    """
    rules = rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    # How many labels the listed hosts have and how long their paths are: one
    # row for each such pair, however long the list is.
    shape = rules.select(
        F.size(F.split(F.regexp_extract("rule", r"^[^/]*", 0), r"\.")).alias("labels"),
        (F.length("rule") - F.length(F.regexp_extract("rule", r"^[^/]*", 0))).alias("chars"),
    )
    about = rules.agg(F.count("*").alias("n")).first()
    words = min(MAX_WORDS, 1 << max(0, (int(about["n"]) // KEYS_PER_WORD).bit_length()))
    shapes = shape.distinct().agg(F.collect_list(F.struct("labels", "chars")).alias("shapes"))
    filled = rules.groupBy(_word(F.col("rule"), words).alias("word")).agg(F.bit_or(_bits(F.col("rule"))).alias("bits"))
    every = rules.sparkSession.range(words).join(filled, F.col("id") == F.col("word"), "left").select("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    bloom = every.agg(F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"])

    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # Addresses are short but take long to look up: all cores share them.
    addresses = judged.where("host <> ''").distinct().repartition(rules.sparkSession.sparkContext.defaultParallelism, "host", "path")
    labels = F.split("host", r"\.")
    keys = (
        addresses.withColumns({"_labels": labels, "_shape": F.explode(shapes.scalar())})
        .where((F.col("_shape.labels") <= F.size("_labels")) & (F.col("_shape.chars") <= F.length("path")))
        .select("host", "path", F.concat(
            F.array_join(F.slice("_labels", F.size("_labels") - F.col("_shape.labels") + 1, F.col("_shape.labels")), "."),
            F.substring("path", F.lit(1), F.col("_shape.chars")),
        ).alias("rule"))
    )
    word = F.element_at(bloom.scalar(), _word(F.col("rule"), words) + 1)
    possible = keys.where(word.bitwiseAND(_bits(F.col("rule"))) == _bits(F.col("rule")))
    best = (
        possible.join(rules, "rule")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.col("rule"))).alias("best"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges every page's url by the production rules."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.sql(PRODUCTION_RULES))
