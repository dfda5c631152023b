"""Analysis of stored language-model replies, as table jobs.

Each reply payload is parsed once into a ``VARIANT``; the envelope is then
read with built-in variant and string expressions, so the whole analysis is
one narrow projection that runs in the JVM.  No model is called.

A payload is valid JSON only if it is exactly one JSON value: the variant
parser accepts some trailing text after a complete value, so the payload is
also parsed wrapped as ``[payload]`` (which must hold one element) and as
the value of an object (``{"k": payload}``); both fail on any trailing text.

Objects that repeat a key need ``spark.sql.variant.allowDuplicateKeys``
(the last value wins); :data:`PARSE_CONF` lists it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARSE_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Lexicon terms counted by the sentiment score (Traditional Chinese):
# positive: advantage, benefit, favourable, strength, convenience,
# performance, optimisation, success.
POSITIVE_TERMS = ("優點", "好處", "有利", "優勢", "便利", "效能", "優化", "成功")
# negative: problem, drawback, limitation, difficulty, risk, failure, error.
NEGATIVE_TERMS = ("問題", "缺點", "限制", "困難", "風險", "失敗", "錯誤")
# Sentiment labels: positive, negative, neutral.
POSITIVE_LABEL = "正面"
NEGATIVE_LABEL = "負面"
NEUTRAL_LABEL = "中性"
# CJK unified ideographs counted at 1.5 tokens each; other characters at 0.5.
CJK_PATTERN = r"[\x{4E00}-\x{9FFF}]"
CJK_TOKENS = 1.5
OTHER_TOKENS = 0.5


def apply_parse_conf(spark) -> None:
    """Set the session options the parser needs."""
    for key, value in PARSE_CONF.items():
        spark.conf.set(key, value)


def _parsed(payload: Column) -> tuple[Column, Column]:
    """(variant or null, exactly-one-value flag) of a payload column."""
    v = F.try_parse_json(payload)
    in_array = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), payload, F.lit("}")))
    one = F.try_variant_get(in_array, "$", "array<variant>")
    valid = in_array.isNotNull() & (F.size(one) == 1) & in_object.isNotNull()
    return v, F.coalesce(valid, F.lit(False))


def _kind(v: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean, null."""
    schema = F.schema_of_variant(v)
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _with_parse(replies: DataFrame, payload: str) -> DataFrame:
    v, valid = _parsed(F.col(payload))
    return replies.withColumn("_v", F.when(valid, v)).withColumn("_valid", valid)


def parse_responses(replies: DataFrame, payload: str = "payload", key: str = "response_id") -> DataFrame:
    """Validity, JSON kind and sorted distinct top-level keys of each reply."""
    parsed = _with_parse(replies, payload)
    kind = F.when(F.col("_valid"), _kind(F.col("_v")))
    keys = F.when(kind == "object", F.sort_array(F.array_distinct(F.json_object_keys(F.col(payload)))))
    return parsed.select(
        key,
        F.col("_valid").alias("is_json"),
        kind.alias("json_kind"),
        keys.alias("top_keys"),
        F.col(payload).alias("raw_payload"),
    )


def _field(v: Column, name: str) -> Column:
    """The variant at top-level key ``name``; SQL null when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def _as_text(x: Column) -> Column:
    """A string value as is; anything else as compact JSON."""
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string")).otherwise(F.to_json(x))


def _content_text(content: Column) -> Column:
    """Text of a ``content`` value: the newline-joined text parts of a list,
    a string as is, anything else as compact JSON."""
    items = F.try_variant_get(content, "$", "array<variant>")
    text_parts = F.filter(items, lambda i: F.try_variant_get(i, "$.type", "string") == F.lit("text"))
    texts = F.transform(
        text_parts,
        lambda i: F.coalesce(_as_text(F.try_variant_get(i, "$.text", "variant")), F.lit("")),
    )
    return F.when(F.schema_of_variant(content).startswith("ARRAY"), F.array_join(texts, "\n")).otherwise(
        _as_text(content)
    )


def error_kind(v: Column, valid: Column) -> Column:
    """'invalid_json', 'not_object', 'error_key' or null for a usable reply."""
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return (
        F.when(~valid, F.lit("invalid_json"))
        .when(~is_object, F.lit("not_object"))
        .when(_field(v, "error").isNotNull(), F.lit("error_key"))
    )


def reply_text(v: Column, payload: Column) -> Column:
    """Main text of a usable reply: the first present of content,
    completion and message (its content, else ''), else the payload."""
    content = _field(v, "content")
    completion = _field(v, "completion")
    message = _field(v, "message")
    message_content = F.when(
        F.schema_of_variant(message).startswith("OBJECT"), _field(message, "content")
    )
    return (
        F.when(content.isNotNull(), _content_text(content))
        .when(completion.isNotNull(), _as_text(completion))
        .when(message.isNotNull(), F.coalesce(_as_text(message_content), F.lit("")))
        .otherwise(payload)
    )


def _with_text(replies: DataFrame, payload: str) -> DataFrame:
    parsed = _with_parse(replies, payload)
    err = error_kind(F.col("_v"), F.col("_valid"))
    return parsed.withColumn("_error", err).withColumn(
        "_content", F.when(F.col("_error").isNull(), reply_text(F.col("_v"), F.col(payload)))
    )


def extract_response_text(replies: DataFrame, payload: str = "payload", key: str = "response_id") -> DataFrame:
    """The main text of each reply; null with ``is_error`` for unusable ones."""
    rows = _with_text(replies, payload)
    return rows.select(key, F.col("_error").isNotNull().alias("is_error"), F.col("_content").alias("content"))


def token_columns(text: Column) -> dict[str, Column]:
    """Code points, CJK ideographs and the token estimate of a text."""
    chars = F.length(text)
    cjk = F.regexp_count(text, F.lit(CJK_PATTERN))
    estimate = F.floor(F.lit(CJK_TOKENS) * cjk + F.lit(OTHER_TOKENS) * (chars - cjk))
    return {
        "char_count": chars.cast("int"),
        "cjk_count": cjk.cast("int"),
        "token_estimate": estimate.cast("long"),
    }


def estimate_tokens(replies: DataFrame, payload: str = "payload", key: str = "response_id") -> DataFrame:
    """char_count, cjk_count and token_estimate of each reply's text."""
    rows = _with_text(replies, payload)
    cols = token_columns(F.col("_content"))
    return rows.select(key, *[c.alias(n) for n, c in cols.items()])


def sentiment_columns(
    text: Column,
    positive: Sequence[str] = POSITIVE_TERMS,
    negative: Sequence[str] = NEGATIVE_TERMS,
) -> dict[str, Column]:
    """Lexicon hit counts (each term at most once), score and label."""

    def hits(terms: Sequence[str]) -> Column:
        total = F.lit(0)
        for term in terms:
            total = total + F.when(F.contains(text, F.lit(term)), F.lit(1)).otherwise(F.lit(0))
        return F.when(text.isNotNull(), total)

    pos, neg = hits(positive), hits(negative)
    score = F.when(pos + neg == 0, F.lit(0.0)).otherwise((pos - neg).cast("double") / (pos + neg).cast("double"))
    label = (
        F.when(pos > neg, F.lit(POSITIVE_LABEL)).when(neg > pos, F.lit(NEGATIVE_LABEL)).otherwise(F.lit(NEUTRAL_LABEL))
    )
    return {
        "positive_count": pos.cast("int"),
        "negative_count": neg.cast("int"),
        "sentiment_score": F.when(text.isNotNull(), score),
        "sentiment_label": F.when(text.isNotNull(), label),
    }


def lexicon_sentiment(
    replies: DataFrame,
    payload: str = "payload",
    key: str = "response_id",
    positive: Sequence[str] = POSITIVE_TERMS,
    negative: Sequence[str] = NEGATIVE_TERMS,
) -> DataFrame:
    """Positive and negative term counts, score and label of each reply."""
    rows = _with_text(replies, payload)
    cols = sentiment_columns(F.col("_content"), positive, negative)
    return rows.select(key, *[c.alias(n) for n, c in cols.items()])


ANALYSIS_COLUMNS = [
    "response_id",
    "is_error",
    "error",
    "content",
    "char_count",
    "token_estimate",
    "positive_count",
    "negative_count",
    "sentiment_score",
    "sentiment_label",
    "raw_payload",
]


def analyze_responses(
    replies: DataFrame,
    payload: str = "payload",
    key: str = "response_id",
    positive: Sequence[str] = POSITIVE_TERMS,
    negative: Sequence[str] = NEGATIVE_TERMS,
) -> DataFrame:
    """Extracted text, length, token estimate and sentiment of each reply;
    unusable replies carry their error and null measures."""
    rows = _with_text(replies, payload)
    text = F.col("_content")
    tokens = token_columns(text)
    sentiment = sentiment_columns(text, positive, negative)
    return rows.select(
        F.col(key).alias("response_id"),
        F.col("_error").isNotNull().alias("is_error"),
        F.col("_error").alias("error"),
        text.alias("content"),
        tokens["char_count"].alias("char_count"),
        tokens["token_estimate"].alias("token_estimate"),
        *[c.alias(n) for n, c in sentiment.items()],
        F.col(payload).alias("raw_payload"),
    )
