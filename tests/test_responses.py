"""Reply analysis against a row-by-row Python statement of the same rules."""

from __future__ import annotations

import pytest

from acctsentry.operators import responses as R

# Made-up reply bodies for the test, covering each envelope and odd text.
HANDMADE = [
    (1, '{"content": [{"type": "text", "text": "成功 a"}, {"type": "image"}, {"type": "text"}]}'),
    (2, '{"content": "風險與問題"}'),
    (3, '{"completion": "優點\\u512a"}'),
    (4, '{"message": {"role": "x"}}'),
    (5, '{"message": {"content": "限制 😀 e\\u0301"}}'),
    (6, '{"error": {"type": "overloaded"}}'),
    (7, "[1, 2]"),
    (8, "not json"),
    (9, '{"a": 1} trailing'),
    (10, ""),
    (11, '{"other": true, "other": false}'),
    (12, "  null  "),
    (13, '{"content": null}'),
    (14, '{"content": [{"type": "text", "text": 5}]}'),
    (15, '"just a string"'),
]


@pytest.fixture(scope="module")
def handmade(spark):
    R.apply_parse_conf(spark)
    return spark.createDataFrame(HANDMADE, "response_id bigint, payload string")


def _replies(spark, table_dir):
    R.apply_parse_conf(spark)
    return spark.read.parquet(f"{table_dir}/llm_replies.parquet")


def test_extract_and_tokens(spark, handmade):
    text = {r["response_id"]: r for r in R.extract_response_text(handmade).collect()}
    tokens = {r["response_id"]: r for r in R.estimate_tokens(handmade).collect()}
    assert text[4]["content"] == "" and tokens[4]["char_count"] == 0
    assert text[7]["is_error"] and text[7]["content"] is None and tokens[7]["token_estimate"] is None
    assert text[3]["content"] == "優點優"
    assert tokens[3]["cjk_count"] == 3 and tokens[3]["token_estimate"] == 4
    assert text[5]["content"] == "限制 😀 é"
    assert tokens[5]["char_count"] == 7
    assert text[11]["content"] == HANDMADE[10][1]


def test_sentiment(spark, handmade):
    s = {r["response_id"]: r for r in R.lexicon_sentiment(handmade).collect()}
    columns = ("positive_count", "negative_count", "sentiment_score", "sentiment_label")
    # Worked out by hand from the two term lists.
    expected = {1: (1, 0, 1.0, "正面"), 2: (0, 2, -1.0, "負面"), 3: (1, 0, 1.0, "正面"), 4: (0, 0, 0.0, "中性"), 5: (0, 1, -1.0, "負面")}
    assert {i: tuple(s[i][c] for c in columns) for i in expected} == expected
    assert s[8]["sentiment_label"] is None
