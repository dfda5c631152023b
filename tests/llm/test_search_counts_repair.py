"""Lexical search, token counts and conversation repair on small made-up rows,
against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from acctsentry.llm import conversation_repair as repair
from acctsentry.llm import lexical_search, token_counts
from tests.llm.test_corpus_operators import SCHEMA, made_up_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))


def scores(texts: list[str | None], query: str | None) -> list[int]:
    """The score of every text, each term looked at in turn."""
    bags = [terms(t) for t in texts]
    n_docs, n_terms = sum(map(bool, bags)), sum(sum(b.values()) for b in bags)
    out = []
    for bag in bags:
        damp = 75 + 25 * sum(bag.values()) * n_docs // n_terms
        total = 0
        for term, times in terms(query).items():
            holders = sum(term in b for b in bags)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
            total += times * weight * (10**9 * bag[term] // (1000 * bag[term] + 12 * damp))
        out.append(total)
    return out


def test_search_ranks_like_scoring_every_document(spark, docs, empty):
    # Made-up queries: passages, ties between copies, unknown terms, odd rows.
    queries = {1: prose(1)[:80], 2: "the the of zzz", 3: "zzz", 4: "", 5: None, 6: "breaking spacE 34", 7: prose(99)}
    items = spark.createDataFrame([*queries.items(), (None, "the")], "item_id long, text string")
    rows = made_up_documents()
    want = []
    for item_id, query in queries.items():
        found = [(-s, row[0]) for s, row in zip(scores([r[1] for r in rows], query), rows) if s > 0 and row[0] is not None]
        want += [(item_id, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(found)[:5])]
    assert sorted(map(tuple, lexical_search.rank_documents(items, docs, top=5).collect())) == want
    assert lexical_search.rank_documents(items, empty).count() == 0
    assert lexical_search.rank_documents(items.limit(0), docs).count() == 0


def test_search_stops_before_the_lists_end():
    draw = np.random.default_rng(5)
    n = 20_000
    doc_ids, times = draw.permutation(n), draw.integers(1, 50, 3 * n)
    lists = lexical_search.ImpactLists(doc_ids, np.full(n, 100), np.full(n, 3), np.tile(np.arange(3), n), times)
    read = []
    lists.rows = type("Rows", (), {"__getitem__": lambda self, part, rows=lists.rows: read.append(part.stop - part.start) or rows[part]})()
    weights = np.array([1000, 10, 1])
    found, score = lists.search(np.arange(3), weights, 20, 0)
    gains = (10**9 * times // (1000 * times + 1200)).reshape(n, 3) @ weights
    order = np.lexsort((doc_ids, -gains))[:20]
    assert found.tolist() == doc_ids[order].tolist() and score.tolist() == gains[order].tolist()
    assert sum(read) < n


def test_token_counts_equal_the_library_and_are_kept(spark, docs, empty, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(vocabulary)
    cache = str(tmp_path / "counts")
    assert token_counts.count_tokens(empty, vocabulary, cache).count() == 0

    def want(rows):
        counted = [(r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False))) for r in rows]
        return sorted([(*c, c[2] > 100) for c in counted], key=str)

    def got(df):
        return sorted(map(tuple, token_counts.count_tokens(df, vocabulary, cache, limit=100).collect()), key=str)

    assert got(docs) == want(made_up_documents())
    known = spark.read.parquet(cache).count()
    assert known == len({re.sub(r"[ \t-\r]+", " ", r[1] or "").strip(" ") for r in made_up_documents()})
    # Made-up texts: special strings, marks that join letters, known words in other white space.
    more = [(100, "one <|endoftext|> two<|startoftext|>"), (101, "H̱ é ΑΣ I'LL 1999"), (102, made_up_documents()[0][1].replace(" ", "\n  "))]
    assert got(spark.createDataFrame(more, "doc_id long, text string")) == want(more)
    assert spark.read.parquet(cache).count() == known + 2


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Every way to edit a few turns, with at most one insertion in a gap."""
    found = []

    def edit(at: int, roles: str, cost: int, audit: str) -> None:
        for added in ("", "u", "a"):
            now, spent, edits = roles + added, cost + 5 * len(added), audit + "I" * len(added)
            if at == len(turns):
                if re.fullmatch("(s?(ua)+)?", now):
                    found.append((spent, edits))
                continue
            initial, must_go, truncated = turns[at]
            edit(at + 1, now, spent + 2, edits + "D")
            if not must_go:
                edit(at + 1, now + initial, spent + 5 * truncated, edits + "K")
                for role in "ua":
                    edit(at + 1, now + role, spent + 5 * truncated + 1, edits + "R")

    edit(0, "", 0, "")
    return min(found)


def test_repairs_are_the_cheapest():
    draw = random.Random(3)
    for _ in range(150):
        turns = [(draw.choice("suuaaat"), draw.random() < 0.1, draw.random() < 0.2) for _ in range(draw.randrange(5))]
        parts = [repair.turn_moves(*turn, 1) for turn in turns]
        assert repair.repair(parts) == cheapest(turns), turns


def test_long_conversations_are_repaired_in_pieces(spark):
    draw = random.Random(4)
    # A made-up conversation of several pieces and two short ones.
    rows = [("long", i, draw.choice(["user", "assistant", "assistant", "system"]), f"Turn {i}" + draw.choice([".", ".", ""]), 0) for i in range(1500)]
    rows += [("long", 7, *rows[7][2:])] * 3 + [("short", None, "user", "Hi.", 0), ("short", 3, "assistant", None, 0), ("short", 5, None, "Yes.", 0), (None, 1, "user", "Lost.", 0)]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, place int")
    ids = spark.createDataFrame([("long",), ("short",), ("gone",), ("gone",), (None,)], "conv_id string")
    found = {r.conv_id: r for r in repair.repair_report(turns, ids).collect()}
    parts = [repair.turn_moves(r[2][0], False, not r[3].endswith("."), 4 if r[1] == 7 else 1) for r in rows[:1500]]
    (best,) = repair.lightest(parts, repair.NONE, repair.SOUND).values()
    assert (found["long"].cost, found["long"].audit) == best and found["long"].duplicate == 3
    assert set(found) == {"long", "short", "gone"}
    assert tuple(found["short"])[1:8] == (1, 1, 0, 0, 1, 3, "KDR")
    assert tuple(found["gone"])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    repaired, _ = repair.repair_conversations(turns)
    lines = {c: [(r.role, r.text) for r in sorted(repaired.where(repaired.conv_id == c).collect(), key=lambda r: r.place)] for c in ("long", "short")}
    assert lines["short"] == [("user", "Hi."), ("assistant", "Yes.")]
    assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in lines["long"]))
    assert hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines["long"]).encode()).hexdigest() == found["long"].repaired_sha256
    assert repair.repair_report(turns.limit(0), ids.limit(0)).count() == 0
