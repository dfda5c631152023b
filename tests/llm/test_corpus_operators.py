"""The corpus operators on small made-up rows, against brute force."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from acctsentry.llm import context_mixing, language_id, line_dedup, near_duplicates, neighbour_graph
from acctsentry.llm import sequence_packing, source_mixing, training_shards, url_filter, vector_links
from acctsentry.llm.tables import stored, stored_place
from acctsentry.llm.token_tree import leaf_scores

WORDS = {
    "en": "the of and to in that was with for his her they had not have from this which one were".split(),
    "fr": "le de et à les des une dans qui pour pas sur plus avec être même où très après élève".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, n long, block int, mix_slot int"


def prose(seed: int, lang: str = "en", words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + str(draw.randrange(40)) for _ in range(words))


def made_up_documents() -> list[tuple]:
    """Invented texts: plain ones, copies, near copies and odd rows."""
    texts = {i: prose(i, "fr" if i % 3 == 0 else "en") for i in range(1, 31)}
    texts[40], texts[41] = texts[1], texts[1].upper()
    texts[42] = texts[2] + " one more"
    texts[43] = f"{prose(99)}\n{texts[3]}\nshort line"
    texts |= {50: "", 51: None, 52: " \n\t ", 53: "12 34 !", 54: "a b", 55: "A  b", 56: "x" * 5000, 57: prose(7, words=3000), 58: "non  \nbreaking　 space"}
    rows = [(i, t, "fr" if i % 3 == 0 else "en", f"s{i % 3}", 1, "label", 1, 2, 3) for i, t in texts.items()]
    return [*rows, rows[0], (60, prose(60), None, None, None, None, None, None, None), (None, prose(61), "en", "s1", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower_words(text: str | None) -> list[str]:
    return ("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ")).replace("\r", " ").split(" ")


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for row in made_up_documents():
        words = [w for w in lower_words(row[1]) if w]
        sets[row[0]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets if i is not None}
    for a in sorted(label):
        for b in sorted(label):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(made_up_documents())
    for row in found:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), label.get(row.doc_id))
        assert row.kept == (row.doc_id == row.component_id)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_bands_find_nearly_all_pairs_at_the_threshold():
    assert near_duplicates.banding(85) == (28, 7)
    for percent in (50, 80, 85, 95, 100):
        bands, rows = near_duplicates.banding(percent)
        assert bands * rows <= near_duplicates.MINIMA and (1 - (percent / 100) ** rows) ** bands <= 2e-5


def test_pipeline_drops_documents_that_are_four_fifths_alike(spark):
    # Made-up words. The first two texts have 91 of 109 shingles in common,
    # the third has 74 of 126 in common with the first.
    words = [f"w{i}" for i in range(104)]
    texts = {1: words, 2: words[:-9] + [f"x{i}" for i in range(9)], 3: [f"y{i}" for i in range(13)] + words[13:-13] + [f"z{i}" for i in range(13)]}
    rows = [(i, " ".join(text), "en", "s", 1) for i, text in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = dict(corpus_pipeline.STAGES)["near-duplicate removal"](spark, table, "")
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]


def test_lines_stay_in_their_first_document(docs, empty):
    rows = line_dedup.remove_shared_lines(docs)
    assert rows.columns == docs.columns
    text = {row.doc_id: row.text for row in rows.collect()}
    assert text[1] == prose(1) and text[40] == "" and text[51] is None and text[54] == "a b"
    assert text[43] == f"{prose(99)}\nshort line"
    assert line_dedup.remove_shared_lines(empty).count() == 0


def test_moved_and_short_lines():
    assert line_dedup.common_lines([1, 2, 3, 4], [9, 3, 4, 1, 2], [9] * 5) == [1, 2, 3, 4]
    assert line_dedup.common_lines([5, 1, 6], [5, 1, 7], [1, 9, 1]) == [0, 1]
    assert line_dedup.common_lines([5], [5], [1]) == []


def test_runs_of_short_lines_and_unspaced_text_are_found(spark):
    # Made-up passages: a list, and Chinese and Thai without spaces.
    items = "two eggs\nmilk\n\nsome flour\na pan\nsalt"
    chinese, thai = "今天天气很好我们一起去公园散步吧", "วันนี้อากาศดีมากเราไปเดินเล่นกัน"
    code = "QUJDREVGR0hJSktMTU5PUFFSU1RVVldYWVphYmNkZWZnaGlqa2xtbm9w"
    texts = [items, f"{prose(1)}\n{items}\nend", chinese, f"开始\n{chinese}", thai, thai, code, code, "milk\nsalt", "milk\nsalt", "é" * 30, "é" * 30]
    rows = line_dedup.remove_shared_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [row.text for row in rows.orderBy("doc_id").collect()] == [items, f"{prose(1)}\nend", chinese, "开始", thai, "", code, "", *texts[8:]]


def test_hashed_runs_are_the_runs_that_are_aligned():
    draw = random.Random(4)
    texts = ["\n".join(" ".join("abc"[: draw.randrange(4)] * draw.randrange(3)) for _ in range(draw.randrange(1, 30))) for _ in range(50)]
    _, words, runs, _ = line_dedup.line_hashes(pa.array([*texts, None, ""]))
    for text, n_words, found in zip(texts, words.to_pylist(), runs.to_pylist()):
        short = ["\n".join(text.split("\n")[a:b]) for a, b in line_dedup.anchor_runs(n_words, 5) if n_words[a] < 5]
        assert found == line_dedup.hash_texts(pa.array(short, pa.string()))


def test_every_source_stays_within_one_block_of_its_share():
    weights = source_mixing.whole_weights({"a": 0.5, "b": 0.3, "c": 0.2, "d": 0.0001}, 100)
    slots, period = source_mixing.one_period(weights), sum(weights.values())
    assert sorted(s for each in slots.values() for s in each) == list(range(period))
    for source, own in slots.items():
        for t in range(period + 1):
            assert abs(sum(s < t for s in own) - t * weights[source] / period) < 1


def test_mixing_keeps_every_row(docs, empty):
    mixed = source_mixing.mix_sources(docs, block_chars=300).collect()
    assert Counter(row.doc_id for row in mixed) == Counter(row[0] for row in made_up_documents())
    assert [(r.mix_slot, r.mix_offset) for r in mixed] == sorted((r.mix_slot, r.mix_offset) for r in mixed)
    assert source_mixing.mix_sources(empty).count() == 0


def test_longest_rule_wins(spark):
    urls = ["http://A.Example.com/en/1?x", "https://www.example.com/en/", "http://b.net/fr/2#t", "http://net/es/", "http://bnet/es/", "http://x.org/en/", "example.com/en/", "http://example.com", None]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, spark.sql(url_filter.PRODUCTION_RULES)).collect()}
    assert found == {
        0: ("a.example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("b.net", "/fr/2", "net/fr/", "block"), 3: ("net", "/es/", "net/es/", "block"), 4: ("bnet", "/es/", None, "allow"),
        5: ("x.org", "/en/", None, "allow"), 6: ("", "", None, "allow"), 7: ("example.com", "", None, "allow"), 8: ("", "", None, "allow"),
    }


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(sequence_packing.default_vocabulary())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """A lower bound: pieces over half the capacity need a sequence each, and
    shorter ones fill what these leave."""
    bounds = []
    for least in range(1, capacity // 2 + 1):
        alone = sum(x > capacity - least for x in lengths)
        large = [x for x in lengths if capacity / 2 < x <= capacity - least]
        small = sum(x for x in lengths if least <= x <= capacity / 2)
        bounds.append(alone + len(large) + max(0, math.ceil((small - len(large) * capacity + sum(large)) / capacity)))
    return max(bounds)


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(docs, empty, ids_of):
    rows = sequence_packing.pack_documents(docs, capacity=64).collect()
    expected = Counter()
    for doc_id, text, *_ in made_up_documents():
        ids = ids_of(text)
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4"))] += 1
    assert Counter(tuple(row)[:5] for row in rows) == expected
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64 and len(ends) <= fewest_sequences([row.length for row in rows], 64) + 1
    assert sequence_packing.pack_documents(empty).count() == 0


def test_pipeline_packs_in_the_order_of_the_mixture(spark):
    # Made-up texts of over half a sequence each, so that each fills its own.
    rows = [(i, prose(i, words=600 + i), "en", "large" if i % 4 else "small", 1) for i in range(1, 41)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    mixed = stored(stages["source mixing"](spark, table, ""), "mixed")
    order = [row.doc_id for row in mixed.select("doc_id", stored_place(mixed).alias("place")).orderBy("place").collect()]
    packed = stages["sequence packing"](spark, mixed, "").orderBy("sequence_id").collect()
    assert all(1024 < row.length <= 2048 for row in packed)
    assert [row.sequence_id for row in packed] == list(range(40))
    assert [row.doc_id for row in packed] == order


def test_sequences_stay_within_a_window_of_their_place(spark):
    rows = [(i, prose(i, words=5 + i * 7 % 90)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    packed = sequence_packing.pack_in_order(table, 5000 * F.col("doc_id"), capacity=64, window_ids=2048).collect()
    whole = sequence_packing.pack_documents(table, capacity=64).collect()
    assert Counter(tuple(row)[:5] for row in packed) == Counter(tuple(row)[:5] for row in whole)
    filled = Counter()
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    total = sum(filled.values())
    assert sorted(filled) == list(range(len(filled))) and max(filled.values()) <= 64
    assert len(filled) <= fewest_sequences([row.length for row in packed], 64) + 1 + -(-total // 2048)
    at = 0
    for row in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert abs(row.sequence_id / len(filled) - at / total) * total <= 2048 + 64 * 2
        at += row.length
    assert sequence_packing.pack_in_order(table.limit(0), F.col("doc_id")).count() == 0


def test_shards_give_all_ids_back(spark, docs, empty, ids_of, tmp_path):
    texts = docs.select("text")
    n = training_shards.write_training_shards(texts, str(tmp_path / "shards"), key=5, length=32, per_shard=50)
    stride = training_shards.record_bytes(32)
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "shards").glob("part-*")))
    assert len(data) == n * stride
    records = np.frombuffer(data, "<u2").reshape(n, -1)[:, :32]
    slots = training_shards.SlotPermutation(n, 5).slots(np.arange(n))
    assert sorted(slots) == list(range(n)) and list(slots) != list(range(n))
    expected = [i for row in texts.toLocalIterator() for i in ids_of(row.text)]
    assert records[slots].ravel()[: len(expected)].tolist() == expected
    listed = training_shards.describe_shards(spark, str(tmp_path / "shards"), n, 5, 32, 50).orderBy("slot").collect()
    assert [r.ids_crc32 for r in listed] == [zlib.crc32(r.tobytes()) for r in records]
    assert training_shards.write_training_shards(empty, str(tmp_path / "none"), key=5) == 0


def test_languages_of_held_out_texts(docs, empty):
    network = language_id.fit_language_network(docs.where("doc_id <= 30 OR doc_id IS NULL"))
    found = {r.doc_id: r for r in language_id.predict_language(docs, network).collect()}
    assert all(found[i].lang_pred == "und" and found[i].lang_score == 0 for i in (50, 51, 52, 53))
    assert found[60].lang_pred == "en" and found[57].lang_pred == "en"
    assert language_id.fit_language_network(empty) is None
    assert {r.lang_pred for r in language_id.predict_language(docs, None).collect()} == {"und"}


def test_unlabelled_texts_with_letters_are_kept(docs):
    kept = language_id.keep_clear_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert kept.columns == docs.columns
    expected = Counter(row[0] for row in made_up_documents() if any(c.isalpha() for c in row[1] or ""))
    assert Counter(row.doc_id for row in kept.collect()) == expected


def test_scores_count_tokens_and_prefer_seen_text(docs, empty):
    learn = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))
    found = context_mixing.score_texts(docs, learn).collect()
    rows = [(i, [*re.findall(rb"[^ \t-\r]+", (t or "").encode().lower()), b"\n"]) for i, t, *_ in made_up_documents()]
    counts = Counter(w for i, words in rows if i is None or i % 5 for w in words)
    total = sum(counts.values())
    words_of = dict(rows)
    assert len(found) == len(rows)
    for row in found:
        words = words_of[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel=1e-12)
        assert row.score < 0
    by_id = {row.doc_id: row.bits_per_byte for row in found}
    assert by_id[5] < 3 < by_id[53]
    assert context_mixing.score_texts(empty, learn).count() == 0


def test_scores_of_unseen_texts_beat_single_token_counts(spark):
    rows = [(i, prose(i, "fr" if i % 2 else "en", 200)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = context_mixing.score_texts(table, F.col("doc_id") % 5 != 0).where("NOT learned").collect()
    assert len(found) == 60
    assert sum(row.score for row in found) > sum(row.base_score for row in found)


def test_common_words_do_not_depend_on_partitions(spark):
    # Made-up texts: 300 words of its own, twice each, and one that all have.
    own = "array_join(transform(sequence(1, 300), i -> concat('w', id, 'x', i, ' w', id, 'x', i)), ' ')"
    texts = spark.range(0, 20, 1, 20).selectExpr(f"concat({own}, ' shared') AS text")
    shared = context_mixing.words(pa.array(["shared"]))[3][0]
    apart, together = context_mixing.common_words(texts), context_mixing.common_words(texts.coalesce(1))
    assert apart[0] == shared and apart.tolist() == together.tolist()


def test_places_come_back_in_rising_order_within_each_text():
    places, n_tokens = np.array([7, 3, 3, 90000, 2, 1 << 31, 5]), np.array([3, 1, 3])
    packed = context_mixing.packed_places(places, n_tokens)
    assert context_mixing.unpacked_places(packed, 7).tolist() == [3, 3, 7, 90000, 2, 5, 1 << 31]


def test_probabilities_of_known_tokens_add_up_to_one():
    draw = np.random.default_rng(5)
    leaves, kinds, endings = 37, 3, 2
    times = draw.poisson(draw.exponential(3, (kinds * endings, leaves))).astype(float)
    context, leaf = np.divmod(np.arange(times.size), leaves)
    scores = leaf_scores(leaf, context // endings, context % endings, times.ravel(), times.ravel() > 0, leaves).reshape(times.shape)
    assert (10**scores).sum(1) == pytest.approx(np.ones(kinds * endings))
    uses = np.array([(g, c, n) for c in range(64) for g, n in ((0, c), (1, 5), (2, c % 3))])
    assert (10.0 ** context_mixing.group_scores(uses, 64)).sum(1) == pytest.approx(np.ones(64), rel=1e-5)
    assert np.isfinite(context_mixing.group_scores(np.array([(1, 0, 0)]), 32)).all()


def made_up_vectors() -> list[tuple]:
    draw = np.random.default_rng(3)
    base = draw.standard_normal((60, 8))
    near = base[:20] + draw.standard_normal((20, 8)) * 0.25
    rows = [(i, v.tolist(), "x") for i, v in enumerate(np.concatenate([base, near]))]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, [1.0, 2.0]]
    return [*rows, (80, rows[4][1], None), *((90 + i, v, None) for i, v in enumerate(odd)), rows[7]]


def test_vector_links_match_all_pairs(spark):
    table = spark.createDataFrame(made_up_vectors(), "vec_id long, embedding array<float>, n_links string")
    good = {i: np.array(v, np.float32).astype(float) for i, v, _ in made_up_vectors() if i < 90}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    links = {i: {j for j in unit if j != i and unit[i] @ unit[j] >= 0.9} for i in unit}
    found = vector_links.link_vectors(table).collect()
    assert len(found) == len(made_up_vectors()) and any(links.values())
    for row in found:
        reached, todo = set(), [row.vec_id]
        while todo:
            i = todo.pop()
            if i not in reached:
                reached.add(i)
                todo += links.get(i, ())
        assert (row.n_links, row.component_id) == (len(links.get(row.vec_id, ())), min(reached))
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def test_nearest_vectors_match_all_pairs(spark):
    table = spark.createDataFrame(made_up_vectors(), "vec_id long, embedding array<float>, node string")
    good = {i: np.array(v, np.float32).astype(float) for i, v, _ in made_up_vectors() if i < 90}
    found = neighbour_graph.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    expected = [j for i in sorted(good) if i % 20 == 0 for j in sorted((j for j in good if j != i), key=lambda j: (-round(float(good[i] @ good[j]), 9), j))[:5]]
    assert [row.vec_id for row in found] == expected
    assert neighbour_graph.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, root):
    docs = spark.read.parquet(f"{root}/odd/documents.parquet").limit(120)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{root}/odd")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name


def test_neighbour_graph_finds_what_all_pairs_find(spark):
    """Made-up vectors in many small groups: the graph is built in rounds and
    walked, and equal vectors are all found."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16))
    values = (centres[draw.integers(0, 40, 1500)] + 0.6 * draw.normal(size=(1500, 16))).astype(np.float32)
    values[1000:1100] = values[1000]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    found = neighbour_graph.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, group=128).collect()
    exact = values.astype(float) @ values.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = 0
    for query in range(0, 1500, 20):
        best = np.lexsort((np.arange(1500), -exact[query].round(9)))[:10].tolist()
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11)) and all(abs(r.score - exact[query, r.vec_id]) < 1e-9 for r in rows)
        hits += len(set(best) & {r.vec_id for r in rows})
        if 1000 <= query < 1100:
            assert [r.vec_id for r in rows] == best
    assert hits >= 0.9 * 75 * 10


def test_long_rule_lists_are_built_quickly_and_exactly(spark):
    """Made-up rules: every listed host is found among repeated addresses."""
    rules = spark.range(60_000).selectExpr("concat('h', id, '.org/') AS rule", "'block' AS verdict")
    pages = spark.range(0, 120_000, 400).selectExpr("id AS page_id", "concat('http://www.h', id, '.org/x') AS url")
    judged = url_filter.judge_urls(pages.union(pages), rules).collect()
    assert len(judged) == 600
    assert all((r.verdict == "block") == (r.page_id < 60_000) == (r.rule == f"h{r.page_id}.org/") for r in judged)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_pipeline_runs_from_start_to_end_and_goes_on(spark, root, tmp_path, monkeypatch):
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet")
    clashing = docs.withColumns({"lang_pred": F.lit("mine"), "mix_slot": F.lit("own")})
    for column, stage in (("lang_pred", corpus_pipeline.identify_languages), ("mix_slot", corpus_pipeline.mix)):
        rows = stage(spark, clashing, "").select(column).distinct().collect()
        assert len(rows) == 1 and rows[0][0] in ("mine", "own")
    packed = corpus_pipeline.run(spark, f"{root}/sf0.001", "test-run")
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
    assert packed.where("length <= 1").isEmpty()

    def fail(*_):
        raise AssertionError("a finished stage ran again")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, fail) for name, _ in corpus_pipeline.STAGES])
    assert corpus_pipeline.run(spark, f"{root}/sf0.001", "test-run").count() == packed.count()
    monkeypatch.undo()
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_encoder_memory_is_bounded():
    """Over 1.5 million different made-up numbers, an encoder forgets old ones
    and still gives the ids of a new encoder."""
    import pyarrow as pa

    from acctsentry.llm.sequence_packing import default_vocabulary
    from acctsentry.llm.token_ids import TextEncoder

    used = TextEncoder(default_vocabulary())
    for first in range(1_000_000, 2_500_000, 250_000):
        column = pa.array([" ".join(map(str, range(first, first + 250_000)))])
        ids, bounds = used.encode(column)
        assert len(used.known) <= 1_300_000
    fresh_ids, fresh_bounds = TextEncoder(default_vocabulary()).encode(column)
    assert (ids == fresh_ids).all() and (bounds == fresh_bounds).all()
