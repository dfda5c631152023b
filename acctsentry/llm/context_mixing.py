"""Scoring texts by logistic context mixing.

A token is predicted bit by bit, and the predictions of several contexts are mixed in
the logistic domain by gated weights.  First comes whether the token is new, then which
of the known tokens it is (``token_tree``), given the kind of text and how the word
before ended.  A new token is spelled: hashed contexts - its last bytes, some along with
the kind of text - each hold how often the next bit was 0 and 1 in known tokens.  The
mixture of their predictions is corrected by what followed such predictions before.

The kind of text is the commonest word that the text has had so far, which tells
languages apart.  Nothing else before a token bears on its probability, so every
distinct token is scored once for each context it occurs in, and the texts add up
their tokens' scores.  Known tokens are counted exactly, in a table that grows with the
corpus; only the spelling, which is about letters, has counts of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctsentry.llm.byte_spans import hash_spans, mix, words
from acctsentry.llm.tables import documents, stored, text_slices
from acctsentry.llm.token_tree import leaf_scores

CONTEXTS = 4
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
PIECES = 32  # in which the context counts are added up
SEEN_LEVELS, LEVELS = 16, 4
STEPS = 24  # of the correction
# Texts are cut into words a slice at a time; so many slices share a list of tokens.
SLICE_BYTES, SLICES_TOGETHER = 4 << 20, 8
WORDS_AT_ONCE, LEARNED_AT_ONCE = 8192, 2048
WORD_END, TEXT_END = b" ", b"\n"
PRIOR = 0.4
COMMON_WORDS = 64
# How the word before ended: with a letter or digit, or one of these classes of other
# bytes; the last is the beginning of a text.
ENDINGS = 32
TOKENS_IN_GROUP = 1 << 16


def bit_contexts(tokens: list[bytes], kinds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits of every byte of the tokens (and of the
    space that ends them): the slots of the contexts, the bit, the bits of the
    byte so far, and the token's number."""
    joined = np.frombuffer(WORD_END.join([*tokens, b""]), np.uint8)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    starts = np.cumsum(sizes) - sizes
    token = np.repeat(np.arange(len(tokens)), sizes)
    at = np.arange(len(joined))
    depth = at - starts[token]
    kind = (kinds.astype(np.uint32) + np.uint32(1))[token] * np.uint32(0x632BE5AB)
    last = np.zeros((5, len(joined)), np.uint32)
    for k in range(1, 5):
        byte = np.where(depth >= k, joined[at - k], 32).astype(np.uint32)
        last[k] = last[k - 1] * np.uint32(0x2C1B3C6D) + byte + np.uint32(k)
    contexts = np.stack([last[1] * np.uint32(0x9E3779B1) + kind, last[2] * np.uint32(0x9E3779B1) + kind, last[3], last[4]])
    so_far = np.ones(len(joined), np.uint32)
    for place in range(7, -1, -1):
        bit = joined >> place & 1
        mixed = (contexts + so_far * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35)
        mixed ^= mixed >> np.uint32(15)
        yield (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - SLOT_BITS), bit, so_far.astype(np.int64), token
        so_far = so_far * np.uint32(2) + bit


@dataclass
class Mixer:
    """Weights by gate, and by the bits so far and the step of a prediction how
    often it was made and a 1 followed."""

    weights: np.ndarray
    made: np.ndarray
    ones: np.ndarray

    @classmethod
    def fresh(cls) -> Mixer:
        middle = 1 / (1 + np.exp(-(np.arange(STEPS) - STEPS / 2 + 0.5)))
        made = np.full((256, STEPS), 20.0)
        return cls(np.full((SEEN_LEVELS * LEVELS, CONTEXTS), 0.3), made, made * middle)

    def inputs(self, counts: np.ndarray, slots: np.ndarray, bit: np.ndarray, leave_out: bool) -> tuple[np.ndarray, np.ndarray]:
        """What each context predicts, and the gate."""
        zeros = np.stack([counts[k, 0][slots[k]] for k in range(CONTEXTS)])
        ones = np.stack([counts[k, 1][slots[k]] for k in range(CONTEXTS)])
        if leave_out:
            zeros, ones = np.maximum(zeros - (bit == 0), 0), np.maximum(ones - bit, 0)
        seen = np.minimum(np.log2(zeros[-1] + ones[-1] + 1), SEEN_LEVELS - 1).astype(np.int64)
        one_sided = (np.minimum(zeros[-2:], ones[-2:]) == 0).astype(np.int64)
        gate = seen * LEVELS + one_sided[0] * 2 + one_sided[1]
        return np.log((ones + np.float32(PRIOR)) / (zeros + np.float32(PRIOR))), gate

    def predict(self, inputs: np.ndarray, gate: np.ndarray, so_far: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mixture's and the corrected probability of a 1, and the step."""
        mixed = np.clip(sum(x * w[gate] for x, w in zip(inputs, self.weights.T.astype(np.float32))), -12, 12)
        plain = 1 / (1 + np.exp(-mixed))
        step = np.clip(mixed + STEPS / 2, 0, STEPS - 1).astype(np.int64)
        return plain, (plain + self.ones[so_far, step] / self.made[so_far, step]) / 2, step

    def learn(self, counts: np.ndarray, batches: Iterable[tuple[list[bytes], np.ndarray, np.ndarray]]) -> float:
        """Learns from tokens and how often each occurs; returns their number."""
        total, square = 0.0, np.full(self.weights.shape, 1e-4)
        for number, (tokens, kinds, times) in enumerate(batches):
            total += float(times.sum())
            rate = 0.05 / (1 + number / 4) ** 0.5
            for slots, bit, so_far, token in bit_contexts(tokens, kinds):
                inputs, gate = self.inputs(counts, slots, bit, leave_out=True)
                plain, _, step = self.predict(inputs, gate, so_far)
                share = times[token].astype(float)
                place = so_far * STEPS + step
                self.made += np.bincount(place, share, self.made.size).reshape(self.made.shape)
                self.ones += np.bincount(place, share * bit, self.ones.size).reshape(self.ones.shape)
                gates = len(self.weights)
                mass = np.bincount(gate, share, gates) + 1e-9
                slope = np.stack([np.bincount(gate, share * (bit - plain) * x, gates) for x in inputs], 1) / mass[:, None]
                square += 0.05 * (slope**2 - square)
                self.weights += rate * slope / np.sqrt(square + 1e-8)
        return total

    def log10_probabilities(self, counts: np.ndarray, tokens: list[bytes], kinds: np.ndarray) -> np.ndarray:
        out = np.zeros(len(tokens))
        for slots, bit, so_far, token in bit_contexts(tokens, kinds):
            _, one, _ = self.predict(*self.inputs(counts, slots, bit, leave_out=False), so_far)
            out += np.bincount(token, np.log10(np.where(bit == 1, one, 1 - one)), len(tokens))
        return out


def _token_batches(batches: Iterable[pa.RecordBatch], size: int = WORDS_AT_ONCE) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield part.column("token").to_pylist(), part.column("kind").to_numpy(), part.column("times").to_numpy()


def count_contexts(vocabulary: DataFrame) -> np.ndarray:
    """How often a 0 and a 1 followed in every slot of every context, each token
    counted once.  The executors add the counts up; their size is fixed."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, any_tokens = np.zeros((CONTEXTS, 2, SLOTS), np.uint32), False
        for tokens, kinds, _ in _token_batches(batches):
            any_tokens = True
            for slots, bit, _, _ in bit_contexts(tokens, kinds):
                for k in range(CONTEXTS):
                    np.add.at(counts[k].reshape(-1), slots[k] + bit.astype(np.int64) * SLOTS, np.uint32(1))
        for piece, values in enumerate(np.split(counts.reshape(-1), PIECES) if any_tokens else []):
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "counts": pa.array([values.tobytes()], pa.binary())})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.uint32).astype(float) for x in group["counts"])
        return pa.table({"piece": group["piece"][:1], "counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "piece int, counts binary"
    pieces = sorted(vocabulary.mapInArrow(count, schema).groupBy("piece").applyInArrow(add, schema).collect())
    if not pieces:
        return np.zeros((CONTEXTS, 2, SLOTS), np.float32)
    return np.frombuffer(b"".join(piece["counts"] for piece in pieces), np.float32).reshape(CONTEXTS, 2, SLOTS)


def train_mixer(vocabulary: DataFrame, counts) -> Mixer:
    """Every ``group`` of the vocabulary is learned from online, in the order of its
    tokens; the mixers are averaged by how many tokens they stand for."""
    def learn(group: pa.Table) -> pa.Table:
        mixer = Mixer.fresh()
        total = mixer.learn(counts.value, _token_batches(group.sort_by("token").combine_chunks().to_batches(), LEARNED_AT_ONCE))
        values = np.concatenate([x.ravel() for x in (mixer.weights, mixer.made, mixer.ones)])
        return pa.table({"place": np.arange(len(values)), "total": np.full(len(values), total), "value": values})

    learned = vocabulary.groupBy("group").applyInArrow(learn, "place long, total double, value double").groupBy("place")
    rows = learned.agg((F.sum(F.col("total") * F.col("value")) / F.sum("total")).alias("value")).orderBy("place").collect()
    mixer = Mixer.fresh()
    if rows:
        parts = np.split(np.array([row["value"] for row in rows]), np.cumsum([mixer.weights.size, mixer.made.size]))
        mixer = Mixer(parts[0].reshape(mixer.weights.shape), parts[1].reshape(mixer.made.shape), parts[2].reshape(mixer.made.shape))
    return mixer


def group_scores(uses: np.ndarray, contexts: int) -> np.ndarray:
    """By context and group of tokens the log10 probability that the next token is a
    known one of that group, and in the last column that it is new.

    ``uses`` has rows of group, context and how often its tokens occurred there.  What
    occurred once stands for the new tokens and comes last.
    """
    groups = int(uses[:, 0].max())
    times = np.zeros((contexts, groups + 1))
    np.add.at(times, (uses[:, 1], uses[:, 0]), uses[:, 2])

    def scores(times: np.ndarray) -> np.ndarray:
        context, leaf = np.divmod(np.arange(times.size), times.shape[1])
        flat = times.ravel()
        return leaf_scores(leaf, context // ENDINGS, context % ENDINGS, flat, flat > 0, times.shape[1]).reshape(times.shape)

    new = scores(np.stack([times[:, :-1].sum(1), times[:, -1]], 1))
    return np.concatenate([scores(times[:, :-1]) + new[:, :1], new[:, 1:]], 1).astype(np.float32)


def word_endings(data: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token how the word before it ended; ``first`` are the texts' first tokens."""
    last = data[np.maximum(ends - 1, 0)] if len(data) else np.zeros(len(ends), np.uint8)
    lower = last | 0x20
    plain = (last >= 0x80) | ((lower >= 97) & (lower <= 122)) | ((last >= 48) & (last <= 57))
    before = np.append(0, np.where(plain, 0, 1 + last % (ENDINGS - 2))[:-1])
    before[first] = ENDINGS - 1
    return before


def common_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the commonest words of ``texts``, the commonest first.  Every
    word is counted in full, however the texts are split into partitions."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE_BYTES):
            hashes, times = np.unique(words(batch.column("text"))[3], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": hashes.view(np.int64), "times": times})

    counted = texts.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    return np.array([row["word"] for row in counted.orderBy(F.desc("times"), "word").limit(COMMON_WORDS).collect()], np.int64).view(np.uint64)


def text_kinds(hashes: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each token the place in ``common`` of the commonest word before it
    in its text, or ``len(common)``."""
    none, order = len(common), np.argsort(common)
    rank = np.full(len(hashes), none)
    if none:
        place = order[np.minimum(np.searchsorted(common[order], hashes), none - 1)]
        rank = np.where(common[place] == hashes, place, none)
    before = np.append(none, rank[:-1])
    before[bounds[:-1]] = none
    # Later texts lie lower, so the running minimum starts anew with each.
    level = np.repeat(np.arange(len(bounds) - 1)[::-1], np.diff(bounds)) * (none + 1)
    return np.minimum.accumulate(before + level) - level


@dataclass
class Slice:
    """Texts as places in a list of their distinct tokens, each in its context."""

    texts: pa.RecordBatch
    keys: np.ndarray
    tokens: pa.Array
    contexts: np.ndarray
    times: np.ndarray
    places: np.ndarray


def packed_places(places: np.ndarray, n_tokens: np.ndarray) -> bytes:
    """The places of each text's tokens in rising order, which makes them small:
    differences, the lowest bytes of all first."""
    text = np.repeat(np.arange(len(n_tokens), dtype=np.int64), n_tokens)
    rising = np.sort(text << 32 | places).astype(np.uint32)
    return pa.compress(np.diff(rising, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked_places(packed: bytes, n: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.uint32).ravel(), dtype=np.uint32)


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Scores every text of ``docs`` (``doc_id, text``; other columns are
    ignored) by a model of the texts where ``learn_from`` holds.

    A text's tokens are its words, with A-Z lower-cased, and one end; null and
    empty texts are their end alone.  Returns ``doc_id, learned`` (whether the
    model has seen it), ``n_tokens``, ``n_known`` (seen in training),
    ``n_bytes``, ``train_tokens``, ``base_score`` (log10 probability by single
    token counts plus one), ``score`` (by the mixture) and ``bits_per_byte``.
    """
    def cut(batch: pa.RecordBatch) -> Slice:
        data, starts, ends, hashes, offsets = words(batch.column("text"))
        learned = batch.column("learned").to_numpy(zero_copy_only=False)
        # Every text's end is a token without bytes.
        starts, ends, hashes = (np.insert(x, offsets[1:], 0) for x in (starts, ends, hashes))
        bounds = offsets + np.arange(len(offsets))
        context = text_kinds(hashes, bounds, common) * ENDINGS + word_endings(data, ends, bounds[:-1])
        keys, example, place = np.unique(mix(hashes) + context.astype(np.uint64), return_index=True, return_inverse=True)
        times = np.bincount(place, np.repeat(learned, np.diff(bounds)), len(example)).astype(np.int64)
        raw = data.tobytes()
        tokens = [raw[a:b].lower() or TEXT_END for a, b in zip(starts[example].tolist(), ends[example].tolist())]
        texts = batch.select(["doc_id", "learned"]).append_column("n_tokens", pa.array(np.diff(bounds)))
        texts = texts.append_column("n_bytes", pa.array(np.add.reduceat(ends - starts + 1, bounds[:-1])))
        return Slice(texts, keys, pa.array(tokens, pa.binary()), context[example].astype(np.int32), times, place.astype(np.uint32))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = map(cut, text_slices(batches, size=SLICE_BYTES))
        for number, some in enumerate(batched(slices, SLICES_TOGETHER)):
            _, example, place = np.unique(np.concatenate([x.keys for x in some]), return_index=True, return_inverse=True)
            starts = np.cumsum([0, *(len(x.keys) for x in some)])
            times = np.bincount(place, np.concatenate([x.times for x in some]), len(example)).astype(np.int64)
            texts = pa.Table.from_batches([x.texts for x in some]).combine_chunks()
            places = packed_places(np.concatenate([place[at + x.places] for at, x in zip(starts, some)]), texts["n_tokens"].to_numpy())
            lists = {name: texts[name].combine_chunks() for name in texts.column_names}
            lists |= {"tokens": pa.concat_arrays([x.tokens for x in some]).take(pa.array(example)), "contexts": pa.array(np.concatenate([x.contexts for x in some])[example]), "times": pa.array(times)}
            lists = {name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in lists.items()}
            slice_id = (TaskContext.get().partitionId() << 32) + number
            yield pa.RecordBatch.from_pydict({"slice": [slice_id], "places": pa.array([places], pa.binary())} | lists)

    def score(group: pa.Table) -> pa.Table:
        group = group.sort_by("token").combine_chunks()
        in_all, uses = group["in_all"].to_numpy(), group["uses"].combine_chunks()
        row = pc.list_parent_indices(uses).to_numpy()
        context, times = (uses.flatten().field(i).to_numpy() for i in (0, 1))
        kind, ending = np.divmod(context, ENDINGS)
        known = in_all > 0
        place, old = np.cumsum(known) - 1, np.flatnonzero(known[row])
        new = np.flatnonzero(~known[row])
        tokens = group["token"].combine_chunks().take(pa.array(row))
        number = group["group"][0].as_py()
        scores = np.where(known[row], of_group.value[context, number], of_group.value[context, -1]).astype(float)
        scores[old] += leaf_scores(place[row[old]], kind[old], ending[old], times[old].astype(float), (times[old] > 0) & (in_all[row[old]] > 1), int(known.sum()))
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at : at + WORDS_AT_ONCE]
            scores[some] += mixer.value.log10_probabilities(counts.value, tokens.take(pa.array(some)).to_pylist(), kind[some])
        return pa.table({"token": tokens, "context": context, "in_all": in_all[row], "score": scores.astype(np.float32)})

    def add_up(texts: pa.Table, tokens: pa.Table) -> pa.Table:
        known, base, mixed = (np.zeros(len(tokens)) for _ in range(3))
        at, times = tokens["place"].to_numpy(), tokens["in_all"].to_numpy()
        known[at], mixed[at] = times > 0, tokens["score"].to_numpy()
        base[at] = np.log10((times + 1) / (train_tokens + distinct + 1))
        n_tokens, sizes = (texts[c].combine_chunks().flatten().to_numpy() for c in ("n_tokens", "n_bytes"))
        places = unpacked_places(texts["places"][0].as_py(), int(n_tokens.sum()))
        row = np.repeat(np.arange(len(n_tokens)), n_tokens)
        per_text = [np.bincount(row, values[places], len(n_tokens)) for values in (known, base, mixed)]
        return pa.table({
            "doc_id": texts["doc_id"].combine_chunks().flatten(), "learned": texts["learned"].combine_chunks().flatten(),
            "n_tokens": n_tokens, "n_known": per_text[0].astype(np.int64), "n_bytes": sizes,
            "train_tokens": np.full(len(n_tokens), train_tokens), "base_score": per_text[1], "score": per_text[2],
            "bits_per_byte": -per_text[2] * np.log2(10) / sizes,
        })

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn_from, F.lit(False)).alias("learned"))
    common = common_words(texts.where("learned"))
    texts = stored(texts.mapInArrow(read, "slice long, places binary, doc_id array<long>, learned array<boolean>, n_tokens array<long>, n_bytes array<long>, tokens array<binary>, contexts array<int>, times array<long>"), "tokenised", "zstd")
    each = texts.select(F.col("slice").alias("of_slice"), F.posexplode(F.arrays_zip("tokens", "contexts", "times")).alias("place", "one"))
    each = each.select("of_slice", "place", F.col("one.tokens").alias("token"), F.col("one.contexts").alias("context"), "one.times")
    # A token has at most one entry for each context.
    by_token = each.groupBy("token", "context").agg(F.sum("times").alias("times"))
    by_token = by_token.groupBy("token").agg(F.sum("times").alias("in_all"), F.collect_list(F.struct("context", "times")).alias("uses"))
    by_token = stored(by_token, "vocabulary", "zstd")
    sums = by_token.agg(F.coalesce(F.sum("in_all"), F.lit(0)), F.count_if(F.col("in_all") > 0), F.count("*")).first()
    train_tokens, distinct = int(sums[0]), int(sums[1])
    groups = -(-int(sums[2]) // TOKENS_IN_GROUP) or 1
    by_token = by_token.withColumn("group", F.pmod(F.xxhash64("token"), F.lit(groups)).cast("int"))

    spark = docs.sparkSession
    once = F.when(F.col("in_all") == 1, groups).otherwise(F.col("group")).alias("group")
    uses = by_token.select(once, F.inline("uses")).where("times > 0").groupBy("group", "context").agg(F.sum("times").alias("times"))
    uses = np.array([*uses.collect(), (groups, 0, 0)], np.int64)
    of_group = spark.sparkContext.broadcast(group_scores(uses, (len(common) + 1) * ENDINGS))
    # Known tokens are spelled once each, in the kind of text that has most of them.
    main_kind = F.expr(f"array_max(transform(uses, u -> struct(u.times, u.context))).context div {ENDINGS}").cast("int")
    spelled = by_token.where("in_all > 0").select("group", "token", "in_all", main_kind.alias("kind"), F.lit(1).alias("times"))
    counts = spark.sparkContext.broadcast(count_contexts(spelled.drop("group", "in_all")))
    # New tokens are most like those that occurred once.
    mixer = spark.sparkContext.broadcast(train_mixer(spelled.where("in_all = 1").drop("in_all"), counts))
    scored = by_token.groupBy("group").applyInArrow(score, "token binary, context int, in_all long, score float")
    # Both sides grow with the corpus, so they are shuffled at any size.
    key = F.xxhash64("token", "context").alias("key")
    values = each.select("of_slice", "place", key).join(scored.select(key, "in_all", "score").hint("merge"), "key").drop("key")
    schema = "doc_id long, learned boolean, n_tokens long, n_known long, n_bytes long, train_tokens long, base_score double, score double, bits_per_byte double"
    return texts.drop("tokens", "contexts", "times").groupBy("slice").cogroup(values.groupBy("of_slice")).applyInArrow(add_up, schema)


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the whole corpus by a model that hasn't seen a seventh of it."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scored = score_texts(documents(spark, tables_dir), part != 2)
    return scored.select("doc_id", (part == 2).alias("held_out"), *scored.columns[2:])
