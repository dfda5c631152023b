"""Removing passages that a document shares with an earlier one.

Documents that share a line, or a run of short lines, are found by its hash: every
document is paired with the first document that holds it.  Each pair is aligned line
by line with a patience diff, and the aligned common blocks are deleted from the
later document.  Documents are ordered by doc_id.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctsentry.llm.byte_spans import hash_spans, text_buffer, words
from acctsentry.llm.tables import documents, stored, text_slices

# Shorter lines, such as headings, are common by chance.  They go only along
# with a longer line next to them or with other short lines that together have
# as many words.
LINE_WORDS = 5
# Scripts written without spaces between words take about two characters for a
# word.  Other text without any space, such as encoded data, is measured in words
# of six characters from a length on that no word has.
UNSPACED_WORD_CHARS = 2
WORD_CHARS, LONGEST_WORD_CHARS = 6, 40


def _aligned(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest series of pairs, given by rising first value, whose second
    values rise too (patience sorting)."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, i) in enumerate(pairs):
        pile = bisect_left(tops, i)
        before[k] = last[pile - 1] if pile else -1
        tops[pile : pile + 1] = [i]
        last[pile : pile + 1] = [k]
    series, k = [], last[-1] if last else -1
    while k >= 0:
        series.append(pairs[k])
        k = before[k]
    return series[::-1]


def anchor_runs(words: list[int], least_words: int) -> Iterator[tuple[int, int]]:
    """Start and end of the runs of lines that identify a passage: every long
    line, and from every short line on the fewest short lines that together
    have ``least_words``.  Runs don't begin with a line without words."""
    end = total = 0
    for start, own in enumerate(words):
        if own >= least_words:
            end = start + 1
            yield start, end
            continue
        while total < least_words and end < len(words) and words[end] < least_words:
            total += words[end]
            end += 1
        if own and total >= least_words:
            yield start, end
        total -= own


def common_lines(earlier: list[int], later: list[int], later_words: list[int], least_words: int = LINE_WORDS) -> list[int]:
    """Numbers of the later document's lines that stand in a block common to
    both.  The first copies of common runs (``anchor_runs``) are the anchors;
    blocks that have changed places are aligned in further passes, and further
    copies of an aligned run go with it."""
    n_words = dict(zip(later, later_words))
    # Lines that the later document doesn't have end a run.
    earlier_words = [n_words.get(line, least_words) for line in earlier]
    places = {tuple(earlier[a:b]): a for a, b in reversed(list(anchor_runs(earlier_words, least_words)))}
    runs = [(tuple(later[a:b]), a, b) for a, b in anchor_runs(later_words, least_words)]
    runs = [run for run in runs if run[0] in places]
    firsts = {run: a for run, a, _ in reversed(runs)}
    anchors = sorted((j, places[run]) for run, j in firsts.items())
    common: set[int] = set()
    while anchors:
        for j, i in _aligned(anchors):
            for step in (1, -1):
                a, b = j, i
                while 0 <= a < len(later) and 0 <= b < len(earlier) and later[a] == earlier[b] and (a == j or a not in common):
                    common.add(a)
                    a, b = a + step, b + step
        anchors = [(j, i) for j, i in anchors if j not in common]
    for _, a, b in runs:
        common.update(range(a, b))
    return sorted(common)


def unspaced_characters(data: np.ndarray) -> np.ndarray:
    """Where a character begins, in UTF-8, of a script that is written without
    spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer, kana or Han."""
    found = (data >= 0xE3) & (data <= 0xE9)
    others = np.flatnonzero((data == 0xE0) | (data == 0xE1) | (data == 0xF0))
    lead, second = data[others], data[np.minimum(others + 1, len(data) - 1)]
    found[others] = np.where(
        lead == 0xE0, second >= 0xB8,
        np.where(lead == 0xE1, (second <= 0x82) | (second == 0x9E) | (second == 0x9F), (second >= 0xA0) & (second <= 0xB3)),
    )
    return found


def line_measures(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """The lines' lengths in words, also of text without spaces."""
    def count(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[ends] - sums[begins]

    characters = count((data & 0xC0) != 0x80)
    one_piece = (n_words == 1) & (characters > LONGEST_WORD_CHARS)
    n_words = np.where(one_piece, characters // WORD_CHARS, n_words)
    return np.maximum(n_words, count(unspaced_characters(data)) // UNSPACED_WORD_CHARS) if (data >= 0xE0).any() else n_words


def run_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, n_words: np.ndarray, lists: np.ndarray, least_words: int) -> pa.Array:
    """For each text the hashes of those of its ``anchor_runs`` that consist of
    short lines."""
    before = np.concatenate([[0], np.cumsum(n_words)])
    long_before = np.concatenate([[0], np.cumsum(n_words >= least_words)])
    start = np.flatnonzero((n_words > 0) & (n_words < least_words))
    end = np.searchsorted(before, before[start] + least_words)
    text_end = lists[np.searchsorted(lists, start, "right")]
    inside = end <= text_end
    start, end = start[inside], end[inside]
    short = long_before[end] == long_before[start]
    start, end = start[short], end[short]
    hashes = hash_spans(data, begins[start], ends[end - 1]).view(np.int64)
    return pa.ListArray.from_arrays(np.searchsorted(start, lists).astype(np.int32), hashes)


def line_hashes(column: pa.Array, least_words: int = LINE_WORDS) -> tuple[pa.Array, pa.Array, pa.Array, np.ndarray]:
    """Each text's line hashes, the lines' lengths in words, the hashes of runs
    of short lines, and a hash of the whole text.  Lines end at a newline; null
    has no lines."""
    _, starts, *_ = words(column)
    data, bounds = text_buffer(column)
    breaks = np.flatnonzero(data == 10)
    begins = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    per_text = np.diff(np.searchsorted(breaks, bounds)) + 1
    n_words = line_measures(data, begins, ends, np.searchsorted(starts, ends) - np.searchsorted(starts, begins))
    lists = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)
    whole = hash_spans(data, bounds[:-1], bounds[1:])
    lines = hash_spans(data, begins, ends).view(np.int64)
    runs = run_hashes(data, begins, ends, n_words, lists, least_words)
    return pa.ListArray.from_arrays(lists, lines), pa.ListArray.from_arrays(lists, n_words.astype(np.int32)), runs, whole.view(np.int64)


def shared_lines(docs: DataFrame, least_words: int = LINE_WORDS) -> DataFrame:
    """``doc_id, text_hash, removed``: for every document with a passage that
    an earlier one holds, the numbers of the lines to delete."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 19):
            lines, n_words, runs, whole = line_hashes(batch.column("text"), least_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(whole), lines, n_words, runs], ["doc_id", "text_hash", "lines", "words", "runs"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("earlier", "lines", "words")))
            removed = [common_lines(*row, least_words) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(removed, pa.list_(pa.int32()))], ["doc_id", "text_hash", "removed"])

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    read_lines = stored(texts.mapInArrow(read, "doc_id long, text_hash long, lines array<long>, words array<int>, runs array<long>"), "document-lines")
    long_lines = F.filter("lines", lambda line, i: F.get("words", i) >= least_words)
    each = read_lines.select("doc_id", F.explode(F.concat(long_lines, "runs")).alias("line")).distinct()
    first = each.groupBy("line").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = each.join(first, "line").where("doc_id <> first_id").select("doc_id", "first_id").distinct()
    # A doc_id that occurs twice stands for its text with the smallest hash.
    one = read_lines.groupBy("doc_id").agg(F.min("text_hash").alias("text_hash"))
    one = read_lines.join(one, ["doc_id", "text_hash"]).dropDuplicates(["doc_id"])
    earlier = one.select(F.col("doc_id").alias("first_id"), F.col("lines").alias("earlier"))
    removed = pairs.join(one, "doc_id").join(earlier, "first_id").select("doc_id", "text_hash", "earlier", "lines", "words")
    removed = removed.mapInArrow(compare, "doc_id long, text_hash long, removed array<int>")
    removed = removed.select("doc_id", "text_hash", F.explode("removed").alias("line"))
    return removed.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("removed"))


def remove_shared_lines(docs: DataFrame, least_words: int = LINE_WORDS) -> DataFrame:
    """``docs`` with all its rows and columns, and without the text that an
    earlier document holds.

    A line of ``least_words`` words or more, or a run of shorter lines that
    together have as many, stays in the one with the smallest doc_id if it stands
    in several documents.  A text may become empty.  Null
    texts and rows without doc_id stay as they are.  If a doc_id occurs twice
    with different texts, only the text with the smallest hash is changed.
    """
    columns, schema = docs.columns, docs.schema
    at = columns.index("text")

    def delete(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, removed = batch.column("text"), batch.column("_removed")
            hit = np.flatnonzero(removed.is_valid().to_numpy(zero_copy_only=False))
            if len(hit):
                values = texts.to_pylist()
                whole = hash_texts(texts)
                hashes = batch.column("_hash").to_pylist()
                for row in hit.tolist():
                    if whole[row] == hashes[row]:
                        gone = set(removed[row].as_py())
                        values[row] = "\n".join(line for i, line in enumerate(values[row].split("\n")) if i not in gone)
                texts = pa.array(values, texts.type)
            arrays = [texts if i == at else batch.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays(arrays, columns)

    removed = shared_lines(docs, least_words).select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("removed").alias("_removed"))
    return docs.join(removed.hint("merge"), docs["doc_id"] == removed["_doc"], "left").select(*(docs[c] for c in columns), "_hash", "_removed").mapInArrow(delete, schema)


def hash_texts(column: pa.Array) -> list[int]:
    """The hashes of whole texts that ``line_hashes`` gives."""
    out: list[int] = []
    for batch in text_slices([pa.RecordBatch.from_arrays([column], ["text"])], size=1 << 19):
        out += line_hashes(batch.column("text"))[3].tolist()
    return out


def remove_shared_lines_of_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus without repeated passages."""
    return remove_shared_lines(documents(spark, tables_dir))
