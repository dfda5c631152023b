"""Language identification by a small convolutional network over bytes.

Texts are read as windows of a fixed number of bytes.  Each byte is a short
vector; filters of several widths slide over the window, the strongest answer
of every filter is kept, and a softmax over them gives the languages'
probabilities.  The network is trained in numpy on windows of labelled
documents.  A text's prediction is the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctsentry.llm.byte_spans import text_buffer
from acctsentry.llm.tables import documents, text_slices, with_own_columns

WINDOW = 256
WIDTHS = (2, 3, 4)
BYTE_SIZE, FILTERS = 8, 24
# The network is fitted on about this many documents of each language by
# default, and on at most this many windows of each document.
DOCUMENTS_PER_LANGUAGE, WINDOWS_PER_DOCUMENT = 600, 6
PASSES, BATCH, RATE = 6, 64, 0.01
LEAST_STEPS = 300
# A document in none of the learned languages, or in a mixture of several,
# gets no clear answer.  Short texts of one language stay above this.
CLEAR_SCORE = 0.4
UNDETERMINED = "und"


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts and the n + 1 offsets of each text's windows.
    The last one of a text is filled up with zeros; empty texts have none."""
    sizes = np.diff(offsets)
    per_text = -(-sizes // WINDOW)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    out = np.zeros(int(bounds[-1]) * WINDOW, np.uint8)
    shift = bounds[:-1] * WINDOW - offsets[:-1]
    out[np.arange(len(data)) + np.repeat(shift, sizes)] = data
    return out.reshape(-1, WINDOW), bounds


@dataclass
class ByteNetwork:
    languages: list[str]
    byte: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], random: np.random.Generator) -> ByteNetwork:
        normal = lambda *shape: random.standard_normal(shape).astype(np.float32)
        filters = [normal(width * BYTE_SIZE, FILTERS) / np.float32((width * BYTE_SIZE) ** 0.5) for width in WIDTHS]
        size = len(WIDTHS) * FILTERS
        return cls(languages, normal(256, BYTE_SIZE), filters, normal(size, len(languages)) / np.float32(size**0.5), np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray, places: bool = False):
        """The strongest answer of every filter in every window, and with
        ``places`` where each stands."""
        embedded = self.byte[windows].reshape(len(windows), -1)
        strongest, where = [], []
        for width, weights in zip(WIDTHS, self.filters):
            spans = sliding_window_view(embedded, width * BYTE_SIZE, axis=1)[:, ::BYTE_SIZE]
            answers = spans.reshape(-1, width * BYTE_SIZE) @ weights
            answers = answers.reshape(len(windows), -1, FILTERS)
            if places:
                at = answers.argmax(1)
                where.append(at)
                strongest.append(np.take_along_axis(answers, at[:, None], 1)[:, 0])
            else:
                strongest.append(answers.max(1))
        return (np.concatenate(strongest, 1), where) if places else np.concatenate(strongest, 1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.tanh(pooled) @ self.out + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.probabilities(self.pooled(windows[at : at + 128])) for at in range(0, len(windows), 128)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.byte, *self.filters, self.out, self.bias]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, in the order of ``parameters``.  Only the
        strongest place of each filter takes part."""
        pooled, where = self.pooled(windows, places=True)
        error = self.probabilities(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        hidden = np.tanh(pooled)
        back = (error @ self.out.T) * (1 - hidden**2)
        byte, filters = np.zeros_like(self.byte), []
        for k, (width, weights, at) in enumerate(zip(WIDTHS, self.filters, where)):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            seen = np.take_along_axis(windows[:, None], at[..., None] + np.arange(width), 2)
            filters.append(np.einsum("nf,nfi->if", own, self.byte[seen].reshape(*at.shape, -1)))
            np.add.at(byte, seen, (own[..., None] * weights.T).reshape(*at.shape, width, BYTE_SIZE))
        return [byte, *filters, hidden.T @ error, error.sum(0)]


def train(windows: np.ndarray, labels: list[str], seed: int = 0) -> ByteNetwork:
    """Fits a network to labelled windows by Adam; every language counts the
    same however many windows it has."""
    random = np.random.default_rng(seed)
    languages, target = np.unique(labels, return_inverse=True)
    network = ByteNetwork.fresh(languages.tolist(), random)
    share = 1 / np.bincount(target)[target] / len(languages)
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    steps = max(LEAST_STEPS, len(windows) // BATCH * PASSES)
    for step in range(1, steps + 1):
        rows = random.choice(len(windows), min(BATCH, len(windows)), p=share)
        rate = RATE * (1 - (step - 1) / steps)
        for value, (mean, square), slope in zip(network.parameters(), state, network.gradients(windows[rows], target[rows])):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def fit_language_network(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Trains on ``doc_id, text, lang``; rows without letters or language are
    left out.  None if no row is left.

    Of each language about ``per_language`` documents, drawn by the hash of id
    and text, are cut into windows on the executors; only these windows, at most
    ``WINDOWS_PER_DOCUMENT`` of a document, reach the driver.
    """
    rows = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("doc_id", "lang", F.col("text").cast("string"))
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    drawn = F.lit(False)
    for lang, count in counts.items():
        most = int(min(1.0, per_language / count) * 2**31)
        drawn = drawn | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**31)) < most))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            windows, bounds = text_windows(*text_buffer(batch.column("text")))
            n = np.minimum(np.diff(bounds), WINDOWS_PER_DOCUMENT)
            rows = np.repeat(np.arange(len(n)), n)
            k = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
            at = bounds[rows] + k * np.diff(bounds)[rows] // n[rows]
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(rows)), pa.array([w.tobytes() for w in windows[at]], pa.binary())], ["lang", "window"])

    examples = rows.where(drawn).mapInArrow(cut, "lang string, window binary").toPandas().sort_values(["lang", "window"])
    return train(np.frombuffer(b"".join(examples["window"]), np.uint8).reshape(-1, WINDOW), examples["lang"].tolist())


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``lang_score``
    (existing columns of these names are replaced).

    The score is the predicted language's mean probability over the whole
    text.  Null texts, texts without a letter, and all texts if there is no
    network are ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "lang_score", "_letter")
    model = docs.sparkSession.sparkContext.broadcast(network)
    schema = docs.schema.add("lang_pred", "string").add("lang_score", "double")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.value
        for batch in text_slices(batches):
            rows = np.flatnonzero(batch.column("_letter").to_numpy(zero_copy_only=False)) if network else np.zeros(0, int)
            languages = np.full(batch.num_rows, UNDETERMINED, object)
            scores = np.zeros(batch.num_rows)
            if len(rows):
                windows, bounds = text_windows(*text_buffer(batch.column("text").take(pa.array(rows))))
                mean = np.add.reduceat(network.predict(windows).astype(float), bounds[:-1]) / np.diff(bounds)[:, None]
                languages[rows] = np.array(network.languages, object)[mean.argmax(1)]
                scores[rows] = np.minimum(mean.max(1), 1)
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(languages, pa.string()), pa.array(scores)], schema.names)

    return docs.withColumn("_letter", has_letter(F.col("text"))).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which training doesn't see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document of the corpus, by a network
    trained on the labelled documents outside the held-out fifth."""
    docs = documents(spark, tables_dir)
    network = fit_language_network(docs.where(~held_out(F.col("doc_id"))))
    found = predict_language(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def keep_clear_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are in no learned language or in no
    clear one.  If no document is labelled that a language could be learned
    from, all texts with a letter are kept."""
    network = fit_language_network(docs.where(~held_out(F.col("doc_id"))))
    if network is None:
        return docs.where(has_letter(F.col("text")))
    clear = (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= CLEAR_SCORE)
    return with_own_columns(docs, lambda docs: predict_language(docs, network).where(clear), "lang_pred", "lang_score", "_letter")
