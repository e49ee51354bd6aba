"""Language of a text from its bytes, by a small convolutional network.

Filters two to five bytes wide slide over windows of fixed length. The strongest response of
each filter in a window goes through a softmax layer. A document's probabilities are the mean
of its windows'. The network is trained with numpy on labelled texts in a few seconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from chargeflow.llm.chunks import row_slices
from chargeflow.llm.labelled import excerpt, sample_per_label
from chargeflow.llm.texts import id_and_text
from chargeflow.llm.words import string_bytes

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 10  # of each width
CHANNELS = 6
UNKNOWN = "und"
#: Text that is cut into windows at a time; the windows take some 20 times as much.
SLICE_BYTES = 1 << 20


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray  #: 256 x CHANNELS
    filters: np.ndarray  #: widest filter's bytes * CHANNELS x number of filters
    bias: np.ndarray
    output: np.ndarray  #: number of filters + 1 x languages

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter's response at every place, and the unfolded input."""
        widest = max(WIDTHS)
        x = self.embedding[windows]
        places = windows.shape[1] - widest + 1
        unfolded = np.lib.stride_tricks.sliding_window_view(x.reshape(len(x), -1), widest * CHANNELS, 1)[:, ::CHANNELS]
        unfolded = np.ascontiguousarray(unfolded).reshape(-1, widest * CHANNELS)
        return (unfolded @ self.filters).reshape(len(x), places, -1), unfolded

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(_with_one(np.maximum(self.responses(windows)[0].max(1) + self.bias, 0)) @ self.output)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of all texts in windows (the last of a text is filled up with zeros), their rows and lengths."""
    data, borders = string_bytes(texts)
    sizes = np.diff(borders) - 1
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    place = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    at = (borders[:-1][row] + place)[:, None] + np.arange(WINDOW)
    length = np.minimum(sizes[row] - place, WINDOW)
    windows = data[np.minimum(at, len(data) - 1)] if len(row) else np.zeros((0, WINDOW), np.uint8)
    windows[np.arange(WINDOW) >= length[:, None]] = 0
    return windows, row, length


def train(texts: pa.Array, labels: list[str], steps: int = 1500, batch: int = 48, seed: int = 0) -> ByteNetwork:
    """Fit the network with Adam; windows of all languages are drawn equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, row, length = cut_windows(texts)
    windows, row = windows[length >= 16], row[length >= 16]
    own = np.array([languages.index(x) for x in labels])[row]
    by_language = [np.flatnonzero(own == k) for k in range(len(languages))]
    by_language = [x for x in by_language if len(x)]
    widest, n = max(WIDTHS), FILTERS * len(WIDTHS)
    width = np.repeat(WIDTHS, FILTERS)
    used = (np.arange(widest * CHANNELS)[:, None] < width * CHANNELS).astype(np.float32)
    net = ByteNetwork(
        languages,
        rng.normal(0, 0.5, (256, CHANNELS)).astype(np.float32),
        (rng.normal(0, 1, used.shape) * used / np.sqrt(width * CHANNELS)).astype(np.float32),
        np.zeros(n, np.float32),
        rng.normal(0, 0.1, (n + 1, len(languages))).astype(np.float32),
    )
    weights = [net.embedding, net.filters, net.bias, net.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if by_language else 1):
        chosen = np.array([rng.choice(by_language[k]) for k in rng.integers(len(by_language), size=batch)])
        x, y = windows[chosen], own[chosen]
        found, unfolded = net.responses(x)
        best = found.argmax(1)
        pooled = np.take_along_axis(found, best[:, None], 1)[:, 0] + net.bias
        hidden = _with_one(np.maximum(pooled, 0))
        error = _softmax(hidden @ net.output)
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ net.output[:-1].T) * (pooled > 0)
        # Only the strongest place of each filter in a window learns.
        seen = unfolded.reshape(batch, -1, unfolded.shape[1])[np.arange(batch)[:, None], best]
        inputs = back[:, :, None] * (net.filters * used).T
        embedding = np.zeros_like(net.embedding)
        np.add.at(embedding, x[np.arange(batch)[:, None, None], best[:, :, None] + np.arange(widest)], inputs.reshape(batch, n, widest, CHANNELS))
        gradients = [embedding, np.einsum("bf,bfi->if", back, seen) * used, back.sum(0), hidden.T @ error]
        for w, g, m, s in zip(weights, gradients, means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def fit(docs: DataFrame, usable: Column, per_language: int = 800, most_chars: int = 4000) -> ByteNetwork:
    """Train on about ``per_language`` documents of each language for which ``usable`` holds.

    A text longer than ``most_chars`` gives that many characters from anywhere in it. Documents
    without ``lang``, or without a letter, teach nothing; if none is left, the network knows no
    language.
    """
    known = docs.where(usable & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", F.col("lang").alias("label"))
    sample = sample_per_label(known, per_language).select("doc_id", "label", excerpt("text", most_chars).alias("text")).toArrow().sort_by("doc_id")
    return train(sample["text"], sample["label"].to_pylist())


def classify(network: ByteNetwork, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text, and its probability."""
    names = np.array(network.languages or [UNKNOWN], object)
    total = np.zeros((len(texts), len(names)))
    for low, high in row_slices(texts, SLICE_BYTES):
        windows, row, length = cut_windows(texts.slice(low, high - low))
        for a in range(0, len(windows) if network.languages else 0, 32):
            p = network.probabilities(windows[a : a + 32]) * length[a : a + 32, None]
            np.add.at(total, low + row[a : a + 32], p)
    return names[total.argmax(1)], np.minimum(total.max(1) / np.maximum(total.sum(1), 1e-9), 1.0)


def with_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (its probability, 0 to 1).

    Every byte of every text is looked at; a very long text only has more windows. Null texts
    and texts without a letter are ``und`` with score 0, as is everything if the network has
    learned no language. Every row stays, with all its columns; earlier ones of the two names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, score = classify(shared.value, batch["text"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(language, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])
            pa.default_memory_pool().release_unused()

    rows = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    found = rows.mapInArrow(label, schema)
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(known, F.col("score")).otherwise(0.0)})


def predict(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row, as :func:`with_language` gives them."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, score = classify(shared.value, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(language, pa.string()), pa.array(score), batch["lettered"]], ["doc_id", "lang_pred", "score", "lettered"])

    rows = id_and_text(docs).withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = rows.mapInArrow(label, "doc_id long, lang_pred string, score double, lettered boolean")
    known = F.col("lettered")
    return found.select("doc_id", F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(known, F.col("score")).otherwise(0.0).alias("score"))
