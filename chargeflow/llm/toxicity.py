"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels. Words that occur in toxic documents far more often than chance
allows label the tokens; a two-state chain then learns from these how toxic words follow each
other. Forward-backward gives each word its probability of being toxic. The words above one
half are the offending spans, and a document's score follows from the sum of its words'
probabilities and the largest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.chunks import row_slices
from chargeflow.llm.labelled import excerpt, sample_per_label
from chargeflow.llm.texts import id_and_text
from chargeflow.operators.materialize import materialize
from chargeflow.llm.words import LOWER_ASCII, WordTable, word_table

#: Every byte that is no ASCII letter and no part of a longer character ends a word.
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Words that are worked through one by one; stretches of so many words run side by side.
CHAIN = 64


@dataclass
class ToxicChain:
    words: np.ndarray  #: sorted hashes of the words that have a weight
    weights: np.ndarray  #: how much each speaks for the toxic state; last: any other word
    follow: np.ndarray  #: 2 x 2 weights of a state after another
    document: np.ndarray  #: logistic weights of a document's sum, maximum and constant

    def emissions(self, hashes: np.ndarray) -> np.ndarray:
        return self.weights[self.place(hashes)]

    def place(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, hashes)
        known = np.append(self.words, 0)[at] == hashes
        return np.where(known & (at < len(self.words)), at, len(self.words))

    def score(self, sums: np.ndarray, largest: np.ndarray) -> np.ndarray:
        return _sigmoid(_evidence(sums, largest) @ self.document)


def _evidence(sums: np.ndarray, largest: np.ndarray) -> np.ndarray:
    return np.stack([np.log1p(sums), largest, np.ones(len(sums))], 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def words_of(texts: pa.Array) -> WordTable:
    return word_table(texts, LOWER_ASCII, _NO_LETTER)


def chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of the stretches of words that rows are cut into, and each one's place in its row."""
    counts = np.diff(first)
    pieces = -(-counts // CHAIN)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(first[:-1], pieces) + place * CHAIN, np.minimum(np.repeat(counts, pieces) - place * CHAIN, CHAIN), place


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def _borders(own: np.ndarray, inside: np.ndarray, step: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each stretch say about its first and last word.

    A stretch acts on what comes before it as a 2 x 2 matrix. The matrices are computed side by
    side; then the stretches of a row pass their results on, first to last and back.
    """
    n = len(place)
    through = np.eye(2) * own[0][:, None, :]  # stretch x first state x last state
    for t in range(1, CHAIN):
        moved = (through @ step) * own[t][:, None, :]
        through = np.where(inside[:, t, None, None], moved / moved.sum((1, 2), keepdims=True), through)
    lead, ahead = np.ones((n, 2)), np.ones((n, 2))
    deepest = int(place.max(initial=0))
    by_place = np.argsort(place, kind="stable")
    borders = np.searchsorted(place[by_place], np.arange(deepest + 2))
    for k in range(1, deepest + 1):
        at = by_place[borders[k] : borders[k + 1]]
        lead[at] = _scaled((lead[at - 1, None] @ through[at - 1])[:, 0] @ step)
    for k in range(deepest, 0, -1):
        at = by_place[borders[k] : borders[k + 1]]
        ahead[at - 1] = _scaled((through[at] @ ahead[at, :, None])[:, :, 0] @ step.T)
    return lead, ahead


def forward_backward(emissions: np.ndarray, follow: np.ndarray, start: np.ndarray, length: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of the toxic state, and the expected number of each transition."""
    at = start[:, None] + np.arange(CHAIN)
    inside = np.arange(CHAIN) < length[:, None]
    toxic = np.exp(np.clip(np.where(inside, emissions[np.minimum(at, len(emissions) - 1)], 0), -30, 30)).T
    own = np.stack([np.ones_like(toxic), toxic], 2)  # place x stretch x state
    step = np.exp(follow)
    lead, ahead = _borders(own, inside, step, place)
    forward, backward = np.empty_like(own), np.empty_like(own)
    forward[0] = _scaled(lead * own[0])
    for t in range(1, CHAIN):
        forward[t] = _scaled((forward[t - 1] @ step) * own[t])
    moves = np.zeros((2, 2))
    backward[-1] = ahead
    for t in range(CHAIN - 2, -1, -1):
        next_word = backward[t + 1] * own[t + 1]
        goes_on = inside[:, t + 1]
        both = (forward[t][:, :, None] * step * next_word[:, None, :])[goes_on]
        moves += (both / both.sum((1, 2), keepdims=True)).sum(0)
        backward[t] = np.where(goes_on[:, None], _scaled(next_word @ step.T), ahead)
    later = np.flatnonzero(place)
    both = forward[-1][later - 1][:, :, None] * step * (own[0] * backward[0])[later][:, None, :]
    moves += (both / both.sum((1, 2), keepdims=True)).sum(0)
    both = forward * backward
    found = np.zeros(len(emissions))
    found[at[inside]] = (both[..., 1] / both.sum(2)).T[inside]
    return found, moves


def marginals(model: ToxicChain, words: WordTable) -> np.ndarray:
    if not len(words.hashes):
        return np.zeros(0)
    return forward_backward(model.emissions(words.hashes), model.follow, *chains(words.first))[0]


def _per_row(words: WordTable, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and maximum of each row's words.

    A probability below a tenth is none: else a long clean text would add up to a toxic one.
    """
    found, n = np.where(found < 0.1, 0, found), len(words.first) - 1
    largest = np.zeros(n)
    np.maximum.at(largest, words.rows(), found)
    return np.bincount(words.rows(), found, n), largest


def train(texts: pa.Array, toxic: np.ndarray, marked: np.ndarray, share: float, rounds: int = 60) -> ToxicChain:
    """Fit the chain by gradient ascent, then the document score.

    ``marked`` are the sorted hashes of words that label tokens; ``share`` is the part of all
    documents that is toxic, which the sample's two halves don't show.
    """
    words = words_of(texts)
    row = words.rows()
    common, counts = np.unique(words.hashes, return_counts=True)
    known = np.union1d(common[counts >= 20], marked)
    model = ToxicChain(known, np.zeros(len(known) + 1), np.zeros((2, 2)), np.zeros(3))
    if len(words.hashes):
        place = model.place(words.hashes)
        label = np.isin(words.hashes, marked) & toxic[row]
        start, length, order = chains(words.first)
        follows = np.ones(len(label), bool)
        follows[start[order == 0]] = False
        after = np.flatnonzero(follows)
        seen = np.bincount(2 * label[after - 1] + label[after], minlength=4).reshape(2, 2)
        occurs = np.bincount(place, minlength=len(known) + 1)
        wanted = np.bincount(place, label, len(known) + 1)
        for _ in range(rounds):
            found, moves = forward_backward(model.weights[place], model.follow, start, length, order)
            # The gradient by how often a feature occurs: one step size suits rare and common words.
            model.weights += 4 * ((wanted - np.bincount(place, found, len(known) + 1)) / (occurs + 1) - 0.002 * model.weights)
            model.follow += (seen - moves) / (moves.sum(1, keepdims=True) + 1)
    sums, largest = _per_row(words, marginals(model, words))
    evidence = _evidence(sums, largest)
    weight = np.where(toxic, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9)) if len(toxic) else np.zeros(0)
    for _ in range(30):  # Newton's method with a little shrinkage
        p = _sigmoid(evidence @ model.document)
        slope = evidence.T @ (weight * (toxic - p)) - 0.01 * model.document
        curve = (evidence * (weight * p * (1 - p))[:, None]).T @ evidence + 0.01 * np.eye(3)
        model.document += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return model


def telling_words(rows: DataFrame, least_evidence: float = 20.0, most: int = 20_000) -> list[str]:
    """Words more frequent in toxic documents than chance allows, over all labelled rows.

    ``least_evidence`` is the likelihood-ratio statistic of a word's documents being toxic as
    often as any. The ``most`` telling ones are returned.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_distinct(F.split(lowered, r"[\x00-\x60\x7B-\x7F]+"))
    counts = rows.select("label", F.explode(words).alias("word")).groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    toxic, clean = F.col("toxic"), F.col("n") - F.col("toxic")
    part = lambda k, p: F.when(k > 0, k * F.log(k / (F.col("n") * p))).otherwise(0.0)
    evidence = 2 * (part(toxic, share) + part(clean, 1 - share))
    telling = counts.where((F.col("word") != "") & (toxic > 2 * share * F.col("n"))).select("word", evidence.alias("evidence"))
    return [r.word for r in telling.where(F.col("evidence") >= least_evidence).orderBy(F.desc("evidence"), "word").limit(most).collect()]


def fit(docs: DataFrame, labels: DataFrame, usable: Column, per_label: int = 8000, per_label_in_chain: int = 1000, most_chars: int = 4000) -> ToxicChain:
    """Learn from documents for which ``usable`` holds and ``labels.toxic`` is 0 or 1.

    Telling words are counted in the texts of about ``per_label`` documents of each label, and
    about ``per_label_in_chain`` of these train the chain; a text longer than ``most_chars`` gives it
    that many characters from anywhere. The sample is drawn from ``labels``, so that no other text
    is read or moved. Of contradicting labels, toxic counts. Without documents of both labels,
    every score is the same.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    drawn = materialize(sample_per_label(known, per_label).select("doc_id", "label"))
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    telling = telling_words(rows)
    few = materialize(sample_per_label(drawn, per_label_in_chain).select("doc_id", "label"))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(few), "doc_id")
    sample = texts.select("doc_id", "label", excerpt("text", most_chars).alias("text")).toArrow().sort_by("doc_id")
    marked = np.unique(words_of(pa.array(telling, pa.string())).hashes)
    return train(sample["text"], sample["label"].to_numpy() > 0, marked, share)


def score(docs: DataFrame, model: ToxicChain) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` for every row of ``docs``.

    ``spans`` lists the toxic words as byte ranges of the UTF-8 text. Null and empty texts have
    no spans and the score of a text without evidence. Repeated rows and null ids are kept;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        for batch in batches:
            for low, high in row_slices(batch["text"]):
                part = batch.slice(low, high - low)
                words = words_of(part["text"])
                found = marginals(chain, words)
                sums, largest = _per_row(words, found)
                toxic = np.flatnonzero(found > 0.5)
                row = words.rows()[toxic]
                offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(part)))])
                begin = words.start[toxic] - words.row_start[row]
                spans = pa.StructArray.from_arrays([pa.array(begin, pa.int64()), pa.array(begin + words.end[toxic] - words.start[toxic], pa.int64())], ["begin", "end"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(chain.score(sums, largest)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
                    ["doc_id", "score", "spans"],
                )

    return id_and_text(docs).mapInArrow(tag, "doc_id long, score double, spans array<struct<begin: long, end: long>>")
