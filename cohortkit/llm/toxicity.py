"""Toxicity of texts by a factorization machine over hashed terms.

A text's terms are its distinct words and word beginnings, hashed to a fixed number of places.
The machine adds a weight for each term and, for each pair of terms, the product of their factor
vectors. A pair, such as an insult with the name of a group, can thus weigh more than its
parts, even if neither tells anything by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text_arrays import TextArrays, chunks, mix

#: Lengths of the word beginnings that count as terms beside whole words.
BEGINNINGS = (4, 5)
#: Terms are hashed to so many bits.
TERM_BITS = 18
#: Labelled texts that a model is fitted on, about: those with the smallest hashes.
FIT_ROWS = 20_000
#: Standard errors between its shares of both classes from which a term's weight moves at full speed.
SURE = 6.0
#: Passes over the texts for the weights and, at most, for the factors; rows of a step.
WEIGHT_PASSES, FACTOR_PASSES, STEP_ROWS = 30, 12, 256
WEIGHT_RATE, FACTOR_RATE, FACTOR_DECAY = 2.0, 0.1, 1e-3
FACTORS = 4
#: Smaller weights are left out: a text's terms together would hardly move its score.
LEAST_WEIGHT = 1e-3


@dataclass
class ToxicityModel:
    """Coefficients by term place; ``factors`` has a row for each dimension, or none."""

    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, text: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log-odds of label 1 for ``n`` texts, and their factor sums; text[i] has the term term[i]."""
        margin, sums = self.intercept + np.bincount(text, self.weights[term], n), []
        for factor in self.factors:
            values = factor[term]
            sums.append(np.bincount(text, values, n))
            margin += (sums[-1] ** 2 - np.bincount(text, values ** 2, n)) / 2
        return margin, sums

    def score(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Probability of label 1."""
        return _probability(self.margin(text, term, n)[0])


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _terms(texts: list[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text index and term place; only places marked in ``wanted``, if given."""
    arrays = TextArrays([(t or "").lower() for t in texts])  # words shouted with accents, too
    text = np.repeat(np.arange(len(texts)), np.diff(arrays.first_word))
    arrays.trim_marks()
    hashes = [arrays.hashes(), *(mix(arrays.hashes(k) + np.uint64(k)) for k in BEGINNINGS)]
    text, place = np.tile(text, len(hashes)), (np.concatenate(hashes) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    if wanted is not None:
        found = wanted[place]
        text, place = text[found], place[found]
    return np.divmod(np.unique(text << TERM_BITS | place), 1 << TERM_BITS)


def bounded_sample(rows: DataFrame, column: str, size: int = FIT_ROWS) -> DataFrame:
    """About ``size`` of ``rows``, those with a small hash of ``column``: all if there are no more.

    Rows are counted, then picked where they are read, without sorting or moving them.
    """
    n = rows.count()
    return rows if n <= size else rows.where(F.shiftrightunsigned(F.xxhash64(column), 1) < int(2**63 * (size / n)))


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """A model of the 0/1 labels in ``labelled``; rows without a text or a label add nothing.

    The machine is fitted on about ``fit_rows`` texts, picked by a hash of the text; only the
    places of their terms leave the executors. Without both labels the model gives every
    text the share of label 1.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")).where("text is not null and label in (0, 1)")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in chunks(texts):
                text, term = _terms(texts[a:b])
                offsets = np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(a, b - a), pa.ListArray.from_arrays(offsets, term.astype(np.int32)),
                                                  batch.column("order").slice(a, b - a)], ["label", "terms", "order"])

    sample = bounded_sample(rows, "text", fit_rows).withColumn("order", F.xxhash64("text"))
    found = sample.mapInArrow(places, "label int, terms array<int>, order long").toArrow().sort_by([("order", "ascending"), ("label", "ascending")])
    labels, terms = found["label"].to_numpy().astype(float), found["terms"].combine_chunks()
    places, lengths = np.array(terms.flatten()), np.array(terms.value_lengths(), np.int64)
    del found, terms
    pa.default_memory_pool().release_unused()
    return _fit(labels, places, np.concatenate(([0], np.cumsum(lengths))))


def _fit(labels: np.ndarray, terms: np.ndarray, offsets: np.ndarray) -> ToxicityModel:
    """Fits the weights first, then factors to what the weights leave unexplained.

    ``terms[offsets[i]:offsets[i + 1]]`` are those of text i. A term's weight moves the faster, the
    more surely its shares of both classes differ, so that rare terms aren't learned by
    heart. Factors treat all terms alike. They are kept as they were after the pass with the
    smallest loss on a fifth of the texts that they didn't learn from, and left out if none
    was better than the weights alone.
    """
    n, size, toxic = len(labels), 1 << TERM_BITS, labels.sum()
    share = (toxic + 0.5) / (n + 1)
    model = ToxicityModel(float(np.log(share / (1 - share))), np.zeros(size), np.zeros((0, size)))
    if not 0 < toxic < n:
        return model
    in_all = np.bincount(terms, minlength=size)
    in_toxic = np.bincount(terms, np.repeat(labels, np.diff(offsets)), size)
    usual = (in_all + 1) / (n + 2)
    gap = np.abs(in_toxic / toxic - (in_all - in_toxic) / (n - toxic)) / np.sqrt(usual * (1 - usual) * (1 / toxic + 1 / (n - toxic)))
    speed = np.minimum(gap / SURE, 1) ** 4

    draw = np.random.default_rng(7)
    kept_out = draw.random(n) < 0.2
    learned, moved, moved_factors, moved_intercept = np.flatnonzero(~kept_out), np.full(size, 1e-8), np.full((FACTORS, size), 1e-8), 1.0

    def steps(rows: np.ndarray):
        """For each part of the rows: them, and the text index and place of each of their terms."""
        for at in range(0, len(rows), STEP_ROWS):
            part = rows[at:at + STEP_ROWS]
            count = offsets[part + 1] - offsets[part]
            text = np.repeat(np.arange(len(part)), count)
            yield part, text, terms[np.arange(len(text)) + np.repeat(offsets[part] - np.cumsum(count) + count, count)]

    def learn(rows: np.ndarray, factors: bool) -> None:
        nonlocal moved, moved_intercept
        for part, text, term in steps(draw.permutation(rows)):
            margin, sums = model.margin(text, term, len(part))
            error = _probability(margin) - labels[part]
            moved_intercept += error.sum() ** 2
            model.intercept -= 0.3 * error.sum() / np.sqrt(moved_intercept)
            error = error[text] / len(part)
            if not factors:
                slope = np.bincount(term, error, size)
                moved += speed * slope ** 2
                model.weights -= WEIGHT_RATE * speed * slope / np.sqrt(moved.max())
            for factor, history, total in zip(model.factors, moved_factors, sums):
                slope = np.bincount(term, error * (total[text] - factor[term]), size) + FACTOR_DECAY * factor * (np.bincount(term, minlength=size) > 0)
                history += slope ** 2
                factor -= FACTOR_RATE * slope / np.sqrt(history)

    def loss() -> float:
        right = [np.abs(1 - labels[part] - model.score(text, term, len(part))) for part, text, term in steps(np.flatnonzero(kept_out))]
        return float(-np.log(np.maximum(np.concatenate([*right, np.ones(1)]), 1e-12)).mean())

    for _ in range(WEIGHT_PASSES):
        learn(np.arange(n), factors=False)
    model.weights[np.abs(model.weights) < LEAST_WEIGHT] = 0
    best, least = ToxicityModel(model.intercept, model.weights, model.factors), loss()
    model.factors = draw.normal(0, 0.05, (FACTORS, size)) * (in_all > 0)
    for k in range(FACTOR_PASSES):
        learn(learned, factors=True)
        if (now := loss()) < least:
            best, least = ToxicityModel(model.intercept, model.weights, model.factors.copy()), now
        elif k > 2 and not len(best.factors):
            break  # the weights explain all that can be learned
    return best


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that the text is toxic in ``score_column``.

    Null, empty and blank texts have no terms and get the model's score for that. Texts are
    read whole. A column that is named ``score_column`` is replaced.
    """
    wanted = (model.weights != 0) | (model.factors != 0).any(axis=0)
    shared = docs.sparkSession.sparkContext.broadcast((model, wanted))  # bounded by TERM_BITS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, wanted = shared.value
        for batch in batches:
            texts, scores = batch.column(text_column).to_pylist(), []
            for a, b in chunks(texts):
                scores.append(model.score(*_terms(texts[a:b], wanted), b - a))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*scores, np.empty(0)]))],
                                             [*batch.schema.names, score_column])

    docs = docs.drop(score_column)
    return docs.mapInArrow(score, docs.withColumn(score_column, F.lit(0.0)).schema)
