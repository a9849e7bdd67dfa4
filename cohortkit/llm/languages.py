"""Language of every part of a text, from word scores and a price on switching.

Training counts the letter groups (up to three characters, within a word) of each
language over all labelled texts. A word's score in a language is the log probability of
its letter groups. The word's script narrows the candidates to languages written in it.
A Viterbi pass over the words then labels spans: it changes language only where the words
gain more by it than the price of a switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text_arrays import TextArrays, chunks, mix

#: Hash buckets of letter groups; bounds the model at BUCKETS values for each language.
BUCKETS = 1 << 16
#: Log-probability price of changing the language between two words.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script in which at least this share of its letters is written.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
#: First code points of the Unicode ranges that tell scripts apart, and the script of each.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x780, 0x900, 0x980, 0xA00, 0xA80, 0xB00, 0xB80, 0xC00,
                          0xC80, 0xD00, 0xD80, 0xE00, 0xE80, 0xF00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x1780, 0x1E00,
                          0x1F00, 0x2000, 0x3040, 0x3100, 0x3130, 0x3400, 0xA000, 0xAC00, 0xD7B0, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000])
SCRIPTS = np.array([*"Latin Greek Cyrillic Armenian Hebrew Arabic Other Devanagari Bengali Gurmukhi Gujarati Other Tamil Telugu "
                    "Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Latin Greek Other Kana Other "
                    "Hangul Han Other Hangul Other Han Other Kana Hangul Han".split()])
SCRIPT_NAMES, SCRIPT_IDS = np.unique(SCRIPTS, return_inverse=True)


@dataclass
class LanguageModel:
    """``languages`` in order; ``groups``: log probability by bucket and language;
    ``written``: whether a language is written in a script."""

    languages: list[str]
    groups: np.ndarray
    written: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letter_groups(arrays: TextArrays) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all letters and the bucket of the letter group that ends at each."""
    codes = arrays.codes
    letter = _letters()[codes]
    known = np.where(letter, codes, 0).astype(np.uint64)
    one, two = np.concatenate(([0], known[:-1])), np.concatenate(([0, 0], known[:-2]))[:len(known)]
    two = np.where(one > 0, two, 0)
    at = np.flatnonzero(letter)
    group = (known[at] << np.uint64(42)) | (one[at].astype(np.uint64) << np.uint64(21)) | two[at].astype(np.uint64)
    return at, (mix(group) % np.uint64(BUCKETS)).astype(np.int64)


def _scripts(codes: np.ndarray) -> np.ndarray:
    return SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, codes, side="right") - 1]


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """A model of the languages in ``labelled``; rows without a text or a language add nothing.

    Each task adds up its own texts before anything is shuffled. The driver receives one
    count for each bucket, script and language, whatever the number of texts.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("text is not null and lang is not null")
    counts = (rows.mapInArrow(_count_groups, "lang string, item int, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts["lang"]))
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    np.add.at(table, (counts["item"].to_numpy(), np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else counts["item"].to_numpy()),
              counts["n"].to_numpy())
    groups, scripts = table[:BUCKETS] + 0.1, table[BUCKETS:]
    return LanguageModel(languages, np.log(groups / groups.sum(axis=0)).astype(np.float32),
                         scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
        for a, b in chunks(texts):
            arrays = TextArrays(texts[a:b])
            at, bucket = _letter_groups(arrays)
            owner = langs[a:b][np.searchsorted(arrays.text_starts, at, side="right") - 1]
            script = BUCKETS + _scripts(arrays.codes[at])
            for lang in set(langs[a:b]):
                own = owner == lang
                total = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_NAMES), np.int64))
                total += np.bincount(bucket[own], minlength=len(total)) + np.bincount(script[own], minlength=len(total))
    for lang, total in totals.items():
        items = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(items), pa.string()), pa.array(items, pa.int32()), pa.array(total[items])],
                                         ["lang", "item", "n"])


def label_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
                    switch_penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The language of every text and of its parts.

    Returns one row per input row: the id, ``lang`` (the language with most letters),
    ``score`` (that language's share of the letters) and ``spans``, an array of (``lang``,
    ``start``, ``end``) in characters, in order. Ties go to the first language by name. A text
    without letters, an empty or null one, and any text under a model without languages give
    ``und``, score 0 and no spans. Words without letters belong to the span around them.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by BUCKETS and the number of languages

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in chunks(texts):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), *_label(texts[a:b], shared.value, switch_penalty)],
                                                 [id_column, "lang", "score", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        label, f"`{id_column}` {kind}, lang string, score double, spans array<struct<lang: string, start: int, end: int>>")


def _word_scores(arrays: TextArrays, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that hold a letter, their number of letters and their score in each language."""
    at, bucket = _letter_groups(arrays)
    word = np.searchsorted(arrays.starts, at, side="right") - 1
    first = np.flatnonzero(np.diff(word, prepend=-1))
    if not len(first):
        return word, first, np.zeros((0, len(model.languages)), np.float32)
    scores = np.add.reduceat(model.groups[bucket], first, axis=0)
    written = model.written[_scripts(arrays.codes[at[first]])]
    barred = ~written & written.any(axis=1)[:, None]  # a script that no language uses narrows nothing
    return word[first], np.diff(np.append(first, len(at))), np.where(barred, scores - 1000, scores)


def _best_path(scores: np.ndarray, limits: np.ndarray, penalty: float) -> np.ndarray:
    """Language index of each word; text i has the words from limits[i] to limits[i + 1].

    All texts advance together, one word at a time, longest first.
    """
    lengths = np.diff(limits)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = limits[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    came = np.zeros(scores.shape, np.int16)  # the language of the word before, for each language of this one
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(order), scores.shape[1]), np.float32)
    for step, n in enumerate(active.tolist()):
        words = begins[:n] + step
        if step:
            best = total[:n].argmax(axis=1)
            switched = total[np.arange(n), best] - penalty
            change = switched[:, None] > total[:n]
            came[words] = np.where(change, best[:, None], own)
            total[:n] = np.where(change, switched[:, None], total[:n])
            total[:n] -= total[:n].max(axis=1, keepdims=True)
        total[:n] += scores[words]
    path, state = np.zeros(len(scores), np.int64), total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        words = begins[:active[step]] + step
        path[words] = state[:len(words)]
        state[:len(words)] = came[words, state[:len(words)]]
    return path


def _label(texts: list[str | None], model: LanguageModel, penalty: float) -> list[pa.Array]:
    arrays, n = TextArrays(texts), len(model.languages)
    word, letters, scores = _word_scores(arrays, model)
    limits = np.searchsorted(word, arrays.first_word) if n else np.zeros(len(texts) + 1, np.int64)
    path = _best_path(scores, limits, penalty) if n else np.empty(0, np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(limits))
    share = np.zeros((len(texts), max(n, 1)))
    np.add.at(share, (text, path), letters[:len(path)])
    best, total = share.argmax(axis=1), share.sum(axis=1)
    names = np.array([*model.languages, UNKNOWN], object)
    lang = names[np.where(total > 0, best, n)]
    first = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(first[1:], len(path))[:len(first)] - 1
    origin = arrays.text_starts[text[first]]
    spans = pa.StructArray.from_arrays([
        pa.array(names[path[first]], pa.string()), pa.array(arrays.starts[word[first]] - origin, pa.int32()),
        pa.array(arrays.ends[word[last]] - origin, pa.int32())], ["lang", "start", "end"])
    offsets = np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.array(lang, pa.string()), pa.array(share.max(axis=1) / np.maximum(total, 1)), pa.ListArray.from_arrays(offsets, spans)]
