"""SentencePiece encoding and decoding with forward scores shared between words.

The distinct words of many texts are sorted, which is a depth-first walk through their
trie: a word keeps the forward scores of the prefix that it shares with the word before
it, and only the rest of it is computed. Words carry their leading spaces, as the model's
pieces do, and no piece reaches from one word into the next. Where no piece joins letters with
punctuation, such as "word,", these are words of their own, so that fewer are distinct.

For a unigram model the forward score of a position is the best sum of piece scores that
reaches it. A byte-pair model admits only one way to reach a position: the last piece must
be one that merging would leave beside the piece before it. With that rule in the forward
step, the ids equal those of merging, and prefixes can still be shared.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cohortkit.llm.text_arrays import chunks

UNIGRAM, BYTE_PAIRS = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
#: Words and pairs of pieces remembered in a task; past this, it keeps the words of the texts at hand.
REMEMBERED = 300_000
#: Rows whose texts are turned into Python strings together where only their ids are kept.
ROWS_AT_ONCE = 500
#: What a character without a piece costs a unigram path, below the lowest piece score.
UNKNOWN_PENALTY = 10.0
PUNCTUATION_AND_DIGITS = set(string.punctuation + string.digits)

_coders: dict[bytes, PieceCoder] = {}


class PieceCoder:
    """Encodes and decodes texts with the pieces of one model file (its bytes)."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type not in (UNIGRAM, BYTE_PAIRS):
            raise ValueError("only unigram and byte-pair models are supported")
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is can give it back exactly")
        if not proto.trainer_spec.byte_fallback:
            raise ValueError("only models with byte pieces can encode every text")
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        self.prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        self.scores, self.ids, self.bytes = {}, {}, [b""] * len(proto.pieces)
        byte_ids = {}
        for i, piece in enumerate(proto.pieces):
            if piece.type in (NORMAL, USER_DEFINED):
                text = piece.piece.replace("▁", " ")
                self.scores[text], self.ids[text], self.bytes[i] = piece.score, i, text.encode()
            elif piece.type == BYTE:
                self.bytes[i] = bytes([int(piece.piece[3:5], 16)])
                byte_ids[self.bytes[i][0]] = i
        if any(" " in text.lstrip(" ") or "\n" in text for text in self.ids):
            raise ValueError("a piece of this model reaches over the limits of words")
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.longest = max(map(len, self.ids))
        ends: dict[str, set[int]] = {}
        for text in self.ids:
            ends.setdefault(text[-3:], set()).add(len(text))
        # lengths of the pieces with an end of three characters, longest first; pieces of two characters have ends of their own
        self.lengths = {end: sorted(lengths | ({2} if end[-2:] in self.ids else set()), reverse=True) for end, lengths in ends.items()}
        self.pattern = _word_pattern(self.ids)
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.words: dict[str, bytes] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [self.pattern.findall(self.prefix + t) if t else [] for t in texts]
        new = set().union(*split).difference(self.words)
        if len(self.words) + len(new) > REMEMBERED:
            self.words = {w: self.words[w] for w in set().union(*split).difference(new)}
        self._learn(sorted(new))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def forget(self) -> None:
        """Free the remembered words, so that workers that wait or decode hold none."""
        self.words, self.neighbours = {}, {}

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; control pieces give nothing."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(self.prefix)

    def _learn(self, words: list[str]) -> None:
        """Encode sorted words, each from the end of the prefix shared with the one before."""
        step = self._best_score if self.unigram else self._merge_consistent
        before, starts, states = "", [0], [0.0 if self.unigram else ""]
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del starts[shared + 1:], states[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start, state = step(word, end, states)
                starts.append(start)
                states.append(state)
            self.words[word], before = self._path(word, starts), word

    def _path(self, word: str, starts: list[int]) -> bytes:
        """Follow the starts of the last pieces back from the word's end."""
        ids, end = [], len(word)
        while end:
            piece = word[starts[end]:end]
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in reversed(piece.encode())]
            end = starts[end]
        return array("i", ids[::-1]).tobytes()

    def _best_score(self, word: str, end: int, states: list) -> tuple[int, float]:
        best, score = end - 1, states[end - 1] + self.scores.get(word[end - 1:end], self.unknown)
        for start in range(end - 2, max(0, end - self.longest) - 1, -1):
            if (own := self.scores.get(word[start:end])) is not None and states[start] + own >= score:
                best, score = start, states[start] + own  # of equal paths, the one with the longer last piece
        return best, score

    def _merge_consistent(self, word: str, end: int, states: list) -> tuple[int, str]:
        """The one last piece of ``word[:end]`` that merging leaves; a state is that piece."""
        for length in self.lengths.get(word[max(0, end - 3):end]) or self.lengths.get(word[max(0, end - 2):end], ()):
            if 1 < length <= end:
                start = end - length
                piece = word[start:end]
                if piece in self.ids:
                    apart = self.neighbours.get((states[start], piece))
                    if self._stay_apart(states[start], piece) if apart is None else apart:
                        return start, piece
        return end - 1, word[end - 1:end]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with exactly these two pieces."""
        if len(self.neighbours) > REMEMBERED:
            self.neighbours = {}
        found = self.neighbours[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return found

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until none fits."""
        parts, none = list(text), float("-inf")
        fits = [self.scores.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while fits and (best := max(fits)) > none:
            i = fits.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del fits[i]
            for k in range(max(0, i - 1), min(i + 1, len(fits))):
                fits[k] = self.scores.get(parts[k] + parts[k + 1], none)
        return parts


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Matches words: leading spaces with characters of one group, spaces at a line's end, or a line break.

    One group is punctuation and digits, with all characters that a piece joins to them; the
    other is the rest. A model whose pieces join letters to punctuation has a single group.
    """
    joined = [set(text.lstrip(" ")) for text in pieces]
    marks, more = set(), PUNCTUATION_AND_DIGITS
    while more:
        marks = marks | more
        more = set().union(*(group for group in joined if not marks.isdisjoint(group))) - marks
    marks = "".join(map(re.escape, sorted(marks)))
    return re.compile(rf" *[{marks}]+| *[^ \n{marks}]+| +|\n")


def _coder(model: bytes) -> PieceCoder:
    """This worker's coder of a model, kept for later tasks."""
    if model not in _coders:
        _coders[model] = PieceCoder(model)
    return _coders[model]


def encode_texts(docs: DataFrame, model_path: str, text_column: str = "text", ids_column: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each text in ``ids_column`` (array<int>).

    The ids are those of the model's own algorithm, without control pieces. A null text gives
    null, an empty one an empty array. U+2581, which the model uses for spaces, is encoded by
    its bytes, so that it is not lost. A column that is named ``ids_column`` is replaced. Texts
    are encoded whole, one group of words at a time.
    """
    model = _read(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        try:
            for batch in batches:
                texts = batch.column(text_column).to_pylist()
                for a, b in chunks(texts):
                    ids = coder.encode([t or "" for t in texts[a:b]])
                    yield _with_column(batch.slice(a, b - a), ids_column, _lists(ids, [t is None for t in texts[a:b]]))
        finally:
            coder.forget()

    return _mapped(docs, encode, ids_column, "array<int>")


def decode_ids(encoded: DataFrame, model_path: str, ids_column: str = "piece_ids", text_column: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each row's piece ids in ``text_column`` (null for null)."""
    model = _read(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            column = batch.column(ids_column)
            values, offsets, null = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy(), column.is_null().to_pylist()
            texts = [None if gone else coder.decode(values[a:b]) for a, b, gone in zip(offsets[:-1], offsets[1:], null)]
            yield _with_column(batch, text_column, pa.array(texts, pa.string()))

    return _mapped(encoded, decode, text_column, "string")


def encode_and_verify(docs: DataFrame, model_path: str, text_column: str = "text", ids_column: str = "piece_ids", restored_column: str = "restored") -> DataFrame:
    """``docs`` with the piece ids of each text in place of the text, and whether they give it back.

    Encodes like ``encode_texts`` and decodes the ids at once, so a task has a single Python worker
    and holds few texts at a time. A null text has null ids, which restore it.
    """
    model = _read(model_path)
    kept = docs.drop(ids_column, restored_column)
    rest = [c for c in kept.columns if c != text_column]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        try:
            for batch in batches:
                for start in range(0, len(batch), ROWS_AT_ONCE):
                    rows = batch.slice(start, ROWS_AT_ONCE)
                    texts = rows.column(text_column).to_pylist()
                    for a, b in chunks(texts):
                        part = texts[a:b]
                        ids = coder.encode([t or "" for t in part])
                        restored = [t is None or coder.decode(i) == t for t, i in zip(part, ids)]
                        others = rows.slice(a, b - a).select(rest)
                        yield pa.RecordBatch.from_arrays([*others.columns, _lists(ids, [t is None for t in part]), pa.array(restored)], [*rest, ids_column, restored_column])
        finally:
            coder.forget()

    schema = kept.select(*rest, F.lit(None).cast("array<int>").alias(ids_column), F.lit(None).cast("boolean").alias(restored_column)).schema
    return kept.mapInArrow(encode, schema)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _mapped(df: DataFrame, function, name: str, kind: str) -> DataFrame:
    df = df.drop(name)
    return df.mapInArrow(function, df.withColumn(name, F.lit(None).cast(kind)).schema)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _lists(ids: list[np.ndarray], null: list[bool]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=pa.array(null))
