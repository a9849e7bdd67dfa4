"""Removal of lines that repeat an earlier line of the corpus, up to one changed word in eight.

A line of n words that differs from another by n // 8 edits at most still shares a run of
words with it. Of each line's four-word sequences some are marks, chosen by their hashes so
that every such run holds a common one. Lines that share a mark are compared, wherever it
stands: first each with the earliest line of the mark, then only those still unlike any with
the others. Lengths and word sketches, which few edits hardly change, rule out most pairs.

A corpus has about a third as many marks as words, and most are of one line only. To find the
others, marks travel packed: a row holds those of many lines that fall into one of ``BUCKETS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import counted, discard, numbered, scratch, stored
from cohortkit.llm.text_arrays import TextArrays, chunks, mix

#: Lines with fewer words and fewer characters, spaces left out, repeat by chance and stay.
LEAST_WORDS = 3
LEAST_CHARS = 10
#: A line that is not short, as a regular expression.
LONG_LINE = r"(?:[^\x20\x09-\x0D][\x20\x09\x0B-\x0D]*+){%d}|(?:[^\x20\x09-\x0D]++[\x20\x09\x0B-\x0D]++){%d}[^\x20\x09-\x0D]" % (LEAST_CHARS, LEAST_WORDS - 1)
#: First and last characters of scripts without spaces between words (Thai to Tibetan, Burmese,
#: Khmer, Chinese and Japanese with their marks). Each of their characters counts as a word.
UNSPACED = ((0xE00, 0xFFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF), (0x20000, 0x3FFFF))
#: One word in so many may differ. Shorter lines must be equal.
WORDS_PER_EDIT = 8
#: Words in a mark. Lines of 8, 10, 18 and 49 words share runs of 4, 5, 6 and 7 words with any
#: line near them, so a mark is the least of 1, 2, 3 and 4 sequences in a row. A line goes by
#: the shortest line that can be near it: the limits are the greatest lengths near 9, 17 and 48.
MARK_WORDS = 4
MARK_LIMITS = (10, 19, 54)
#: Cells of the edit table that are computed together.
CELLS = 200_000
#: Words of compared lines, and marks, that a task holds as arrays at a time.
MOST_WORDS = 500_000
MOST_MARKS = 1_000_000
#: A mark is told by 40 bits, of which the first 12 are its bucket. The other 28 and 36 bits of
#: its line's hash make up a key. Marks that agree by chance cost a comparison of their lines.
MARK_BYTES = 5
LINE_BITS = 36
REST_BITS = 64 - LINE_BITS
BUCKETS = 2 ** (8 * MARK_BYTES - REST_BITS)
#: Lines with more words have a second sketch of so many 64-bit numbers, as 128 bits tell little of them.
SKETCH_WORDS = 112
SKETCH_LONGS = 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
ID = "id struct<doc: long, row: struct<file: long, place: long>>"
LINES = f"{ID}, line int, n int, first_hash long, second_hash long, marks binary, odd_words long, more_odd_words long, long_sketch array<long>"


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without lines that repeat an earlier one; ``removed_lines`` counts them.

    The earliest line is the first by id, then by row, then by place in the text; a null id
    comes last. Rows are told apart even if they have the same id or none. A line goes if any earlier line of the table has the same words (A-Z lower-cased), or, if
    inserting, leaving out or replacing one word for every ``WORDS_PER_EDIT`` words of the
    shorter line makes them so.
    Short lines stay (see ``LEAST_WORDS``). Other lines keep their characters and order. Null
    texts stay null; a text may end up empty. A column named ``removed_lines`` is replaced.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    docs = numbered(docs.select(*columns), "_row", "numbered_rows")
    texts = docs.select(F.struct(F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("doc"), F.col("_row").alias("row")).alias("id"),
                        F.col(text_column).alias("text"))
    lines = stored(texts.where("text is not null").mapInArrow(_line_hashes, LINES), "line_hashes")
    at = F.struct("id", "line")
    hashes = ["first_hash", "second_hash"]
    packed = lines.where(F.col("n") >= WORDS_PER_EDIT).select("first_hash", "marks").mapInArrow(_packed_marks, "bucket int, keys binary")
    marks = stored(packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared_marks, "mark long, bits long"), "repeated_marks")
    first = F.struct(at.alias("at"), "n", "odd_words", "more_odd_words", "long_sketch")
    firsts = stored(lines.groupBy(hashes).agg(F.min(first).alias("first"), F.count("*").alias("lines")), "first_lines")
    repeated = firsts.where("lines > 1").select(*hashes, "first.at")
    copies = stored(lines.select("id", "line", *hashes).join(repeated, hashes).where(at > F.col("at")).select("id", "line"), "equal_lines")
    discard(lines)
    near = _near_earlier(texts, marks, firsts)
    removed = copies.union(near).distinct().groupBy(F.col("id.row").alias("_row")).agg(F.collect_list("line").alias("_removed"))
    joined = docs.join(removed, "_row", "left")
    rest: Column = F.transform(F.array(F.split(text_column, "\n")), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "_removed"), lambda i: F.get(all_lines, i)), "\n"))[0]
    return joined.select(*[F.when(F.col("_removed").isNull(), F.col(c)).otherwise(rest).alias(c) if c == text_column else F.col(c) for c in columns],
                         F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"))


def _sequence_hashes(words: np.ndarray) -> np.ndarray:
    """Running sums whose differences are hashes of word sequences (see ``_between``)."""
    powers = np.full(len(words), _BASE, np.uint64)
    powers[:1] = 1
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers))))


def _between(sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * inverse[start]


def _inverses(n: int) -> np.ndarray:
    """Powers 0 to n of the inverse of the hash base."""
    inverse = np.full(n + 1, _INVERSE, np.uint64)
    inverse[0] = 1
    return np.cumprod(inverse)


def _line_limits(arrays: TextArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, line number, first word and end word of each line that is not short.

    Splits the words of ``arrays`` into characters where their script has no spaces.
    """
    breaks = np.flatnonzero(arrays.codes == 10)  # each text ends with one
    text = np.searchsorted(arrays.text_starts, breaks, side="right") - 1
    first_break = np.searchsorted(breaks, arrays.text_starts)
    chars = np.concatenate(([0], np.cumsum(arrays.ends - arrays.starts)))
    end = np.searchsorted(arrays.starts, breaks)
    long = (np.diff(end, prepend=0) >= LEAST_WORDS) | (np.diff(chars[end], prepend=0) >= LEAST_CHARS)
    _split_unspaced(arrays)
    end = np.searchsorted(arrays.starts, breaks)
    start = np.concatenate(([0], end[:-1]))
    return text[long], (np.arange(len(breaks)) - first_break[text])[long], start[long], end[long]


def _marks(sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line index and hash of each line's marks."""
    n = np.where(end - start >= WORDS_PER_EDIT, end - start, 0)
    width = np.searchsorted(MARK_LIMITS, n) + 1
    windows = np.maximum(n - MARK_WORDS + 2 - width, 0)
    line = np.repeat(np.arange(len(n)), windows)
    at = start[line] + np.arange(len(line)) - np.repeat(np.cumsum(windows) - windows, windows)
    least = np.full(len(line), np.iinfo(np.uint64).max)
    for k in range(len(MARK_LIMITS) + 1):
        inside = width[line] > k
        first = at[inside] + k
        least[inside] = np.minimum(least[inside], mix(_between(sums, inverse, first, first + MARK_WORDS)))
    new = np.append(True, (line[1:] != line[:-1]) | (least[1:] != least[:-1]))[:len(line)]
    return line[new], least[new]


def _long_sketches(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """For each line of more than ``SKETCH_WORDS`` words the bits that an odd number of its words fall on, else null."""
    n = np.where(end - start > SKETCH_WORDS, end - start, 0)
    long = np.flatnonzero(n)
    n, bits = n[long], 64 * SKETCH_LONGS
    line = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n) + start[long][line]
    bit = (words[at] >> np.uint64(7)).astype(np.int64) & (bits - 1)
    odd = np.bincount(line * bits + bit, minlength=len(n) * bits) & 1
    sketches = pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(odd.astype(np.uint8)).view(np.int64)), SKETCH_LONGS).cast(pa.list_(pa.int64()))
    place = np.full(len(start), -1)
    place[long] = np.arange(len(long))
    return sketches.take(pa.array(place, mask=place < 0))


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values that lie one after the other in ``values``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and the limits of its values in them."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _split_unspaced(arrays: TextArrays) -> None:
    codes = arrays.codes
    if codes.max() < UNSPACED[0][0]:
        return
    alone = np.flatnonzero(np.any([(codes >= first) & (codes <= last) for first, last in UNSPACED], axis=0))
    after = alone + 1  # each text ends with a line break
    after = after[~((codes[after] == 32) | ((codes[after] >= 9) & (codes[after] <= 13)))]
    starts = np.unique(np.concatenate((arrays.starts, alone, after)))
    word_end = arrays.ends[np.searchsorted(arrays.ends, starts, side="right")]
    arrays.starts, arrays.ends = starts, np.minimum(word_end, np.append(starts[1:], len(codes)))


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's two hashes, its marks, and its sketch: 128 bits, each telling whether an odd
    number of its words fall on it. An edit changes two bits at most."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in chunks(texts):
            arrays = TextArrays(texts[a:b])
            text, line, start, end = _line_limits(arrays)
            words = arrays.hashes()
            inverse = _inverses(len(words))
            sums, other = _sequence_hashes(words), _sequence_hashes(mix(words))
            n = end - start
            owner, marks = _marks(sums, inverse, start, end)
            offsets = MARK_BYTES * np.searchsorted(owner, np.arange(len(n) + 1))
            bits, upper = np.uint64(1) << (words & np.uint64(63)), (words >> np.uint64(6)) & np.uint64(1) == 1
            sketches = []
            for part in (np.where(upper, np.uint64(0), bits), np.where(upper, bits, np.uint64(0))):
                odd = np.append(np.uint64(0), np.bitwise_xor.accumulate(part))
                sketches.append(pa.array((odd[end] ^ odd[start]).view(np.int64)))
            signed = lambda x: pa.array(mix(x + n.astype(np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(a, b - a).take(pa.array(text)), pa.array(line.astype(np.int32)), pa.array(n.astype(np.int32)), signed(_between(sums, inverse, start, end)),
                signed(_between(other, inverse, start, end)), _binary(marks.view(np.uint8).reshape(-1, 8)[:, :MARK_BYTES], offsets), *sketches, _long_sketches(words, start, end)],
                ["id", "line", "n", "first_hash", "second_hash", "marks", "odd_words", "more_odd_words", "long_sketch"])


def _packed_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The marks of many lines as rows of one bucket each."""
    for batch in batches:
        data, limits = _bytes(batch.column("marks"))
        hashes, count = batch.column("first_hash").to_numpy().view(np.uint64), np.diff(limits) // MARK_BYTES
        ends = np.cumsum(count)
        cuts = np.unique(np.searchsorted(ends, np.arange(MOST_MARKS, ends[-1] if len(ends) else 0, MOST_MARKS), side="right"))
        for a, b in zip([0, *cuts], [*cuts, len(count)]):
            part = data[limits[a]:limits[b]].reshape(-1, MARK_BYTES)
            marks = np.zeros((len(part), 8), np.uint8)
            marks[:, :MARK_BYTES] = part
            marks = marks.view(np.uint64)[:, 0]
            bucket = (marks >> np.uint64(REST_BITS)).astype(np.uint16)
            keys = (marks << np.uint64(LINE_BITS)) | np.repeat(hashes[a:b] >> np.uint64(REST_BITS), count[a:b])
            order = np.argsort(bucket, kind="stable")
            limit = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
            full = np.flatnonzero(np.diff(limit))
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), _binary(keys[order], 8 * np.append(limit[full], len(keys)))], ["bucket", "keys"])


def _shared_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of more than one line, with bits of each line's hash. Rows come by bucket."""
    last, waiting = None, []
    for batch in batches:
        (data, limits), bucket = _bytes(batch.column("keys")), batch.column("bucket").to_numpy()
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
        for a, b in zip(starts, [*starts[1:], len(bucket)]):
            if bucket[a] != last and waiting:
                yield _of_many_lines(last, waiting)
                waiting = []
            last = bucket[a]
            waiting.append(np.frombuffer(data[limits[a]:limits[b]].tobytes(), np.uint64))
    if waiting:
        yield _of_many_lines(last, waiting)


def _of_many_lines(bucket: int, parts: list[np.ndarray]) -> pa.RecordBatch:
    keys = np.sort(np.concatenate(parts))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]  # equal lines count once
    marks = (keys >> np.uint64(LINE_BITS)).view(np.int64)
    same = marks[1:] == marks[:-1]
    many = np.append(False, same) | np.append(same, False)
    return pa.RecordBatch.from_arrays([pa.array((int(bucket) << REST_BITS) + marks[many]), pa.array((keys[many] & np.uint64(2**LINE_BITS - 1)).view(np.int64))], ["mark", "bits"])


def _near_earlier(texts: DataFrame, marks: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places (``id``, ``line``) of lines without an equal earlier one that are few edits away from one.

    ``marks`` has the marks that lines share, ``firsts`` the first of equal lines. Both are stored
    tables, deleted as soon as they are joined."""
    edits = F.floor(F.least("later.n", "earlier.n") / WORDS_PER_EDIT)
    changed = lambda columns: sum(F.bit_count(F.expr(f"later.{c}").bitwiseXOR(F.expr(f"earlier.{c}"))) for c in columns)
    alike = ((F.col("earlier.at") < F.col("later.at")) & (F.abs(F.col("later.n") - F.col("earlier.n")) <= edits) & (changed(["odd_words", "more_odd_words"]) <= 2 * edits)
             & F.coalesce(changed([f"long_sketch[{k}]" for k in range(SKETCH_LONGS)]) <= 2 * edits, F.lit(True)))

    # the earliest line of a mark is compared with all others at once, so only marks of three lines or more are joined with themselves
    lines = firsts.where(F.col("first.n") >= WORDS_PER_EDIT).select(F.shiftrightunsigned("first_hash", REST_BITS).alias("bits"), F.col("first").alias("later"))
    of_mark = Window.partitionBy("mark").orderBy("later.at")
    ranked = marks.join(lines, "bits").select("mark", "later", F.row_number().over(of_mark).alias("rank"), F.first("later").over(of_mark).alias("earlier"))
    shared = stored(ranked.where("rank > 1").select("mark", "later", "rank", F.when(alike, F.col("earlier.at")).alias("earliest")), "shared_marks")
    discard(marks)
    discard(firsts)
    near = _confirmed(texts, shared.where("earliest is not null").select(F.col("later.at").alias("at"), F.col("earliest").alias("earlier")))
    rest = shared.where("rank > 2").select("mark", "later").join(near.select(F.struct("id", "line").alias("at")), F.col("later.at") == F.col("at"), "left_anti")
    others = shared.select("mark", F.col("later").alias("earlier"))
    more = _confirmed(texts, rest.join(others.hint("merge"), (rest["mark"] == others["mark"]) & alike).select(F.col("later.at").alias("at"), F.col("earlier.at").alias("earlier")))
    discard(shared)
    return near.union(more)


def _confirmed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Places of the lines ``at`` whose words are near enough to those of the line ``earlier``."""
    with scratch(pairs.sparkSession) as keep:
        pairs = stored(pairs.distinct(), "line_pairs")
        wanted = pairs.select("at").union(pairs.select("earlier")).distinct().groupBy("at.id").agg(F.collect_list("at.line").alias("lines"))
        words = stored(texts.join(counted(wanted, "compared_lines"), "id").mapInArrow(_line_words, f"{ID}, line int, words array<long>").distinct(), "line_words")
        lines = words.select(F.struct("id", "line").alias("at"), "words")
        compared = pairs.join(lines, "at").join(lines.select(F.col("at").alias("earlier"), F.col("words").alias("others")), "earlier")
        return keep(stored(compared.select("at.*", "words", "others").mapInArrow(_near_rows, f"{ID}, line int").distinct(), "near_lines"))


def _near_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(sum(np.diff(batch.column(c).offsets.to_numpy()) for c in ("words", "others")))
        cuts = np.flatnonzero(np.diff(ends // MOST_WORDS)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            part = batch.slice(a, b - a)
            lines, others = ([x.values.to_numpy().view(np.uint64) for x in part.column(c)] for c in ("words", "others"))
            near = _few_other_words(lines, others)
            rows = np.flatnonzero(near)
            near[rows] = few_edits([lines[k] for k in rows], [others[k] for k in rows])
            yield part.select([c for c in part.schema.names if c not in ("words", "others")]).filter(pa.array(near))


def _few_other_words(lines: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Whether each line has, in any order, no more words that the other lacks than edits are allowed, and the other way round."""
    n, m = (np.array([len(x) for x in side], np.int64) for side in (lines, others))
    words = np.concatenate([*lines, *others, np.empty(0, np.uint64)])
    pair = np.repeat(np.tile(np.arange(len(n)), 2), np.concatenate((n, m)))
    order = np.lexsort((words, pair))
    new = np.append(True, (np.diff(pair[order]) != 0) | (words[order][1:] != words[order][:-1]))[:len(order)]
    more = np.add.reduceat(np.where(order < n.sum(), 1, -1), np.flatnonzero(new)) if len(order) else np.empty(0, np.int64)
    lacking = lambda count: np.bincount(pair[order][new], np.maximum(count, 0), len(n))
    return np.maximum(lacking(more), lacking(-more)) <= np.minimum(n, m) // WORDS_PER_EDIT


def few_edits(lines: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Whether each line is one edit for every ``WORDS_PER_EDIT`` words away from the other, or less.

    For 0, 1, 2... edits, each diagonal of the edit table holds how many words of the line can
    be matched; equal words that follow are skipped by comparing hashes of word sequences.
    """
    words = np.concatenate([*lines, *others, np.empty(0, np.uint64)])
    sums, inverse = _sequence_hashes(words), _inverses(len(words))
    n, m = (np.array([len(x) for x in side], np.int64) for side in (lines, others))
    starts = np.cumsum(np.concatenate((n, m))) - np.concatenate((n, m))
    limit, near = np.minimum(n, m) // WORDS_PER_EDIT, np.zeros(len(n), bool)
    order = np.argsort(limit, kind="stable")[::-1]
    while len(order):
        most = int(limit[order[0]])
        size = max(1, CELLS // (2 * most + 3))
        rows, order = order[:size], order[size:]
        diagonal = np.arange(-most - 1, most + 2)
        reach = np.full((len(rows), len(diagonal)), -len(words) - 2)
        reach[:, most + 1] = 0
        for edits in range(most + 1):
            if edits:
                reach[:, 1:-1] = np.maximum(np.maximum(reach[:, 1:-1] + 1, reach[:, :-2]), reach[:, 2:] + 1)
            end = np.minimum(n[rows][:, None], m[rows][:, None] - diagonal)
            reach = np.minimum(reach, end)
            row, column = np.nonzero((reach >= 0) & (reach + diagonal >= 0) & (reach < end))
            at = reach[row, column]
            a, b, left = starts[rows[row]] + at, starts[len(n) + rows[row]] + at + diagonal[column], end[row, column] - at
            equal, step = np.zeros(len(row), np.int64), 1 << int(left.max(initial=0)).bit_length()
            while step := step // 2:
                fits = np.flatnonzero(equal + step <= left)
                i, j = a[fits] + equal[fits], b[fits] + equal[fits]
                equal[fits[_between(sums, inverse, i, i + step) == _between(sums, inverse, j, j + step)]] += step
            reach[row, column] += equal
            last = np.clip(m[rows] - n[rows], -most - 1, most + 1) + most + 1
            done = (reach[np.arange(len(rows)), last] == n[rows]) & (np.abs(n[rows] - m[rows]) <= limit[rows])
            near[rows[done]] = True
            open_ = ~done & (limit[rows] > edits)
            rows, reach = rows[open_], reach[open_]
            if not len(rows):
                break
    return near


def _line_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the listed lines of each text."""
    for batch in batches:
        texts, wanted = batch.column("text").to_pylist(), batch.column("lines").to_pylist()
        for a, b in chunks(texts):
            arrays = TextArrays(texts[a:b])
            (text, line, start, end), words = _line_limits(arrays), arrays.hashes().view(np.int64)
            listed = [set(x) for x in wanted[a:b]]
            found = [k for k, (i, j) in enumerate(zip(text.tolist(), line.tolist())) if j in listed[i]]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(a, b - a).take(pa.array(text[found], pa.int64())), pa.array(line[found].astype(np.int32)),
                pa.array([words[start[k]:end[k]] for k in found], pa.list_(pa.int64()))], ["id", "line", "words"])
