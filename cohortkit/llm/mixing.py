"""Mixing sources to target weights, in blocks of a fixed number of words.

Each source's words, text after text, are cut into blocks of equal length. The mix is a
row of slots dealt to output shards. A shard draws how many of its slots each source gets,
and a source's slots walk through its blocks in a pseudorandom order, so that no block comes
up again before all others have. Every step depends on the seed and on positions only: any
task can be run again and gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import counted
from cohortkit.llm.text_arrays import mix

#: Words in a block, and slots in an output shard.
BLOCK_WORDS = 128
SHARD_SLOTS = 8_192
#: How often a source may be repeated at most.
MOST_EPOCHS = 3
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: Parts of a source that are laid end to end, each ordered by itself: so many at least, and
#: more where the largest source would have more than this number of words in a part.
PARTS = 1_024
PART_WORDS = 16_000_000


def source_targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, epochs: int = MOST_EPOCHS) -> np.ndarray:
    """Words that the mix takes of each source; together as many as all sources hold.

    Sources share the total by weight. One that would be repeated more than ``epochs`` times
    stops there, and the others share the rest by weight, until no source is above.
    """
    limits = epochs * np.array(sizes, float)
    shares = np.resize(np.array(weights, float), len(sizes))
    full = np.zeros(len(sizes), bool)
    while True:
        left = sum(sizes) - limits[full].sum()
        targets = np.where(full, limits, left * shares / max(shares[~full].sum(), 1e-300))
        above = ~full & (targets > limits)
        if not above.any():
            return targets
        full |= above


def shard_draw(shard: int, quotas: np.ndarray, slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For each source, its slots before this shard and those in it.

    The counts are a multinomial draw on condition that all shards together meet the quotas.
    The shards are halved again and again, and a draw seeded by the half says how many slots
    of each source lie left of the middle; so each shard finds its counts by itself.
    """
    before, inside = np.zeros_like(quotas), quotas.copy()
    low, high = 0, -(-int(quotas.sum()) // slots)
    while high - low > 1:
        middle = (low + high) // 2
        left = _drawn(inside, (middle - low) * slots, np.random.default_rng([seed, low, high]))
        if shard < middle:
            inside, high = left, middle
        else:
            before, inside, low = before + left, inside - left, middle
    return before, inside


def _drawn(counts: np.ndarray, n: int, random: np.random.Generator) -> np.ndarray:
    """How many of ``n`` slots picked at random belong to each source; ``counts`` has all slots.

    Every slot is first picked or not by a draw of its own, which gives about ``n``. Then as many
    as there are too many are put back at random, or those that are missing are picked from the
    others. So any ``n`` slots are as likely as any others, whatever their number.
    """
    taken = random.binomial(counts, n / counts.sum())
    over = int(taken.sum()) - n
    pool = taken if over > 0 else counts - taken
    moved = random.choice(int(pool.sum()), abs(over), replace=False, shuffle=False)
    return taken - np.sign(over) * np.bincount(np.searchsorted(np.cumsum(pool), moved, side="right"), minlength=len(counts))


def permuted(index: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Each index below ``size`` mapped to another one, one to one for each key.

    A Feistel network permutes the next power of four; results beyond ``size`` go through it
    again until they fall below.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    result, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = result[todo] >> half, result[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + keys[todo] + np.uint64(turn << 56)) & mask)
        result[todo] = (left << half) | right
        todo = todo[result[todo] >= size]
    return result.astype(np.int64)


def _tokens(text: Column) -> Column:
    """Words with the white space before each; together the text without its trailing space."""
    trimmed = F.rtrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"))


def word_count(text_column: str) -> Column:
    """Number of words in a text, 0 for null."""
    return F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(r"[^\x20\x09-\x0D]++")).cast("long")


def source_sizes(docs: DataFrame, text_column: str = "text", source_column: str = "source", weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Each source's ``source``, ``source_size`` in words and ``target``, one row per source.

    Sources take ``weights`` in turn, by code point, null last.
    """
    sizes = (docs.groupBy(F.col(source_column).cast("string").alias("source")).agg(F.sum(word_count(text_column)).alias("size"))
             .orderBy(F.asc_nulls_last("source")).collect())
    targets = source_targets([r["size"] for r in sizes], weights)
    return docs.sparkSession.createDataFrame([(r["source"], r["size"], float(t)) for r, t in zip(sizes, targets)],
                                             "source string, source_size long, target double").coalesce(1)


def mix_sources(docs: DataFrame, sources: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 1) -> DataFrame:
    """The mixed corpus: a row for each piece of a document in a slot of an output shard.

    ``sources`` comes from ``source_sizes``. Returns the columns of ``docs`` with the text of the
    piece, and ``shard``, ``place`` (sorts the slots of a shard), ``part`` (sorts the pieces of a
    slot) and ``words``; columns of these names are replaced. Null and blank texts have no words
    and are not in the mix, but their source counts in the order of weights. A null source is a
    source. Repeated rows and ids are documents of their own. An empty table gives an empty mix.
    """
    docs = docs.drop("shard", "place", "part", "words")
    listed = sources.orderBy(F.asc_nulls_last("source")).collect()  # one row per source
    names = [r["source"] for r in listed]
    blocks = np.array([-(-r["source_size"] // block_words) for r in listed], np.int64)
    quotas = np.array([round(r["target"] * b / max(r["source_size"], 1)) for r, b in zip(listed, blocks)], np.int64)

    def draw(shards: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(x) for frame in shards for x in frame["id"]):
            before, inside = shard_draw(shard, quotas, shard_slots, seed)
            for k in np.flatnonzero(inside):
                slot = np.arange(before[k], before[k] + inside[k])
                keys = mix((slot // blocks[k] + (int(k) << 20) + (seed << 40)).astype(np.uint64))
                yield pd.DataFrame({"of": names[k], "block": permuted(slot % blocks[k], int(blocks[k]), keys), "shard": shard,
                                    "place": mix(slot.astype(np.uint64) + keys).view(np.int64)})

    n_shards = -(-int(quotas.sum()) // shard_slots)
    n_parts = max([PARTS, *(r["source_size"] // PART_WORDS for r in listed)])
    slots = docs.sparkSession.range(n_shards).mapInPandas(draw, "of string, block long, shard long, place long")

    # word offsets within the source: those of the part, plus those before the text in its part
    placed = docs.withColumns({"_of": F.col(source_column).cast("string"), "_size": word_count(text_column),
                               "_part": F.pmod(F.xxhash64(id_column, text_column), F.lit(n_parts))}).where("_size > 0")
    parts = placed.groupBy("_of", "_part").agg(F.sum("_size").alias("size"))
    earlier = Window.partitionBy("_of").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("_of").alias("of"), F.col("_part").alias("part"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    parts = counted(parts, "source_parts")  # one row for each source and part
    inside = Window.partitionBy("_of", "_part").orderBy(id_column, F.xxhash64(text_column)).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_start", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    placed = (placed.join(parts, placed["_of"].eqNullSafe(parts["of"]) & (placed["_part"] == parts["part"]))
              .withColumn("_start", F.col("_start") + F.col("before")).drop("of", "part", "before"))

    first, end = F.floor(F.col("_start") / block_words), F.col("_start") + F.col("_size")
    cut = lambda b: (F.greatest(F.col("_start"), b * block_words), F.least(end, (b + 1) * block_words))
    span = lambda b: F.struct(b.alias("block"), cut(b)[0].alias("part"), (cut(b)[1] - cut(b)[0]).alias("words"))
    spans = F.transform(F.sequence(first, F.floor((end - 1) / block_words)), span)
    pieces = placed.withColumn("_spans", spans)
    others = [c for c in docs.columns if c != text_column]
    texts = F.transform(F.array(_tokens(F.col(text_column))), lambda t: F.transform("_spans", lambda s: F.array_join(
        F.slice(t, (s["part"] - F.col("_start") + 1).cast("int"), s["words"].cast("int")), "")))[0]
    pieces = pieces.select(*others, "_of", F.explode(F.arrays_zip(F.col("_spans").alias("span"), texts.alias("text"))).alias("_piece"))
    # slots grow with the words of the corpus, which their estimated size does not show
    mixed = pieces.join(slots.hint("merge"), pieces["_of"].eqNullSafe(slots["of"]) & (F.col("_piece.span.block") == slots["block"]))
    return mixed.select(*[F.col("_piece.text").alias(c) if c == text_column else F.col(c) for c in docs.columns],
                        "shard", "place", F.col("_piece.span.part").alias("part"), F.col("_piece.span.words").alias("words"))
