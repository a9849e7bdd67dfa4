"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

Each document's distinct word shingles are hashed once and dealt to bins; the smallest
hash of a bin is its sketch entry (one-permutation hashing). An empty bin copies the
entry of the first filled bin in a random order of its own (optimal densification), so
short texts get as many independent entries as long ones. Groups of entries form bucket
keys, and within a bucket documents are paired with one hub only, a star, so that
a bucket of n documents costs n - 1 pairs and not n * (n - 1) / 2.

A star can miss a link between two members that are both unlike the hub. Documents that
share buckets but are still in different components after the stars are therefore compared
exactly, in blocks of bounded size; documents already joined are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.llm.storage import counted, stored
from cohortkit.llm.text_arrays import TextArrays, chunks, mix

BINS = 128
#: Entries in a bucket key. With 32 keys of 4 entries, two documents of similarity 0.8 share
#: no key with a probability of (1 - 0.8 ** 4) ** 32, about 5 in 100 million.
ENTRIES = 4
#: Shingles in a block of the exact comparison; two blocks and their counts fit a small task.
BLOCK_SHINGLES = 1_000_000
BLOCK_ROWS = 1_500


@cache
def _donors() -> np.ndarray:
    """For each bin, all bins in a random order that is the same everywhere."""
    return np.argsort(np.random.default_rng(20).random((BINS, BINS)), axis=1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The densified one-permutation sketch of a sorted, non-empty set of 64-bit hashes."""
    width = np.uint64(64 - BINS.bit_length() + 1)
    at = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) << width)
    filled = np.diff(np.append(at, len(shingles))) > 0
    entries = shingles[np.minimum(at, len(shingles) - 1)]
    if not filled.all():
        order = _donors()[~filled]
        entries[~filled] = entries[order[np.arange(len(order)), filled[order].argmax(axis=1)]]
    return entries


def bucket_keys(sketches: np.ndarray) -> np.ndarray:
    """Bucket keys (one column each) of sketches (one row each)."""
    parts = sketches.reshape(len(sketches), BINS // ENTRIES, ENTRIES)
    keys = np.arange(BINS // ENTRIES, dtype=np.uint64)[None, :] + np.uint64(1)
    for k in range(ENTRIES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by near-equal text.

    Two documents are linked when their sets of distinct ``width``-word shingles (A-Z
    lower-cased) have a Jaccard similarity of at least ``percent`` / 100. Returns one row
    per input row: the id, ``n_shingles``, ``component_id`` (smallest id reachable over
    links) and ``kept`` (the row's id is that smallest id).

    A text with fewer words than ``width`` counts as one shingle. Null, empty and blank texts
    have an empty set and link with nothing. Rows that repeat an id count as one document,
    linked wherever one of its texts is; a row without an id takes the component of equal
    texts, or none. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(docs.mapInArrow(_signer(width), "id long, n long, digest binary, keys array<long>"), "signatures")

    # documents with equal sets form a class, and only its smallest id takes part in the search
    classes = stored(signed.where("n > 0 and id is not null").groupBy("digest")
                     .agg(F.min("id").alias("id"), F.first("keys").alias("keys")), "classes")
    buckets = classes.select("id", F.explode("keys").alias("key"))
    hubs = buckets.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    pairs = stored(buckets.join(hubs, "key").where("id > hub").select("hub", "id").distinct(), "star_pairs")

    paired = counted(pairs.select("id").union(pairs.select("hub")).distinct(), "paired_ids")
    sets = stored(docs.join(paired, "id", "left_semi").mapInArrow(_set_builder(width), "id long, n long, shingles array<long>"),
                  "shingle_sets")
    joined = connected_components(_confirmed(pairs, sets, percent))
    apart = _links_between_components(pairs, joined, sets, percent)
    joined = connected_components(joined.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(apart))

    of_class = (classes.select("digest", "id").join(joined, "id", "left")
                .select("digest", F.coalesce("component_id", "id").alias("component_id")))
    return (signed.select("id", "n", "digest").join(of_class, "digest", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def _shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of a batch with the columns ``id`` and ``text``, part by part."""
    texts = batch.column("text").to_pylist()
    for a, b in chunks(texts):
        yield batch.column("id").slice(a, b - a), TextArrays(texts[a:b]).shingle_sets(width)


def _signer(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets in _shingle_sets(batch, width):
                filled = np.fromiter((len(s) > 0 for s in sets), bool, len(sets))
                sketches = np.array([sketch(s) for s in sets if len(s)], np.uint64).reshape(-1, BINS)
                keys = bucket_keys(sketches).view(np.int64)
                offsets = np.concatenate(([0], np.cumsum(filled * keys.shape[1]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(offsets, keys.ravel())], ["id", "n", "digest", "keys"])
    return sign


def _set_builder(width: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets in _shingle_sets(batch, width):
                sizes = np.fromiter((len(s) for s in sets), np.int64, len(sets))
                values = np.concatenate([s.view(np.int64) for s in sets])
                offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.ListArray.from_arrays(offsets, values)],
                                                 ["id", "n", "shingles"])
    return build


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    hub = sets.select(F.col("id").alias("hub"), F.col("n").alias("hub_n"), F.col("shingles").alias("hub_shingles"))
    close = F.expr(f"100 * least(n, hub_n) >= {percent} * greatest(n, hub_n)")
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    return (pairs.join(sets, "id").join(hub, "hub").where(close)
            .where(100 * common >= percent * (F.col("n") + F.col("hub_n") - common))
            .select(F.col("hub").alias("a"), F.col("id").alias("b")))


def _links_between_components(pairs: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that the stars missed, as pairs (``a``, ``b``) of component ids.

    A family is what the star pairs connect, similar or not. In each family with several
    components, the documents outside the largest are compared with all others.
    """
    families = connected_components(pairs.select(F.col("hub").alias("a"), F.col("id").alias("b")))
    members = (families.select("id", F.col("component_id").alias("family")).join(joined, "id", "left")
               .select("id", "family", F.coalesce("component_id", "id").alias("component"))
               .join(sets.select("id", "n"), "id"))
    parts = members.groupBy("family", "component").agg(F.count("*").alias("rows"), F.sum("n").alias("size"))
    blocks = lambda rows, size: F.ceil(F.greatest(rows / BLOCK_ROWS, size / BLOCK_SHINGLES))
    mixed = (parts.groupBy("family").agg(
        F.max_by("component", F.struct("rows", "component")).alias("largest"), F.max(F.struct("rows", "component", "size")).alias("top"),
        F.sum("rows").alias("rows"), F.sum("size").alias("size"), F.count("*").alias("parts"))
        .where("parts > 1 and rows > 2")  # a pair was compared as a star
        .select("family", "largest", blocks(F.col("rows") - F.col("top.rows"), F.col("size") - F.col("top.size")).alias("others"),
                blocks(F.col("top.rows"), F.col("top.size")).alias("most")))
    outside = F.col("component") != F.col("largest")
    placed = members.join(mixed, "family").select(
        "id", "family", "component", "others", "most", outside.alias("outside"),
        F.when(outside, F.expr("pmod(xxhash64(id), others)")).otherwise(F.expr("others + pmod(xxhash64(id), most)")).alias("block"))
    dealt = placed.select("id", "family", "component", "block", F.explode(
        F.when(F.col("outside"), F.expr("sequence(0L, others + most - 1)")).otherwise(F.expr("sequence(0L, others - 1)"))).alias("other"))
    return (dealt.join(sets, "id").select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                                          "block", "component", "n", "shingles")
            .groupBy("family", "low", "high").applyInPandas(_comparer(percent), "a long, b long").distinct())


def _comparer(percent: int):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Pairs of components that a link between the two blocks of this group joins."""
        size, component = rows["n"].to_numpy(), rows["component"].to_numpy()
        left, right = (np.flatnonzero(rows["block"].to_numpy() == block) for block in key[1:])
        common = _common_counts(list(rows["shingles"]), left, right)
        linked = 100 * common >= percent * (size[left][:, None] + size[right][None, :] - common)
        linked &= component[left][:, None] != component[right][None, :]
        i, j = np.nonzero(linked)
        return pd.DataFrame({"a": component[left][i], "b": component[right][j]}).drop_duplicates()
    return compare


def _common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all left sets with all right sets."""
    common = np.zeros((len(left), len(right)), np.float32)
    if not len(left) or not len(right):
        return common
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1  # a shingle of a single set adds to no intersection
    owner, column = owner[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, (first, first + columns))
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has[left] @ has[right].T
    return common
