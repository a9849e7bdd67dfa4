"""Conversations as a tree of shared beginnings, for storing or encoding each beginning once.

A conversation becomes a path of turn keys (hash and size of a turn), so texts are never
compared or kept. Equal paths are joined to one row, sorted, and cut into ranges. Each range
is one task's ternary search tree over numbered turns: the middle path goes in first, then the
middles of both halves, which keeps the tree balanced. Walking it from the last node to the
first adds up members, leaves and savings. Nodes that reach over the edge of a range occur in
several trees. Each tree counts only what no tree before it has counted, so that their sums
are right.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortkit.llm.storage import counted, stored

#: Bytes of a turn's key: 16 of its hash, 4 of its text's size.
KEY_BYTES = 20
#: Ids that go through the shuffle as one row, by their leading bits; bytes of paths in one tree.
GROUP_BITS = 12
TREE_BYTES = 8 << 20

ENDS = pa.schema([("path", pa.binary()), ("first", pa.int64()), ("members", pa.int64()), ("ends_sha256", pa.string())])
NODES = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,"
         " n_leaves long, saved_tokens long, ends_sha256 string")
MEASURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one on.

    ``turns`` has the columns ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ``conv_id`` that have no turns. Turns are ordered by
    ``turn``, null first; those of equal number follow in a fixed order. Null roles and texts
    count as empty. Rows without ``conv_id`` are left out, further columns ignored. An empty
    table gives no rows.

    A beginning's members are the conversations that start with it. Columns: ``conv_id`` (its
    smallest member), ``depth`` (its number of turns), ``parent_conv_id`` (``conv_id`` of the
    beginning without its last turn), ``n_convs`` (members), ``n_children`` (beginnings with one
    turn more), ``n_leaves`` (beginnings under it, or itself, that nothing continues),
    ``saved_tokens`` (bytes of text saved under it, itself included, if each beginning is kept
    once) and ``ends_sha256`` (SHA-256 of the ids, ascending and joined by commas, of members
    without further turns).

    A conversation's keys, 20 bytes a turn, lie in one row. Conversations with equal turns are
    one row of the tree however many there are.
    """
    paths = _distinct_paths(turns, conversations)
    nodes = stored(_trees(paths), "tree_nodes")
    whole, shared = nodes.where("key is null"), nodes.where("key is not null")
    sums = {name: F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    shared = shared.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums.values(), F.max("ends_sha256").alias("ends_sha256"))
    shared = counted(shared.select(nodes.columns), "shared_nodes")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    found = whole.union(shared).join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(MEASURES)


def _distinct_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct path with its smallest id, its number of conversations and their hash."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.concat(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", key.alias("key")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    keys = F.transform(F.sort_array(F.collect_list("at")), lambda at: at["key"])
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(keys, "")).alias("path"))

    # ids with the same leading bits form one text, so a common path costs few rows and no long list
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    groups = paths.groupBy("path", F.shiftright("conv_id", GROUP_BITS).alias("place")).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("members"), F.array_join(ids, ",").alias("ids"))
    return groups.repartition("path").sortWithinPartitions("path", "place").mapInArrow(_hashed_ids, from_arrow_schema(ENDS))


def _hashed_ids(batches):
    """Joins the sorted groups of a path; only the state of its hash is kept meanwhile."""
    now, first, members, digest = None, 0, 0, hashlib.sha256()
    ended = lambda: {"path": now, "first": first, "members": members, "ends_sha256": digest.hexdigest()}
    for batch in batches:
        done = []
        for path, _, least, count, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if path != now:
                if now is not None:
                    done.append(ended())
                now, first, members, digest = path, least, 0, hashlib.sha256()
            digest.update(f",{ids}".encode() if members else ids.encode())
            members += count
        yield pa.RecordBatch.from_pylist(done, ENDS)
    if now is not None:
        yield pa.RecordBatch.from_pylist([ended()], ENDS)


def _trees(paths: DataFrame) -> DataFrame:
    """The nodes of one tree for each range of sorted paths."""
    spark = paths.sparkSession
    paths = stored(paths, "conversation_paths")
    size = paths.agg(F.sum(F.length("path"))).first()[0] or 0
    trees = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TREE_BYTES + 1)
    paths = stored(paths.repartitionByRange(trees, "path").withColumn("tree", F.spark_partition_id()), "sorted_paths")
    order = Window.orderBy("tree")  # one row for each tree
    edges = (paths.groupBy("tree").agg(F.min("path").alias("low"), F.max("path").alias("high"))
             .select("tree", "low", "high", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
             .select("tree", _common_turns("before", "low").alias("seen_before"), _common_turns("high", "after").alias("seen_after")))
    return paths.join(counted(edges, "tree_edges"), "tree").groupBy("tree").applyInPandas(_tree_nodes, NODES)


def _common_turns(a: str, b: str) -> Column:
    """How many turns two different paths begin with in common; -1 if one of them is null."""
    key = lambda path, i: F.substr(F.col(path), i * KEY_BYTES + 1, F.lit(KEY_BYTES))
    turns = (F.least(F.length(a), F.length(b)) / KEY_BYTES).cast("int")
    same = F.transform(F.sequence(F.lit(0), turns), lambda i: key(a, i) == key(b, i))
    return F.when(F.col(a).isNull() | F.col(b).isNull(), -1).otherwise(F.array_position(same, F.lit(False)) - 1).cast("int")


def _middles(n: int):
    """The numbers below ``n``: the middle one first, then the middles of both halves, and so on."""
    spans = [(0, n)]
    while spans:
        low, high = spans.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(middle + 1, high), (low, middle)]


def _tree_nodes(frame: pd.DataFrame) -> pd.DataFrame:
    """Builds the ternary search tree of one range and measures its nodes.

    A node's ``less`` and ``more`` lead to other turns at the same place, ``next`` to the turns
    that follow. Nodes come after their parents, so a walk from the last one meets children first.
    """
    frame = frame.sort_values("path", ignore_index=True)
    cut = lambda path: [path[i:i + KEY_BYTES] for i in range(0, len(path), KEY_BYTES)]
    keys = sorted({key for path in frame["path"] for key in cut(path)})
    numbers = {key: number for number, key in enumerate(keys)}
    turn, parent, depth, less, more, following = [-1], [-1], [0], [0], [0], [0]

    def added(number: int, above: int) -> int:
        for column, value in ((turn, number), (parent, above), (depth, depth[above] + 1), (less, 0), (more, 0), (following, 0)):
            column.append(value)
        return len(turn) - 1

    def steps(path: bytes):
        """The nodes along a path, which are made where they are missing."""
        at = 0
        yield at
        for key in cut(path):
            number = numbers[key]
            if not following[at]:
                following[at] = added(number, at)
            above, at = at, following[at]
            while turn[at] != number:
                side = less if number < turn[at] else more
                if not side[at]:
                    side[at] = added(number, above)
                at = side[at]
            yield at

    ends = {}
    for i in _middles(len(frame)):
        for node in steps(frame["path"][i]):
            pass
        ends[node] = i

    # nodes that an earlier or later range has too, with the hash of the path to them
    shared, seen_before, seen_after = {}, set(), set()
    for path, turns, seen in ((frame["path"].iloc[0], frame["seen_before"][0], seen_before), (frame["path"].iloc[-1], frame["seen_after"][0], seen_after)):
        digest = hashlib.sha256()
        for node, key in zip(steps(path), [b"", *cut(path)]):
            digest.update(key)
            if depth[node] > turns:
                break
            shared[node] = digest.digest()
            seen.add(node)

    smaller = lambda known, value: value if known is None else min(known, value)
    n = len(turn)
    members, first, children, leaves, saved, hashes = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n, [None] * n
    for node in range(n - 1, -1, -1):
        if node in ends:
            row = ends[node]
            members[node] += int(frame["members"][row])
            first[node] = smaller(first[node], int(frame["first"][row]))
            hashes[node] = frame["ends_sha256"][row]
        if not following[node] and node not in seen_after:
            leaves[node] = 1
        new = node not in seen_before
        saved[node] += (members[node] - new) * (int.from_bytes(keys[turn[node]][-4:], "big") if node else 0)
        above = parent[node]
        if node:
            members[above] += members[node]
            first[above] = smaller(first[above], first[node])
            children[above] += new
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    rows = [(shared.get(v), shared.get(parent[v]), first[v], depth[v], first[parent[v]] if v and parent[v] not in shared else None,
             members[v], children[v], leaves[v], saved[v], hashes[v]) for v in range(n)]
    names = [column.split()[0] for column in NODES.split(",")]
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"conv_id": "Int64", "parent_conv_id": "Int64"})
