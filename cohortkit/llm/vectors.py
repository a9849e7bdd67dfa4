"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` lie within sqrt(2 - 2c), the epsilon. Projected
on their leading principal dimensions they are no further apart, so the vectors are sorted by
epsilon-wide grid cells there and cut into blocks. Two blocks meet only if their boxes are
within epsilon. A task joins two blocks by halving them, leaving out parts whose boxes are
too far apart, and multiplies what is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.llm.storage import stored
from cohortkit.operators.numbering import global_row_number

#: Principal dimensions of the grid, and vectors that they are fitted on (any choice finds all links).
DIMENSIONS = 6
FIT_VECTORS = 5_000
#: Vectors in a block, and vectors in the parts that a task multiplies.
BLOCK_ROWS = 4_096
PART_ROWS = 256


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Links between vectors whose cosine is at least ``cosine``, counted and followed.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (the id is that one).
    Vectors that are null, empty, zero or hold a null or non-finite value link with nothing.
    A shorter vector counts as filled up with zeros. Rows with a null id or a repeated id count
    as rows, and the smallest id stands for equal vectors. Other columns are ignored.

    Equal vectors are joined as one with their number, so a vector that a third of all rows
    share costs a single comparison.
    """
    value = F.col(vector_column).cast("array<double>")
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda s, x: s + x * x))
    usable = F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    rows = vectors.select(F.col(id_column).alias("id"), F.when(usable, value).alias("vector")).select(
        "id", "vector", F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector"), F.xxhash64("vector", F.lit(1)))).alias("key"))
    classes = stored(rows.where("key is not null and id is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vector_classes")

    found = stored(_joined(classes, cosine), "vector_links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "of")
    summary = (classes.select("key", "id", "copies").join(counts, "id", "left").join(components, F.col("id") == F.col("of"), "left")
               .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    return (rows.select("id", "key").join(summary, "key", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def _joined(classes: DataFrame, cosine: float) -> DataFrame:
    """For each pair of blocks, the vectors with links: rows linked (``n``) and a linked ``root``."""
    schema = "id long, n long, root long"
    size = classes.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return classes.sparkSession.createDataFrame([], schema)
    epsilon = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    sample = _unit(classes.select("vector").orderBy(F.xxhash64("vector")).limit(FIT_VECTORS).toPandas()["vector"], size)
    axes = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(size, size))[1][:, ::-1][:, :DIMENSIONS]

    def place(frames):
        for frame in frames:
            at = _unit(frame["vector"], size) @ axes
            yield frame.assign(at=list(at), cell=list(np.floor(at / epsilon).astype(np.int32)))

    placed = classes.select("id", "copies", "vector").mapInPandas(place, "id long, copies long, vector array<double>, at array<double>, cell array<int>")
    numbered = global_row_number(placed, ["cell", "at", "id"], "number")
    blocks = stored(numbered.withColumn("block", F.floor((F.col("number") - 1) / BLOCK_ROWS)), "vector_blocks")

    pairs = _near_blocks(blocks, axes.shape[1], epsilon)
    dealt = blocks.join(pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block")), "block")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        unit, block = _unit(rows["vector"], size), rows["block"].to_numpy()
        return _links(unit, unit @ axes, rows["id"].to_numpy(), rows["copies"].to_numpy(), int((block == key[0]).sum()), key[0] == key[1], cosine, epsilon)

    return dealt.select("low", "high", "block", "number", "id", "copies", "vector").groupBy("low", "high").applyInPandas(compare, schema)


def _unit(vectors: pd.Series, size: int) -> np.ndarray:
    unit = np.zeros((len(vectors), size))
    for i, vector in enumerate(vectors):
        unit[i, :len(vector)] = vector
    unit /= np.abs(unit).max(axis=1, keepdims=True, initial=1e-300)  # squares of tiny values would vanish
    return unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)


def _near_blocks(blocks: DataFrame, dimensions: int, epsilon: float) -> DataFrame:
    """Pairs of blocks whose boxes are within epsilon, each block with itself included.

    Blocks meet over the grid cells of the first dimension that they reach.
    """
    limit = lambda f, k: f(F.get("at", F.lit(k)))
    boxes = blocks.groupBy("block").agg(F.array(*[limit(F.min, k) for k in range(dimensions)]).alias("least"),
                                        F.array(*[limit(F.max, k) for k in range(dimensions)]).alias("most"))
    cell = lambda column, more: (F.floor(column[0] / epsilon) + more).cast("int")
    reach = lambda more: F.explode(F.sequence(cell(F.col("least"), -more), cell(F.col("most"), more))).alias("cell")
    left = boxes.select(F.col("block").alias("low"), F.struct("least", "most").alias("a"), reach(1))
    right = boxes.select(F.col("block").alias("high"), F.struct("least", "most").alias("b"), reach(0))
    gaps: Column = sum((F.pow(F.greatest(F.lit(0.0), F.col("a.least")[k] - F.col("b.most")[k], F.col("b.least")[k] - F.col("a.most")[k]), F.lit(2.0))
                        for k in range(dimensions)), F.lit(0.0))
    return left.join(right, "cell").where((F.col("low") <= F.col("high")) & (gaps <= epsilon ** 2)).select("low", "high").distinct()


def _links(unit: np.ndarray, at: np.ndarray, ids: np.ndarray, copies: np.ndarray, first: int, same: bool, cosine: float, epsilon: float) -> pd.DataFrame:
    """Links between the first ``first`` vectors and the rest, or among all if ``same``."""
    counts, edges = np.zeros(len(ids), np.int64), []

    def join(a: int, b: int, c: int, d: int) -> None:
        """Compare vectors a to b with vectors c to d, where c = a or c >= b."""
        gap = np.maximum(0, np.maximum(at[a:b].min(axis=0) - at[c:d].max(axis=0), at[c:d].min(axis=0) - at[a:b].max(axis=0)))
        if gap @ gap > epsilon ** 2:
            return
        if max(b - a, d - c) > PART_ROWS:
            if a == c:
                middle = (a + b) // 2
                join(a, middle, a, middle), join(a, middle, middle, b), join(middle, b, middle, b)
            elif b - a >= d - c:
                join(a, (a + b) // 2, c, d), join((a + b) // 2, b, c, d)
            else:
                join(a, b, c, (c + d) // 2), join(a, b, (c + d) // 2, d)
            return
        linked = unit[a:b] @ unit[c:d].T >= cosine
        if a == c:
            np.fill_diagonal(linked, False)
        if linked.any():
            counts[a:b] += linked @ copies[c:d]
            if a != c:
                counts[c:d] += copies[a:b] @ linked
            edges.append(_spanning(linked, a, c))

    if same:
        join(0, len(ids), 0, len(ids))
    elif 0 < first < len(ids):
        join(0, first, first, len(ids))
    labels = _smallest_labels(ids, np.concatenate([np.empty((2, 0), np.int64), *edges], axis=1))
    has = counts > 0
    return pd.DataFrame({"id": ids[has], "n": counts[has], "root": labels[has]})


def _spanning(linked: np.ndarray, a: int, c: int) -> np.ndarray:
    """Few edges that connect what the matrix connects: each vector with one of its component."""
    rows, columns = np.arange(a, a + len(linked)), np.arange(c, c + linked.shape[1])
    far = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns[None, :], far).min(axis=1))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], far).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            break
        rows, columns = new_rows, new_columns
    return np.array([np.concatenate((np.arange(a, a + len(rows)), np.arange(c, c + len(columns)))), np.concatenate((rows, columns))])


def _smallest_labels(ids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each vector the smallest id that the edges connect it with."""
    labels = ids.copy()
    while True:
        low = np.minimum(labels[edges[0]], labels[edges[1]])
        new = labels.copy()
        np.minimum.at(new, edges[0], low)
        np.minimum.at(new, edges[1], low)
        if (new == labels).all():
            return labels
        labels = new
