"""Seeded, repeatable sampling that does not depend on partitioning.

Each row's random number is a hash of the seed and the row's key, so the same seed and input
give the same rows however the data is split. Sizes are exact, and no table is sorted or cached
for a sample:

* ``sample_filter``   - a condition on the key that holds for exactly n keys: those with the
                        smallest hashes. Rows are counted by the leading bits of their hash
                        first; only the rows of the one bucket in which the n-th lies are looked at
                        further. As a filter it can be applied before costly steps
* ``sample_n``, ``sample_fraction`` - the rows that meet it
* ``resample``        - n draws with replacement: rows are numbered within buckets of their hash,
                        and draw i picks the row numbered ``1 + floor(u_i * N)``
* ``assign_groups``   - each key's hash falls into one of the cumulative weight bands
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 53
#: Bits of the hash by which rows are counted at a time, and the rows of a bucket that may be sorted.
BUCKET_BITS = 12
SORTED_ROWS = 10_000
_HASH_BITS = 63


def hash_unit(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.bitwiseAND(F.lit((1 << _BITS) - 1))).cast("double") / F.lit(float(1 << _BITS))


def _hash_number(seed: int, key: Sequence[str]) -> Column:
    """A random whole number of 63 bits for each key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), *key), 1)


def sample_filter(keys: DataFrame, seed: int, key: Sequence[str], n: int | None = None, fraction: float | None = None) -> Column:
    """A condition on the columns ``key`` that holds for exactly ``min(n, rows)`` rows of ``keys``.

    Instead of ``n``, ``fraction`` takes that part of the rows, rounded half up. ``keys`` holds each
    key once. Every key is equally likely. A pass counts rows per bucket, at most 4,096 numbers;
    further ones narrow the bucket down until it is small enough to sort.
    """
    rows = keys.select(*key, _hash_number(seed, key).alias("_hash"))
    low, bits = 0, _HASH_BITS
    while True:
        within = rows.where((F.col("_hash") >= low) & (F.col("_hash") <= low + (1 << bits) - 1))
        bits -= BUCKET_BITS
        counts = sorted(within.groupBy(F.shiftright("_hash", bits).alias("bucket")).count().collect())
        if bits == _HASH_BITS - BUCKET_BITS:
            total = sum(count for _, count in counts)
            n = int(fraction * total + 0.5) if n is None else int(n)
            if n >= total:
                return F.lit(True)
            if n <= 0:
                return F.lit(False)
        for bucket, count in counts:
            if n <= count:
                break
            n -= count
        low = bucket << bits
        if count <= SORTED_ROWS or bits < BUCKET_BITS:
            break
    last = within.where(F.shiftright("_hash", bits) == bucket).orderBy("_hash", *key).offset(n - 1).first()
    number = _hash_number(seed, key)
    up_to = F.struct(*key) <= F.struct(*[F.lit(last[c]).cast(keys.schema[c].dataType).alias(c) for c in key])
    return (number < last["_hash"]) | ((number == last["_hash"]) & up_to)


def sample_n(df: DataFrame, n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, each row equally likely; ``key`` must be unique and never null."""
    return df.where(sample_filter(df, seed, key, n=n))


def sample_fraction(df: DataFrame, fraction: float, seed: int, key: Sequence[str]) -> DataFrame:
    """``round(fraction * rows)`` rows (half up) without repeats; ``key`` must be unique and never null."""
    return df.where(sample_filter(df, seed, key, fraction=fraction))


def resample(df: DataFrame, n: int | None, seed: int, key: Sequence[str], name: str = "draw", keys: DataFrame | None = None) -> DataFrame:
    """``n`` rows drawn independently and uniformly with replacement, numbered 1..n.

    By default as many as there are rows. ``keys`` may give the keys of ``df``, if they are cheaper to
    read by themselves. The rows are dealt to buckets of their hash and numbered there, so
    none but the rows of a bucket is ever sorted together; the buckets' sizes, one number each,
    tell where each one's numbers begin.
    """
    bucket = F.shiftright(_hash_number(seed, key), _HASH_BITS - BUCKET_BITS)
    sizes = dict((df if keys is None else keys).groupBy(bucket.alias("bucket")).count().collect())
    begins, total = [], 0
    for k in range(1 << BUCKET_BITS):
        begins.append(total)
        total += sizes.get(k, 0)
    if total == 0:
        return df.limit(0).withColumn(name, F.lit(None).cast("long"))
    spark = df.sparkSession
    starts = F.broadcast(spark.createDataFrame(list(enumerate(begins)), "_bucket long, _begin long"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key))
    numbered = (df.withColumn("_bucket", bucket).withColumn("_place", place).join(starts, "_bucket")
                .withColumn("_row", F.col("_begin") + F.col("_place")).drop("_bucket", "_place", "_begin"))
    draws = spark.range(1, int(total if n is None else n) + 1).withColumnRenamed("id", name)
    draws = draws.withColumn("_row", (F.floor(hash_unit(seed, name) * total) + 1).cast("long"))
    return draws.join(numbered, "_row").drop("_row")


def assign_groups(df: DataFrame, weights: Mapping[str, float], seed: int, key: Sequence[str],
                  name: str = "grp") -> DataFrame:
    """Label each row with a group drawn with probability proportional to its weight."""
    total = float(sum(weights.values()))
    u = hash_unit(seed, *key)
    expr = None
    upper = 0.0
    items = list(weights.items())
    for i, (label, w) in enumerate(items):
        upper += w / total
        cond = u < F.lit(upper) if i < len(items) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(name, expr)


def expand_by_count(df: DataFrame, count: str | Column, name: str = "k", chunk: int = 10000) -> DataFrame:
    """Rows 1..floor(count) for each input row (none when count < 1).

    A row with a large count is first split into chunks of ``chunk`` numbers and the
    chunks are spread over tasks, so one big row never becomes one huge task.
    """
    c = (F.col(count) if isinstance(count, str) else count)
    m = F.floor(c).cast("long")
    parts = (df.withColumn("_m", m).filter(F.col("_m") >= 1)
             .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.floor((F.col("_m") - 1) / chunk).cast("long")))))
    spread = parts.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col("_m"), (F.col("_chunk") + 1) * chunk)
    return spread.withColumn(name, F.explode(F.sequence(lo, hi))).drop("_m", "_chunk")
