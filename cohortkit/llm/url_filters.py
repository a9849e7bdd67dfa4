"""URL rules looked up through a blocked Bloom filter and an exact hash join.

A rule is a host with a path, such as ``example.net/en/``. It fits a URL whose host is the
rule's host or one of its subdomains, and whose path starts with the rule's path. So every
URL stands for a few keys, each a suffix of its host with a beginning of its path. The
filter drops nearly all keys that are in no rule, and the join settles the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits set for a rule, all in one 64-bit block, and bits provided for it.
BITS_SET = 4
BITS_PER_RULE = 16
#: Blocks of the filter at most, which make 8 MB: every task gets it. Beyond 4 million rules a
#: rule has fewer bits, so the filter lets more keys pass on to the join.
MOST_BLOCKS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` has the columns ``rule`` (a host in lower case, then a path or nothing) and
    ``verdict``. The longest rule that fits decides, of equally long ones that with the longer
    host; without one, ``rule`` is null and the verdict is ``otherwise``. Of a rule listed twice,
    the last verdict by name holds. Null and malformed URLs fit no rule. A host of any length
    stands for no more names than the longest host of a rule has. Columns of ``pages`` with the
    new names are replaced.
    """
    host, path = url_parts(F.col(url_column))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    rules = (rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
             .withColumn("host_length", F.length(F.substring_index("rule", "/", 1))))
    labels = lambda host: F.length(host) - F.length(F.translate(host, ".", "")) + 1
    shape = rules.select(F.struct(F.collect_set(F.length("rule") - F.col("host_length")).alias("lengths"),
                                  F.max(labels(F.substring_index("rule", "/", 1))).alias("labels"))).scalar()

    urls = (pages.select("host", "path").where("host <> ''").distinct().withColumn("shape", shape)
            .select("host", "path", "shape.lengths", F.least(labels(F.col("host")), F.coalesce("shape.labels", F.lit(1))).alias("labels")))
    hosts = F.transform(F.sequence(F.lit(1), F.col("labels")), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(
        F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    found = urls.select("host", "path", F.explode(keys).alias("rule"))
    found = _possible(found, rules, min(max(1, rules.count() * BITS_PER_RULE // 64), MOST_BLOCKS))
    fits = found.join(rules, "rule").groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "host_length")).alias("best"))
    return (pages.join(fits, ["host", "path"], "left")
            .select(*[pages[c] for c in pages.columns], F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


def _possible(keys: DataFrame, rules: DataFrame, blocks: int) -> DataFrame:
    """The rows of ``keys`` whose ``rule`` may be in ``rules``: all that are, and few others."""
    block = F.pmod(F.xxhash64("rule"), F.lit(blocks)).cast("int")
    bits = " | ".join(f"shiftleft(1L, cast(shiftright(xxhash64(rule, 1), {6 * k}) & 63 as int))" for k in range(BITS_SET))
    set_bits = rules.groupBy(block.alias("block")).agg(F.bit_or(F.expr(bits)).alias("bits"))
    all_blocks = (rules.sparkSession.range(blocks).join(set_bits, F.col("id") == F.col("block"), "left")
                  .select(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")).alias("entry")))
    bloom = all_blocks.select(F.array_sort(F.collect_list("entry"))["bits"].alias("bits")).scalar()
    return (keys.withColumns({"bloom": bloom, "mask": F.expr(bits)})
            .where(F.get("bloom", block).bitwiseAND(F.col("mask")) == F.col("mask")).drop("bloom", "mask"))
