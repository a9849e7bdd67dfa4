"""Operators against brute-force versions on small tables the tests build."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.functions.columns import code_fault
from cohortkit import jobs
from cohortkit.operators import numbering, quantiles, sampling
from cohortkit.operators.quantiles import trimmed_mean
from cohortkit.operators.rows import first_per_group, latest_per_key
from cohortkit.plans import reshaping


def r_quantile(values, p):
    v = sorted(values)
    h = 1 + p * (len(v) - 1)
    lo, hi = math.floor(h), math.ceil(h)
    return v[lo - 1] + (h - lo) * (v[hi - 1] - v[lo - 1])


def test_global_row_number_is_consecutive_and_partition_free(spark):
    rng = np.random.default_rng(3)
    rows = [(int(k), float(v)) for k, v in zip(rng.permutation(500), rng.normal(size=500))]
    df = spark.createDataFrame(rows, "k long, v double")
    for parts in (1, 3, 8):
        out = numbering.global_row_number(df.repartition(parts), ["k"], partitions=parts).collect()
        assert sorted((r.row_no, r.k) for r in out) == [(i + 1, i) for i in range(500)]


def test_conditional_row_number(spark):
    df = spark.createDataFrame([(i, i % 3 == 0) for i in range(30)], "k long, hit boolean")
    out = {r.k: r.row_no for r in numbering.conditional_row_number(df, F.col("hit"), ["k"]).collect()}
    assert [out[k] for k in range(0, 30, 3)] == list(range(1, 11))
    assert all(out[k] is None for k in range(30) if k % 3)


def test_exact_quantiles_and_box_stats_match_brute_force(spark):
    rng = np.random.default_rng(5)
    data = {"a": list(rng.integers(-20, 60, 101)), "b": list(rng.integers(0, 5, 8)) + [100],
            "c": [7]}
    rows = [(g, float(v)) for g, vs in data.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in quantiles.box_stats(df, ["g"], "v").collect()}
    for g, vs in data.items():
        lo, mid, up = (r_quantile(vs, p) for p in (0.25, 0.5, 0.75))
        r = got[g]
        assert (r.n, r.lower, r.middle, r.upper) == (len(vs), pytest.approx(lo), pytest.approx(mid), pytest.approx(up))
        inside = [v for v in vs if lo - 1.5 * (up - lo) <= v <= up + 1.5 * (up - lo)]
        assert r.ymin == min(inside) and r.ymax == max(inside)
        assert r.n_outliers == len(vs) - len(inside)


@pytest.mark.parametrize("trim", [0.0, 0.1, 0.25, 0.5])
def test_trimmed_mean_matches_brute_force(spark, trim):
    rng = np.random.default_rng(11)
    vals = [float(x) for x in rng.integers(0, 30, 37)]
    df = spark.createDataFrame([("x", v) for v in vals] + [("x", None)], "g string, v double")
    got = quantiles.trimmed_mean(df, ["g"], "v", trim).first()
    s = sorted(vals)
    if trim >= 0.5:
        expected = r_quantile(vals, 0.5)
    else:
        g = math.floor(len(s) * trim)
        expected = sum(s[g:len(s) - g]) / (len(s) - 2 * g)
    assert got.n == len(vals) and got.trimmed_mean == pytest.approx(expected)


def test_latest_and_first_per_group(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "b"), (1, 3, "b"), (2, 1, "c"), (2, None, "d")],
                               "k int, v int, s string")
    assert sorted(tuple(r) for r in latest_per_key(df, "k", "v").collect()) == [(1, 3, "b"), (2, 1, "c")]
    assert sorted(tuple(r) for r in first_per_group(df, ["k"], ["v", "s"]).collect()) == [(1, 1, "a"), (2, 1, "c")]


def test_sampling_is_exact_repeatable_and_partition_free(spark):
    df = spark.createDataFrame([(i, f"p{i:05d}") for i in range(2000)], "id long, chi string")
    a = sorted(r.id for r in sampling.sample_n(df.repartition(7), 100, 42, ["id"]).collect())
    b = sorted(r.id for r in sampling.sample_n(df.repartition(2), 100, 42, ["id"]).collect())
    assert a == b and len(set(a)) == 100
    assert sampling.sample_fraction(df, 0.0125, 1, ["id"]).count() == 25
    c = sorted(r.id for r in sampling.sample_n(df, 100, 43, ["id"]).collect())
    assert c != a


@pytest.mark.parametrize("sorted_rows", [1, 10_000])
@pytest.mark.parametrize("n", [0, 1, 37, 100, 1999, 2000, 2500])
def test_sample_takes_the_smallest_hashes_whatever_the_buckets(spark, monkeypatch, n, sorted_rows):
    monkeypatch.setattr(sampling, "SORTED_ROWS", sorted_rows)
    df = spark.createDataFrame([(i * 3 + 1, f"p{i:05d}") for i in range(2000)], "id long, chi string")
    sample = sampling.sample_n(df.repartition(5), n, 7, ["id", "chi"])
    want = df.orderBy(F.shiftrightunsigned(F.xxhash64(F.lit(7), "id", "chi"), 1)).limit(n)
    assert sample.columns == ["id", "chi"] and sorted(sample.collect()) == sorted(want.collect())


def test_sampling_of_equal_hashes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_hash_number", lambda seed, key: F.lit(5).cast("long"))
    df = spark.range(100)
    assert sorted(r.id for r in sampling.sample_n(df, 30, 1, ["id"]).collect()) == list(range(30))


def test_samples_do_not_sort_the_table(spark, sf001):
    plan = lambda df: df._jdf.queryExecution().toString()
    sample = jobs.sample_admissions_frac(spark, sf001)
    assert "rangepartitioning" not in plan(sample) + plan(jobs.resample_admissions(spark, sf001)) + plan(jobs.sample_persons(spark, sf001))
    # rows are chosen before the versions of an episode are compared
    lines = plan(sample).split("== Physical Plan ==")[1].splitlines()
    chosen = max(i for i, line in enumerate(lines) if "Filter" in line and "xxhash64" in line)
    assert chosen > max(i for i, line in enumerate(lines) if "Exchange" in line)


def test_resample_draws_with_replacement(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "id long")
    out = sampling.resample(df, 500, 9, ["id"]).collect()
    assert sorted(r.draw for r in out) == list(range(1, 501))
    ids = [r.id for r in out]
    assert set(ids) <= set(range(50)) and len(set(ids)) > 40
    again = sorted((r.draw, r.id) for r in sampling.resample(df.repartition(5), 500, 9, ["id"]).collect())
    assert again == sorted((r.draw, r.id) for r in out)


def test_assign_groups_shares(spark):
    n = 20000
    df = spark.createDataFrame([(f"c{i}",) for i in range(n)], "chi string")
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    counts = {r.grp: r["count"] for r in sampling.assign_groups(df, weights, 42, ["chi"]).groupBy("grp").count().collect()}
    for label, w in weights.items():
        assert abs(counts[label] / n - w) <= 3 * math.sqrt(w * (1 - w) / n)


def test_expand_by_count_splits_large_rows(spark):
    df = spark.createDataFrame([("x", 25000.7), ("y", 0.5), ("z", 3.0)], "k string, n double")
    out = sampling.expand_by_count(df, "n", "k_no", chunk=1000)
    got = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {"x": 25000, "z": 3}
    assert out.filter(F.col("k") == "x").agg(F.max("k_no")).first()[0] == 25000


def test_spread_rejects_duplicate_cells(spark):
    df = spark.createDataFrame([("s", 1, "tmax", 1.0), ("s", 1, "tmax", 2.0)], "id string, d int, e string, v double")
    with pytest.raises(Exception):
        reshaping.spread(df, ["id", "d"], "e", "v", ["tmax"]).collect()


def test_gather_keeps_or_drops_missing(spark):
    df = spark.createDataFrame([(1, 1.0, None)], "id int, a double, b double")
    assert reshaping.gather(df, ["id"], ["a", "b"], "k", "v").count() == 2
    assert reshaping.gather(df, ["id"], ["a", "b"], "k", "v", drop_missing=True).count() == 1


def test_complete_grid_has_every_level_combination_including_missing(spark):
    from cohortkit.plans.cohort_models import complete_grid
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", None), ("a", 1)], "g string, x int")
    got = sorted(((r.g, r.x) for r in complete_grid(df, ["g", "x"]).collect()), key=str)
    want = sorted(((g, x) for g in ("a", "b") for x in (1, 2, None)), key=str)
    assert got == want


def test_zero_filled_rates_cover_every_stratum_for_each_scenario(spark):
    from cohortkit.plans import cohort
    pop = spark.createDataFrame(
        [(hb, age, sex, year, 1000.0) for hb in ("A", "B") for age in (3, 20) for sex in (0, 1)
         for year in (1990, 2000)], "hb string, age int, sex int, year int, n double")
    counts = spark.createDataFrame([("s1", "A", 3, 0, 2000, 4), ("s2", "B", 3, 1, 2000, 1)],
                                   "scenario string, hb string, age int, sex int, year int, events long")
    out = cohort.incidence_rates(counts, pop, keys=["scenario"], include_zero=True).collect()
    # the window keeps age <= 12 and year >= 1995: boards x sexes = 4 strata per scenario
    assert sorted((r.scenario, r.hb, r.sex) for r in out) == sorted(
        (s, hb, sx) for s in ("s1", "s2") for hb in ("A", "B") for sx in ("Male", "Female"))
    by = {(r.scenario, r.hb, r.sex): r.events for r in out}
    assert by[("s1", "A", "Male")] == 4 and by[("s2", "B", "Female")] == 1
    assert sum(by.values()) == 5


def test_large_data_settings_apply(spark):
    from cohortkit import session
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        session.apply_settings(spark, session.large_data_settings(shuffle_partitions=64))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")


def test_stored_with_count_and_bounded_broadcast(spark, monkeypatch):
    from cohortkit.operators import joins

    df = spark.createDataFrame([(i % 5, f"k{i}") for i in range(50)], "g int, k string")
    stored, n = joins.stored_with_count(df.filter("g < 3"))
    assert n == 30 and sorted(tuple(r) for r in stored.collect()) == sorted(
        tuple(r) for r in df.filter("g < 3").collect())
    # without a checkpoint folder the rows are cached instead
    monkeypatch.setattr(joins, "has_checkpoint_dir", lambda s: False)
    cached, m = joins.stored_with_count(df.filter("g >= 3"))
    assert m == 20 and cached.storageLevel.useMemory
    cached.unpersist()
    small = spark.createDataFrame([(1,)], "g int")
    under = df.join(joins.bounded_broadcast(small, 1, max_rows=1), "g")
    over = df.join(joins.bounded_broadcast(small, 2, max_rows=1), "g")
    assert "broadcast" in under._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in over._jdf.queryExecution().analyzed().toString().lower()
    assert sorted(tuple(r) for r in under.collect()) == sorted(tuple(r) for r in over.collect())


def test_edge_values_of_codes_and_trimmed_means(spark):
    codes = spark.createDataFrame([("C92.1",), ("C92.1\n",), ("c92.1",), ("C921",)], "code string")
    assert [r[0] for r in codes.select(code_fault("code")).collect()] == [None, "space", "case", "no_dot"]
    delays = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), (None, 2.0)], "carrier string, delay double")
    for trim in (0.1, 0.5):
        got = {r.carrier: (r.n, r.trimmed_mean) for r in trimmed_mean(delays, ["carrier"], "delay", trim).collect()}
        assert got == {"a": (2, 2.0), "b": (0, None), None: (1, 2.0)}
