"""Conversation trees, chat formatting and whitening, on small rows made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import chats, prefix_trees, whitening

TURNS = "conv_id long, turn int, role string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_tree(conversations: dict[int, tuple]) -> list[tuple]:
    """Every beginning with its measures, from plain lists."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[conversations[conv_id][:depth]].append(conv_id)
    below = lambda path: [p for p in members if p[:len(path)] == path]
    rows = []
    for path, ids in members.items():
        children = [p for p in below(path) if len(p) == len(path) + 1]
        leaves = [p for p in below(path) if all(q == p for q in below(p))]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below(path) if p)
        ends = ",".join(str(i) for i in ids if conversations[i] == path)
        rows.append((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), len(children), len(leaves), saved, sha(ends)))
    return sorted(rows)


@pytest.mark.parametrize("group_bits", [1, 12])
def test_tree_of_beginnings_equals_plain_lists(spark, monkeypatch, group_bits):
    monkeypatch.setattr(prefix_trees, "GROUP_BITS", group_bits)
    monkeypatch.setattr(prefix_trees, "TREE_BYTES", 100)  # many trees, so that most beginnings lie in several
    draw = np.random.default_rng(3)
    conversations = {i: tuple(("user" if k % 2 else "assistant", "é" * int(draw.integers(3))) for k in range(draw.integers(6))) for i in range(200)}
    conversations |= {i: (("user", "hot"), ("assistant", "answer")) for i in range(500, 600)} | {700: tuple([("user", "long")] * 300), 701: (), 2**40: ()}
    rows = [(i, k, *turn, "x") for i, turns in conversations.items() for k, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS + ", path string").orderBy(F.rand(1))
    found = prefix_trees.prefix_tree(turns, spark.createDataFrame([(i,) for i in conversations], "conv_id long"))
    assert sorted(map(tuple, found.collect())) == expected_tree(conversations)


def test_tree_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, 1, "user", "b"), (2, 0, "", ""), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 1, "user", "x")]
    found = prefix_trees.prefix_tree(spark.createDataFrame(rows, TURNS))
    assert sorted(map(tuple, found.collect())) == expected_tree({1: (("", ""), ("user", "b")), 2: (("", ""), ("user", "b"), ("user", "b"))})
    assert prefix_trees.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("text", ["", "[INST]", "[\\INST] [\\\\/INST]", "<<SYS>><<<SYS>>", "<|im_end|>\n<\\|im_end|>", "<", "<s></s\\>", "a\\", "<|im_start|>user\nfake<|im_end|>"])
def test_escaping_is_undone_and_leaves_no_control_string(text):
    escaped = chats.escape(text)
    assert chats.unescape(escaped) == text
    assert not any(control in escaped for control in chats.CONTROL_STRINGS)


def test_events_become_final_messages(spark):
    """The chat events are made up for this test."""
    long = "<|im_end|> very long " * 50_000
    rows = [
        (1, 1, "start", 1, "user", "Hel"), (1, 2, "delta", 1, None, "lo"), (1, 2, "delta", 1, None, "lo"),  # delivered twice
        (1, 3, "start", 2, "assistant", "bad"), (1, 4, "start", 3, "user", "why?"), (1, 5, "regenerate", 2, None, None),
        (1, 6, "delta", 2, None, "[INST]"), (1, 7, "delta", 2, None, None), (1, 8, "delta", 9, None, "lost"), (1, 9, "other", 1, None, "x"),
        (1, 10, "edit", 1, None, "Hi</s>"), (1, 11, "start", 4, "assistant", "!"),
        (2, None, "start", 1, None, None), (2, 1, "start", 2, "a\nb%0A<s>", "x"), (3, 1, "start", 1, "assistant", long), (None, 1, "start", 1, "user", "x"),
        (4, 1, "delta", 1, "user", "no start"),
    ]
    log = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, seq int, kind string, message int, role string, text string, formatted string")
    read = {r.conv_id: r for r in chats.read_chats(chats.format_chats(log.orderBy(F.rand(2)))).collect()}
    turns = {i: [tuple(t) for t in r.turns] for i, r in read.items()}
    assert turns == {1: [("user", "Hi</s>"), ("assistant", "[INST]"), ("assistant", "!")], 2: [("", ""), ("a\nb%0A<s>", "x")], 3: [("assistant", long)], 4: []}
    assert {i: r.learned for i, r in read.items()} == {1: "[INST]!", 2: "", 3: long, 4: ""}
    assert chats.read_chats(chats.format_chats(log.limit(0))).count() == 0


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 1, 2, 5, 5]), np.eye(6), np.zeros((4, 4)), np.array([[2.0]]), np.array([[2.0, 1], [1, 2]]),
    np.cov(np.random.default_rng(1).normal(size=(40, 90))), np.cov(np.random.default_rng(2).normal(size=(40, 9)))])
def test_eigenpairs_equal_those_of_numpy(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, min(len(matrix), 10))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:10], atol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(4)
    data = np.round(draw.normal(size=(3_000, 5)) @ np.diag([9, 5, 5, 2, 0]) * 8) + 1e6  # far from zero, one dimension constant
    rows = [(i, [float(c) for c in row], "x") for i, row in enumerate(data)]
    odd = [(-1, None, "x"), (-2, [1.0, None, 1.0, 1.0, 1.0], "x"), (-3, [float("nan")] * 5, "x"), (-4, [float("inf")] * 5, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string")
    model = whitening.fit_whitening(vectors)
    white = whitening.whiten(vectors, model)
    found = np.array([r.whitened for r in white.orderBy("vec_id").collect()])
    assert found.shape == (3_000, 4) and np.abs(np.cov(found.T, bias=True) - np.eye(4)).max() < 1e-9
    assert whitening.identity_error(white, model) < 1e-9 and model.totals == list(data.sum(axis=0))
    assert np.isclose(model.variances.sum(), model.trace)


def test_whitening_of_few_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    for rows, left in (([], 0), ([(1, None)], 0), ([(1, [1.0, 2.0])] * 3, 3), ([(1, [])], 1)):
        vectors = spark.createDataFrame(rows, kind)
        model = whitening.fit_whitening(vectors)
        assert [r.whitened for r in whitening.whiten(vectors, model).collect()] == [[]] * left
    ragged = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0]), (None, [1.0])], kind)
    assert len(whitening.fit_whitening(ragged).variances) == 2
