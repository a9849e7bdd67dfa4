"""Pieces, languages, toxicity, cleaning and mixing on small made-up texts."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from cohortkit.llm import cleaning, languages, mixing, pieces, toxicity

# made up for the tests: white space of all kinds, bytes without a piece, control names, U+2581
ODD = [None, "", " ", "  a  b ", "a\n\n b\t", "é<s>x</s>", "日本𝔘 x", "\x00", "▁a ▁", "x" * 3000, "    \n   the the"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _random_texts(n):
    source = random.Random(5)
    parts = [" ", "  ", "a", "aa", "the", "ing", "in", "\n", "\t", "é", "日", "𝔘", "<s>", "    ", "t", "h", "!!", "quick"]
    return ["".join(source.choice(parts) for _ in range(source.randint(0, 50))) for _ in range(n)]


def test_ids_equal_those_of_the_library(model_path):
    with open(model_path, "rb") as file:
        model = file.read()
    texts = _random_texts(1500)
    merged = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert [x.tolist() for x in pieces.PieceCoder(model).encode(texts)] == merged


def test_unigram_paths_have_the_best_score(model_path):
    with open(model_path, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    proto.trainer_spec.model_type = pieces.UNIGRAM
    noise = random.Random(3)
    for piece in proto.pieces:
        if piece.type == pieces.NORMAL:  # scores without ties, so that one path is best
            piece.score = -8 - 6 * noise.random() if len(piece.piece) > 1 else -10 - 6 * noise.random()
    model = proto.SerializeToString()
    texts = _random_texts(500)
    want = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    got = [x.tolist() for x in pieces.PieceCoder(model).encode(texts)]
    assert sum(a == b for a, b in zip(got, want)) >= 0.99 * len(texts)  # the library sums in single precision


def test_round_trip_of_odd_texts(spark, model_path):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)], "doc_id long, text string, piece_ids string")
    rows = pieces.decode_ids(pieces.encode_texts(docs, model_path), model_path).collect()
    assert len(rows) == len(ODD) and all(r.decoded == r.text for r in rows)
    assert pieces.encode_texts(docs.limit(0), model_path).count() == 0


def test_verified_ids_equal_those_of_two_steps(spark, model_path, monkeypatch):
    monkeypatch.setattr(pieces, "ROWS_AT_ONCE", 3)
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(ODD + _random_texts(50))], "doc_id long, text string, restored int")
    found = {r.doc_id: r for r in pieces.encode_and_verify(docs, model_path).collect()}
    want = {r.doc_id: r.piece_ids for r in pieces.encode_texts(docs, model_path).collect()}
    assert {i: r.piece_ids for i, r in found.items()} == want and all(r.restored for r in found.values())
    assert pieces.encode_and_verify(docs.limit(0), model_path).columns == ["doc_id", "piece_ids", "restored"]


def test_spans_of_mixed_text(spark):
    english = "the house and the garden with this weather are what they think about when the morning starts "
    german = "der garten und das haus sind nicht weit von der schule und ich gehe gern durch den wald "
    russian = "дом и сад стоят рядом со школой и лесом "
    rows = [(1, english * 5, "en"), (2, german * 5, "de"), (3, russian * 5, "ru"), (4, None, "en"), (5, "xx", None)]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(1, english), (2, german + english * 2), (3, russian), (4, None), (5, ""), (6, "123 ... ½"), (7, "Ω")]
    got = {r.doc_id: r for r in languages.label_languages(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [got[i].lang for i in range(1, 7)] == ["en", "en", "ru", "und", "und", "und"]
    assert got[7].lang in ("de", "en", "ru") and got[4].score == 0 and got[4].spans == []
    assert [s.lang for s in got[2].spans] == ["de", "en"]
    assert abs(got[2].spans[0].end - len(german)) < 15
    nothing = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string").limit(0))
    assert languages.label_languages(spark.createDataFrame(texts, "doc_id long, text string"), nothing).where("lang <> 'und'").count() == 0


def test_best_path_equals_exhaustive_search():
    noise = np.random.default_rng(2)
    scores = noise.normal(size=(11, 3)).astype(np.float32) * 3
    limits = np.array([0, 5, 5, 11])
    path = languages._best_path(scores, limits, 2.0)
    for a, b in ((0, 5), (5, 11)):
        value = lambda p: sum(scores[a + i, x] for i, x in enumerate(p)) - 2.0 * sum(x != y for x, y in zip(p, p[1:]))
        best = max(value(np.unravel_index(k, (3,) * (b - a))) for k in range(3 ** (b - a)))
        assert value(path[a:b]) == pytest.approx(best, abs=1e-4)


def test_toxicity_learns_terms_and_scores_every_row(spark):
    source = random.Random(1)
    plain = "the a of house garden tree river bridge walk sun rain cloud".split()
    def text(toxic):  # "blargh" stands for an insult in this made-up language
        words = [source.choice(plain) for _ in range(30)]
        return " ".join(words + (["Blargh!"] if toxic else []))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(900, None, 1), (901, "tree", None)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    docs = [(1, text(True), 5), (2, text(False), 5), (3, None, 5), (4, "", 5)]
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(docs, "doc_id long, text string, score int"), model).collect()}
    assert scored[1] > 0.5 > max(scored[2], scored[3], scored[4]) and min(scored.values()) >= 0
    one_label = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int").where("toxic = 0"))
    assert not one_label.weights.any() and one_label.score(np.empty(0, int), np.empty(0, int), 1)[0] < 0.5


def test_toxicity_learns_pairs_of_terms(spark):
    """Only the pair of two terms is toxic: each of the four is as common in clean texts. All words are made up."""
    draw = random.Random(5)
    rows = []
    for i in range(6_000):
        first, second = draw.randrange(2), draw.randrange(2)
        words = [f"word{draw.randrange(300)}" for _ in range(20)] + [("blargh", "hooray")[first], ("northers", "southers")[second]]
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(first == second)))
    model = toxicity.train(spark.createDataFrame(rows[:5_000], "doc_id long, text string, toxic int"))
    unseen = toxicity.score_toxicity(spark.createDataFrame(rows[5_000:], "doc_id long, text string, toxic int"), model)
    assert unseen.where("(score >= 0.5) = (toxic = 1)").count() >= 950


def test_cleaning_measures_and_verdicts(spark):
    good = "\n".join(" ".join(f"word{i}x{j}" for j in range(9)) + "." for i in range(12))
    menu = "\n".join(" | ".join(f"item{i}{j}" for j in range(9)) for i in range(12))
    rows = [(1, good), (2, menu), (3, None), (4, " \n\t"), (5, "spam " * 80), (6, good + "\n" + menu), (7, good + "\nAll rights reserved.")]
    got = {r.doc_id: r for r in cleaning.clean_lines(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")).collect()}
    assert [got[i].kept for i in range(1, 8)] == [True, False, False, False, False, False, True]
    assert got[7].clean_text == good and got[6].clean_text == good and got[3].n_words == 0
    assert got[5].n_repeat_words == 80 and got[5].base_failed
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        assert got[i].n_repeat_words == len({k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)})


def test_line_ends_of_all_systems_are_alike(spark):
    good = [" ".join(f"word{i}x{j}" for j in range(9)) + "." for i in range(12)]
    docs = spark.createDataFrame([(end, end.join(good)) for end in ("\n", "\r\n", "\t\n", " \x0b\n")], "ending string, text string")
    assert all(r.kept and r.n_clean_words == 108 for r in cleaning.clean_lines(docs).collect())


def test_targets_stop_at_the_limit_and_share_the_rest():
    assert mixing.source_targets([100, 100, 100]).tolist() == pytest.approx([187.5, 75, 37.5])
    assert mixing.source_targets([10, 100, 100]).tolist() == pytest.approx([30, 120, 60])
    assert mixing.source_targets([]).tolist() == []


def test_draws_meet_quotas_and_permutations_are_one_to_one():
    quotas = np.array([1000, 0, 37, 5000])
    draws = [mixing.shard_draw(k, quotas, 100, 4) for k in range(61)]
    assert (sum(inside for _, inside in draws) == quotas).all()
    assert all((before == sum((d[1] for d in draws[:k]), np.zeros(4, int))).all() for k, (before, _) in enumerate(draws))
    for size in (1, 2, 3, 64, 1000):
        found = mixing.permuted(np.arange(size), size, np.full(size, 9, np.uint64))
        assert sorted(found.tolist()) == list(range(size))


def test_draws_of_any_size_are_fair():
    for counts in (np.array([30, 0, 10, 60]), np.array([3, 0, 1, 6]) * 10 ** 12):
        n = int(counts.sum()) // 4
        draws = np.array([mixing._drawn(counts, n, np.random.default_rng(k)) for k in range(400)])
        assert (draws.sum(axis=1) == n).all() and (draws >= 0).all() and (draws <= counts).all()
        share, total = counts / counts.sum(), float(counts.sum())
        spread = np.sqrt(n * share * (1 - share) * (total - n) / (total - 1))  # of a draw without replacement
        assert (abs(draws.mean(axis=0) - n * share) <= 4 * spread / 20).all()
        assert np.allclose(draws.std(axis=0), spread, rtol=0.2)


def test_mix_takes_whole_blocks_and_keeps_the_text(spark):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(i % 37)) + " \n", f"s{i % 3}" if i % 3 else None, 1) for i in range(300)] + [(900, None, "s1", 1), (901, " ", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, words int")
    sources = mixing.source_sizes(docs)
    mixed = mixing.mix_sources(docs, sources, block_words=16, shard_slots=20)
    found = mixed.orderBy("shard", "place", "part").collect()
    texts = {i: t for i, t, *_ in rows}
    assert found and all(r.text in texts[r.doc_id] and len(r.text.split()) == r.words for r in found)
    taken = {r.source: 0 for r in found}
    for r in found:
        taken[r.source] += r.words
    for s in sources.collect():
        assert abs(taken[s.source] - s.target) <= 32
    assert found == mixing.mix_sources(docs, sources, block_words=16, shard_slots=20).orderBy("shard", "place", "part").collect()
    empty = docs.limit(0)
    assert mixing.mix_sources(empty, mixing.source_sizes(empty)).count() == 0
