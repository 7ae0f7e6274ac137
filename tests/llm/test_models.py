"""Learned scores on held-out rows, and nearest neighbours against all distances."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelake.llm import neighbours, quality, toxicity
from tradelake.llm.labelled import Sample
from tradelake.llm.queries import GOOD, TOXIC, quality_scores, toxicity_scores
from tradelake.session import read_table


@pytest.mark.parametrize(("job", "label", "least"), [(quality_scores, "quality", 0.9), (toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    root = f"{data_root}/sf0.1"
    rows = job(spark, root).join(read_table(spark, root, "labels"), "doc_id").filter("held_out").select("predicted", label, "score").collect()
    right = np.array([r["predicted"] == r[label] for r in rows])
    truth = np.array([r[label] for r in rows])
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert min(right[truth == 0].mean(), right[truth == 1].mean()) > 0.75 and right.mean() > least


@pytest.mark.parametrize("long", [toxicity.LONG, 3])
def test_chances_match_the_sum_over_all_taggings(monkeypatch, long):
    monkeypatch.setattr(toxicity, "LONG", long)
    rng = np.random.default_rng(0)
    moves, weight = rng.normal(size=(2, 2)), np.append(rng.normal(size=6), np.inf)
    chance, ahead, after = toxicity.forward_backward(weight, *toxicity.chains(np.isinf(weight)), moves)
    expected = toxicity.expected_moves(ahead, after, np.arange(1, 6), moves)
    total, marked, moved = 0.0, np.zeros(6), np.zeros((2, 2))
    for tags in product((0, 1), repeat=6):
        p = np.exp(sum(w * t for w, t in zip(weight, tags, strict=False)) + sum(moves[a, b] for a, b in zip(tags, tags[1:], strict=False)))
        total, marked = total + p, marked + p * np.array(tags)
        for a, b in zip(tags, tags[1:], strict=False):
            moved[a, b] += p
    assert np.allclose(chance[:6], marked / total) and np.allclose(expected, moved / total)


def test_a_long_sentence_is_one_chain():
    """Every word of a sentence of 2,000 sways the next one, also where pieces of 256 words would part."""
    rng = np.random.default_rng(1)
    moves, weight = np.array([[2.0, -2.0], [-2.0, 2.0]]), np.append(rng.normal(size=2000), np.inf)
    chance = toxicity.forward_backward(weight, *toxicity.chains(np.isinf(weight)), moves)[0]
    ahead, back = np.zeros((2000, 2)), np.ones((2000, 2))
    word = np.exp(np.column_stack([np.zeros(2000), weight[:2000]]))
    ahead[0] = word[0]
    for t in range(1, 2000):
        ahead[t] = word[t] * (ahead[t - 1] @ np.exp(moves))
        ahead[t] /= ahead[t].sum()
    for t in range(1999, 0, -1):
        back[t - 1] = np.exp(moves) @ (word[t] * back[t])
        back[t - 1] /= back[t - 1].sum()
    both = ahead * back
    assert np.allclose(chance[:2000], both[:, 1] / both.sum(axis=1))


def test_toxic_words_of_a_rare_language_are_learned():
    """The texts and the two toxic words in them are made up for the test."""
    rng = np.random.default_rng(2)
    text = lambda name, *more: " ".join(rng.permutation([*(f"{name}{i}" for i in rng.integers(0, 300, 20)), *more])).encode()
    toxic = [text("common", "grumblewort") for _ in range(790)] + [text("seltsam", "schimpfling") for _ in range(10)]
    clean = [text("common") for _ in range(1800)] + [text("seltsam") for _ in range(600)]
    labels = np.repeat([1, 0], [len(toxic), len(clean)])
    tag = toxicity.train(Sample(toxic + clean, labels, np.ones(len(labels)))).tagger()
    score = tag([text("common", "grumblewort"), text("seltsam", "schimpfling"), text("common"), text("seltsam")])[2]
    assert (score >= TOXIC).tolist() == [True, True, False, False]


def test_models_take_odd_rows(spark):
    rows = [(1, None, "a", 0), (2, "", "b", 0), (3, "word " * 20_000, "c", 0), (3, "twice", "d", 0), (4, "¿? ...\n\n", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, spans int")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (3, None, None), (9, 0, 1)], "doc_id long, quality int, toxic int")
    for train, score, drop in ((toxicity.train_toxicity, toxicity.score_toxicity, lambda d, m: toxicity.drop_toxic(d, m, TOXIC)),
                               (quality.train_quality, quality.score_quality, lambda d, m: quality.drop_low_quality(d, m, GOOD))):
        for known in (labels, labels.limit(0)):
            model = train(docs, known)
            assert score(docs, model).filter("score between 0 and 1").count() == 5
            assert drop(docs, model).columns == docs.columns
            assert score(docs.limit(0), model).count() == drop(docs.limit(0), model).count() == 0


def all_distances(rows, queries, k):
    """The nearest others of each query by every distance."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for q in queries:
        apart = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, apart)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), apart[i]) for i in order]
    return out


def test_neighbours_recall_and_scores(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=24).tolist()) for i in range(4000)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    ask = lambda **options: neighbours.nearest_neighbours(frame, F.col("vec_id") % 100 == 0, **options).collect()
    truth = all_distances(rows, range(0, 4000, 100), 10)
    every = {(q, i): d for q, own in all_distances(rows, range(0, 4000, 100), 4000).items() for i, d in own}
    got = ask(block_rows=1000)
    assert sorted((r["query_id"], r["rank"]) for r in got) == [(q, k) for q in truth for k in range(1, 11)]
    assert all(abs(every[r["query_id"], r["vec_id"]] - r["score"]) < 1e-12 for r in got)
    assert np.mean([r["vec_id"] in dict(truth[r["query_id"]]) for r in got]) >= 0.9
    exact = sorted((r["query_id"], r["rank"], r["vec_id"]) for r in ask(exact=True, block_rows=1500))
    assert exact == [(q, k, i) for q, own in truth.items() for k, (i, _) in enumerate(own, 1)]


def test_a_query_sees_a_part_of_the_vectors():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(5000, 16))
    forest = neighbours.grow_forest(x, 8, 6)
    leaves = forest.leaves(x)
    sizes = np.array([np.bincount(own, minlength=64) for own in leaves.T])
    block = neighbours.Block.of(np.arange(5000), x, leaves, 64)
    found = forest.search(x[0], sizes, 1000)
    held = {int(i) for leaf in found for i in np.flatnonzero(leaves[:, leaf // 64] == leaf % 64)}
    assert 0 in held and len(held) <= 1000 + sizes.max()
    near, apart = block.nearest(x[0], found, 20)
    inside = np.array(sorted(held))
    want = np.sqrt(((x[inside] - x[0]) ** 2).sum(axis=1))
    assert near.tolist() == inside[np.argsort(want, kind="stable")[:20]].tolist() and np.allclose(apart, np.sort(want)[:20])


def test_vectors_of_another_length_keep_their_neighbours(spark):
    rows = [(0, [1.0]), *((i, [float(i), 1.0]) for i in range(1, 50)), (60, [3.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id").isin(0, 10), k=2).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in got] == [(0, 60, 2.0), (10, 9, 1.0), (10, 11, 1.0)]


def test_neighbours_of_repeated_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 0.0]) for i in range(30)]
    odd = [(40, None), (41, [0.0, 0.0]), (42, [nan, 1.0]), (43, [inf, 1.0]), (44, [None, 1.0]), (45, []), (46, [1.0]), (47, [0.0, 2.0])]
    frame = spark.createDataFrame([(i, v, 9) for i, v in [*same, *odd, same[3]]], "vec_id long, embedding array<float>, score int")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id").isin(0, 25, 41, 47), k=10).orderBy("query_id", "rank").collect()
    by = {q: [r["vec_id"] for r in got if r["query_id"] == q] for q in (0, 25, 41, 47)}
    assert by == {0: [*range(1, 11)], 25: [*range(10)], 41: [], 47: [*range(10)]}
    few = frame.filter("vec_id in (1, 47, 40)")
    assert [r["vec_id"] for r in neighbours.nearest_neighbours(few, F.col("vec_id") == 1).collect()] == [47]
    assert neighbours.nearest_neighbours(frame.limit(0), F.col("vec_id") == 1).count() == 0
