"""Hard negatives, whitening and text fingerprints on small made-up rows, against plain versions."""

import random

import numpy as np
import pytest

pytest.importorskip("dockfeeds.llm")

from pyspark.sql import functions as F

from dockfeeds.llm.fingerprints import as_text, count_near, different_bits, fingerprints, likeness
from dockfeeds.llm.hard_negatives import PackedBlock, hard_negatives
from dockfeeds.llm.whitening import fit_whitening, leading_components

VECTORS = "vec_id long, embedding array<float>, label int, rank string, id string"


def made_up_vectors(n=240, size=6, seed=3):
    """Invented vectors in three labels: many copies of one, rows without label, id or vector, bad entries."""
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=size).round(2).tolist(), int(rng.integers(3)), "clash", "clash") for i in range(n)]
    rows += [(1000 + i, rows[0][1], i % 3, None, None) for i in range(40)]
    rows += [(2000, None, 1, None, None), (2001, [1.0] * size, None, None, None), (None, [1.0] * size, 1, None, None)]
    rows += [(2002, [None] + [1.0] * (size - 1), 1, None, None), (2003, [float("nan")] * size, 1, None, None)]
    return rows + [(2004, [float("inf")] * size, 2, None, None), (2005, [], 2, None, None)]


def plain_negatives(rows, anchor, scale=256):
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    vectors = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * scale).astype(int)
    out = []
    for a, row in enumerate(rows):
        if not anchor(row[0]):
            continue
        scores = vectors @ vectors[a]
        order = sorted(range(len(rows)), key=lambda i: (-scores[i], rows[i][0]))
        for p in [i for i in order if i != a and rows[i][2] == row[2]][:5]:
            near = [i for i in order if rows[i][2] != row[2] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(row[0], rows[p][0], k + 1, rows[i][0], scores[p], scores[i]) for k, i in enumerate(near[:5])]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("at_once", [20_000, 7])
def test_hard_negatives_equal_a_full_search(spark, at_once):
    rows = made_up_vectors()
    found = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_hard_negatives_of_few_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives(empty, F.lit(True)).count() == 0
    # The two rows with id 1 are one anchor; repeated candidates stay.
    rows = [(1, [1.0, 0.0], 0, "", ""), (1, [1.0, 0.0], 0, "", ""), (2, [1.0, 0.0], 0, "", "")] + 2 * [(3, [0.9, 0.0], 1, "", "")]
    found = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 1).collect()
    assert [(r.positive_id, r["rank"], r.negative_id) for r in found] == [(2, 1, 3), (2, 2, 3)]
    uneven = spark.createDataFrame([(1, [1.0], 0, "", ""), (2, [1.0, 2.0], 0, "", "")], VECTORS)
    with pytest.raises(ValueError, match="length"):
        hard_negatives(uneven, F.lit(True))


@pytest.mark.parametrize("reach", [1, 300, 2**27])
def test_packed_scores_are_exact(reach):
    rng = np.random.default_rng(reach)
    candidates, anchor = rng.integers(-reach, reach + 1, (50, 7)), rng.integers(-reach, reach + 1, 7)
    candidates[0], anchor[:] = -reach, reach
    assert PackedBlock(candidates, reach).scores(anchor).tolist() == (candidates @ anchor).tolist()


def test_packed_scores_refuse_what_does_not_fit():
    with pytest.raises(ValueError, match="63 bits"):
        PackedBlock(np.full((1, 2), 2**32), 2**32)


def test_leading_components_of_clusters_and_blocks():
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(12, 12)))[0]
    alike = turn @ np.diag([5.0] * 4 + [2.0] * 3 + [0.0] * 5) @ turn.T
    for matrix in (alike, np.diag([3.0, 1.0, 3.0, 0.0]), np.kron(np.eye(3), np.ones((2, 2))), np.array([[2.0]]), np.zeros((5, 5))):
        values, vectors = leading_components(matrix, 16)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13)
        assert np.allclose(vectors @ vectors.T, np.eye(len(matrix)), atol=1e-13)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def test_whitening_far_from_zero(spark):
    rng = np.random.default_rng(5)
    rows = [tuple([(10**6 + rng.normal(size=8) * [9, 7, 5, 3, 2, 2, 0, 1] * 100).astype(int).tolist()]) for _ in range(300)]
    odd = [(None,), ([None] * 8,), ([],)]
    df = spark.createDataFrame(rows + rows[:1] * 200 + odd, "x array<long>")
    fitted = fit_whitening(df, "x", n_components=16)
    x = np.unique(np.array([r[0] for r in rows]), axis=0)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert fitted.center.n == len(x) and fitted.center.sums == tuple(x.sum(axis=0))
    assert len(fitted.variances) == 7 and np.allclose(fitted.variances, values[:7])  # one entry never varies
    assert fitted.identity_error < 1e-9
    got = df.where("size(x) > 0 and x[0] is not null").distinct().select(fitted.apply(F.col("x")).alias("w")).toPandas()["w"]
    assert np.allclose(np.cov(np.stack(got).T, bias=True), np.eye(7), atol=1e-9)
    assert df.where("x is null").select(fitted.apply(F.col("x"))).first()[0] is None


def test_whitening_without_variance(spark):
    for rows in ([], [([1.0, 2.0],)] * 3):
        fitted = fit_whitening(spark.createDataFrame(rows, "x array<double>"), "x")
        assert len(fitted.variances) == 0 and fitted.identity_error == 0
    with pytest.raises(ValueError, match="length"):
        fit_whitening(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "x array<double>"), "x")


def test_fingerprints_of_odd_texts(spark):
    word = lambda rng: "".join(rng.choice("abcdefgh") for _ in range(5))
    rng = random.Random(2)
    long = " ".join(word(rng) for _ in range(60_000))
    texts = {1: long, 2: long + " end", 3: " ".join(word(rng) for _ in range(60_000)), 4: None, 5: "", 6: " \n", 7: "One", 8: " one\t"}
    df = spark.createDataFrame([*texts.items(), (1, long), (None, "one"), (None, "")], "doc_id long, text string")
    out = fingerprints(df.withColumn("fingerprint", F.lit("clash")))
    assert out.count() == 10  # the repeated row counts once
    by_id = {r.doc_id: tuple(r.fingerprint) for r in out.where("doc_id is not null").collect()}
    assert by_id[4] == by_id[5] == by_id[6] and by_id[7] == by_id[8] != by_id[4]
    apart = lambda a, b: sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a, b))
    assert apart(by_id[1], by_id[2]) <= 3 and 40 < apart(by_id[1], by_id[3]) < 90
    assert {len(r[0]) for r in out.select(as_text(F.col("fingerprint"))).collect()} == {32}
    assert out.select(F.min(likeness(F.col("fingerprint"), F.col("fingerprint")))).first()[0] == 1
    assert fingerprints(df.limit(0)).count() == 0


@pytest.mark.parametrize("radius,equal_blocks", [(0, 1), (3, 1), (3, 2), (6, 1)])
def test_search_finds_every_near_fingerprint(spark, radius, equal_blocks):
    rng = random.Random(radius)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    seeds = [(rng.getrandbits(64), rng.getrandbits(64)) for _ in range(5)]
    prints = []
    for _ in range(2500):  # a crowd around one seed, a few around the others
        pair = list(seeds[0] if rng.random() < 0.8 else rng.choice(seeds))
        for _ in range(rng.randrange(6)):
            pair[rng.randrange(2)] ^= 1 << rng.randrange(64)
        prints.append(tuple(pair))
    df = spark.createDataFrame([([signed(x) for x in p],) for p in prints] + [(None,)], "fingerprint array<long>")
    asked = prints[::100]
    found = count_near(df, df.limit(0).unionAll(spark.createDataFrame([([signed(x) for x in p],) for p in asked], df.schema)), radius, equal_blocks)
    got = {tuple(x % 2**64 for x in r.fingerprint): r.n_near for r in found.collect()}
    want = {p: sum((p[0] ^ q[0]).bit_count() + (p[1] ^ q[1]).bit_count() <= radius for q in prints) for p in asked}
    assert got == want
    assert df.select(F.max(different_bits(F.col("fingerprint"), F.col("fingerprint")))).first()[0] == 0
