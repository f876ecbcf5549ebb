"""Links between made-up embeddings against comparing all pairs."""

import numpy as np
import pytest

from marketlens.llm import embedding_duplicates as near

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, n int"


def groups_of(rnd, width, groups=60, apart=0.13):
    """Made-up vectors: groups around a centre, whose cosines lie on both sides of 0.98, and single ones."""
    out = []
    for _ in range(groups):
        centre = rnd.normal(size=width)
        centre /= np.linalg.norm(centre)
        noise = rnd.normal(size=(rnd.integers(1, 12), width)) / np.sqrt(width)
        out += [*(centre + apart * noise * rnd.uniform(0.5, 1.2, (len(noise), 1)))]
    return np.array([*out, *rnd.normal(size=(200, width))], np.float32)


def brute(vectors, labels, cosine=0.98):
    """(links, smallest member of the component) by comparing all pairs."""
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    close = (x @ x.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    label = np.arange(len(x))
    near.merge(label, *np.nonzero(close))
    return close.sum(1), label


@pytest.mark.parametrize("width, bucket", [(64, 8192), (64, 5), (200, 8192), (12, 8192)])
def test_links_are_true_and_nearly_all_found(spark, monkeypatch, width, bucket):
    monkeypatch.setattr(near, "BUCKET", bucket)
    rnd = np.random.default_rng(width)
    vectors = groups_of(rnd, width)
    vectors = np.concatenate([vectors, vectors[:1].repeat(40, 0)])
    labels = rnd.integers(0, 2, len(vectors))
    labels[-40:] = labels[0]
    rows = [(i, v.tolist(), int(c), "x", 1) for i, (v, c) in enumerate(zip(vectors, labels, strict=True))]
    got = {r.vec_id: r for r in near.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    n, component = brute(vectors, labels)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= n).all() and found.sum() >= 0.97 * n.sum() > 0
    assert np.mean([got[i].component_id == c for i, c in enumerate(component)]) >= 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors_link_with_nothing(spark):
    one, nan = [1.0, 0.0, 2.0], float("nan")
    rows = [(1, one, 1), (2, one, None), (3, None, 1), (4, [], 1), (5, [0.0, 0.0, 0.0], 1), (6, [1.0, None, 2.0], 1), (7, [1.0, nan, 2.0], 1),
            (8, [1.0, float("inf"), 2.0], 1), (9, [3e37, 0.0, 6e37], 1), (10, one, 2), (11, [*one, 0.0], 1), (12, [*one, 0.0], 1),
            (0, one, 1), (0, one, 1), (None, one, 3), (None, one, 3)]
    got = near.near_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    found = [(r.vec_id, r.n_links, r.component_id, r.kept) for r in got]
    expected = [*[(i, 0, i, True) for i in (2, 3, 4, 5, 6, 7, 8, 10)], *[(i, 3, 0, False) for i in (1, 9)], *[(0, 3, 0, True)] * 2,
                (11, 1, 11, True), (12, 1, 11, False), *[(None, 1, None, True)] * 2]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert near.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_codes_are_balanced():
    x = np.random.default_rng(5).normal(size=(4000, 64)) + 0.3
    x /= np.linalg.norm(x, axis=1)[:, None]
    codes = near.learn(x).codes(x)
    ones = [(codes >> np.uint64(b) & np.uint64(1)).mean() for b in range(64)]
    assert 0.4 < min(ones) and max(ones) < 0.6
