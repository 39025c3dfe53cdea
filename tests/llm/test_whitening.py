"""Whitening against numpy's eigenvalues, on made-up vectors."""

import numpy as np
import pytest

from ledgerlint.llm.whitening import fit_whitening, leading_components, usable, whiten, whitened_embeddings
from ledgerlint.session import new_work_dir


def spread(kind: str) -> np.ndarray:
    random = np.random.default_rng(4)
    turn = np.linalg.qr(random.normal(size=(20, 20)))[0]
    values = {
        "falling": 2.0 ** -np.arange(20),
        "equal": np.r_[np.full(12, 3.0), np.arange(8)[::-1] / 8],
        "close": 1 + 1e-13 * np.arange(20)[::-1],
        "flat": np.r_[5.0, 2.0, np.zeros(18)],
    }[kind]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("matrix", [*map(spread, ["falling", "equal", "close", "flat"]), np.eye(7), np.array([[4.0]])])
def test_components_are_eigenvectors(matrix):
    values, vectors = leading_components(matrix, 12)
    true = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
    assert len(values) == min(12, (np.linalg.eigvalsh(matrix) > 1e-9).sum())
    assert np.abs(values - true).max() < 1e-13 * true[0] * len(matrix)
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() < 1e-13 * true[0] * len(matrix)
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-13 * len(matrix)


def test_no_variance_has_no_component():
    assert leading_components(np.zeros((3, 3)), 2)[1].shape == (0, 3)


def test_whitened_vectors_are_uncorrelated(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(400, 6)) @ random.normal(size=(6, 6)) + 1e6
    rows = [(i, p.tolist(), "own column") for i, p in enumerate(points)] + [(0, points[0].tolist(), None)] * 9
    odd = [(900, None, ""), (901, [1.0] * 5 + [None], ""), (902, [float("nan")] * 6, ""), (903, [float("-inf")] * 6, "")]
    frame = usable(spark.createDataFrame(rows + odd, "id int, v array<double>, whole string").repartition(5), "v")
    done = whiten(frame, "v", fit_whitening(frame, "v", 4)).collect()
    assert len(done) == len(rows) and {r.whole for r in done} == {"own column", None}
    found = np.array([r.whitened for r in done])
    assert np.abs(np.cov(found.T, bias=True) - np.eye(4)).max() < 1e-9


def test_embeddings_of_a_table(spark):
    random = np.random.default_rng(6)
    rows = [(i, random.normal(size=5).tolist()) for i in range(60)] + [(7, [0.5] * 5), (61, None), (None, [0.1] * 5)]
    folder = new_work_dir(spark, "whitening-test")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    got = whitened_embeddings(spark, folder).collect()
    steps = np.array([np.floor(64 * np.float32(v).astype(float)) + 1_000_000 for _, v in rows if v]).astype(np.int64)
    size = len(steps)
    away = size * steps - steps.sum(0)
    assert len(got) == 5 * size and {(r.n, r.identity_error < 1e-12) for r in got} == {(size, True)}
    assert sorted(r.deviation for r in got) == sorted((away**2).sum(1).tolist() * 5)
    assert abs(sum(r.explained for r in got) / size - 1) < 1e-12

    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{folder}/none/embeddings.parquet")
    nothing = whitened_embeddings(spark, f"{folder}/none")
    assert nothing.count() == 0 and nothing.dtypes == whitened_embeddings(spark, folder).dtypes
