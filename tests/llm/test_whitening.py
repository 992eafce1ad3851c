"""Whitened components against numpy's eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from feedloom.llm import whitening

SCHEMA = "vec_id long, components array<long>, component string"


def frame(spark, vectors):
    rows = [(k, None if v is None else [int(c) for c in v], "x") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def test_components_and_deviations(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 40).astype("i8") + 1_000_000
    odd = [None, [], [1, 2, 3], x[0], x[0]]
    found = whitening.whiten(frame(spark, [*x, *odd]), 4).toPandas()
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(0)
    centred = different - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    white = found.pivot_table(index="vec_id", columns="component", values="whitened")
    assert white.index.tolist() == [*range(300), 303, 304] and white.columns.tolist() == [1, 2, 3, 4]
    assert np.allclose(abs(white.loc[:299]), abs((x - sums / n) @ axes[:, :4] / np.sqrt(variances[:4])), atol=1e-8)
    first = found[found["component"] == 1].set_index("vec_id")
    assert first["deviation"].loc[:299].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    shares = found[found["vec_id"] == 0].sort_values("component")["explained"]
    assert np.allclose(shares, variances[:4] / variances.sum()) and found["identity_error"].max() < 1e-9
    assert (found["n"] == n).all()


def test_directions_without_variance_are_left_out(spark):
    # The third entry is the sum of the others and the fourth never changes.
    rows = [(a, b, a + b, 7) for a in range(0, 2_000, 100) for b in (1, 5, 6)]
    found = whitening.whiten(frame(spark, rows)).toPandas()
    assert found["component"].max() == 2 and found["identity_error"].max() < 1e-9
    assert abs(found.groupby("vec_id")["explained"].sum() - 1).max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [None, []], [[3, 4]] * 5])
def test_tables_without_variance_give_no_rows(spark, vectors):
    assert whitening.whiten(frame(spark, vectors)).count() == 0


def test_large_deviations_stay_exact():
    model = whitening.Whitening(3, [10**15, 5, 0], np.eye(3), np.ones(3), np.ones(3), 0.0)
    x = [10**15, -7, 2]
    assert model.deviations(np.array([x])) == [sum((3 * a - s) ** 2 for a, s in zip(x, model.sums))]
