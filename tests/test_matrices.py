"""The product of two matrices in blocks against NumPy, with missing cells and a narrow inner size."""

import numpy as np
import pytest

from loomnet.operators import matrices as M


def _cells(spark, m, keys):
    rows = [(int(r), int(c), float(m[r, c])) for r in range(m.shape[0]) for c in range(m.shape[1]) if m[r, c] != 0]
    return spark.createDataFrame(rows, f"{keys[0]} long, {keys[1]} long, v double")


@pytest.mark.parametrize("shape,salts", [((7, 3, 5), 1), ((300, 1, 4), 5), ((4, 600, 260), 2)])
def test_matmul_blocks_matches_numpy(spark, shape, salts):
    n, k, m = shape
    rng = np.random.default_rng(n * 100 + k)
    # Made-up matrices with about a third of their cells zero (absent from the tables).
    a = rng.normal(size=(n, k)) * (rng.random((n, k)) > 0.3)
    b = rng.normal(size=(k, m)) * (rng.random((k, m)) > 0.3)
    a[0, :] = 0.0
    got = M.matmul_blocks(M.cell_blocks(_cells(spark, a, ("i", "k"))), M.cell_blocks(_cells(spark, b, ("k", "j"))), salts=salts).collect()
    c = np.zeros((n, m))
    for r in got:
        c[r["i"], r["j"]] = r["v"]
    assert np.allclose(c, a @ b, atol=1e-12)
    assert len({(r["i"], r["j"]) for r in got}) == len(got)
