"""Layer kernels against small fixed examples and finite differences."""

import numpy as np
import pytest

from loomnet.operators import layers as LY

IMAGE = np.array([[1, 2, 3, 3], [2, 3, 4, 3], [5, 6, 7, 3]], dtype=float).reshape(1, 1, 3, 4)


def test_maxpool_without_padding():
    pool = LY.MaxPool(2, 1, False)
    out, _ = pool.forward(IMAGE)
    assert out[0, 0].tolist() == [[3, 4, 4], [6, 7, 7]]
    grad = pool.route(IMAGE, np.array([[1, 2, 3], [7, 1, 2]], dtype=float).reshape(1, 1, 2, 3))
    assert grad[0, 0].tolist() == [[0, 0, 0, 0], [0, 1, 5, 0], [0, 7, 3, 0]]


def test_maxpool_with_padding_cuts_edge_windows():
    pool = LY.MaxPool(2, 1, True)
    out, _ = pool.forward(IMAGE)
    assert out[0, 0].tolist() == [[3, 4, 4, 3], [6, 7, 7, 3], [6, 7, 7, 3]]
    delta = np.array([[1, 2, 3, 1], [7, 1, 2, 1], [1, 1, 2, 1]], dtype=float).reshape(1, 1, 3, 4)
    grad = pool.route(IMAGE, delta)
    assert grad[0, 0].tolist() == [[0, 0, 0, 1], [0, 1, 5, 1], [0, 8, 6, 1]]


def test_maxpool_stride_two_starts_windows_at_multiples():
    x = np.arange(36, dtype=float).reshape(1, 1, 6, 6)
    out, _ = LY.MaxPool(2, 2, False).forward(x)
    assert out[0, 0].tolist() == [[7, 9, 11], [19, 21, 23], [31, 33, 35]]


def _plane(c):
    return [[1, 2, 3, c], [2, 3, 4, c], [5, 6, 7, c]]


def test_conv_forward_sums_channels():
    x = np.array([[_plane(3), _plane(1), _plane(2)], [_plane(1), _plane(2), _plane(3)]], dtype=float)
    conv = LY.Conv2D(3, (2, 2), 1, "linear")
    z, _ = conv.forward(x, {"w": np.ones((3, 3, 2, 2)), "b": np.zeros(3)})
    assert z.shape == (2, 3, 2, 3)
    for n in range(2):
        for f in range(3):
            assert z[n, f].tolist() == [[24, 36, 33], [48, 60, 45]]


@pytest.mark.parametrize("stride", [1, 2])
def test_conv_gradients_match_finite_differences(stride):
    rng = np.random.default_rng(0)
    conv = LY.Conv2D(3, (3, 2), stride, "linear")
    x = rng.normal(size=(2, 2, 7, 6))
    p = {"w": rng.normal(size=(3, 2, 3, 2)), "b": rng.normal(size=3)}
    z, cache = conv.forward(x, p)
    up = rng.normal(size=z.shape)
    grads, dx = conv.backward(cache, up, p)

    def objective(xx, pp):
        return float((conv.forward(xx, pp)[0] * up).sum())

    eps = 1e-6
    for idx in [(0, 0, 0, 0), (2, 1, 2, 1), (1, 0, 1, 1)]:
        q = {"w": p["w"].copy(), "b": p["b"]}
        q["w"][idx] += eps
        assert (objective(x, q) - objective(x, p)) / eps == pytest.approx(grads["w"][idx], rel=1e-4, abs=1e-4)
    for idx in [(0, 0, 0, 0), (1, 1, 4, 3), (0, 1, 6, 5)]:
        xx = x.copy()
        xx[idx] += eps
        assert (objective(xx, p) - objective(x, p)) / eps == pytest.approx(dx[idx], rel=1e-4, abs=1e-4)


def test_dense_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    net = LY.Network([LY.Dense(5, "leaky_relu"), LY.Dense(3, "softmax")], loss="ce", input_shape=(4,))
    params = {k: rng.normal(size=s) for k, s in net.param_shapes().items()}
    x = rng.normal(size=(6, 4))
    y = np.eye(3)[rng.integers(0, 3, 6)]
    grads, _ = net.gradients(x, y, params)

    def total(pp):
        return net.loss_sum(net.forward(x, pp), y)

    eps = 1e-6
    for key in params:
        idx = tuple(0 for _ in params[key].shape)
        q = {k: v.copy() for k, v in params.items()}
        q[key][idx] += eps
        assert (total(q) - total(params)) / eps == pytest.approx(grads[key][idx], rel=1e-4, abs=1e-5)


def test_conv_backward_through_pooling_fixed_example():
    """Three 2 × 2 filters of ones, activation x + 1 (derivative 1), unpadded 2 × 2 pooling
    at stride 1, pooled deltas [[1, 2]], [[7, 1]] and [[4, 8]] per filter in both images."""
    from loomnet.functions.activations import Activation

    class PlusOne(Activation):
        name = "plus_one"

        def apply(self, z):
            return z + 1.0

        def derivative(self, z, a):
            return np.ones_like(z)

    x = np.array([[_plane(3), _plane(1), _plane(2)], [_plane(1), _plane(2), _plane(3)]], dtype=float)
    conv = LY.Conv2D(3, (2, 2), 1, PlusOne())
    p = {"w": np.ones((3, 3, 2, 2)), "b": np.zeros(3)}
    a, cache = conv.forward(x, p)
    pooled_delta = np.array([[[1, 2]], [[7, 1]], [[4, 8]]], dtype=float)
    da = LY.MaxPool(2, 1, False).route(a, np.stack([pooled_delta, pooled_delta]))
    grads, dx = conv.backward(cache, da * PlusOne().derivative(cache[1], a), p, need_dx=True)
    want_w = [[[18, 24], [36, 42]], [[48, 64], [96, 112]], [[72, 96], [144, 168]]]
    for f in range(3):
        for c in range(3):
            assert grads["w"][f, c].tolist() == want_w[f]
    assert grads["b"].tolist() == [6, 16, 24]
    for n in range(2):
        for c in range(3):
            assert dx[n, c].tolist() == [[0, 0, 0, 0], [0, 23, 23, 0], [0, 23, 23, 0]]


def _pool_by_loops(x, k, s, pad, dz):
    n, c, h, w = x.shape
    oh, ow = (h - k + pad) // s + 1, (w - k + pad) // s + 1
    out = np.zeros((n, c, oh, ow))
    dx = np.zeros(x.shape)
    for a in range(n):
        for b in range(c):
            for i in range(oh):
                for j in range(ow):
                    best, at = -np.inf, None
                    for u in range(i * s, min(i * s + k, h)):
                        for v in range(j * s, min(j * s + k, w)):
                            if x[a, b, u, v] > best:
                                best, at = x[a, b, u, v], (u, v)
                    out[a, b, i, j] = best
                    dx[a, b, at[0], at[1]] += dz[a, b, i, j]
    return out, dx


@pytest.mark.parametrize("k,s,pad", [(2, 1, False), (2, 1, True), (3, 2, False), (3, 2, True), (4, 3, True)])
def test_maxpool_matches_loops_with_ties(k, s, pad):
    rng = np.random.default_rng(k * 10 + s)
    x = rng.integers(0, 4, (2, 3, 9, 8)).astype(float)  # few values, so windows often tie
    pool = LY.MaxPool(k, s, pad)
    out, _ = pool.forward(x)
    dz = rng.integers(1, 5, out.shape).astype(float)
    want_out, want_dx = _pool_by_loops(x, k, s, 1 if pad else 0, dz)
    assert np.array_equal(out, want_out)
    assert np.array_equal(pool.route(x, dz), want_dx)


class Gain(LY.Layer):
    """A user layer: a learnable gain and offset per input, y = w ⊙ x + b."""

    has_params = True

    def param_shapes(self, in_shape):
        return {"w": tuple(in_shape), "b": tuple(in_shape)}

    def forward(self, x, p):
        z = x * p["w"] + p["b"]
        return z, (x, z)

    def backward(self, cache, dz, p, need_dx=True):
        x, _ = cache
        return {"w": (dz * x).sum(axis=0), "b": dz.sum(axis=0)}, (dz * p["w"] if need_dx else None)


def _gain_network():
    return LY.Network([Gain(), LY.Dense(3, "softmax")], loss="ce", input_shape=(4,))


def test_user_layer_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    net = _gain_network()
    params = {k: rng.normal(size=s) for k, s in net.param_shapes().items()}
    x = rng.normal(size=(7, 4))
    y = np.eye(3)[rng.integers(0, 3, 7)]
    grads, _ = net.gradients(x, y, params)
    eps = 1e-6
    base = net.loss_sum(net.forward(x, params), y)
    for key in params:
        for idx in np.ndindex(params[key].shape):
            q = {k: v.copy() for k, v in params.items()}
            q[key][idx] += eps
            step = (net.loss_sum(net.forward(x, q), y) - base) / eps
            assert step == pytest.approx(grads[key][idx], rel=1e-4, abs=1e-5)
