"""Layer math on NumPy arrays, run inside Arrow batch functions on executors.

Spark partitions the samples and adds up what these kernels return; the kernels handle
one chunk of rows at a time: forward passes, backward passes and their parameter
gradients for dense, convolution, max-pooling and flatten layers.

Conventions: dense ``w`` is inputs × units; a convolution ``w`` is
filters × channels × kh × kw; images are (n, channels, height, width).
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loomnet.functions.activations import resolve
from loomnet.functions.objectives import Accuracy, resolve_loss
from loomnet.operators.arrowcols import chunks

PASS_CELLS = 1 << 18


class Layer:
    has_params = False

    def out_shape(self, in_shape):
        return in_shape

    def param_shapes(self, in_shape) -> dict:
        return {}

    def row_cells(self, in_shape) -> int:
        """Size of the largest array that the layer makes for one row."""
        return int(np.prod(self.out_shape(in_shape)))


class Dense(Layer):
    has_params = True

    def __init__(self, units: int, activation="linear"):
        self.units = units
        self.act = resolve(activation)

    def param_shapes(self, in_shape):
        return {"w": (int(np.prod(in_shape)), self.units), "b": (self.units,)}

    def out_shape(self, in_shape):
        return (self.units,)

    def forward(self, x, p):
        z = x.reshape(len(x), -1) @ p["w"]
        z += p["b"]
        return self.act.apply(z), (x, z)

    def backward(self, cache, dz, p, need_dx=True):
        x, _ = cache
        x2 = x.reshape(len(x), -1)
        grads = {"w": x2.T @ dz, "b": np.ones(len(dz)) @ dz}
        dx = (dz @ p["w"].T).reshape(x.shape) if need_dx else None
        return grads, dx


def _patches(x, k_h, k_w, stride):
    win = sliding_window_view(x, (k_h, k_w), axis=(2, 3))
    if stride > 1:
        win = win[:, :, ::stride, ::stride]
    return win  # (n, C, OH, OW, kh, kw)


class Conv2D(Layer):
    """Unpadded cross-correlation summed over channels, plus one bias per filter."""

    has_params = True

    def __init__(self, filters: int, kernel=(5, 5), stride: int = 1, activation="linear"):
        self.filters = filters
        self.kernel = tuple(kernel)
        self.stride = stride
        self.act = resolve(activation)

    def out_shape(self, in_shape):
        c, h, w = in_shape
        kh, kw = self.kernel
        return (self.filters, (h - kh) // self.stride + 1, (w - kw) // self.stride + 1)

    def param_shapes(self, in_shape):
        return {"w": (self.filters, in_shape[0]) + self.kernel, "b": (self.filters,)}

    def row_cells(self, in_shape):
        return max(self.filters, in_shape[0] * int(np.prod(self.kernel))) * int(np.prod(self.out_shape(in_shape)[1:]))

    def forward(self, x, p):
        win = _patches(x, *self.kernel, self.stride)
        n, _, oh, ow = win.shape[:4]
        cols = np.ascontiguousarray(win.transpose(0, 1, 4, 5, 2, 3)).reshape(n, -1, oh * ow)
        z = p["w"].reshape(self.filters, -1) @ cols
        z += p["b"][:, None]
        z = z.reshape(n, self.filters, oh, ow)
        return self.act.apply(z), (x, z, cols)

    def backward(self, cache, dz, p, need_dx=True):
        x, _, cols = cache
        n, f, oh, ow = dz.shape
        kh, kw = self.kernel
        flat = dz.reshape(n, f, oh * ow)
        grads = {"w": (flat @ cols.transpose(0, 2, 1)).sum(axis=0).reshape(p["w"].shape), "b": flat.sum(axis=2).sum(axis=0)}
        dx = None
        if need_dx:  # every kernel cell hands its share to the input cells that it has met
            s = self.stride
            shares = (p["w"].reshape(f, -1).T @ flat).reshape(n, -1, kh, kw, oh, ow)
            dx = np.zeros(x.shape)
            for u, v in np.ndindex(kh, kw):
                dx[:, :, u : u + (oh - 1) * s + 1 : s, v : v + (ow - 1) * s + 1 : s] += shares[:, :, u, v]
        return grads, dx


class MaxPool(Layer):
    """Window maximum per channel. Window (i, j) starts at (i·s, j·s); edge windows are cut
    short, never zero-filled. Output side ⌊(H − k + p) / s⌋ + 1, p = 1 when padded."""

    def __init__(self, window: int = 2, stride: int = 1, padding: bool = False):
        self.k = window
        self.s = stride
        self.pad = 1 if padding else 0

    def out_shape(self, in_shape):
        c, h, w = in_shape
        return (c, (h - self.k + self.pad) // self.s + 1, (w - self.k + self.pad) // self.s + 1)

    def _padded(self, x):
        n, c, h, w = x.shape
        _, oh, ow = self.out_shape((c, h, w))
        more = [max(0, (o - 1) * self.s + self.k - side) for o, side in ((oh, h), (ow, w))]
        x = np.asarray(x, np.float64)
        return np.pad(x, ((0, 0), (0, 0), (0, more[0]), (0, more[1])), constant_values=-np.inf) if any(more) else x, oh, ow

    def _best(self, x):
        """Window maxima and the row-major offset of each window's first maximum.

        The first maximum of every row of a window comes first, then the first row that holds the
        largest of them. Padding cells (−inf) never win."""
        xp, oh, ow = self._padded(x)
        best, col = self._first_largest([xp[..., j : j + (ow - 1) * self.s + 1 : self.s] for j in range(self.k)])
        below = [slice(i, i + (oh - 1) * self.s + 1, self.s) for i in range(self.k)]
        best, row = self._first_largest([best[:, :, i] for i in below])
        arg = row * self.k
        for i, rows in enumerate(below):
            arg += (row == i) * col[:, :, rows]
        return best, arg, xp.shape, oh, ow

    @staticmethod
    def _first_largest(candidates):
        """The largest of equally shaped arrays, cell by cell, and the number of the first one that has it."""
        best, which = candidates[0], np.zeros(candidates[0].shape, np.int32)
        for i, other in enumerate(candidates[1:], 1):
            np.maximum(which, (other > best) * np.int32(i), out=which)
            best = np.maximum(best, other)
        return best, which

    def forward(self, x, p=None):
        best, arg, _, _, _ = self._best(x)
        return best, (x, arg)

    def route(self, x, dz, arg=None, last_wins=False):
        """Send each window's incoming gradient to its first maximum (row-major).

        Windows that share a maximum add up; with ``last_wins`` the last of them in row-major order
        replaces the others."""
        n, c, h, w = x.shape
        if arg is None:
            _, arg, _, _, _ = self._best(x)
        _, oh, ow = self.out_shape((c, h, w))
        hp, wp = max(h, (oh - 1) * self.s + self.k), max(w, (ow - 1) * self.s + self.k)
        rows = np.arange(oh)[None, None, :, None] * self.s + arg // self.k
        cols = np.arange(ow)[None, None, None, :] * self.s + arg % self.k
        planes = (np.arange(n)[:, None, None, None] * c + np.arange(c)[None, :, None, None]) * (hp * wp)
        target = (planes + rows * wp + cols).ravel()
        weights = np.broadcast_to(dz, arg.shape).astype(np.float64).ravel()
        if last_wins:
            dx = np.zeros(n * c * hp * wp)
            dx[target] = weights  # of repeated places, the last assignment stays
        else:
            dx = np.bincount(target, weights=weights, minlength=n * c * hp * wp)
        dx = dx.reshape(n, c, hp, wp)
        return dx[:, :, :h, :w]

    def backward(self, cache, dz, p=None, need_dx=True):
        return {}, self.route(cache[0], dz, cache[1])


class Flatten(Layer):
    def out_shape(self, in_shape):
        return (int(np.prod(in_shape)),)

    def forward(self, x, p=None):
        return x.reshape(len(x), -1), (x.shape,)

    def backward(self, cache, dz, p=None, need_dx=True):
        return {}, dz.reshape(cache[0])


class Network:
    """An ordered stack of layers, a loss (a name or a ``Loss``) and the input shape of one sample.

    Layer positions count every layer, so parameter-free layers (pool, flatten) take a
    position too, as in the saved checkpoints.
    """

    def __init__(self, layers, loss="mse", input_shape=(1,)):
        self.layers = list(layers)
        self.loss = resolve_loss(loss)
        self.input_shape = tuple(input_shape)

    def param_shapes(self) -> dict:
        shapes, shape = {}, self.input_shape
        for i, layer in enumerate(self.layers):
            for name, s in layer.param_shapes(shape).items():
                shapes[(i, name)] = tuple(int(v) for v in s)
            shape = layer.out_shape(shape)
        return shapes

    @cached_property
    def rows_at_once(self) -> int:
        """Rows that a pass takes together, so that its arrays stay small enough for the processor's cache."""
        most, shape = int(np.prod(self.input_shape)), self.input_shape
        for layer in self.layers:
            most, shape = max(most, layer.row_cells(shape)), layer.out_shape(shape)
        return min(2048, max(16, PASS_CELLS // most))

    def _p(self, params, i):
        return {"w": params.get((i, "w")), "b": params.get((i, "b"))}

    def forward(self, x, params, keep=False):
        if not keep and len(x) > self.rows_at_once:
            return np.concatenate([self.forward(x[a:b], params) for a, b in chunks(len(x), self.rows_at_once)])
        caches, a = [], x.reshape((len(x),) + self.input_shape)
        outs = []
        for i, layer in enumerate(self.layers):
            a, cache = layer.forward(a, self._p(params, i))
            caches.append(cache)
            outs.append(a)
        return (a, caches, outs) if keep else a

    def output_delta(self, p, y, z):
        return self.loss.before_activation(p, y, z, getattr(self.layers[-1], "act", None))

    def gradients(self, x, y, params):
        """Summed (not averaged) parameter gradients of some rows, and their output."""
        if len(x) > self.rows_at_once:
            total, outputs = {}, []
            for a, b in chunks(len(x), self.rows_at_once):
                grads, p = self.gradients(x[a:b], y[a:b], params)
                total = {key: total[key] + g for key, g in grads.items()} if total else grads
                outputs.append(p)
            return total, np.concatenate(outputs)
        p, caches, outs = self.forward(x, params, keep=True)
        grads = {}
        last_cache = caches[-1]
        dz = self.output_delta(p, y, last_cache[1])
        for i in range(len(self.layers) - 1, -1, -1):
            layer = self.layers[i]
            if i != len(self.layers) - 1 and getattr(layer, "act", None) is not None:
                z = caches[i][1]
                dz = dz * layer.act.derivative(z, outs[i])
            g, dx = layer.backward(caches[i], dz, self._p(params, i), need_dx=i > 0)
            for name, v in g.items():
                grads[(i, name)] = v
            dz = dx
        return grads, p

    def loss_sum(self, p, y):
        """Σ over cells of the loss terms; divide by rows·outputs for the reported loss."""
        return float(self.loss.terms(p, y).sum())

    def matches(self, p, y) -> int:
        """Rows counted right: argmax agreement for several outputs, binarized equality for one."""
        return int(Accuracy().counts(p, y)[0])
