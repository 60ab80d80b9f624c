"""Activation functions and their derivatives, as Column expressions and NumPy kernels.

The Column forms run inside Spark SQL on array columns; the NumPy forms run inside Arrow
batch functions during training and scoring. Both follow the same rules: ReLU's
derivative is 1 at zero, leaky ReLU uses slope 0.01 below zero, and the sigmoid's
derivative is s·(1 − s), which cannot overflow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAK = 0.01


def _null_safe(x: Column, value: Column) -> Column:
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(value)


def column_forms():
    """{name: (value(x), derivative(x))} over double Columns; NULL stays NULL."""
    one = F.lit(1.0)

    def sig(x):
        return one / (one + F.exp(-x))

    return {
        "linear": (lambda x: x, lambda x: _null_safe(x, one)),
        "relu": (
            lambda x: _null_safe(x, F.when(x < F.lit(0.0), F.lit(0.0)).otherwise(x)),
            lambda x: _null_safe(x, F.when(x < F.lit(0.0), F.lit(0.0)).otherwise(one)),
        ),
        "leaky_relu": (
            lambda x: _null_safe(x, F.when(x < F.lit(0.0), F.lit(LEAK) * x).otherwise(x)),
            lambda x: _null_safe(x, F.when(x < F.lit(0.0), F.lit(LEAK)).otherwise(one)),
        ),
        "sigmoid": (lambda x: sig(x), lambda x: sig(x) * (one - sig(x))),
    }


class Activation:
    """A NumPy activation: ``apply(z)`` and ``derivative(z, a)``.

    Users subclass this to put their own function into a network; instances are pickled
    to the executors with the network.
    """

    name = "custom"

    def apply(self, z: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def derivative(self, z: np.ndarray, a: np.ndarray) -> np.ndarray:
        raise NotImplementedError


class Linear(Activation):
    name = "linear"

    def apply(self, z):
        return z

    def derivative(self, z, a):
        return np.ones_like(z)


class Relu(Activation):
    name = "relu"

    def apply(self, z):
        return np.maximum(z, 0.0)

    def derivative(self, z, a):
        return (~(z < 0)).astype(np.float64)


class LeakyRelu(Activation):
    name = "leaky_relu"

    def apply(self, z):
        return np.maximum(z, LEAK * z)

    def derivative(self, z, a):
        return np.where(z < 0, LEAK, 1.0)


class Sigmoid(Activation):
    name = "sigmoid"

    def apply(self, z):
        return 0.5 * (1.0 + np.tanh(0.5 * z))

    def derivative(self, z, a):
        return a * (1.0 - a)


class Softmax(Activation):
    """Row softmax shifted by the row maximum; its derivative is the Jacobian diagonal."""

    name = "softmax"

    def apply(self, z):
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def derivative(self, z, a):
        return a * (1.0 - a)


BUILTIN = {c.name: c for c in (Linear, Relu, LeakyRelu, Sigmoid, Softmax)}


def resolve(act) -> Activation:
    if isinstance(act, Activation):
        return act
    return BUILTIN[act]()
