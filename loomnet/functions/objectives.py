"""Losses and metrics that drive and judge training, as NumPy rules over a chunk of rows.

Users subclass ``Loss`` or ``Metric`` to put their own into a training run; instances are pickled
to the executors. Every value is a sum over rows, so chunks, tasks and machines add up.
"""

from __future__ import annotations

import numpy as np

LN_FLOOR = 1e-15


def floored_ln(p: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(p, LN_FLOOR))


class Loss:
    """``terms``: the loss of every output cell; ``gradient``: its derivative by the output."""

    name = "custom"
    natural = None  # the activation before which the gradient is just output minus target

    def terms(self, p: np.ndarray, y: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def gradient(self, p: np.ndarray, y: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def before_activation(self, p: np.ndarray, y: np.ndarray, z: np.ndarray, act) -> np.ndarray:
        """The gradient by the last layer's ``z``; override it where a closed form is safer."""
        if act is None:
            return self.gradient(p, y)
        return p - y if act.name == self.natural else self.gradient(p, y) * act.derivative(z, p)


class SquaredError(Loss):
    """(y − p)²; its gradient is that of half of it, so that rates carry over from other losses."""

    name, natural = "mse", "linear"

    def terms(self, p, y):
        return (y - p) ** 2

    def gradient(self, p, y):
        return p - y


class CrossEntropy(Loss):
    name, natural = "ce", "softmax"

    def terms(self, p, y):
        return -y * floored_ln(p)

    def gradient(self, p, y):
        return -y / np.maximum(p, LN_FLOOR)


class BinaryCrossEntropy(Loss):
    """Binary cross-entropy in which a row of the positive class counts ``weight`` times."""

    name, natural = "bce", None

    def __init__(self, weight: float = 1.0):
        self.weight = weight

    def terms(self, p, y):
        return -(self.weight * y * floored_ln(p) + (1 - y) * floored_ln(1 - p))

    def gradient(self, p, y):
        return ((1 - y) * p - self.weight * y * (1 - p)) / np.maximum(p * (1 - p), LN_FLOOR)

    def before_activation(self, p, y, z, act):
        if act is not None and act.name == "sigmoid":
            return (1 - y) * p - self.weight * y * (1 - p)
        return super().before_activation(p, y, z, act)


LOSSES = {loss.name: loss for loss in (SquaredError, CrossEntropy, BinaryCrossEntropy)}


def resolve_loss(loss: str | Loss) -> Loss:
    """A loss by name, or the user's own; an unknown name raises."""
    if isinstance(loss, Loss):
        return loss
    if loss not in LOSSES:
        raise ValueError(f"unknown loss {loss!r}: expected one of {sorted(LOSSES)} or a Loss")
    return LOSSES[loss]()


class Metric:
    """``counts``: sums over a chunk of rows; ``result``: the metric from the sums over all rows."""

    name = "custom"

    def counts(self, p: np.ndarray, y: np.ndarray) -> list[float]:
        raise NotImplementedError

    def result(self, counts: np.ndarray) -> float | None:
        """By default the first sum over the second; None if that is zero."""
        return float(counts[0] / counts[1]) if counts[1] else None


def decided(p: np.ndarray) -> np.ndarray:
    """Outputs strictly above one half; NaN is not."""
    return p > 0.5


class Accuracy(Metric):
    """Share of rows whose largest output is the target's, or whose one output falls on its side of 1/2."""

    name = "accuracy"

    def counts(self, p, y):
        right = p.argmax(axis=1) == y.argmax(axis=1) if p.shape[1] > 1 else (decided(p).astype(float) == y).all(axis=1)
        return [right.sum(), len(y)]


class Precision(Metric):
    """Share of the rows predicted positive that are."""

    name = "precision"

    def counts(self, p, y):
        return [(decided(p) & (y == 1)).sum(), decided(p).sum()]


class Recall(Metric):
    """Share of the positive rows that are predicted so."""

    name = "recall"

    def counts(self, p, y):
        return [(decided(p) & (y == 1)).sum(), (y == 1).sum()]
