"""How much a trained network relies on each group of its inputs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loomnet.operators.gradients import TENSOR_ROWS, sum_tensors, tensor_rows
from loomnet.operators.synchronous import blocks


def losses_without(samples: DataFrame, network, params: dict, groups: Sequence[Sequence[int]], neutral: float = 0.0) -> tuple[float | None, list[float | None]]:
    """The mean loss as it is, and with each group of input positions set to ``neutral``.

    One pass over the samples (from ``pack_samples``) scores every altered copy. Without rows, all are None.
    """
    shared = samples.sparkSession.sparkContext.broadcast(params)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(groups) + 2)
        for _, x, y in blocks(batches):
            total[0] += len(x)
            for i, positions in enumerate([[], *groups]):
                changed = x.copy()
                changed[:, list(positions)] = neutral
                total[i + 1] += network.loss_sum(network.forward(changed, shared.value), y) / y.shape[1]
        yield tensor_rows({(0, "loss"): total})

    n, *losses = sum_tensors(samples.mapInArrow(run, TENSOR_ROWS)).get((0, "loss"), np.zeros(len(groups) + 2)).tolist()
    base, *changed = [x / n if n else None for x in losses]
    return base, changed
