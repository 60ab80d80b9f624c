"""Feature preparation as ``pyspark.ml`` stages: fit once, save, apply to any table.

>>> encoder = FeatureEncoder(columns=["age", "city", "plan"], oneHot=["city"], labels=["plan"])
>>> model = Pipeline(stages=[encoder]).fit(customers)
>>> model.write().overwrite().save("hdfs:///models/features")
>>> PipelineModel.load("hdfs:///models/features").transform(new_customers)
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomnet.operators import encoders as E


class _EncoderParams(Params):
    columns = Param(Params._dummy(), "columns", "input columns in the order of the features", TypeConverters.toListString)
    oneHot = Param(Params._dummy(), "oneHot", "columns that give one indicator per class", TypeConverters.toListString)
    labels = Param(Params._dummy(), "labels", "columns that are replaced by their class number", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "column of the scaled features", TypeConverters.toString)

    def _raw(self, classes: dict[str, list]) -> list[Column]:
        """One double column per feature, before scaling."""
        parts = []
        for c in self.getOrDefault("columns"):
            if c in self.getOrDefault("oneHot"):
                marks = E.one_hot(F.col(c), classes[c])
                parts += [marks[i] for i in range(len(classes[c]))]
            else:
                parts.append((E.label_code(F.col(c), classes[c]) if c in self.getOrDefault("labels") else F.col(c)).cast("double"))
        return parts


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns class lists, and the mean and sample deviation of every feature.

    Classes are sorted in their column's own order. A one-hot value that wasn't seen gives −1 in the first
    place, an unseen label and a null number give null, and a feature that never varies gives 0.
    """

    @keyword_only
    def __init__(self, *, columns=None, oneHot=None, labels=None, outputCol="features"):
        super().__init__()
        self._setDefault(oneHot=[], labels=[], outputCol="features")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        classes = {c: E.fit_classes(dataset, c) for c in [*self.getOrDefault("oneHot"), *self.getOrDefault("labels")]}
        raw = self._raw(classes)
        stats = E.scaler_fit(dataset.select(F.array(*raw).alias("raw")), "raw", len(raw)).orderBy("pos").collect()
        model = FeatureEncoderModel()
        self._copyValues(model)
        return model._set(fitted=json.dumps({"classes": classes, "means": [r["mean"] for r in stats], "deviations": [r["stddev"] for r in stats]}))


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the scaled features to a table; a projection without any shuffle."""

    fitted = Param(Params._dummy(), "fitted", "class lists and scaler statistics as JSON", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(oneHot=[], labels=[], outputCol="features")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = json.loads(self.getOrDefault("fitted"))
        scaled = E.standard_scale(F.array(*self._raw(fitted["classes"])), fitted["means"], fitted["deviations"])
        return dataset.withColumn(self.getOrDefault("outputCol"), scaled)
