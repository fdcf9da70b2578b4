"""Fitted preprocessing stages as ``pyspark.ml`` estimators.

``PopulationScaler`` standardises columns in place with the population
standard deviation (a constant column divides by 1). MLlib's
``StandardScaler`` uses the sample deviation and works on vectors, so it
does not fit here. Fitting is one aggregate pass; the fitted means and
scales are ordinary params, so the model saves and loads with the rest of
a ``PipelineModel``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _ScalerParams(HasInputCols):
    means = Param(Params._dummy(), "means", "fitted column means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted population deviations (0 read as 1)",
                   TypeConverters.toListFloat)


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            # NaN (the square root of a negative amount) is skipped like null
            v = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
            aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
        row = dataset.agg(*aggs).first()
        means = [float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in cols]
        scales = [float(row[f"s_{c}"]) if row[f"s_{c}"] not in (None, 0.0) else 1.0 for c in cols]
        return PopulationScalerModel(inputCols=cols, means=means, scales=scales)


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, means=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        means, scales = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        return dataset.withColumns({
            c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            for c, m, s in zip(cols, means, scales)})

    def stats(self) -> dict[str, tuple[float, float]]:
        return {c: (m, s) for c, m, s in zip(self.getInputCols(), self.getOrDefault(self.means),
                                              self.getOrDefault(self.scales))}


class FillMissing(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replace null and NaN in the given columns by a constant (0 by
    default: the mean of a standardised column). Tree learners in MLlib
    reject NaN features, e.g. the log of an amount at or below -1."""

    value = Param(Params._dummy(), "value", "replacement value", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, value=0.0):
        super().__init__()
        self._setDefault(value=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        v = F.lit(float(self.getOrDefault(self.value)))
        return dataset.withColumns({
            c: F.coalesce(F.nanvl(F.col(c).cast("double"), v), v) for c in self.getInputCols()})
