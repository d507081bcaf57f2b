"""A fitted encoder of table rows into model inputs, which can be saved, loaded and put into a pipeline."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators import transforms as T

RARE = "RARE"


class _Inputs(Params):
    """Parameters shared by the encoder and its fitted form."""

    numbers = Param(Params._dummy(), "numbers", "numeric columns", TypeConverters.toListString)
    categories = Param(Params._dummy(), "categories", "text columns", TypeConverters.toListString)


class RowEncoder(Estimator, _Inputs, DefaultParamsReadable, DefaultParamsWritable):
    """Learns to fill and scale numbers and to turn categories into 0/1 flags.

    Missing numbers become the median; then the median is taken off and the interquartile range divided
    out (1 if it is 0). Categories with less than ``rareShare`` of the rows, and later ones never seen,
    become RARE. Each value that the training rows then have gets a flag, in code-point order; of
    exactly two values only the second does.
    """

    rareShare = Param(Params._dummy(), "rareShare", "least share of rows of a category", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, numbers=None, categories=None, rareShare=0.01):
        super().__init__()
        self._setDefault(numbers=[], categories=[], rareShare=0.01)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, train: DataFrame) -> "RowEncoderModel":
        numbers, categories = self.getOrDefault("numbers"), self.getOrDefault("categories")
        medians = {c: v if v is not None else 0.0 for c, v in T.fit_medians(train, numbers).items()} if numbers else {}
        scales = T.fit_robust(T.fill_with(train, medians, cast="double"), numbers) if numbers else {}
        kept, flags = {}, {}
        for c in categories:
            kept[c] = sorted(T.fit_kept_categories(train, c, self.getOrDefault("rareShare")))
            rest = train.filter(F.col(c).isNull() | ~F.col(c).isin(kept[c])).limit(1).count()
            values = sorted({*kept[c], *([RARE] if rest else [])})
            flags[c] = values[1:] if len(values) == 2 else values
        return RowEncoderModel()._set(numbers=numbers, categories=categories, state={
            "medians": medians, "scales": {c: list(v) for c, v in scales.items()}, "kept": kept, "flags": flags})


class RowEncoderModel(Model, _Inputs, DefaultParamsReadable, DefaultParamsWritable):
    """Applies what :class:`RowEncoder` learnt; see there.

    Numbers are replaced in place. A category ``c`` gives ``c_flag``, the place of its flag or null, which is
    all a wide vocabulary needs, and ``c_flags``, the whole array of zeros with at most one 1.
    """

    state = Param(Params._dummy(), "state", "fitted medians, scales, kept categories and flags", TypeConverters.identity)

    def feature_names(self) -> list[str]:
        """Names of all encoded inputs in their order."""
        flags = self.getOrDefault("state")["flags"]
        return [*self.getOrDefault("numbers"), *[f"{c}={v}" for c in self.getOrDefault("categories") for v in flags[c]]]

    def _transform(self, df: DataFrame) -> DataFrame:
        state = self.getOrDefault("state")
        if state["medians"]:
            df = T.robust_scale(T.fill_with(df, state["medians"], cast="double"), state["scales"])
        for c in self.getOrDefault("categories"):
            values = F.array(*[F.lit(v) for v in state["flags"][c]]).cast("array<string>")
            value = F.when(F.col(c).isin(state["kept"][c]), F.col(c)).otherwise(F.lit(RARE))
            df = df.withColumn(f"{c}_flag", F.nullif(F.array_position(values, value), F.lit(0)).cast("int") - 1)
            df = df.withColumn(f"{c}_flags", F.transform(
                values, lambda v, i: F.coalesce((i == F.col(f"{c}_flag")).cast("int"), F.lit(0))))
        return df
