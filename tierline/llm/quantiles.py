"""A mergeable quantile sketch with a relative error bound (DDSketch: Masson, Rim and Lee, 2019), stored as rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, when


@dataclass(frozen=True)
class QuantileSketch:
    """A histogram with logarithmic bins, stored as rows of grouping keys, ``bin`` and ``count``.

    Quantiles have a relative error of at most ``accuracy``; values below ``smallest`` are treated as zero.
    Merging sums counts, so it is exact and order-independent, and task retries cannot change a threshold.
    By default, values up to a billion need fewer than 2,000 bins, regardless of row count.
    """

    accuracy: float = 0.01
    smallest: float = 1e-6

    @property
    def _growth(self) -> float:
        return (1 + self.accuracy) / (1 - self.accuracy)

    def of(self, df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
        """Build one sketch per key from a column of non-negative values. Nulls are ignored."""
        log_index = floor(
            log(col(value_column) / self.smallest) / math.log(self._growth)
        )
        bin_index = when(col(value_column) >= self.smallest, log_index).otherwise(-1)
        return (
            df.filter(col(value_column).isNotNull())
            .groupBy(*keys, bin_index.alias("bin"))
            .count()
        )

    def merge(self, sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge sketches that share the same ``keys``."""
        return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))

    def quantiles(
        self, sketches: DataFrame, keys: Sequence[str], **probabilities: float
    ) -> DataFrame:
        """Return each key's ``count`` and, per named probability, the smallest value whose CDF reaches it."""
        window = Window.partitionBy(*keys)
        cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
        bin_value = self.smallest * F.pow(self._growth, "bin") * (1 + self.accuracy)
        with_cdf = sketches.withColumns(
            {"reached": cdf, "value": when(col("bin") >= 0, bin_value).otherwise(0.0)}
        )
        quantile_columns = (
            F.min(when(col("reached") >= p, col("value"))).alias(name)
            for name, p in probabilities.items()
        )
        return with_cdf.groupBy(*keys).agg(
            F.sum("count").alias("count"), *quantile_columns
        )
