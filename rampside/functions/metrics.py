"""Error metrics, each defined by a per-row expression and an aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rampside.functions.values import as_column


@dataclass(frozen=True)
class Metric:
    """A metric that aggregates the per-row `term(truth, prediction)`, ignoring null terms."""

    term: Callable[[Column, Column], Column]
    combine: Literal["mean", "root_mean", "median"] = "mean"

    def only(self, condition: Column) -> Metric:
        """Return a copy of this metric restricted to rows matching `condition`."""
        return replace(self, term=lambda y, p: F.when(condition, self.term(y, p)))

    def aggregate(self, terms: Column | str) -> Column:
        """Aggregate a column of per-row terms, for use in `agg`."""
        if self.combine == "median":
            raise ValueError(
                "an exact median is no single aggregate; use ml.reports.evaluate"
            )
        mean = F.avg(terms)
        return F.sqrt(mean) if self.combine == "root_mean" else mean

    def __call__(self, truth: Column | str, prediction: Column | str) -> Column:
        """Return the metric as an aggregate expression."""
        return self.aggregate(self.term(as_column(truth), as_column(prediction)))


def tilted_loss(quantile: float = 0.2) -> Metric:
    """Build the pinball loss, which is minimized by predicting that quantile of the target."""
    return Metric(lambda y, p: F.greatest((y - p) * quantile, (y - p) * (quantile - 1)))


def percent_within(seconds: Column | float = 1) -> Metric:
    """Measure the percentage of rows with absolute error < `seconds`, at microsecond precision."""
    return Metric(
        lambda y, p: F.when(
            F.rint(F.abs(y - p) * 1e6) / 1e6 < seconds, 100.0
        ).otherwise(0.0)
    )


def _percentage_error(truth: Column, prediction: Column) -> Column:
    return F.abs(F.try_divide(truth - prediction, truth)) * 100


mean_absolute_error = Metric(lambda y, p: F.abs(y - p))
mean_absolute_percentage_error = Metric(_percentage_error)
median_absolute_percentage_error = Metric(_percentage_error, "median")
rmse = Metric(lambda y, p: F.pow(y - p, 2), "root_mean")
fraction_less_than_actual = Metric(lambda y, p: F.when(p < y, 1.0).otherwise(0.0))

METRICS = {
    "mean_absolute_error": mean_absolute_error,
    "rmse": rmse,
    "mean_absolute_percentage_error": mean_absolute_percentage_error,
    "median_absolute_percentage_error": median_absolute_percentage_error,
    "percent_within_n": percent_within(),
    "tilted_loss": tilted_loss(),
    "fraction_less_than_actual": fraction_less_than_actual,
}


def get_metrics_by_name(names: Iterable[str]) -> dict[str, Metric]:
    """Look up metrics by name, raising `ValueError` for unknown names."""
    names = list(names)
    if unknown := [name for name in names if name not in METRICS]:
        raise ValueError(f"unknown metrics {unknown}; choose from {sorted(METRICS)}")
    return {name: METRICS[name] for name in names}
