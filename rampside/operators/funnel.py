"""Sequences of named filters, with row retention counts for each step."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FilterFunnel:
    """Named SQL predicates, applied in order. A predicate that evaluates to null drops the row."""

    def __init__(self, **steps: str):
        self.steps = steps

    def then(self, **steps: str) -> FilterFunnel:
        """Return a new funnel with `steps` appended."""
        return FilterFunnel(**self.steps, **steps)

    @property
    def condition(self) -> str:
        """The SQL predicate that combines all steps with AND."""
        return (
            " AND ".join(f"({predicate})" for predicate in self.steps.values())
            or "true"
        )

    def counts(self) -> list[str]:
        """Return SQL aggregates counting the input rows and the rows remaining after each step."""
        cumulative_conditions = accumulate(
            self.steps.values(), "{} AND ({})".format, initial="true"
        )
        return [f"count_if({condition})" for condition in cumulative_conditions]


def compute_retention(
    df: DataFrame, keys: Sequence[str], funnels: Mapping[str, FilterFunnel]
) -> DataFrame:
    """Compute rows in, rows out and percent kept per group, funnel (`job_name`) and step.

    All funnels are evaluated in a single pass.
    """
    step_exprs = [
        f"struct('{job_name}' AS job_name, {step_number} AS step_number, '{step_name}' AS step_name,"
        f" {rows_in} AS rows_in, {rows_out} AS rows_out)"
        for job_name, funnel in funnels.items()
        for step_number, (step_name, (rows_in, rows_out)) in enumerate(
            zip(funnel.steps, pairwise(funnel.counts())), start=1
        )
    ]
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"array({', '.join(step_exprs)}) AS steps"))
        .select(*keys, F.inline("steps"))
        .withColumn("percent_kept", F.expr("try_divide(100 * rows_out, rows_in)"))
    )
