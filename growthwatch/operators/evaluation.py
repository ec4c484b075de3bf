"""Compare current totals with their baselines and generate alerts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.functions.growth import growth, outcome, meets_growth_threshold
from growthwatch.operators.joins import lookup
from growthwatch.operators.snapshots import HISTORY_KEY
from growthwatch.settings import Run


class BaselineRule(StrEnum):
    """The snapshot against which growth is measured."""

    FIRST = "first"
    PREVIOUS = "previous"

    @property
    def base(self) -> Column:
        return F.col(f"{self.value}_total")

    @property
    def growth(self) -> Column:
        return F.col(f"growth_{self.value}")

    def fires(self, threshold: Decimal) -> Column:
        return meets_growth_threshold("current_total", self.base, threshold)


def with_baselines(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `first_total`, `previous_total` and `previous_ts` by joining to `baselines` on metric and tax id.

    Companies that share a tax id get the same baseline. `previous_ts` is null only when there is no history.
    """
    baseline_lookup = baselines.select(
        *HISTORY_KEY,
        "first_total",
        F.col("latest_total").alias("previous_total"),
        F.col("latest_ts").alias("previous_ts"),
    )
    return lookup(df, baseline_lookup, HISTORY_KEY)


def evaluate(totals: DataFrame, baselines: DataFrame, run: Run) -> DataFrame:
    """Add baselines, growth against each baseline and `outcome` to every total, including those of new companies."""
    return with_baselines(totals, baselines).withColumns(
        {
            "growth_first": growth("current_total", "first_total"),
            "growth_previous": growth("current_total", "previous_total"),
            "outcome": outcome(F.col("previous_ts").isNotNull(), run.threshold),
        }
    )


def alerts(
    evaluation: DataFrame,
    threshold: Decimal,
    rules: Sequence[BaselineRule] = (BaselineRule.PREVIOUS,),
) -> DataFrame:
    """Return one row per evaluated total and triggered rule, with its `alert_type`, `base_total` and `growth`."""
    rule_results = [
        F.struct(
            F.lit(rule.value).alias("alert_type"),
            rule.base.alias("base_total"),
            rule.growth.alias("growth"),
            rule.fires(threshold).alias("_fires"),
        )
        for rule in rules
    ]
    return (
        evaluation.select("*", F.inline(F.array(*rule_results)))
        .filter("_fires")
        .drop("_fires")
    )
