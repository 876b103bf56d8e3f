"""Travel recovery: summed trips over their summed pre-pandemic baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelpanel.functions.columns import ratio_of_sums


def recovery_rows(baseline_rows: DataFrame) -> DataFrame:
    """Rows that enter a recovery figure: trips and baseline both present."""
    return baseline_rows.where(F.col("trips").isNotNull() & F.col("baseline").isNotNull())


def recovery(baseline_rows: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Recovery per date and group: ``sum(trips) / sum(baseline)`` and the rows counted.

    It divides sums rather than averaging ratios, so large counties weigh more.
    A NULL group value is a group of its own. The sums are combined map-side
    before the exchange, so a date or group holding most rows stays cheap.
    """
    return (
        recovery_rows(baseline_rows)
        .groupBy("date", *by)
        .agg(
            ratio_of_sums(F.col("trips"), F.col("baseline")).alias("recovery"),
            F.count(F.lit(1)).alias("counties"),
        )
    )
