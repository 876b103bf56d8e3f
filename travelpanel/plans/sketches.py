"""Stored monthly summaries of county recovery, from which longer periods and larger areas follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelpanel.functions.columns import as_date
from travelpanel.plans.reports import baseline_rows
from travelpanel.session import job_storage

#: Larger values give larger, more exact summaries: 800 keeps ranks within about 0.4% in a few kilobytes.
SUMMARY_SIZE = 800


def store_summaries(rows: DataFrame, path: str, size: int = SUMMARY_SIZE) -> None:
    """Store one quantile summary of ``ratio`` for each ``date`` and ``state_code``; only the months of ``rows`` are replaced.

    Rows are summed up where they lie, so an exchange carries summaries only.
    """
    monthly = rows.where("ratio is not null").groupBy("date", "state_code").agg(F.kll_sketch_agg_double("ratio", size).alias("summary"))
    # A null state would become a folder of another name, so only the date makes folders.
    monthly.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def quarterly_percentiles(summaries: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """Count and percentiles of each quarter, by state and for all, merged from stored monthly summaries."""
    quarter = F.date_format(F.trunc(as_date(F.col("date").cast("string")), "quarter"), "yyyy-MM-dd")
    merged = F.kll_merge_agg_double("summary", size).alias("summary")
    states = summaries.groupBy(quarter.alias("quarter"), "state_code").agg(merged)
    whole = states.groupBy("quarter").agg(merged)
    both = states.select("quarter", F.lit(False).alias("national"), "state_code", "summary").union(
        whole.select("quarter", F.lit(True), F.lit(None).cast("string"), "summary")
    )
    shares = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    found = [F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in shares.items()]
    return both.select("quarter", "national", "state_code", F.kll_sketch_get_n_double("summary").alias("n"), *found)


def recovery_sketches(spark: SparkSession, raw_dir: str, storage: str | None = None) -> DataFrame:
    """Percentiles of county recovery by quarter, computed from stored monthly summaries alone."""
    path = f"{storage or job_storage(spark, raw_dir, 'recovery_sketches')}/summaries/recovery"
    store_summaries(baseline_rows(spark, raw_dir), path)
    stored = spark.read.schema("state_code string, summary binary, date string").parquet(path)
    return quarterly_percentiles(stored)
