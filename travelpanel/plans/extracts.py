"""Extract-level jobs: predicate-at-source reads, capped reads, JSON record files
and the partitioned mart store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from travelpanel.plans import mart as mart_plans
from travelpanel.session import job_storage, materialize
from travelpanel.sources import raw as raw_sources
from travelpanel.sources.schemas import TRIP_RECORDS

STATE_TRIPS_PREDICATE = "level = 'State' AND state_fips = '01'"
CAP_ORDER = ("date", "fips", "recip_state", "published_at", "series_complete_yes")


def filtered_extract(
    spark: SparkSession,
    raw_dir: str,
    predicate: str = STATE_TRIPS_PREDICATE,
    table: str = "trip_records",
) -> DataFrame:
    """Raw records satisfying a caller's SQL predicate, applied at the source.

    The default keeps the state-level travel records of state ``01``; both
    equalities reach the Parquet scan as pushed filters.
    """
    return raw_sources.filtered_extract(spark, raw_dir, table, predicate)


def capped_extract(
    spark: SparkSession,
    raw_dir: str,
    n: int = 10000,
    order: Sequence[str] = CAP_ORDER,
) -> DataFrame:
    """At most ``n`` vaccination records in a stated order, an opt-in row cap."""
    df = raw_sources.read_raw(spark, raw_dir, "vaccination_records").select(
        *order, "series_complete_pop_pct"
    )
    return raw_sources.capped(df, n, order)


def trip_records_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Trip records delivered as JSON Lines files, under the raw extract's schema."""
    return raw_sources.read_json_records(spark, path, TRIP_RECORDS)


def store_partitioned(mart: DataFrame, path: str) -> None:
    """Write mart rows partitioned by year and state, replacing only those partitions.

    A rebalance on the partition columns lets adaptive execution split a
    large state-year over several tasks and merge small ones, so files are
    neither tiny nor unbounded.
    """
    (
        mart.withColumn("year", F.substring("date", 1, 4))
        .hint("rebalance", "year", "state_code")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "state_code")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, mart_schema: T.StructType) -> DataFrame:
    """Read the partitioned mart back with its partition columns as text."""
    fields = [f for f in mart_schema.fields if f.name != "state_code"]
    schema = T.StructType(
        fields + [T.StructField("year", T.StringType()), T.StructField("state_code", T.StringType())]
    )
    return spark.read.schema(schema).parquet(path)


def written_partitions(stored: DataFrame, mart: DataFrame) -> DataFrame:
    """The stored rows of the partitions that ``mart`` has rows for."""
    own = mart.select(F.substring("date", 1, 4).alias("_year"), F.col("state_code").alias("_state")).distinct()
    same = (F.col("year") == F.col("_year")) & F.col("state_code").eqNullSafe(F.col("_state"))
    return stored.join(own, same, "left_semi")


def mart_partitioned_write(
    spark: SparkSession, raw_dir: str, storage: str | None = None
) -> DataFrame:
    """Store the recovery mart partitioned by year and state; report rows per partition.

    The comparisons are computed over all years before rows are split into
    partitions, so a reader of one year sees the same lag values. Partitions
    that an earlier delivery left and this one lacks are not reported.
    """
    root = storage or job_storage(spark, raw_dir, "mart_partitioned_write")
    mart = mart_plans.recovery_mart(spark, raw_dir, root)
    target = f"{root}/mart/recovery_by_year_state"
    store_partitioned(mart, target)
    stored = written_partitions(read_partitioned(spark, target, mart.schema), mart)
    return materialize(stored.groupBy("year", "state_code").agg(F.count(F.lit(1)).alias("rows")))
