"""Incremental refresh of the recovery mart from later batches of records.

The landed trips and vaccination tables are partitioned by month. A batch is
merged into them with the load jobs' rules (latest publication wins), and the
counties whose landed rows changed are noted. Their mart rows alone are computed
anew and stored in a folder of the batch; a county's rows are those of the
latest batch that has it. Everything a county's mart rows depend on is keyed
by that county, so this is exact.

Each step is idempotent: a stop after any step and a rerun of the batch give
the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from travelpanel.operators import dimensions as dims
from travelpanel.operators import trips as trip_ops
from travelpanel.operators import vaccination as vax_ops
from travelpanel.operators.versions import latest_per_key
from travelpanel.plans import loads
from travelpanel.plans.mart import MART_COLUMNS, build_mart
from travelpanel.sources.raw import read_raw
from travelpanel.sources.schemas import TRIP_RECORDS, VACCINATION_RECORDS
from travelpanel.streaming.merge import exists, merge_partitions, month_of_date, read_or_empty

LANDED_TRIPS_SCHEMA = T.StructType(
    [f for f in TRIP_RECORDS.fields if f.name != "level"] + [T.StructField("month", T.StringType())]
)
LANDED_VAX_SCHEMA = T.StructType(VACCINATION_RECORDS.fields + [T.StructField("month", T.StringType())])


def paths(storage: str) -> dict[str, str]:
    return {
        "trips": f"{storage}/landed/trips_by_month",
        "vaccination": f"{storage}/landed/vaccination_by_month",
        "quarantine": f"{storage}/quarantine/trip_records",
        "changed": f"{storage}/changed_counties",
        "mart": f"{storage}/mart/recovery_by_batch",
        "weather": f"{storage}/landed/weather",
    }


def merge_batch(spark: SparkSession, trips: DataFrame, vaccination: DataFrame, storage: str, batch_id: int) -> DataFrame:
    """Merge one batch into the landed tables; return the ``county_fips`` of counties whose landed rows it changed.

    Changes are noted before a table is replaced, and once only, since a table that already holds the batch shows none.
    """
    p = paths(storage)

    def note(table: str, key: str):
        target = f"{p['changed']}/{table}/batch={batch_id}"

        def run(current: DataFrame, merged: DataFrame) -> None:
            if not exists(spark, f"{target}/_SUCCESS"):
                merged.subtract(current.select(*merged.columns)).select(F.col(key).alias("county_fips")).distinct().write.mode("overwrite").parquet(target)

        return run

    valid, quarantine = trip_ops.split_valid_trips(trips)
    quarantine.write.mode("overwrite").parquet(f"{p['quarantine']}/batch={batch_id}")
    new_trips = trip_ops.current_trips(valid).withColumn("month", month_of_date("date"))
    merge_partitions(
        spark, p["trips"], new_trips, "month",
        lambda rows: latest_per_key(rows, ["county_fips", "date"]), batch_id, note("trips", "county_fips"),
    )
    new_vax = vaccination.where(vax_ops.is_month_start("date")).withColumn("month", month_of_date("date"))
    merge_partitions(spark, p["vaccination"], new_vax, "month", vax_ops.current_vaccination, batch_id, note("vaccination", "fips"))
    noted = [f"{p['changed']}/{table}/batch={batch_id}" for table in ("trips", "vaccination")]
    return spark.read.schema("county_fips string").parquet(*noted).distinct()


def refresh_counties(spark: SparkSession, raw_dir: str, storage: str, counties: DataFrame, batch_id: int) -> None:
    """Compute the mart rows of the given counties anew and store them as the batch's.

    All tables are cut down to these counties before they are joined.
    """
    p = paths(storage)
    wanted = counties.withColumnRenamed("county_fips", "_county")

    def of_counties(df: DataFrame, key: str) -> DataFrame:
        return df.join(wanted, df[key].eqNullSafe(F.col("_county")), "left_semi")

    mart = build_mart(
        clean=trip_ops.clean_trips(of_counties(read_or_empty(spark, p["trips"], LANDED_TRIPS_SCHEMA), "county_fips")),
        vaccination=of_counties(read_or_empty(spark, p["vaccination"], LANDED_VAX_SCHEMA), "fips"),
        census=dims.clean_census(read_raw(spark, raw_dir, "census_estimates")),
        elections=dims.clean_elections(read_raw(spark, raw_dir, "election_returns")),
        urban=dims.urban_labels(read_raw(spark, raw_dir, "urban_rural_codes")),
        weather=of_counties(spark.read.parquet(p["weather"]), "fips"),
    )
    mart.write.mode("overwrite").parquet(f"{p['mart']}/batch={batch_id}")


def stored_mart(spark: SparkSession, storage: str) -> DataFrame:
    """The mart rows of every county from the latest batch that changed it."""
    rows = spark.read.parquet(paths(storage)["mart"])
    latest = rows.groupBy(F.col("county_fips").alias("_county")).agg(F.max("batch").alias("_batch"))
    same = rows["county_fips"].eqNullSafe(F.col("_county")) & (rows["batch"] == F.col("_batch"))
    return rows.join(latest, same, "left_semi").select(*MART_COLUMNS)


def recovery_mart_incremental(
    spark: SparkSession,
    raw_dir: str,
    batches: Sequence[tuple[DataFrame, DataFrame]],
    storage: str,
) -> DataFrame:
    """Build the mart from the first batch and refresh it with each later one.

    ``batches`` are ``(trip_records, vaccination_records)`` pairs in arrival
    order; the static extracts and weather files come from ``raw_dir``.
    Returns the stored mart after the last batch.
    """
    loads.land_weather(spark, raw_dir, storage)
    for batch_id, (trips, vaccination) in enumerate(batches):
        counties = merge_batch(spark, trips, vaccination, storage, batch_id)
        refresh_counties(spark, raw_dir, storage, counties, batch_id)
    return stored_mart(spark, storage)
