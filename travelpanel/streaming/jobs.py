"""Continuous landing and reporting jobs over Structured Streaming.

Each job reads a landing folder of Parquet files as a file stream under an
explicit schema, and handles every micro-batch in ``foreachBatch``: the batch
is merged into partition-scoped stored tables (see ``merge``), so progress
lives in the checkpoint and in the tables, and a restart after a stop at any
point resumes without losing or applying twice any record.

``run_until_caught_up`` runs a job with an ``availableNow`` trigger: it works
through everything in the landing folder in micro-batches and stops, which
suits scheduled runs; a long-running deployment uses a processing-time
trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from travelpanel.functions.columns import date_key, is_plain_decimal, strip_space
from travelpanel.operators import trips as trip_ops
from travelpanel.operators import vaccination as vax_ops
from travelpanel.operators import weather as weather_ops
from travelpanel.operators.recovery import recovery
from travelpanel.operators.seasonal import baseline_ratio
from travelpanel.operators.versions import latest_per_key
from travelpanel.sources.schemas import CLIMATE_LINES, TRIP_RECORDS, VACCINATION_RECORDS
from travelpanel.streaming.merge import (
    merge_partitions,
    month_of_date,
    read_or_empty,
    read_rows,
    replace_touched,
)

Handler = Callable[[DataFrame, int], None]

TIMELY_DAYS = 14
REVISION_ALERT_SHARE = 0.02


def file_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """A stream over the Parquet files of a landing folder (a glob is allowed).

    A micro-batch takes all waiting files, or ``max_files`` at most.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _cached(handler: Handler) -> Handler:
    """Run a batch handler over the batch cached once, since it reads the batch several times."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def run_until_caught_up(stream: DataFrame, handler: Handler, checkpoint: str) -> None:
    """Process everything available in micro-batches, then stop; failures are raised."""
    query = (
        stream.writeStream.foreachBatch(_cached(handler))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- travel records


def trip_tables(storage: str) -> dict[str, str]:
    return {
        "landed": f"{storage}/landed/trips_by_month",
        "quarantine": f"{storage}/quarantine/trip_records",
        "checkpoint": f"{storage}/_checkpoints/trips",
    }


def _merge_trips(batch: DataFrame, batch_id: int, storage: str) -> DataFrame:
    """Quarantine and merge one batch of trip records; return its current rows."""
    spark = batch.sparkSession
    paths = trip_tables(storage)
    valid, quarantine = trip_ops.split_valid_trips(batch)
    quarantine.write.mode("overwrite").parquet(f"{paths['quarantine']}/batch={batch_id}")
    incoming = trip_ops.current_trips(valid).withColumn("month", month_of_date("date"))
    merge_partitions(
        spark,
        paths["landed"],
        incoming,
        "month",
        lambda rows: latest_per_key(rows, ["county_fips", "date"]),
        batch_id,
    )
    return incoming


def landed_trip_stream_table(
    spark: SparkSession, storage: str, months_of_year: Sequence[str] | None = None
) -> DataFrame:
    """The landed trips kept current by the trip stream, in the load job's columns.

    With ``months_of_year`` (such as ``03``) only their partitions are read.
    """
    path = trip_tables(storage)["landed"]
    schema = T.StructType(
        [f for f in TRIP_RECORDS.fields if f.name != "level"] + [T.StructField("month", T.StringType())]
    )
    landed = read_or_empty(spark, path, schema)
    if months_of_year is not None:
        landed = landed.where(F.substring("month", 6, 2).isin(list(months_of_year)))
    return landed.select(*trip_ops.LANDED_TRIP_COLUMNS)


def land_trip_stream(spark: SparkSession, source: str, storage: str, max_files: int | None = None) -> DataFrame:
    """Land travel records as they arrive: current version per county and month.

    Malformed records go to ``quarantine/trip_records/batch=<id>``. A late
    older version never replaces a newer one, because the merge keeps the
    latest publication whatever the arrival order.
    """
    stream = file_stream(spark, source, TRIP_RECORDS, max_files)
    run_until_caught_up(
        stream,
        lambda batch, batch_id: _merge_trips(batch, batch_id, storage),
        trip_tables(storage)["checkpoint"],
    )
    return landed_trip_stream_table(spark, storage)


def recovery_tables(storage: str) -> dict[str, str]:
    return {
        "recovery": f"{storage}/reports/recovery_by_month_of_year",
        "checkpoint": f"{storage}/_checkpoints/recovery",
    }


def _refresh_recovery(batch: DataFrame, batch_id: int, storage: str) -> None:
    """Merge the batch, then recompute recovery for the months of year it touched.

    A changed 2019 row moves the baseline of every year's same month, so the
    unit of recomputation is the month of year; other months are untouched.
    """
    spark = batch.sparkSession
    incoming = _merge_trips(batch, batch_id, storage)
    touched = incoming.select(F.substring("date", 6, 2).alias("moy")).distinct()
    scope = landed_trip_stream_table(spark, storage, [r["moy"] for r in touched.collect()])  # twelve at most
    per_date = recovery(baseline_ratio(trip_ops.clean_trips(scope)))
    replace_touched(
        per_date.withColumn("moy", F.substring("date", 6, 2)),
        touched,
        recovery_tables(storage)["recovery"],
        "moy",
    )


def recovery_stream_monthly(spark: SparkSession, source: str, storage: str, max_files: int | None = None) -> DataFrame:
    """Keep monthly national travel recovery current as records and revisions arrive."""
    stream = file_stream(spark, source, TRIP_RECORDS, max_files)
    run_until_caught_up(
        stream,
        lambda batch, batch_id: _refresh_recovery(batch, batch_id, storage),
        recovery_tables(storage)["checkpoint"],
    )
    schema = T.StructType(
        [
            T.StructField("date", T.StringType()),
            T.StructField("recovery", T.DoubleType()),
            T.StructField("counties", T.LongType()),
            T.StructField("moy", T.StringType()),
        ]
    )
    return read_rows(spark, recovery_tables(storage)["recovery"], schema).drop("moy")


def alert_tables(storage: str) -> dict[str, str]:
    return {
        "versions": f"{storage}/landed/trip_versions",
        "alerts": f"{storage}/reports/trip_revision_alerts",
        "checkpoint": f"{storage}/_checkpoints/revision_alerts",
    }


VERSION_SCHEMA = T.StructType(
    [
        T.StructField("county_fips", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("trips", T.DoubleType()),
        T.StructField("month", T.StringType()),
        T.StructField("row_id", T.StringType()),
    ]
)


def revision_alerts(versions: DataFrame, share: float = REVISION_ALERT_SHARE) -> DataFrame:
    """Versions whose trips moved more than ``share`` from the preceding version.

    Records without a county code are versions of each other only if they share a ``row_id``.
    """
    w = Window.partitionBy("county_fips", "date", _row_without_county()).orderBy("published_at")
    paired = versions.select(
        "*",
        F.lag("published_at").over(w).alias("old_published"),
        F.lag("trips").over(w).alias("old_trips"),
    )
    moved = F.abs(F.col("trips") - F.col("old_trips")) > share * F.abs(F.col("old_trips"))
    return paired.where(F.col("old_published").isNotNull() & moved).select(
        "county_fips",
        "date",
        "old_published",
        F.col("published_at").alias("new_published"),
        "old_trips",
        F.col("trips").alias("new_trips"),
        "month",
    )


def _row_without_county() -> Column:
    return F.when(F.col("county_fips").isNull(), F.col("row_id"))


def _refresh_alerts(batch: DataFrame, batch_id: int, storage: str) -> None:
    spark = batch.sparkSession
    paths = alert_tables(storage)
    valid, _ = trip_ops.split_valid_trips(batch)
    trips_text = strip_space("trips")
    versions = valid.select(
        "county_fips",
        "date",
        "published_at",
        F.when(is_plain_decimal(trips_text), trips_text.cast("double")).alias("trips"),
        month_of_date("date").alias("month"),
        _row_without_county().alias("row_id"),
    )
    merge_partitions(
        spark,
        paths["versions"],
        versions,
        "month",
        lambda rows: rows.dropDuplicates(["county_fips", "date", "published_at", "row_id"]),
        batch_id,
    )
    touched = versions.select("month").distinct()
    stored = read_or_empty(spark, paths["versions"], VERSION_SCHEMA).join(touched, "month", "left_semi")
    replace_touched(revision_alerts(stored), touched, paths["alerts"], "month")


def trip_revision_alerts(spark: SparkSession, source: str, storage: str, max_files: int | None = None) -> DataFrame:
    """Alerts for republished travel records that move a county-month's trips by over 2%.

    Versions are kept per county-month; after each batch the alerts of the
    months it touched are recomputed and replaced, so a late version between
    two known ones revises the alerts and a replay never repeats one.
    """
    stream = file_stream(spark, source, TRIP_RECORDS, max_files)
    run_until_caught_up(
        stream,
        lambda batch, batch_id: _refresh_alerts(batch, batch_id, storage),
        alert_tables(storage)["checkpoint"],
    )
    schema = T.StructType(
        [
            T.StructField("county_fips", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("old_published", T.TimestampType()),
            T.StructField("new_published", T.TimestampType()),
            T.StructField("old_trips", T.DoubleType()),
            T.StructField("new_trips", T.DoubleType()),
            T.StructField("month", T.StringType()),
        ]
    )
    return read_rows(spark, alert_tables(storage)["alerts"], schema).drop("month")


# ---------------------------------------------------------------- vaccination records


def vaccination_tables(storage: str) -> dict[str, str]:
    return {
        "landed": f"{storage}/landed/vaccination_by_month",
        "checkpoint": f"{storage}/_checkpoints/vaccination",
        "timely": f"{storage}/landed/vaccination_timely",
        "late": f"{storage}/quarantine/vaccination_late",
        "totals": f"{storage}/reports/vaccination_timely_state_totals",
        "timely_checkpoint": f"{storage}/_checkpoints/vaccination_timely",
    }


def _merge_vaccination(batch: DataFrame, batch_id: int, storage: str) -> None:
    incoming = batch.where(vax_ops.is_month_start("date")).withColumn("month", month_of_date("date"))
    merge_partitions(
        batch.sparkSession,
        vaccination_tables(storage)["landed"],
        incoming,
        "month",
        vax_ops.current_vaccination,
        batch_id,
    )


def vaccination_stream_upsert(spark: SparkSession, source: str, storage: str, max_files: int | None = None) -> DataFrame:
    """Land first-of-month vaccination records as they arrive, upserting by day and county."""
    stream = file_stream(spark, source, VACCINATION_RECORDS, max_files)
    run_until_caught_up(
        stream,
        lambda batch, batch_id: _merge_vaccination(batch, batch_id, storage),
        vaccination_tables(storage)["checkpoint"],
    )
    schema = T.StructType(VACCINATION_RECORDS.fields + [T.StructField("month", T.StringType())])
    return read_or_empty(spark, vaccination_tables(storage)["landed"], schema).drop("month")


def is_timely(days: int = TIMELY_DAYS) -> Column:
    """Published at most ``days`` days after 00:00 UTC of the record's date."""
    day = F.to_date(date_key("date"))
    start = F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    return F.col("published_at") <= start + F.make_dt_interval(hours=F.lit(24 * days))


def _refresh_timely_totals(batch: DataFrame, batch_id: int, storage: str) -> None:
    spark = batch.sparkSession
    paths = vaccination_tables(storage)
    tagged = batch.withColumn("month", month_of_date("date")).withColumn("_timely", is_timely())
    late = tagged.where(~F.col("_timely")).drop("_timely")
    late.write.mode("overwrite").partitionBy("month").parquet(f"{paths['late']}/batch={batch_id}")
    timely = tagged.where(F.col("_timely")).drop("_timely")
    merge_partitions(spark, paths["timely"], timely, "month", vax_ops.current_vaccination, batch_id)
    touched = tagged.select("month").distinct()
    schema = T.StructType(VACCINATION_RECORDS.fields + [T.StructField("month", T.StringType())])
    current = read_or_empty(spark, paths["timely"], schema).join(touched, "month", "left_semi")
    late_schema = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    late_all = read_or_empty(spark, paths["late"], late_schema)
    late_counts = (
        late_all.join(touched, "month", "left_semi")
        .groupBy("recip_state", date_key("date").alias("date"))
        .agg(F.count(F.lit(1)).alias("late"))
    )
    totals = (
        current.groupBy("recip_state", date_key("date").alias("date"))
        .agg(F.sum(vax_ops.whole_number("series_complete_yes")).alias("series_total"))
        .join(late_counts, ["recip_state", "date"], "left")
        .select(
            "recip_state",
            "date",
            "series_total",
            F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
            F.substring("date", 1, 7).alias("month"),
        )
    )
    replace_touched(totals, touched, paths["totals"], "month")


def vaccination_timely_state_totals(
    spark: SparkSession, source: str, storage: str, max_files: int | None = None
) -> DataFrame:
    """Daily state totals from records published within two weeks of their date.

    Late records are set aside per batch in ``quarantine/vaccination_late``
    and counted next to the totals; the totals of the months a batch touched
    are recomputed and replaced.
    """
    stream = file_stream(spark, source, VACCINATION_RECORDS, max_files)
    paths = vaccination_tables(storage)
    run_until_caught_up(
        stream,
        lambda batch, batch_id: _refresh_timely_totals(batch, batch_id, storage),
        paths["timely_checkpoint"],
    )
    schema = T.StructType(
        [
            T.StructField("recip_state", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("series_total", T.LongType()),
            T.StructField("late", T.LongType()),
            T.StructField("month", T.StringType()),
        ]
    )
    return read_rows(spark, paths["totals"], schema).drop("month")


# ---------------------------------------------------------------- weather files


def climate_tables(storage: str) -> dict[str, str]:
    return {
        "lines": f"{storage}/landed/weather_lines",
        "weather": f"{storage}/landed/weather",
        "quarantine": f"{storage}/quarantine/climate_lines",
        "checkpoint": f"{storage}/_checkpoints/climate",
    }


LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("fips", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
        T.StructField("measure", T.StringType()),
    ]
)


def _refresh_weather(
    batch: DataFrame, batch_id: int, storage: str, files: Sequence[tuple[str, str]]
) -> None:
    spark = batch.sparkSession
    paths = climate_tables(storage)
    names = [name for name, _ in files]
    measures = [m for _, m in files]
    kept = batch.where(F.col("file_name").isin(names))
    labelled, rejected = weather_ops.label_lines(kept, dict(files))
    rejected.write.mode("overwrite").parquet(f"{paths['quarantine']}/batch={batch_id}")
    merge_partitions(
        spark,
        paths["lines"],
        labelled.select("fips", "year", "values", "measure"),
        "measure",
        lambda rows: rows.groupBy("measure", "fips", "year").agg(F.max("values").alias("values")),
        batch_id,
    )
    stored = read_or_empty(spark, paths["lines"], LABELLED_SCHEMA)
    weather_ops.widen_labelled(stored, measures).write.mode("overwrite").parquet(paths["weather"])


def climate_file_stream_landing(
    spark: SparkSession,
    source: str,
    storage: str,
    files: Sequence[tuple[str, str]],
    max_files: int | None = None,
) -> DataFrame:
    """Keep the wide county-month weather table current as weather files arrive.

    ``files`` are the kept ``(file_name, measure)`` pairs in page order (see
    ``plans.loads.discover_measure_files``); other files are ignored. Each
    file's lines are stored once per measure, and the wide table is rebuilt
    from the stored lines, so the anchor measure decides which county-months
    exist whenever it arrives.
    """
    stream = file_stream(spark, source, CLIMATE_LINES, max_files)
    run_until_caught_up(
        stream,
        lambda batch, batch_id: _refresh_weather(batch, batch_id, storage, files),
        climate_tables(storage)["checkpoint"],
    )
    schema = T.StructType(
        [T.StructField("date", T.StringType()), T.StructField("fips", T.StringType())]
        + [T.StructField(m, T.DoubleType()) for _, m in files]
    )
    return read_or_empty(spark, climate_tables(storage)["weather"], schema)
