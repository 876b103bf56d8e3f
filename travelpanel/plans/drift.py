"""Travel records from JSON deliveries whose keys and value types change over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travelpanel.sources.schemas import TRIP_RECORDS

NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """``line`` and ``keys``, a map of variants, of every JSON object in a folder; NULL where a line is no object."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return lines.withColumn("keys", F.try_variant_get(F.try_parse_json("line"), "$", "map<string, variant>"))


def as_trip_records(objects: DataFrame) -> DataFrame:
    """The objects in the columns of the trip extract, whatever type their values came in.

    A number keeps its digits as text. ``other_keys`` has the values of keys without a column, as JSON, and
    ``unreadable`` the whole line where it is no JSON object, so nothing is lost.
    """
    columns = [F.try_variant_get(F.col("keys")[f.name], "$", "string").cast(f.dataType).alias(f.name) for f in TRIP_RECORDS]
    others = F.map_filter("keys", lambda key, _: ~key.isin(TRIP_RECORDS.names))
    return objects.select(
        *columns,
        F.when(F.size(others) > 0, F.transform_values(others, lambda _, value: F.to_json(value))).alias("other_keys"),
        F.when(F.col("keys").isNull(), F.col("line")).alias("unreadable"),
    )


def key_types(objects: DataFrame) -> DataFrame:
    """How many objects have each ``key`` with each ``type`` of value: ``string``, ``number`` or another JSON type."""
    kind = F.schema_of_variant("value")
    name = F.when(kind.rlike(NUMBER), "number").otherwise(F.lower(F.regexp_extract(kind, "^[A-Z]+", 0)))
    return objects.select(F.explode("keys").alias("key", "value")).groupBy("key", name.alias("type")).agg(F.count(F.lit(1)).alias("records"))


def land_json_deliveries(spark: SparkSession, deliveries: Sequence[str], storage: str) -> DataFrame:
    """Land JSON deliveries in order, and report every key and type with how it compares with earlier deliveries.

    ``status`` is ``new_key`` if no earlier delivery has the key, ``new_type`` if none has it with this type, else
    ``known``. Each delivery replaces its own folders only, so one can be landed again.
    """
    for number, path in enumerate(deliveries, 1):
        objects = read_objects(spark, path)
        as_trip_records(objects).write.mode("overwrite").parquet(f"{storage}/landed/trip_json/delivery={number}")
        key_types(objects).write.mode("overwrite").parquet(f"{storage}/reports/key_types/delivery={number}")
    seen = spark.read.parquet(f"{storage}/reports/key_types").where(F.col("delivery") <= len(deliveries))
    first = F.min("delivery")
    status = (
        F.when(F.col("delivery") == first.over(Window.partitionBy("key")), "new_key")
        .when(F.col("delivery") == first.over(Window.partitionBy("key", "type")), "new_type")
        .otherwise("known")
    )
    return seen.select("delivery", "key", "type", "records", status.alias("status"))


def landed_json(spark: SparkSession, storage: str) -> DataFrame:
    """All landed records, with the number of their ``delivery``."""
    return spark.read.parquet(f"{storage}/landed/trip_json")
