"""Readers and writers for raw extracts and stored tables.

A raw folder holds one Parquet dataset per extract, named ``<table>.parquet``.
Every reader applies the declared schema, so a scan reads only the columns a
plan uses and a type change in a delivery fails loudly instead of silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from travelpanel.sources.schemas import RAW_SCHEMAS


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Scan one raw extract under its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(raw_dir, table))


def check_declared_schema(
    spark: SparkSession, path: str, declared: T.StructType, name: str
) -> None:
    """Fail if a declared column is missing from the files or has another type.

    Only file footers are read, so the check costs no scan of the data.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, declared: T.StructType, name: str
) -> DataFrame:
    """Read a Parquet extract after checking it against its declared schema."""
    check_declared_schema(spark, path, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_delimited(
    spark: SparkSession, path: str, declared: T.StructType, header: bool = True, sep: str = ","
) -> DataFrame:
    """Read a delimited text extract under a declared schema.

    With a header, the header's names must equal the declared names in order;
    a value that does not parse as its declared type fails the read.
    """
    return (
        spark.read.schema(declared)
        .option("header", header)
        .option("sep", sep)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines records under an explicit schema.

    Keys absent from a record give NULL; key order inside a record does not
    matter. Timestamps are read as ISO-8601 text.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")
        .json(path)
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of landed text files as ``(file_name, line)``, in one parallel scan.

    The file name is the base name from the scan's file metadata, so weather
    files downloaded into a folder become the same lines table the weather
    jobs read. A glob or a folder may be given.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def filtered_extract(
    spark: SparkSession, raw_dir: str, table: str, predicate: str | Column
) -> DataFrame:
    """Read a raw extract with a caller's predicate applied at the source.

    The predicate is Spark SQL over the raw columns; plain comparisons reach
    the Parquet scan as pushed filters and prune row groups.
    """
    df = read_raw(spark, raw_dir, table)
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(cond)


def capped(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """At most ``n`` rows in a stated order (ascending, NULL first).

    An ordered limit plans as a per-partition top-n followed by one merge of
    ``n`` rows per partition, not a full sort of the extract.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> None:
    """Replace a stored Parquet table whole, schema included."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
