"""Partition-scoped upserts for micro-batches, over plain Parquet tables.

A landed table is partitioned by a coarse column (a month). For each
micro-batch only the partitions the batch touches are read, merged with the
batch and rewritten with dynamic partition overwrite; other partitions are
untouched. The merged rows are first written to a staging folder for the
batch, which cuts the lineage between reading and overwriting the same table.

Every merge rule used here (latest version wins, distinct rows kept) is
idempotent and order-free: replaying a batch after a failure, or receiving
an older version after a newer one, leaves the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table at ``path``, or an empty table of ``schema`` if none exists yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def merge_partitions(
    spark: SparkSession,
    table_path: str,
    incoming: DataFrame,
    partition_col: str,
    resolve: Callable[[DataFrame], DataFrame],
    batch_id: int,
    compare: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Merge ``incoming`` into the partitions of ``table_path`` it touches.

    ``incoming`` must carry ``partition_col``. ``resolve`` turns the union of
    stored and incoming rows of the touched partitions into the rows to keep.
    The touched partitions are found by a semi-join on the partition column,
    which Spark turns into partition pruning of the stored table.

    A stop while partitions are being replaced can leave some of them missing.
    The merged rows are therefore marked as complete before, and as published
    after it; a replayed batch whose rows are complete but unpublished is
    published from them, without reading the table. ``compare`` gets the stored and the
    merged rows of the touched partitions while the table still holds the former.
    """
    staging = f"{table_path}/_staging/latest"
    complete, published = f"{staging}/_complete-{batch_id}", f"{staging}/_published"
    if not exists(spark, complete) or exists(spark, published):
        current = _stage(spark, table_path, incoming, partition_col, resolve, staging)
        if compare:
            compare(current, spark.read.schema(incoming.schema).parquet(staging))
        _mark(spark, complete)
    replace_partitions(spark.read.schema(incoming.schema).parquet(staging), table_path, partition_col)
    _mark(spark, published)


def _file(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _file(spark, path)
    return fs.exists(target)


def _mark(spark: SparkSession, path: str) -> None:
    fs, target = _file(spark, path)
    fs.create(target, True).close()


def _stage(
    spark: SparkSession,
    table_path: str,
    incoming: DataFrame,
    partition_col: str,
    resolve: Callable[[DataFrame], DataFrame],
    staging: str,
) -> DataFrame:
    """Write the merged rows of the touched partitions, in place of the last batch's; return the stored ones."""
    schema = incoming.schema
    stored = read_or_empty(spark, table_path, schema)
    touched = incoming.select(partition_col).distinct()
    current = stored.join(touched, partition_col, "left_semi")
    merged = resolve(current.unionByName(incoming))
    merged.write.mode("overwrite").parquet(staging)
    return current


def replace_partitions(
    df: DataFrame, table_path: str, partition_col: str
) -> None:
    """Overwrite only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_path)
    )


def replace_touched(df: DataFrame, touched: DataFrame, table_path: str, partition_col: str) -> None:
    """Overwrite the partitions named by ``touched``, also those that ``df`` has no rows for.

    Such a partition gets one row of NULLs in place of its old rows; ``read_rows`` leaves it out.
    """
    replace_partitions(touched.join(df, partition_col, "left").select(*df.columns), table_path, partition_col)


def read_rows(spark: SparkSession, path: str, schema: T.StructType, required: str = "date") -> DataFrame:
    """The rows of a table written by ``replace_touched``; ``required`` is never NULL in them."""
    return read_or_empty(spark, path, schema).where(F.col(required).isNotNull())


def month_of_date(date_col: str = "date") -> Column:
    """Partition value ``yyyy-MM`` of a ``yyyy-MM-dd...`` date text."""
    return F.substring(F.col(date_col), 1, 7)
