"""General table operations: typed loads, scans, appends, updates, retyping and reuse.

These are the table-level steps the cleaning and catalogue jobs are built
from. Stored tables are snapshot tables (``pantry.sources.store``): every
change commits a new snapshot, so a change is all-or-nothing and the table
being read is never overwritten while it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.sources.store import latest_snapshot, read_table, replace_table, table_exists


def load_typed(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Rows of `df` under `schema`: columns picked by name and cast to the declared types.

    Text such as '1' becomes the declared number. With `strict`, a value that
    does not convert fails the job; otherwise it becomes NULL.
    """
    def convert(field: T.StructField) -> Column:
        c = F.col(field.name)
        return (c.cast(field.dataType) if strict else c.try_cast(field.dataType)).alias(field.name)
    return df.select(*[convert(f) for f in schema.fields])


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The latest snapshot of a stored table, optionally only some columns (pruned at the scan)."""
    df = read_table(spark, path)
    return df.select(*columns) if columns else df


def refresh_table(df: DataFrame, path: str) -> str:
    """Replace the stored table entirely by the rows of df."""
    return replace_table(df, path)


def append_rows(df: DataFrame, path: str) -> str:
    """Add the rows of df to a stored table as new files; columns are matched by name and cast to its types.

    The rows already stored are not read or written again. An append that was stopped
    may have stored part of its rows; where batches can be repeated, keep the table by
    numbered batches (``pantry.sources.batches``).
    """
    spark = df.sparkSession
    if not table_exists(spark, path):
        return replace_table(df, path)
    snapshot = latest_snapshot(spark, path)
    load_typed(df, spark.read.parquet(snapshot).schema).write.mode("append").parquet(snapshot)
    return snapshot


def update_columns(df: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """df with the given columns recomputed, on every row or only where `where` holds."""
    if where is None:
        return df.withColumns(assignments)
    return df.withColumns({name: F.when(where, value).otherwise(F.col(name))
                           for name, value in assignments.items()})


def retype_column(df: DataFrame, column: str, data_type: T.DataType | str, strict: bool = True) -> DataFrame:
    """df with one column converted to a new type, keeping column names and order."""
    c = F.col(column)
    converted = c.cast(data_type) if strict else c.try_cast(data_type)
    return df.select(*[converted.alias(column) if name == column else F.col(name) for name in df.columns])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Keep df for reuse by later queries of this session under a view name."""
    kept = df.persist()
    kept.createOrReplaceTempView(name)
    return kept


def release(spark: SparkSession, name: str) -> None:
    """Drop a view made by ``materialize`` and free its cached data."""
    if spark.catalog.tableExists(name):
        spark.table(name).unpersist()
        spark.catalog.dropTempView(name)
