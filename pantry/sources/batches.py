"""Keyed tables that grow by numbered batches, kept as plain Parquet partitioned by batch.

Writing a batch again replaces its own partition, so a stream that is stopped and
repeats its last micro-batch neither loses nor doubles a row. A batch costs what its
own rows cost, however large the table has grown; readers put the batches together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def write_batch(rows: DataFrame, path: str, number: int) -> None:
    """Store rows as batch `number` of the table at `path`, replacing that batch if it is there."""
    (rows.withColumn(BATCH, F.lit(number).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of all batches, with their batch number; `schema` states the stored columns as in SQL DDL."""
    return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(path)


def latest_rows(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """Per key, the row of its latest batch. A batch holds a key at most once; null keys are equal."""
    rows = read_batches(spark, path, schema)
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("row"))
    return latest.select(*keys, *(f"row.{c}" for c in values)).select(*(c for c in rows.columns if c != BATCH))
