"""The ten raw feeds and their declared schemas.

Feeds are Parquet files named ``<feed>.parquet`` under one folder. They are read
with the schema declared here, never inferred, so a file whose columns cannot be
read as these types fails the read instead of loading partly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared column names and types of every raw feed.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "purchases": _schema(("customer_id", _S), ("order_date", _D), ("product_id", _L)),
    "menu": _schema(("product_id", _L), ("product_name", _S), ("price", _I)),
    "members": _schema(("customer_id", _S), ("join_date", _D)),
    "runners": _schema(("runner_id", _L), ("registration_date", _D)),
    "customer_orders": _schema(("order_id", _L), ("customer_id", _L), ("pizza_id", _L),
                               ("exclusions", _S), ("extras", _S), ("order_time", _TS)),
    "runner_orders": _schema(("order_id", _L), ("runner_id", _L), ("pickup_time", _S),
                             ("distance", _S), ("duration", _S), ("cancellation", _S)),
    "ratings": _schema(("order_id", _L), ("rating", _I), ("rated_at", _TS), ("comment", _S)),
    "pizza_names": _schema(("pizza_id", _L), ("pizza_name", _S)),
    "pizza_recipes": _schema(("pizza_id", _L), ("toppings", _S)),
    "pizza_toppings": _schema(("topping_id", _L), ("topping_name", _S)),
}


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed under its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(root, name))
