"""Jobs that load, rebuild, merge and change stored tables.

All writes go through ``pantry.sources.store``: a table is replaced by
committing a new snapshot, so a reader sees either the old or the new table
and a job stopped midway can simply be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.functions import blank_missing
from pantry.operators import audit, catalog
from pantry.operators.cleaning import DELIVERIES, DELIVERIES_SQL, NORMALIZE_RECIPES_SQL, clean_deliveries
from pantry.plans.common import bridge, feed, feed_time, lines, publish, runs, table_path
from pantry.sources.feeds import FEED_SCHEMAS, feed_path
from pantry.sources.batches import latest_rows, write_batch
from pantry.sources.store import read_table, replace_tables, table_exists
from pantry.sources.tables import update_columns

# Widening a file may carry under a declared type.
_WIDENS = {(T.IntegerType(), T.LongType()), (T.ShortType(), T.LongType()), (T.ShortType(), T.IntegerType()),
           (T.ByteType(), T.LongType()), (T.ByteType(), T.IntegerType()), (T.TimestampType(), T.TimestampNTZType())}


def check_feed_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail unless every declared column of the feed exists in its file with a compatible type.

    Only the Parquet footers are read.
    """
    actual = {f.name: f.dataType for f in spark.read.parquet(feed_path(root, name)).schema.fields}
    for field in FEED_SCHEMAS[name].fields:
        found = actual.get(field.name)
        if found is None:
            raise ValueError(f"{name}: column {field.name} is missing")
        if found != field.dataType and (found, field.dataType) not in _WIDENS:
            raise ValueError(f"{name}: column {field.name} is {found.simpleString()}, "
                             f"declared {field.dataType.simpleString()}")


def _row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    counts = [read_table(spark, path).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows") for name, path in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Check all ten feeds against their declared schemas, then store each as a typed table.

    No stored table changes unless all ten feeds can be read in full. Values load as they are.
    Returns (table_name, n_rows) counted from the stored tables.
    """
    for name in FEED_SCHEMAS:
        check_feed_schema(spark, root, name)
    written = {name: table_path(spark, root, "raw", name) for name in FEED_SCHEMAS}
    replace_tables({path: feed(spark, root, name) for name, path in written.items()})
    return _row_counts(spark, written)


def refresh_cleaned_layer(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild deliveries_cleaned, order_lines_cleaned and recipes_cleaned by full replacement."""
    outputs = {"deliveries_cleaned": runs(spark, root), "order_lines_cleaned": lines(spark, root),
               "recipes_cleaned": bridge(spark, root)}
    written = {name: table_path(spark, root, "cleaned", name) for name in outputs}
    replace_tables({written[name]: df for name, df in outputs.items()})
    return _row_counts(spark, written)


def merge_delivery_batch(batch: DataFrame, target: str, number: int) -> None:
    """Clean a batch of raw runner_orders and merge it into `target` by order_id (see ``merged_deliveries``).

    The batch of the highest number decides where an order is in several. Merging a
    batch again under its number replaces it, and columns are matched by name.
    """
    write_batch(clean_deliveries(batch), target, number)


def merged_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """The merged deliveries: one row per order_id."""
    return latest_rows(spark, target, DELIVERIES, ["order_id"])


def append_cleaned_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Merge the runner_orders feed into the merged deliveries table; returns the table.

    The feed is numbered by the time of its newest file, so the same files merged again change nothing.
    """
    target = table_path(spark, root, "deliveries_by_batch")
    merge_delivery_batch(feed(spark, root, "runner_orders"), target, feed_time(spark, root, "runner_orders"))
    return merged_deliveries(spark, target)


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored raw table as it is now; where there is none yet, the feed that it is loaded from."""
    path = table_path(spark, root, "raw", name)
    return read_table(spark, path) if table_exists(spark, path) else feed(spark, root, name)


def retype_column(spark: SparkSession, root: str, length: int = 255) -> DataFrame:
    """Change the stored pizza_names so that pizza_name is declared varchar(length).

    Fails, leaving the stored table as it was, if a name is longer.
    """
    names = _stored(spark, root, "pizza_names")
    return publish(catalog.retype_varchar(names, "pizza_name", length), spark, root, "raw", "pizza_names")


def update_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Set the missing spellings of exclusions and extras to NULL in the stored customer_orders; returns the table."""
    blanked = {c: blank_missing(c) for c in ("exclusions", "extras")}
    return publish(update_columns(_stored(spark, root, "customer_orders"), blanked), spark, root, "raw", "customer_orders")


def audit_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Sets every raw row that fails a check aside in the quarantine table (replaced on rerun); returns their number per check."""
    return audit.count_by_check(publish(audit.failing_rows({name: feed(spark, root, name) for name in FEED_SCHEMAS}), spark, root, "quarantine"))


def add_product(spark: SparkSession, root: str, pizza_name: str = "Supreme") -> DataFrame:
    """Store the catalogue with a pizza carrying every topping; returns the extended bridge.

    Products added earlier stay, and a rerun writes the same two tables again
    instead of adding a second copy.
    """
    names, recipes, known = feed(spark, root, "pizza_names"), feed(spark, root, "pizza_recipes"), bridge(spark, root)
    used = recipes.select("pizza_id")
    stored = [table_path(spark, root, "catalogue", name) for name in ("pizza_names", "recipes_bridge")]
    if all(table_exists(spark, path) for path in stored):
        added = read_table(spark, stored[0]).join(names.select("pizza_id").union(used), "pizza_id", "left_anti")
        names = names.unionByName(added.select(*names.columns))
        known = known.unionByName(read_table(spark, stored[1]).join(added.select("pizza_id"), "pizza_id", "left_semi"))
    new_names, new_bridge = catalog.add_product(names, known, feed(spark, root, "pizza_toppings"), pizza_name, used)
    publish(new_names, spark, root, "catalogue", "pizza_names")
    return publish(new_bridge, spark, root, "catalogue", "recipes_bridge")


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests as an oracle.

LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in FEED_SCHEMAS)

REFRESH_CLEANED_LAYER_SQL = f"""
SELECT 'deliveries_cleaned' AS table_name, count(*) AS n_rows FROM ({DELIVERIES_SQL})
UNION ALL SELECT 'order_lines_cleaned', count(*) FROM customer_orders
UNION ALL SELECT 'recipes_cleaned', count(*) FROM ({NORMALIZE_RECIPES_SQL})"""

RETYPE_COLUMN_SQL = "SELECT pizza_id, pizza_name FROM pizza_names"

ADD_PRODUCT_SQL = f"""
WITH b AS ({NORMALIZE_RECIPES_SQL}),
pid AS (SELECT coalesce((SELECT min(pizza_id) FROM pizza_names WHERE pizza_name = 'Supreme'),
  greatest((SELECT max(pizza_id) FROM pizza_names), (SELECT max(pizza_id) FROM pizza_recipes)) + 1) AS id)
SELECT pizza_id, topping_id FROM b WHERE pizza_id <> (SELECT id FROM pid)
UNION ALL SELECT (SELECT id FROM pid), topping_id FROM pizza_toppings"""
