"""Cleaning of the raw delivery feeds into typed tables.

``runner_orders`` arrives with measures as free text and four spellings of a
missing value; ``customer_orders`` carries topping-id lists as text;
``pizza_recipes`` stores each recipe as a comma-separated id list. These
operators turn them into the typed tables every delivery report reads.
All of them are row-local (scan, project, generate) except ``clean_deliveries``,
which also collapses repeated rows of an order with one shuffle on order_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.functions import (
    blank_missing, first_number_run, id_list, keep_ascii_digits, strict_timestamp,
)

# Columns of cleaned deliveries, as in SQL DDL.
DELIVERIES = ("order_id bigint, runner_id bigint, pickup_time timestamp_ntz, distance_km double, duration_mins int, "
              "cancellation string")


def normalize_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """df with NULL in place of the missing spellings ('', 'null' in any case, trailing spaces) of `columns`."""
    return df.withColumns({c: blank_missing(c) for c in columns})


def typed_delivery_values() -> dict[str, Column]:
    """The typed value of each raw text measure of runner_orders; NULL where the text is missing or cannot be read."""
    return {"pickup_time": strict_timestamp(blank_missing("pickup_time")),
            "distance": first_number_run(blank_missing("distance")).try_cast("double"),
            "duration": first_number_run(blank_missing("duration")).try_cast("int")}


def clean_delivery_rows(runner_orders: DataFrame) -> DataFrame:
    """Type each runner_orders row; repeated rows stay (see ``clean_deliveries``).

    pickup_time must be a valid ``yyyy-MM-dd HH:mm:ss``; distance and duration
    are read from the first run of digits, points and minus signs (duration as a
    whole number); missing spellings become NULL.
    """
    values = typed_delivery_values()
    return runner_orders.select(
        "order_id",
        "runner_id",
        values["pickup_time"].alias("pickup_time"),
        values["distance"].alias("distance_km"),
        values["duration"].alias("duration_mins"),
        blank_missing("cancellation").alias("cancellation"),
    )


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """One typed delivery per order_id.

    Rows sharing an order_id are copies of one dispatch, so one of them is kept.
    """
    return clean_delivery_rows(runner_orders).dropDuplicates(["order_id"])


def delivered(runs: DataFrame) -> DataFrame:
    """Deliveries that were not cancelled."""
    return runs.where(F.col("cancellation").isNull())


def clean_order_lines(customer_orders: DataFrame) -> DataFrame:
    """customer_orders with missing exclusions/extras spellings made NULL; every row kept."""
    return customer_orders.select(
        "order_id", "customer_id", "pizza_id",
        blank_missing("exclusions").alias("exclusions"),
        blank_missing("extras").alias("extras"),
        "order_time",
    )


def normalize_recipes(pizza_recipes: DataFrame) -> DataFrame:
    """One (pizza_id, topping_id) row per valid id token of each recipe; repeats kept."""
    return pizza_recipes.select("pizza_id", F.explode(id_list("toppings")).alias("topping_id"))


def extract_numbers(rows: DataFrame, columns=("distance", "duration"), key: str = "order_id") -> DataFrame:
    """First run of [0-9.-] of each text column, per row, as `<column>_num`.

    '' when the text has none; NULL stays NULL; sentinels get no special treatment.
    """
    return rows.select(key, *[first_number_run(c).alias(f"{c}_num") for c in columns])


def keep_digits(rows: DataFrame, columns=("distance", "duration"), key: str = "order_id") -> DataFrame:
    """Each text column with every non-ASCII-digit character removed, as `<column>_digits`."""
    return rows.select(key, *[keep_ascii_digits(c).alias(f"{c}_digits") for c in columns])


def explode_modifiers(lines: DataFrame, column: str = "extras") -> DataFrame:
    """One (order_id, topping_id) row per id in the chosen list of every order line."""
    if column not in ("extras", "exclusions"):
        raise ValueError("column must be 'extras' or 'exclusions'")
    return lines.select("order_id", F.explode(id_list(column)).alias("topping_id"))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests as an oracle.

# A text value is missing when NULL, or empty or 'null' in any case once trailing spaces go.
MISSING_SQL = "({c} IS NULL OR lower(rtrim({c})) IN ('', 'null'))"


def missing_sql(c: str) -> str:
    return MISSING_SQL.format(c=c)


def blank_sql(c: str) -> str:
    return f"CASE WHEN {missing_sql(c)} THEN NULL ELSE {c} END"


DELIVERIES_SQL = f"""
SELECT DISTINCT order_id, runner_id,
  CASE WHEN regexp_full_match({blank_sql('pickup_time')},
         '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
  TRY_CAST(NULLIF(regexp_extract({blank_sql('distance')}, '[0-9.-]+', 0), '') AS DOUBLE) AS distance_km,
  CASE WHEN regexp_full_match(regexp_extract({blank_sql('duration')}, '[0-9.-]+', 0), '-?[0-9]+')
       THEN TRY_CAST(regexp_extract(duration, '[0-9.-]+', 0) AS INTEGER) END AS duration_mins,
  {blank_sql('cancellation')} AS cancellation
FROM runner_orders"""

LINES_SQL = f"""
SELECT order_id, customer_id, pizza_id, {blank_sql('exclusions')} AS exclusions,
  {blank_sql('extras')} AS extras, order_time FROM customer_orders"""


def id_tokens_sql(table: str, key_cols: str, text_col: str) -> str:
    """Valid id tokens of a comma-separated list, with their 1-based position."""
    return f"""
SELECT {key_cols}, TRY_CAST(trim(tok) AS BIGINT) AS id, pos FROM (
  SELECT {key_cols}, unnest(string_split({text_col}, ',')) AS tok,
         unnest(generate_series(1, len(string_split({text_col}, ',')))) AS pos
  FROM {table} WHERE {text_col} IS NOT NULL)
WHERE regexp_full_match(trim(tok), '[0-9]+')"""


CLEAN_DELIVERIES_SQL = f"SELECT * FROM ({DELIVERIES_SQL})"
CLEAN_ORDER_LINES_SQL = f"SELECT * FROM ({LINES_SQL})"
NORMALIZE_RECIPES_SQL = f"SELECT pizza_id, id AS topping_id FROM ({id_tokens_sql('pizza_recipes', 'pizza_id', 'toppings')})"
EXTRACT_NUMBERS_SQL = """
SELECT order_id, regexp_extract(distance, '[0-9.-]+', 0) AS distance_num,
  regexp_extract(duration, '[0-9.-]+', 0) AS duration_num FROM runner_orders"""
KEEP_DIGITS_SQL = """
SELECT order_id, regexp_replace(distance, '[^0-9]', '', 'g') AS distance_digits,
  regexp_replace(duration, '[^0-9]', '', 'g') AS duration_digits FROM runner_orders"""
EXPLODE_MODIFIERS_SQL = f"""
WITH lines AS ({LINES_SQL})
SELECT order_id, id AS topping_id FROM ({id_tokens_sql('lines', 'order_id', 'extras')})"""
