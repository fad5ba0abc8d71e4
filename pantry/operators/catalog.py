"""Changes to the pizza catalogue: adding a product and retyping a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VARCHAR_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def new_product_id(names: DataFrame, recipes: DataFrame, pizza_name: str):
    """Scalar column: the id of `pizza_name` if present, else one past the largest known id."""
    existing = names.where(F.col("pizza_name") == F.lit(pizza_name)).agg(F.min("pizza_id")).scalar()
    top = F.greatest(names.agg(F.max("pizza_id")).scalar(), recipes.agg(F.max("pizza_id")).scalar())
    return F.coalesce(existing, F.coalesce(top, F.lit(0)) + 1).cast("long")


def add_product(names: DataFrame, bridge: DataFrame, toppings: DataFrame,
                pizza_name: str = "Supreme", recipes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(names, bridge) with a pizza carrying every topping; running it again changes nothing.

    An existing pizza of that exact name keeps its id and has its bridge rows
    replaced; otherwise the pizza gets the next free id. `recipes` tells the ids in
    use where the bridge leaves some out, such as a recipe without a valid topping.
    """
    pid = new_product_id(names, bridge if recipes is None else recipes, pizza_name)
    others = names.where(F.col("pizza_name") != F.lit(pizza_name))
    new_row = names.sparkSession.range(1).select(pid.alias("pizza_id"),
                                                 F.lit(pizza_name).alias("pizza_name"))
    new_names = others.unionByName(new_row)
    new_bridge = bridge.where(F.col("pizza_id") != pid).unionByName(
        toppings.select(pid.alias("pizza_id"), F.col("topping_id").cast("long").alias("topping_id")))
    return new_names, new_bridge


def retype_varchar(df: DataFrame, column: str, length: int = 255) -> DataFrame:
    """Declare `column` as varchar(length) text; a longer value fails the job when it runs.

    Values are never trimmed or cut: a violation raises instead, so a write of
    the result either completes with every row intact or does not happen.
    """
    checked = F.when(F.length(column) > length, F.raise_error(
        F.concat(F.lit(f"value of {column} longer than {length} characters: "), F.col(column)))
    ).otherwise(F.col(column)).cast("string")
    meta = {VARCHAR_KEY: f"varchar({length})"}
    return df.select(*[checked.alias(c, metadata=meta) if c == column else F.col(c) for c in df.columns])
