"""Ingredients, topping lists and readable order labels.

Order lines repeat a small number of distinct (pizza, exclusions, extras)
combinations. Work that depends only on those values -- translating id lists
into names, building an ingredient multiset -- is done once per distinct
value and joined back, so its cost follows the number of distinct lists, not
the number of pizzas. Counting reports go further and never touch individual
lines: they count lines per combination first.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions import id_list
from pantry.operators.cleaning import DELIVERIES_SQL, LINES_SQL, explode_modifiers, id_tokens_sql
from pantry.operators.orders import delivered_lines
from pantry.session import ensure_checkpoint_dir, partitions_for

LINE_ORDER = ["order_time", "order_id", "pizza_id", "customer_id", "exclusions", "extras"]
COMBO = ["pizza_id", "exclusions", "extras"]
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_lines(lines: DataFrame) -> DataFrame:
    """Number lines 1..n by order time, then every other column, NULLs first.

    The lines are partitioned by range and sorted there (the partitioner samples
    the full sort key, so one busy timestamp is split across partitions by the
    other columns). Each row gets its partition index and position from
    ``monotonically_increasing_id``; the sorted rows are checkpointed so that
    both stay fixed, the per-partition counts (one row per partition) are
    turned into running offsets, and offset + position is the row number. No
    step moves all rows into one partition.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    # Fully identical lines are interchangeable; their position in the input is a
    # last sort key so that many copies of one line still spread over partitions.
    keyed = lines.withColumn("_src", F.monotonically_increasing_id())
    order = [*(F.asc_nulls_first(c) for c in LINE_ORDER), F.asc("_src")]
    ordered = keyed.repartitionByRange(partitions_for(lines), *order).sortWithinPartitions(*order).drop("_src")
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    # One row per partition of the sorted lines: bounded by the partition count.
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    position = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    row_id = F.coalesce(F.col("_offset"), F.lit(0)) + position + 1
    return numbered.select(row_id.cast("long").alias("row_id"), "order_id", "customer_id",
                           "pizza_id", "exclusions", "extras", "order_time")


# Derived tables up to this many rows are broadcast to the joins with order lines.
BROADCAST_ROWS = 200_000


def _frozen(small: DataFrame) -> DataFrame:
    """Materialise a small derived table (one row per distinct list or combination) once.

    Later branches then read the checkpoint instead of scanning and shuffling
    the order lines again for each use.
    """
    ensure_checkpoint_dir(small.sparkSession)
    return small.checkpoint(eager=True)


def _bounded(frozen: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The frozen table marked for broadcast when its row count is within `max_rows`.

    Beyond the bound the join is a shuffled hash join: tasks hold their part of this
    table and let the order lines pass, however many of them share a list.
    """
    return F.broadcast(frozen) if frozen.count() <= max_rows else frozen.hint("shuffle_hash")


def recipe_ingredients(bridge: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """One (pizza_name, topping_name) row per bridge row with a known pizza and topping."""
    return (bridge.join(names.select("pizza_id", "pizza_name"), "pizza_id")
            .join(toppings.select("topping_id", "topping_name"), "topping_id")
            .select("pizza_name", "topping_name"))


def _known_recipe(bridge: DataFrame, toppings: DataFrame) -> DataFrame:
    """Distinct known (pizza_id, topping_id, topping_name) of each recipe."""
    return (bridge.select("pizza_id", "topping_id").distinct()
            .join(toppings.select("topping_id", "topping_name"), "topping_id"))


def recipe_lists(bridge: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each pizza type with its distinct known toppings by id, joined with ', '."""
    lists = (_known_recipe(bridge, toppings).groupBy("pizza_id")
             .agg(F.expr("listagg(topping_name, ', ') WITHIN GROUP (ORDER BY topping_id)").alias("toppings")))
    return names.select("pizza_id", "pizza_name").join(lists, "pizza_id", "left")


def _top_topping(ids: DataFrame, toppings: DataFrame, k: int) -> DataFrame:
    counts = ids.groupBy("topping_id").agg(F.count(F.lit(1)).alias("_n"))
    named = counts.join(toppings.select(F.col("topping_id").alias("_tid"), "topping_name"),
                        counts["topping_id"] == F.col("_tid"), "left")
    per_name = named.groupBy("topping_name").agg(
        F.coalesce(F.sum(F.when(F.col("_tid").isNotNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("times_ordered"))
    return per_name.orderBy(F.desc("times_ordered"), F.asc_nulls_last("topping_name")).limit(k)


def top_extra(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The k toppings most often added; unknown ids form a NULL name with count 0."""
    return _top_topping(explode_modifiers(lines, "extras"), toppings, k)


def top_exclusion(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The k toppings most often excluded; unknown ids form a NULL name with count 0."""
    return _top_topping(explode_modifiers(lines, "exclusions"), toppings, k)


def name_lists(texts: DataFrame, column: str, toppings: DataFrame) -> DataFrame:
    """For each distinct id-list text: the names of its known ids in list order, ', '-joined.

    Texts without a known id get no row.
    """
    distinct = texts.select(column).where(F.col(column).isNotNull()).distinct()
    ids = distinct.select(column, F.posexplode(id_list(column)).alias("_pos", "topping_id"))
    named = ids.join(toppings.select("topping_id", "topping_name"), "topping_id")
    return named.groupBy(column).agg(
        F.expr("listagg(topping_name, ', ') WITHIN GROUP (ORDER BY _pos)").alias("_names"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys` treating NULLs as equal; keeps the left side's key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        part = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])


def _listed_names(lines: DataFrame, column: str, toppings: DataFrame, name: str) -> DataFrame:
    """The lists of `column` that have a known topping, with their names in `name`."""
    return _bounded(_frozen(name_lists(lines, column, toppings).withColumnRenamed("_names", name)))


def _line_names(numbered: DataFrame, names: DataFrame, toppings: DataFrame, how: str = "inner") -> DataFrame:
    """Numbered lines with pizza_name and their exclusion and extra name lists (NULL when no known id).

    With how='inner' only lines of known pizzas remain; with 'left' unknown ones keep a NULL name.
    Each list is looked up by itself, as there are far fewer lists than pairs of them.
    """
    named = numbered.join(names.select("pizza_id", "pizza_name"), "pizza_id", how)
    return (named.join(_listed_names(numbered, "exclusions", toppings, "exclusion_name"), "exclusions", "left")
            .join(_listed_names(numbered, "extras", toppings, "extra_name"), "extras", "left"))


def _lines_with_names(numbered: DataFrame, names: DataFrame, toppings: DataFrame, column: str, name: str) -> DataFrame:
    """Lines of known pizzas whose list in `column` has a known topping, with the names of that list alone."""
    return (numbered.join(_listed_names(numbered, column, toppings, name), column).join(names.select("pizza_id", "pizza_name"), "pizza_id")
            .select("row_id", "order_id", "pizza_name", name))


def exclusion_names(numbered: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Lines with at least one known exclusion and their excluded topping names."""
    return _lines_with_names(numbered, names, toppings, "exclusions", "exclusion_name")


def extra_names(numbered: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Lines with at least one known extra and their extra topping names."""
    return _lines_with_names(numbered, names, toppings, "extras", "extra_name")


def unmodified_lines(numbered: DataFrame, names: DataFrame) -> DataFrame:
    """Lines of known pizzas with neither exclusions nor extras."""
    plain = numbered.where(F.col("exclusions").isNull() & F.col("extras").isNull())
    return (plain.join(names.select("pizza_id", "pizza_name"), "pizza_id")
            .select("row_id", "order_id", "pizza_name",
                    F.lit(None).cast("string").alias("exclusion_name"),
                    F.lit(None).cast("string").alias("extra_name")))


def distinct_order_labels(numbered: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Distinct (order_id, label) pairs from three label rules, applied to each line in one pass.

    Lines with known exclusions read 'name - Exclude x[ - Extra y]'; lines with
    known extras read 'name[ - Exclude x]' without their extras; unchanged
    lines read 'name'. Identical pairs collapse.
    """
    lines = _line_names(numbered, names, toppings)
    exclude = F.concat(F.lit(" - Exclude "), F.col("exclusion_name"))
    extra = F.concat(F.lit(" - Extra "), F.col("extra_name"))
    name, unchanged = F.col("pizza_name"), F.col("exclusions").isNull() & F.col("extras").isNull()
    labels = F.array(F.concat(name, exclude, F.coalesce(extra, F.lit(""))),
                     F.when(extra.isNotNull(), F.concat(name, F.coalesce(exclude, F.lit("")))),
                     F.when(unchanged, name))
    found = lines.select("order_id", F.explode(F.array_compact(labels)).alias("label"))
    return found.repartition(partitions_for(numbered), "order_id", "label").distinct()


def order_labels(numbered: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Exactly one label per line: 'name[ - Exclude x][ - Extra y]'; NULL for unknown pizzas."""
    j = _line_names(numbered, names, toppings, how="left")
    label = F.when(F.col("pizza_name").isNotNull(), F.concat(
        F.col("pizza_name"),
        F.coalesce(F.concat(F.lit(" - Exclude "), F.col("exclusion_name")), F.lit("")),
        F.coalesce(F.concat(F.lit(" - Extra "), F.col("extra_name")), F.lit(""))))
    return j.select("row_id", "order_id", label.alias("label"))


def _join_on_combo(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on (pizza_id, exclusions, extras) treating NULL lists as equal."""
    return _join_null_safe(left, right, COMBO, how)


def ingredient_multisets(combos: DataFrame, bridge: DataFrame, toppings: DataFrame) -> DataFrame:
    """(pizza_id, exclusions, extras, topping_id, topping_name, quantity) per distinct combination.

    The multiset is each distinct known recipe topping once, minus every id in
    the exclusions, plus each known extra id once per occurrence.
    """
    c = combos.select(*COMBO).distinct()
    recipe = _known_recipe(bridge, toppings)
    base = (c.join(recipe, "pizza_id")
            .where(~F.coalesce(F.array_contains(id_list("exclusions"), F.col("topping_id")), F.lit(False)))
            .select(*COMBO, "topping_id", "topping_name"))
    added = (c.select(*COMBO, F.explode(id_list("extras")).alias("topping_id"))
             .join(toppings.select("topping_id", "topping_name"), "topping_id")
             .select(*COMBO, "topping_id", "topping_name"))
    return (base.unionByName(added).groupBy(*COMBO, "topping_id", "topping_name")
            .agg(F.count(F.lit(1)).alias("quantity")))


def line_ingredients(numbered: DataFrame, bridge: DataFrame, names: DataFrame,
                     toppings: DataFrame) -> DataFrame:
    """Each line's ingredients as 'name: a, 2xb, ...', sorted by lower-case name then name."""
    known = numbered.join(names.select("pizza_id", "pizza_name"), "pizza_id")
    combos = _frozen(known.select(*COMBO).distinct())
    multi = ingredient_multisets(combos, bridge, toppings)
    entry = F.when(F.col("quantity") > 1, F.concat(F.col("quantity").cast("string"), F.lit("x"),
                                                    F.col("topping_name"))).otherwise(F.col("topping_name"))
    lists = multi.groupBy(*COMBO).agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct(F.lower("topping_name").alias("k1"), F.col("topping_name").alias("k2"),
                 entry.alias("e")))), lambda s: s["e"]), ", ").alias("_list"))
    out = _join_on_combo(known, _bounded(_frozen(lists)), "left")
    text = F.concat(F.col("pizza_name"), F.lit(": "), F.coalesce(F.col("_list"), F.lit("")))
    return out.select("row_id", "order_id", text.alias("ingredients"))


def _usage(counted: DataFrame, bridge: DataFrame, toppings: DataFrame, *keys: str) -> DataFrame:
    """Topping quantities from line counts per combination (and keys)."""
    multi = ingredient_multisets(counted, bridge, toppings)
    j = _join_on_combo(counted, multi)
    return (j.groupBy(*keys, "topping_id", "topping_name")
            .agg(F.sum(F.col("quantity") * F.col("_lines")).alias("quantity")))


def ingredient_usage(lines: DataFrame, runs: DataFrame, bridge: DataFrame, names: DataFrame,
                     toppings: DataFrame) -> DataFrame:
    """Total quantity of each topping over delivered pizzas of known types, most used first."""
    d = delivered_lines(lines, runs).join(names.select("pizza_id"), "pizza_id", "left_semi")
    counted = _frozen(d.groupBy(*COMBO).agg(F.count(F.lit(1)).alias("_lines")))
    usage = _usage(counted, bridge, toppings)
    return (usage.where(F.col("quantity") > 0).select("topping_id", "topping_name", "quantity")
            .orderBy(F.desc("quantity")))


def topping_demand_by_week(lines: DataFrame, runs: DataFrame, bridge: DataFrame, names: DataFrame,
                           toppings: DataFrame) -> DataFrame:
    """Topping quantities of delivered pizzas per Monday-started week of ordering."""
    day = F.to_date("order_time")
    monday = F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))
    d = (delivered_lines(lines, runs).where(F.col("order_time").isNotNull())
         .join(names.select("pizza_id"), "pizza_id", "left_semi")
         .withColumn("week_start", monday))
    counted = _frozen(d.groupBy("week_start", *COMBO).agg(F.count(F.lit(1)).alias("_lines")))
    usage = _usage(counted, bridge, toppings, "week_start")
    return usage.where(F.col("quantity") > 0).select("week_start", "topping_id", "topping_name", "quantity")


def approx_top_toppings(lines: DataFrame, support: float = 0.01, tracked: int = 8192) -> DataFrame:
    """Extra toppings requested at least `support` x N times, N being all listed extra ids.

    One pass keeps a sketch of `tracked` counters. Its counts are never too low, and too
    high by at most 3.5 / `tracked` x N; up to three quarters as many ids are counted exactly.
    """
    most = int(1 / support) + 1
    found = explode_modifiers(lines, "extras").agg(F.expr(f"approx_top_k(topping_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= F.lit(support) * F.col("n"))
            .select("t.item", F.col("t.count").cast("double").alias("est_count")).withColumnRenamed("item", "topping_id"))


def extras_chosen_together(lines: DataFrame, toppings: DataFrame, min_pizzas: int = 5, one_in: int = 5000) -> DataFrame:
    """Sets of two or more extra toppings that many pizzas hold, whatever else those pizzas have.

    A set is listed if at least `min_pizzas` pizzas hold it, and at least one in `one_in`
    of the pizzas with any known extra. Frequent sets are found by parallel FP-growth,
    which does not build candidates that no pizza holds.
    """
    known = toppings.select("topping_id", "topping_name")
    ensure_checkpoint_dir(lines.sparkSession)
    # Equal lists are read once, and each pizza then takes the extras of its list.
    lists = (lines.select("extras").where(F.col("extras").isNotNull()).distinct()
             .select("extras", F.explode(F.array_distinct(id_list("extras"))).alias("topping_id"))
             .join(known, "topping_id", "left_semi").groupBy("extras").agg(F.collect_set("topping_id").alias("items")))
    pizzas = lines.select("extras").join(lists, "extras").select("items").checkpoint()
    total = pizzas.count()
    needed = max(min_pizzas, -(-total // one_in))
    # Half a pizza less keeps rounding from asking for one too many.
    found = (FPGrowth(minSupport=min(1.0, (needed - 0.5) / max(total, 1))).fit(pizzas).freqItemsets
             .where((F.size("items") > 1) & (F.col("freq") >= needed)))
    named = (found.select(F.array_sort("items").alias("set"), "freq").select("set", "freq", F.posexplode("set").alias("place", "topping_id"))
             .join(known, "topping_id").groupBy("set", "freq").agg(F.array_sort(F.collect_list(F.struct("place", "topping_name"))).alias("names")))
    return named.select(F.array_join(F.transform("set", lambda i: i.cast("string")), ", ").alias("topping_ids"),
                        F.array_join(F.transform("names", lambda n: n["topping_name"]), ", ").alias("toppings"),
                        F.size("set").alias("n_toppings"), F.col("freq").alias("n_pizzas"))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests as an oracle.

_BRIDGE = f"({id_tokens_sql('pizza_recipes', 'pizza_id', 'toppings')})"
_NUMBERED = f"""(SELECT row_number() OVER (ORDER BY order_time NULLS FIRST, order_id NULLS FIRST,
  pizza_id NULLS FIRST, customer_id NULLS FIRST, exclusions NULLS FIRST, extras NULLS FIRST) AS row_id, *
  FROM ({LINES_SQL}))"""

NUMBER_LINES_SQL = f"SELECT row_id, order_id, customer_id, pizza_id, exclusions, extras, order_time FROM {_NUMBERED}"

RECIPE_INGREDIENTS_SQL = f"""
SELECT n.pizza_name, t.topping_name FROM {_BRIDGE} b JOIN pizza_names n ON b.pizza_id = n.pizza_id
JOIN pizza_toppings t ON b.id = t.topping_id"""

RECIPE_LISTS_SQL = f"""
SELECT n.pizza_id, n.pizza_name, l.toppings FROM pizza_names n LEFT JOIN (
  SELECT b.pizza_id, string_agg(t.topping_name, ', ' ORDER BY t.topping_id) AS toppings
  FROM (SELECT DISTINCT pizza_id, id FROM {_BRIDGE}) b JOIN pizza_toppings t ON b.id = t.topping_id
  GROUP BY b.pizza_id) l ON n.pizza_id = l.pizza_id"""


def _top_sql(column: str) -> str:
    return f"""WITH lines AS ({LINES_SQL})
SELECT t.topping_name, count(t.topping_id) AS times_ordered
FROM ({id_tokens_sql('lines', 'order_id', column)}) x LEFT JOIN pizza_toppings t ON x.id = t.topping_id
GROUP BY t.topping_name ORDER BY times_ordered DESC, t.topping_name NULLS LAST LIMIT 1"""


TOP_EXTRA_SQL = _top_sql("extras")
TOP_EXCLUSION_SQL = _top_sql("exclusions")


def _names_sql(column: str) -> str:
    return f"""(SELECT row_id, string_agg(t.topping_name, ', ' ORDER BY x.pos) AS names
  FROM ({id_tokens_sql(_NUMBERED, 'row_id', column)}) x JOIN pizza_toppings t ON x.id = t.topping_id
  GROUP BY row_id)"""


EXCLUSION_NAMES_SQL = f"""
SELECT l.row_id, l.order_id, n.pizza_name, e.names AS exclusion_name FROM {_NUMBERED} l
JOIN pizza_names n ON l.pizza_id = n.pizza_id JOIN {_names_sql('exclusions')} e ON l.row_id = e.row_id"""

EXTRA_NAMES_SQL = f"""
SELECT l.row_id, l.order_id, n.pizza_name, e.names AS extra_name FROM {_NUMBERED} l
JOIN pizza_names n ON l.pizza_id = n.pizza_id JOIN {_names_sql('extras')} e ON l.row_id = e.row_id"""

UNMODIFIED_LINES_SQL = f"""
SELECT l.row_id, l.order_id, n.pizza_name, CAST(NULL AS VARCHAR) AS exclusion_name, CAST(NULL AS VARCHAR) AS extra_name
FROM {_NUMBERED} l JOIN pizza_names n ON l.pizza_id = n.pizza_id
WHERE l.exclusions IS NULL AND l.extras IS NULL"""

ORDER_LABELS_SQL = f"""
SELECT l.row_id, l.order_id, n.pizza_name || coalesce(' - Exclude ' || e.names, '') || coalesce(' - Extra ' || x.names, '') AS label
FROM {_NUMBERED} l LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
LEFT JOIN {_names_sql('exclusions')} e ON l.row_id = e.row_id
LEFT JOIN {_names_sql('extras')} x ON l.row_id = x.row_id"""

DISTINCT_ORDER_LABELS_SQL = f"""
WITH e AS ({EXCLUSION_NAMES_SQL}), x AS ({EXTRA_NAMES_SQL}), u AS ({UNMODIFIED_LINES_SQL})
SELECT e.order_id, e.pizza_name || ' - Exclude ' || e.exclusion_name || coalesce(' - Extra ' || x.extra_name, '') AS label
FROM e LEFT JOIN x ON e.row_id = x.row_id
UNION
SELECT x.order_id, x.pizza_name || coalesce(' - Exclude ' || e.exclusion_name, '') FROM x LEFT JOIN e ON e.row_id = x.row_id
UNION
SELECT order_id, pizza_name FROM u"""

_MULTISET = f"""
recipe AS (SELECT DISTINCT b.pizza_id, b.id AS topping_id FROM {_BRIDGE} b JOIN pizza_toppings t ON b.id = t.topping_id),
exc AS (SELECT row_id, id FROM ({id_tokens_sql('ln', 'row_id', 'exclusions')})),
ext AS (SELECT row_id, x.id AS topping_id FROM ({id_tokens_sql('ln', 'row_id', 'extras')}) x
        JOIN pizza_toppings t ON x.id = t.topping_id),
items AS (
  SELECT ln.row_id, r.topping_id FROM ln JOIN recipe r ON ln.pizza_id = r.pizza_id
  WHERE NOT EXISTS (SELECT 1 FROM exc WHERE exc.row_id = ln.row_id AND exc.id = r.topping_id)
  UNION ALL SELECT row_id, topping_id FROM ext)"""

LINE_INGREDIENTS_SQL = f"""
WITH ln AS (SELECT l.*, n.pizza_name FROM {_NUMBERED} l JOIN pizza_names n ON l.pizza_id = n.pizza_id), {_MULTISET},
counted AS (SELECT i.row_id, t.topping_name, count(*) AS q FROM items i JOIN pizza_toppings t
  ON i.topping_id = t.topping_id GROUP BY i.row_id, i.topping_id, t.topping_name)
SELECT ln.row_id, ln.order_id, ln.pizza_name || ': ' || coalesce(string_agg(
  CASE WHEN c.q > 1 THEN CAST(c.q AS VARCHAR) || 'x' || c.topping_name ELSE c.topping_name END, ', '
  ORDER BY lower(c.topping_name), c.topping_name), '') AS ingredients
FROM ln LEFT JOIN counted c ON ln.row_id = c.row_id GROUP BY ln.row_id, ln.order_id, ln.pizza_name"""

INGREDIENT_USAGE_SQL = f"""
WITH runs AS ({DELIVERIES_SQL}),
ln AS (SELECT l.* FROM {_NUMBERED} l JOIN pizza_names n ON l.pizza_id = n.pizza_id
       JOIN runs r ON l.order_id = r.order_id AND r.cancellation IS NULL), {_MULTISET}
SELECT i.topping_id, t.topping_name, count(*) AS quantity FROM items i
JOIN pizza_toppings t ON i.topping_id = t.topping_id GROUP BY i.topping_id, t.topping_name
ORDER BY quantity DESC"""

TOPPING_DEMAND_BY_WEEK_SQL = f"""
WITH runs AS ({DELIVERIES_SQL}),
ln AS (SELECT l.* FROM {_NUMBERED} l JOIN pizza_names n ON l.pizza_id = n.pizza_id
       JOIN runs r ON l.order_id = r.order_id AND r.cancellation IS NULL
       WHERE l.order_time IS NOT NULL), {_MULTISET}
SELECT CAST(date_trunc('week', ln.order_time) AS DATE) AS week_start, i.topping_id, t.topping_name,
  count(*) AS quantity
FROM items i JOIN ln ON i.row_id = ln.row_id JOIN pizza_toppings t ON i.topping_id = t.topping_id
GROUP BY 1, 2, 3"""

APPROX_TOP_TOPPINGS_EXACT_SQL = f"""
WITH lines AS ({LINES_SQL}), ids AS (SELECT id FROM ({id_tokens_sql('lines', 'order_id', 'extras')}))
SELECT id AS topping_id, CAST(count(*) AS DOUBLE) AS est_count FROM ids GROUP BY id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ids)"""
