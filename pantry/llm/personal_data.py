"""Find and redact personal data with SQL functions and boosted trees.

Strict rules find e-mail addresses, network addresses, payment cards and phone
numbers. Beside them, loose generators propose overlapping spans: anything around
an at sign, and any grouping of seven digits or more, with and without its leading
sign. Boosted trees score the proposals by their format and surroundings. They
learn from all texts of the corpus itself: proposals that overlap a strict find are
examples of personal data, the others are not. The score from which a proposal is
redacted is calibrated on proposals the trees have not seen. The trees are fitted by Spark and
then written out as one SQL expression, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.llm.batches import unwrapped, wrapped
from pantry.llm.spans import hide, no_spans, spans_of
from pantry.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
# A search that fails at the start of a run of name characters or digits fails all along it, so none
# begins inside a run, unless the last find ended there; long runs then take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Loose forms: around an at sign, and groups of digits that no letter or digit touches.
LOOSE_MAIL = r"[^\s@]{1,64}(?:@| ?[(\[]at[)\]] ?)[^\s@]{2,255}"
LOOSE_NUMBER = r"(?<![A-Za-z0-9])[0-9(][0-9 ()./-]{5,40}[0-9](?![A-Za-z0-9])"
CONTEXT = r"(?i)\b(?:tel|phone|call|fax|mobile|e-?mail|contact|card|visa|account|ip|host)\b"
FEATURES = ("digits", "length", "separators", "brackets", "dots", "dashes", "at", "dot_after_at", "luhn", "octets",
            "context", "sign_before", "groups")
PRECISION = 0.98


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of value have a valid check digit."""
    back = F.reverse(_digits(value))

    def part(i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).try_cast("int")
        twice = digit * 2
        return F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    places = F.sequence(F.lit(1), F.greatest(F.length(back), F.lit(1)))
    return F.coalesce(F.aggregate(F.transform(places, part), F.lit(0), lambda a, b: a + b) % 10 == 0, F.lit(False))


def _octets(value: Column) -> Column:
    """Whether all dotted parts are numbers up to 255, however many zeros lead them."""
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def strict_spans(text: Column) -> Column:
    """E-mail, network address, card and phone spans by fixed rules, by kind and then start."""
    between = lambda low, high: lambda v: F.length(_digits(v)).between(low, high)
    digits = text.rlike("[0-9]")
    when = lambda condition, spans: F.when(condition, spans).otherwise(no_spans())
    return F.concat(when(F.contains(text, F.lit("@")), spans_of(text, "email", EMAIL)),
                    when(digits, spans_of(text, "ip", ADDRESS, _octets)),
                    when(digits, spans_of(text, "card", CARD, lambda v: between(13, 19)(v) & passes_luhn(v))),
                    when(F.contains(text, F.lit("+")), spans_of(text, "phone", PHONE, between(9, 15))))


def _measures(text: Column, s: Column) -> list[Column]:
    value, number = s["value"], lambda c: c.cast("double")
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    before = F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24)))
    return [number(c) for c in (
        F.length(_digits(value)), F.length(value), count("[ ()./-]"), count("[()]"), count(r"\."), count("-"), count("@"),
        value.rlike(r"@.*\."), passes_luhn(value), value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$") & _octets(value),
        before.rlike(CONTEXT), before.rlike(r"\+$"), F.size(F.split(value, "[^0-9]+")))]


def proposals(text: Column, strict: Column) -> Column:
    """Loose spans with their measures, and whether each overlaps a strict one."""
    loose = F.concat(
        F.when(text.rlike(r"@|[(\[]at[)\]]"), spans_of(text, "email", LOOSE_MAIL)).otherwise(no_spans()),
        F.when(text.rlike("[0-9]"), spans_of(text, "number", LOOSE_NUMBER, lambda v: F.length(_digits(v)) >= 7)).otherwise(no_spans()))
    return F.transform(loose, lambda s: F.struct(
        s.alias("span"), F.array(*_measures(text, s)).alias("measures"),
        F.exists(strict, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])).alias("known")))


def _tree(node, measures: Column) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.numDescendants() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(F.get(measures, F.lit(split.featureIndex())) <= float(split.threshold()),
                  _tree(node.leftChild(), measures)).otherwise(_tree(node.rightChild(), measures))


def examples(documents: DataFrame) -> DataFrame:
    """The proposals of all documents: label, measures, calibrates, and in `weight` how many are equal in these.

    There are far fewer kinds of measures than proposals, so that fits over all texts stay small.
    """
    return (documents.select("text").where(F.col("text").rlike("[0-9@]"))
            .withColumn("strict", strict_spans(F.col("text")))
            .select(F.explode(proposals(F.col("text"), F.col("strict"))).alias("p"))
            .select("p.measures", F.col("p.known").cast("double").alias("label"), F.xxhash64("p.span.value", "p.span.start").alias("pick"))
            .groupBy("label", "measures", (F.pmod("pick", F.lit(4)) == 0).alias("calibrates")).agg(F.count(F.lit(1)).cast("double").alias("weight")))


def fit_proposals(documents: DataFrame, precision: float = PRECISION):
    """A function from measures to whether a proposal is redacted; None where the corpus gives no examples of both kinds."""
    ensure_checkpoint_dir(documents.sparkSession)
    rows = examples(documents).checkpoint()
    training = rows.where("not calibrates")
    if training.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(labelCol="label", featuresCol="vector", weightCol="weight", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(
        training.select("label", "weight", array_to_vector("measures").alias("vector")))
    weights = model.treeWeights

    def margin(measures: Column) -> Column:
        return sum((_tree(tree._call_java("rootNode"), measures) * F.lit(float(w)) for tree, w in zip(model.trees, weights)), F.lit(0.0))

    scored = rows.where("calibrates").select(F.round(margin(F.col("measures")), 3).alias("score"), "label", "weight")
    levels = scored.groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("all")).orderBy(F.desc("score")).collect()
    good = seen = 0
    threshold = None
    for level in levels:  # scores have three decimals, so there are few levels however many rows
        good, seen = good + level["good"], seen + level["all"]
        if good >= precision * seen:
            threshold = level["score"]
    return None if threshold is None else lambda measures: F.round(margin(measures), 3) >= F.lit(threshold)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """documents with `strict_spans` and `added_spans`, arrays of kind, start, end and value.

    Added spans overlap no strict span. Null and empty texts have neither.
    Columns of these names are replaced.
    """
    accept = fit_proposals(documents)
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.withColumn("strict_spans", strict_spans(text))
    if accept is None:
        return found.withColumn("added_spans", no_spans())
    new = F.filter(proposals(text, F.col("strict_spans")), lambda p: ~p["known"] & accept(p["measures"]))
    name = lambda p: F.when(p["span"]["kind"] == "email", "email").when(p["measures"][9] == 1, "ip").when(
        p["measures"][0] > 12, "card").otherwise("phone")
    return found.withColumn("added_spans", F.when(text.rlike("[0-9@]"), F.transform(new, lambda p: F.struct(
        name(p).alias("kind"), p["span"]["start"].alias("start"), p["span"]["end"].alias("end"), p["span"]["value"].alias("value")))).otherwise(no_spans()))


def redact(documents: DataFrame) -> DataFrame:
    """documents with all personal data in `text` replaced by its kind, such as [EMAIL]; null texts stay null."""
    found = find_personal_data(wrapped(documents))
    return found.withColumn("text", hide(F.col("text"), F.concat("strict_spans", "added_spans"))).select(*unwrapped(documents.columns))
