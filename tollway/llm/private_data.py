"""Finding personal data in texts with DataFrame expressions alone.

Generators propose spans by loose patterns. Spans of the four base kinds that
pass their format's own check always count, and so do keys and numbers of a known
format. All others are judged by boosted trees over their format, which learn from
spans that a word before them names; the trees run as plain
column expressions inside each row, so that nothing is exploded or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.llm.tables import read_table
from tollway.session import work_folder

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Base kinds in the order in which they are listed. Possessive quantifiers and
#: the conditions at the start keep each search linear in the text's length.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kinds that a known format or the trees confirm.
PROPOSED = {
    "secret": r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*+[0-9])(?=[0-9_/+=-]*+[A-Za-z])[A-Za-z0-9_/+=-]{8,}+",
    "number": r"(?<![0-9+(.-])(?:\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}|[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}|[0-9]{2}(?:[\x20.-][0-9]{2}){4})(?![0-9-]|\.[0-9])",
}
#: Formats of access keys, and of phone and social security numbers, that count
#: without a word that names them.
KNOWN = {
    "secret": r"^(?:A[KS]IA[A-Z0-9]{16}|gh[opsru]_[A-Za-z0-9]{30,}|github_pat_\w{20,}|glpat-[\w-]{20,}|sk[-_][\w-]{16,}|xox[abeprs]-[\w-]{10,}|AIza[\w-]{35}|eyJ[\w-]{10,})$",
    "number": r"^(?:(?!000|666|9)[0-9]{3}([\x20-])(?!00)[0-9]{2}\1(?!0000)[0-9]{4}|0[1-9](?:[\x20.-][0-9]{2}){4}|\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4})$",
}
CONTEXT_CHARS = 24
#: Words before a span that say what it is; they label the rows to learn from.
CUES = {
    "secret": r"(?i)(?:token|key|secret|passw(?:or)?d|credential)s?\W*$",
    "number": r"(?i)(?:phone|tel|fax|call|mobile|cell)\W*$",
}
#: Steps in which the trees see shares of a span's characters, and doublings of its length.
SHARE_STEPS, LENGTH_STEPS = 16, 4
#: More than any of these has values, so that the trees can split between any two.
MAX_BINS = 128
SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>"


#: Items of an array that are gone through together.
BLOCK = 64


def scan(items: Column, state: Column, step: Callable[[Column, Column], Column]) -> Column:
    """An array with an output for each item, which may depend on those before.

    ``step`` takes the state and an item and returns a struct of the next
    ``state`` and the ``out``put. Outputs are collected by blocks: adding each to
    the whole array would copy that array every time.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))

    def add(done: Column, item: Column) -> Column:
        return once(step(done["state"], item), lambda new: F.struct(new["state"].alias("state"), F.concat(done["out"], F.array(new["out"])).alias("out")))

    def add_block(done: Column, block: Column) -> Column:
        inner = F.aggregate(F.slice(block, 2, F.lit(BLOCK)), once(step(done["state"], block[0]), lambda new: F.struct(new["state"].alias("state"), F.array(new["out"]).alias("out"))), add)
        return once(inner, lambda new: F.struct(new["state"].alias("state"), F.concat(done["out"], F.array(new["out"])).alias("out")))

    first = once(step(state, items[0]), lambda new: F.struct(state.alias("state"), F.slice(F.array(F.array(new["out"])), 1, 0).alias("out")))
    return F.flatten(F.aggregate(blocks, first, add_block, lambda done: done["out"]))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out a single time."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, kind: str, pattern: str) -> Column:
    """The matches of a pattern with their offsets in characters.

    The pieces of text between the matches tell where each one starts.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        before = F.right(F.concat(state["tail"], F.right(pair["gap"], F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
        tail = F.right(F.concat(before, F.right(pair["value"], F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS))
        return F.struct(F.struct(end.alias("at"), tail.alias("tail")).alias("state"), span.alias("out"))

    pairs = F.filter(F.arrays_zip(between.alias("gap"), values.alias("value")), lambda pair: pair["value"].isNotNull())
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("tail"))
    found = once(pairs, lambda pairs: scan(pairs, begin, step))
    return F.when(F.size(values) > 0, found).otherwise(F.array().cast(SPAN))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a number's digits, every second one doubled, add up to tens."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, F.length(number) - place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def is_valid(span: Column) -> Column:
    """Whether a match of a base kind passes the check of its format."""
    number = digits(span["value"])
    card = F.when(F.length(number).between(16, 19), passes_luhn(number)).otherwise(False)
    return (
        F.when(span["kind"] == "email", True)
        .when(span["kind"] == "ip", span["value"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(span["kind"] == "card", card)
        .when(span["kind"] == "phone", F.length(number).between(8, 15))
        .otherwise(False)
    )


def features(span: Column) -> dict[str, Column]:
    """What the trees know of a span: its format and the marks before it.

    All are whole numbers with few values, so that many spans are alike.
    """
    value, before = span["value"], span["before"]
    size = F.length(value)
    share = lambda pattern: F.floor(SHARE_STEPS * F.length(F.regexp_replace(value, pattern, "")) / size)
    return {
        "length": F.floor(LENGTH_STEPS * F.log2(size)),
        "digit_share": share("[^0-9]"),
        "capital_share": share("[^A-Z]"),
        "hex_share": share("[^0-9a-fA-F]"),
        "mark_share": share("[A-Za-z0-9]"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("int"),
        "quoted": before.rlike("[\"']$").cast("int"),
        "is_number": (span["kind"] == "number").cast("int"),
    }


def find_spans(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with ``base`` and ``proposed``, arrays of spans with offsets.

    ``base`` has the valid spans of each base kind. Base and proposed spans
    may overlap. A null or empty text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*(F.filter(matches(whole, kind, pattern), is_valid) for kind, pattern in BASE.items()))
    proposed = F.concat(*(matches(whole, kind, pattern) for kind, pattern in PROPOSED.items()))
    out = docs.withColumns({"base": base, "proposed": proposed})
    return out.drop(text) if drop_text else out


def is_known(span: Column) -> Column:
    """Whether a proposed span has a format that needs no further sign."""
    return F.coalesce(*(F.when(span["kind"] == kind, span["value"].rlike(pattern)) for kind, pattern in KNOWN.items()))


def learn_trees(found: DataFrame) -> tuple[object, float] | None:
    """Boosted trees for proposed spans, and the score from which they count.

    Cue words before a span or a known format label it; other spans are unlabelled,
    not wrong. All spans fit trees that tell how likely a span is labelled. The
    mean of that over the labelled spans is the share of right spans that have a
    label, and a span counts from half of it on, where it is more likely right
    than not. Spans that are alike to the trees are one row that weighs as many,
    so the rows hardly grow with the texts. None, if all spans are labelled or none.
    """
    cue = F.coalesce(*(F.when(F.col("s.kind") == kind, F.col("s.before").rlike(pattern)) for kind, pattern in CUES.items()))
    spans = found.select(F.explode("proposed").alias("s")).select(
        *(value.cast("double").alias(name) for name, value in features(F.col("s")).items()),
        (cue | is_known(F.col("s"))).cast("double").alias("label"),
    )
    folder = work_folder(found.sparkSession, "private-spans")
    alike = spans.groupBy(*spans.columns).agg(F.count("*").cast("double").alias("weight"))
    alike.coalesce(1).sortWithinPartitions(*spans.columns).write.parquet(folder)
    rows = VectorAssembler(inputCols=spans.columns[:-1], outputCol="features").transform(found.sparkSession.read.parquet(folder))
    if rows.select("label").distinct().count() < 2:
        return None
    # Spark looks for splits in as many rows as the bins squared: here in every row.
    bins = max(MAX_BINS, math.isqrt(rows.count()) + 1)
    model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=bins, weightCol="weight", seed=1).fit(rows)
    scored = model.transform(rows.where("label = 1")).withColumn("score", vector_to_array("probability")[1])
    return model, scored.agg(F.sum(F.col("score") * F.col("weight")) / F.sum("weight")).first()[0] / 2


def tree_score(model: object, span: Column) -> Column:
    """The probability that the fitted trees give a span, as an expression."""
    values = list(features(span).values())

    def walk(node: object) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(node.prediction())
        split = node.split()
        return F.when(values[split.featureIndex()] <= split.threshold(), walk(node.leftChild())).otherwise(walk(node.rightChild()))

    margin = sum((walk(tree._java_obj.rootNode()) * weight for tree, weight in zip(model.trees, model.treeWeights)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def select_spans(found: DataFrame) -> DataFrame:
    """``found`` with ``added``: proposed spans that a known format or the trees
    confirm and that don't overlap a base span."""
    trees = learn_trees(found)

    def counts(span: Column) -> Column:
        apart = ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return apart & (is_known(span) if trees is None else is_known(span) | (tree_score(trees[0], span) >= trees[1]))

    return found.withColumn("added", F.filter("proposed", counts))


def find_private_data(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with ``base`` and ``added`` spans of personal data."""
    folder = work_folder(docs.sparkSession, "private-data")
    find_spans(docs, text, drop_text).write.parquet(folder)
    return select_spans(docs.sparkSession.read.parquet(folder)).drop("proposed")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in the text replaced by its kind
    in brackets; of overlapping spans the first one names the whole."""
    found = find_private_data(docs, text)
    spans = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    piece = lambda first, end: F.substring(F.col(text), (first + 1).cast("int"), F.greatest(end - first, F.lit(0)).cast("int"))

    def add(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        mark = F.concat(piece(done["at"], span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        out = F.when(fresh, F.concat(done["out"], mark)).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, add, lambda done: F.concat(done["out"], piece(done["at"], F.length(text))))
    return found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(F.col(text))).select(*docs.columns)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, by kind as listed and then start."""
    order = F.array(*(F.lit(kind) for kind in (*BASE, *PROPOSED)))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind and where it is."""
    found = find_private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), drop_text=True)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
    )
