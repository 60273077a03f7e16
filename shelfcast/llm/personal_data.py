"""Personal-data spans: fixed formats, plus candidates that boosted trees select.

Mail addresses, IP addresses, card numbers and international phone numbers are found by
format and checks.  High-recall generators then propose every other number-like span.
Words before it often settle what it is: "phone" or "passport" against "order" or "price".
Boosted trees learn from such spans which formats are personal and judge the spans without
such words, with a threshold calibrated on spans the trees did not see.  Everything runs as
SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import written
from shelfcast.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TREES = 10
PRECISION = 0.95

# The look-behinds only spare the matcher from trying every start within one run.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_DIGIT_RUN = r"[0-9][0-9 -]++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_NUMBERS = r"(?=[0-9(][0-9 ().-]{5,}[0-9])\(?[0-9]++(?:(?:\) ?|[ .-])\(?[0-9]++)*+"
_GROUPS = r"(?<![0-9])[0-9]{2,4}(?:[ .-][0-9]{2,4}){2,5}(?![0-9])"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_FILLERS = r"\b\W*(?:(?:number|no|nr|id|code|is|was|me|us|him|her|them|at|on|of|now)\b\W*)*$"
_CUES = (r"(?i)\b(?:phone|telephone|tel|call|mobile|cell|fax|contact|card|visa|account|ssn|social security|"
         r"passport|iban|id)" + _FILLERS)
_PLAIN = (r"(?i)(?:\b(?:order|invoice|version|release|build|model|part|item|price|cost|costs|total|page|pages|"
          r"chapter|section|isbn|year|years|usd|eur)" + _FILLERS + r"|[$€£#] ?$)")
_DATES = r"^\(?(?:1[5-9]|20)[0-9]{2}(?:[ .-][0-9]{1,2}){2}\b|^(?:1[5-9]|20)[0-9]{2}[ -](?:1[5-9]|20)[0-9]{2}$|" \
         r"^[0-9]{1,2}[ .-][0-9]{1,2}[ .-](?:1[5-9]|20)[0-9]{2}$"
_THOUSANDS = r"^[0-9]{1,3}(?:[ .][0-9]{3})+$"
_SPANS = "array<struct<text:string,start:int,before:string>>"
FEATURES = ("digits", "size", "separators", "groups", "longest", "checked", "dotted")


def matches(text: Column, pattern: str, when: Column) -> Column:
    """Matches with their start in code points and the 24 characters before them."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))

    def step(acc: Column, x: Column) -> Column:
        at = acc["at"] + F.length(x["gap"])
        found = F.struct(x["text"].alias("text"), at.alias("start"), F.right(x["gap"], F.lit(24)).alias("before"))
        return F.struct((at + F.coalesce(F.length(x["text"]), F.lit(0))).alias("at"),
                        F.when(x["text"].isNull(), acc["out"]).otherwise(F.concat(acc["out"], F.array(found)))
                        .alias("out"))

    return F.when(when, F.aggregate(pieces, start, step, lambda acc: acc["out"])).otherwise(
        F.array().cast(_SPANS))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_card(text: Column) -> Column:
    return F.length(_digits(text)).between(13, 19) & F.call_function("luhn_check", _digits(text))


def _is_ip(text: Column) -> Column:
    return text.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")


def with_format_spans(docs: DataFrame) -> DataFrame:
    """Add ``_email, _ip, _card, _phone``: the spans that fixed formats and checks find."""
    text = F.coalesce("text", F.lit(""))
    # Blanks and hyphens that do not join two digits become letters, so a digit run is a plain class.
    joined = F.regexp_replace(text, r"(?<![0-9])[ -]|[ -](?![0-9])", "x")
    numeric = text.rlike("[0-9](?:[ -]?[0-9]){12}")
    found = {"email": matches(text, _EMAIL, F.contains(text, F.lit("@"))),
             "ip": matches(text, _IP, text.rlike(r"[0-9]\.[0-9]")),
             "card": matches(joined, _DIGIT_RUN, numeric),
             "phone": matches(text, _PHONE, F.contains(text, F.lit("+")))}
    passes = {"email": lambda s: F.lit(True), "ip": lambda s: _is_ip(s["text"]),
              "card": lambda s: _is_card(s["text"]),
              "phone": lambda s: F.length(_digits(s["text"])).between(9, 15)}
    return docs.withColumns({f"_{k}": F.filter(found[k], passes[k]) for k in KINDS})


def _proposals(text: Column) -> Column:
    """Number-like spans of both generators; they may overlap."""
    return F.array_distinct(F.concat(
        matches(text, _NUMBERS, text.rlike("[0-9][ ().-]?[0-9]")),
        matches(text, _GROUPS, text.rlike("[0-9]{2}[ .-][0-9]{2}"))))


def span_features(s: Column) -> list[Column]:
    """Format of a proposed span, in the order of ``FEATURES``."""
    text, digits = s["text"], _digits(s["text"])
    groups = F.split(text, "[^0-9]+")
    return [x.cast("double") for x in (
        F.length(digits), F.length(text), F.length(text) - F.length(digits), F.size(groups),
        F.array_max(F.transform(groups, F.length)), F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        F.contains(text, F.lit(".")))]


def evidence(s: Column) -> Column:
    """1.0 for a span that the words before it call personal, 0.0 for a plain figure, else null."""
    plain = s["before"].rlike(_PLAIN) | s["text"].rlike(_DATES) | ~F.length(_digits(s["text"])).between(7, 19)
    return (F.when(plain, 0.0).when(s["before"].rlike(_CUES), 1.0).when(s["text"].rlike(_THOUSANDS), 0.0))


def _tree_value(node, features: Column) -> Column:
    """One fitted regression tree as a nested CASE expression."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[int(split.featureIndex())] <= float(split.threshold()),
                  _tree_value(node.leftChild(), features)).otherwise(_tree_value(node.rightChild(), features))


def span_formats(docs: DataFrame) -> DataFrame:
    """``fitting, label, n`` and the ``FEATURES`` of every span whose context settles what it is.

    ``n`` counts the spans of one format, so the table stays small however many there are.
    ``fitting`` sets a quarter of the spans apart, by hash, to calibrate on.
    """
    spans = (docs.select(F.explode(_proposals(F.col("text"))).alias("s"))
             .select("s", evidence(F.col("s")).alias("label")).where("label is not null"))
    return spans.select((F.pmod(F.xxhash64("s"), F.lit(4)) != 0).alias("fitting"), "label", *[
        f.alias(n) for f, n in zip(span_features(F.col("s")), FEATURES)]).groupBy(
        "fitting", "label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n"))


def fit_span_selector(docs: DataFrame):
    """Function from a span to "is personal", fitted on all spans whose context settles it.

    The context decides where it can (``evidence``), the trees judge the format of the other
    spans.  Where one class is missing, or no threshold reaches ``PRECISION``, the trees
    select nothing.
    """
    formats = written(span_formats(docs), "span-formats")

    def settled(s: Column) -> Column:
        return F.coalesce(evidence(s) == 1, F.lit(False))

    if formats.where("fitting").select("label").distinct().count() < 2:
        return settled
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(formats)
    model = GBTClassifier(labelCol="label", weightCol="n", maxIter=TREES, maxDepth=3, stepSize=0.3, seed=5).fit(
        ready.where("fitting").coalesce(4))
    held = model.transform(ready.where("not fitting")).select(
        F.round(vector_to_array("rawPrediction")[1] / 2, 6).alias("margin"), "label", "n")
    ranked = held.groupBy("margin").agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n")).orderBy(
        F.desc("margin")).collect()
    threshold, good, n = None, 0.0, 0.0
    for r in ranked:
        good, n = good + r["good"], n + r["n"]
        if good >= PRECISION * n:
            threshold = r["margin"]
    if threshold is None:
        return settled
    roots = [t._java_obj.rootNode() for t in model.trees]
    weights = model.treeWeights

    def selected(s: Column) -> Column:
        features = F.array(*span_features(s))
        # A one-element transform names the features once for all trees.
        margin = F.transform(F.array(features), lambda f: reduce(
            lambda a, b: a + b, [_tree_value(r, f) * float(w) for r, w in zip(roots, weights)]))[0]
        return F.coalesce(evidence(s) == 1, margin >= threshold - 1e-6)

    return selected


def _placed(found: Column, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(s["text"])).alias("end")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of ``kind, start, end``.

    Positions are code points, the end exclusive.  ``spans`` holds the base spans, by kind
    and start, then those the trees add (kind ``number``).  Null and empty texts have none.
    """
    selected = fit_span_selector(docs)
    span = "array<struct<kind:string,start:int,end:int>>"
    base = F.concat(*[_placed(F.col(f"_{k}"), k) for k in KINDS]).cast(span)
    more = _placed(F.filter(_proposals(F.coalesce("text", F.lit(""))), selected), "number").cast(span)
    fresh = F.filter("_more", lambda m: ~F.exists("base_spans", lambda b: (b["start"] < m["end"])
                                                  & (m["start"] < b["end"])))
    return (with_format_spans(docs).withColumn("base_spans", base).withColumn("_more", more)
            .withColumn("spans", F.concat("base_spans", F.array_sort(fresh)))
            .drop("_more", *[f"_{k}" for k in KINDS]))


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets; null texts stay null."""
    found = find_personal_data(docs).withColumn("_order", F.array_sort(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] < acc["at"], acc["out"])
                        .otherwise(F.concat(acc["out"], gap, F.lit("<"), s["kind"], F.lit(">"))).alias("out"))

    clean = F.aggregate("_order", start, step, lambda acc: F.concat(
        acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("_order") > 0, clean).otherwise(F.col("text"))).select(*docs.columns)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, digest and list of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.col("base_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base_spans").cast("binary"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
