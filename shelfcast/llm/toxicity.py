"""Toxicity scores from gradient-boosted trees over dense text features.

The features are the density of abusive words, how close those stand to second-person
words, and the rates of capitals, punctuation and obfuscated words.  The lexicon starts
from a short list and learns further words, in any language, from the labelled sample.
Isotonic regression on rows that the trees did not see turns margins into probabilities.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import fold, written
from shelfcast.sources.tables import read_table

#: Labelled rows the model is fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
TREES = 20
FOLDS = 5

ABUSIVE = frozenset("""
    idiot moron stupid loser scum trash pathetic worthless disgusting clown dumb imbecile bastard
    idiote imbécile connard abruti ordure dummkopf idiot vollidiot abschaum arschloch
    idiota imbécil estúpido basura cabrón""".split())
SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre
    tú ti usted ustedes vosotros""".split())
_WORD = re.compile(r"\w+")
_DISGUISED = re.compile(r"\b[^\W\d_]+[@$0134*!.]+[^\W\d_]+\b")
_PLAIN = str.maketrans("@$0134!", "asoieai", "*.")


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Dense features of one text; all zero for an empty one."""
    if not text:
        return [0.0] * 8
    words = _WORD.findall(text.lower())
    hits = [i for i, w in enumerate(words) if w in lexicon]
    disguised = _DISGUISED.findall(text)
    hidden = sum(w.lower().translate(_PLAIN) in lexicon for w in disguised)
    close = sum(any(w in SECOND_PERSON for w in words[max(0, i - 5):i + 6]) for i in hits)
    n, size = max(len(words), 1), len(text)
    capitals = len(re.findall(r"[A-ZÀ-Þ]", text))
    marks = len(re.findall(r"[!?*$%&#@]", text))
    return [len(hits) / n, float(np.log1p(len(hits))), close / n, capitals / size, marks / size,
            len(disguised) / n, float(np.log1p(hidden)), float(np.log1p(n))]


def feature_column(text: Column, lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_features(t, lexicon))

    return array_to_vector(features(text))


def learned_lexicon(sample: DataFrame) -> frozenset[str]:
    """Words that nearly only toxic texts of the bounded sample use, with the listed ones."""
    words = sample.select("toxic", F.explode(F.array_distinct(
        F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}_]+"))).alias("word")).where("word != ''")
    telling = (words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
               .where("bad >= 5 and bad >= 0.9 * n").select("word"))
    return ABUSIVE | {r["word"] for r in telling.collect()}


class ToxicityModel:
    """Fitted lexicon, trees and calibration; ``score`` adds a probability to any table."""

    def __init__(self, lexicon: frozenset[str], trees: GBTClassificationModel | None,
                 calibration: IsotonicRegressionModel | None, prior: float):
        self.lexicon, self.trees, self.calibration, self.prior = lexicon, trees, calibration, prior

    def _margins(self, df: DataFrame) -> DataFrame:
        scored = self.trees.transform(df)
        return scored.withColumn("_margin", vector_to_array("_raw")[1]).drop("_raw", "_chance", "_class")

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add ``column`` (0 to 1) to every row; null and empty texts are scored as empty."""
        if self.trees is None:
            return docs.withColumn(column, F.lit(self.prior))
        scored = self._margins(docs.withColumn("_features", feature_column(F.col("text"), self.lexicon)))
        return (self.calibration.transform(scored).withColumn(column, F.col("_score"))
                .drop("_features", "_margin", "_score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled rows outside the held-out fold.

    Without both classes in the sample every text gets the share of toxic labels.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & (fold("doc_id", FOLDS) != 0))
              .select("doc_id", F.col("toxic").cast("double").alias("toxic")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    n, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    if bad in (0, n):
        return ToxicityModel(ABUSIVE, None, None, float(bad / n) if n else 0.0)
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    lexicon = learned_lexicon(sample.where(~calibrating))
    ready = written(sample.select("doc_id", "toxic", feature_column(F.col("text"), lexicon).alias("_features")),
                    "toxicity-features")
    trees = (GBTClassifier(featuresCol="_features", labelCol="toxic", predictionCol="_class", maxIter=TREES,
                           maxDepth=3, stepSize=0.3, seed=7)
             .setRawPredictionCol("_raw").setProbabilityCol("_chance")).fit(ready.where(~calibrating).coalesce(4))
    model = ToxicityModel(lexicon, trees, None, bad / n)
    held = ready.where(calibrating)
    model.calibration = IsotonicRegression(featuresCol="_margin", labelCol="toxic", predictionCol="_score").fit(
        model._margins(held if held.take(1) else ready))
    return model


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))
