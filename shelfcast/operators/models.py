"""Model training, scoring and evaluation.

Every model is a table of tree nodes saved with a manifest of its ordered features,
label and type, so scoring binds features by name.  Training inputs are sanitised
(missing and non-finite values read as 0) and cached once.  Models that share an input
are fitted side by side.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.trees import NODES, Growth, TreeModel, bin_edges, binned_rows, grow_trees
from shelfcast.sources.tables import new_version, newest_version

#: Memory that the binned rows of a fit may take on one worker, and bytes of a row besides its features.
WORKER_BYTES, ROW_BYTES = 1_500_000_000, 50
FOREST_PART = 25


@dataclass(frozen=True)
class Candidate:
    """A named regressor configuration."""
    name: str
    kind: str  # "forest" or "boost"
    params: dict = field(default_factory=dict)

    def growth(self, seed: int = 42) -> Growth:
        forest, p = self.kind == "forest", self.params
        return Growth(trees=p["numTrees" if forest else "maxIter"], depth=p["maxDepth"],
                      rate=p.get("stepSize", 0.1), row_share=p.get("subsamplingRate", 1.0),
                      feature_share=float(p.get("featureSubsetStrategy", 1.0)),
                      rows_per_leaf=p.get("minInstancesPerNode", 1), forest=forest, seed=seed)


# Demand candidates.
DEMAND_CANDIDATES = (
    Candidate("forest", "forest", {"numTrees": 200, "maxDepth": 12, "minInstancesPerNode": 5,
                                   "featureSubsetStrategy": "0.6"}),
    Candidate("boost_d6", "boost", {"maxIter": 500, "stepSize": 0.05, "maxDepth": 6,
                                    "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}),
    Candidate("boost_d8", "boost", {"maxIter": 500, "stepSize": 0.05, "maxDepth": 8,
                                    "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}),
)
# Campaign lift models: one per label.
LIFT_MODEL = Candidate("boost_d5", "boost", {"maxIter": 120, "maxDepth": 5, "stepSize": 0.08,
                                             "subsamplingRate": 0.8})
# Peak-lift candidates compared by time-ordered cross-validation.
LIFT_CV_CANDIDATES = (
    Candidate("boost_d4", "boost", {"maxIter": 300, "maxDepth": 4, "stepSize": 0.05,
                                    "subsamplingRate": 0.8}),
    Candidate("boost_d5", "boost", {"maxIter": 300, "maxDepth": 5, "stepSize": 0.05,
                                    "subsamplingRate": 0.8}),
)
# Weighted regional surge model.
REGIONAL_MODEL = Candidate("boost_d10", "boost", {"maxIter": 700, "stepSize": 0.025,
                                                  "maxDepth": 10, "minInstancesPerNode": 10,
                                                  "subsamplingRate": 0.8})


def sanitize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Missing, NaN and infinite feature values become 0."""
    def clean(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0)) \
            .otherwise(x).alias(c)
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *[clean(c) for c in cols])


def side_by_side(job: Callable[[Any], Any], inputs: Iterable[Any]) -> list[Any]:
    """Results of one Spark job per input; the jobs run at the same time."""
    inputs = list(inputs)
    with ThreadPoolExecutor(max(1, min(8, len(inputs)))) as pool:
        return list(pool.map(job, inputs))


def training_workers(rows: int, features: int) -> int:
    """How many workers must share the rows of a fit to hold them in memory."""
    return max(1, math.ceil(rows * (features + ROW_BYTES) / WORKER_BYTES))


def indicator_features(column: str, levels: list[str]) -> list[str]:
    return [f"{column}_{v}" for v in levels]


def fit(train: DataFrame, features: list[str], label: str, c: Candidate, weight: str | None = None,
        indicators: str | None = None, levels: list[str] | None = None) -> TreeModel:
    """Fit a model on sanitised rows.  The trees of a forest do not need each other, so its parts
    grow side by side.

    With ``indicators``, the model also has a feature ``<indicators>_<value>`` for each of
    ``levels``, which is 1 for rows with that value in the text column ``indicators``.
    """
    levels = levels or []
    growth, edges = c.growth(), bin_edges(train, features)
    partitions = training_workers(train.count(), len(features))
    parts = [growth]
    if growth.forest:
        parts = [replace(growth, part=range(i, min(i + FOREST_PART, growth.trees)))
                 for i in range(0, growth.trees, FOREST_PART)]
    binned = binned_rows(train, features, label, edges, weight, indicators, levels)
    if len(parts) > 1:
        binned = binned.cache()
        binned.count()
    nodes = side_by_side(lambda g: grow_trees(binned, edges, g, partitions, len(levels)).toPandas(), parts)
    if len(parts) > 1:
        binned.unpersist()
    return TreeModel(pd.concat(nodes, ignore_index=True), features + indicator_features(indicators, levels))


def save_bundle(spark: SparkSession, model: TreeModel, path: str, features: list[str],
                label: str, model_type: str, means: dict[str, float] | None = None,
                facts: dict[str, Any] | None = None) -> None:
    """Save the next version of a model with its manifest: ordered features, label, type
    and, where given, the features' training means and further ``facts`` such as training dates.
    Writing the manifest publishes it; earlier versions stay."""
    version = new_version(path)
    base = pd.DataFrame([{"tree": -1, "node": 0, "feature": -1, "split": 0.0, "left": -1, "value": model.base,
                          "cover": 0.0, "gain": 0.0}])
    nodes = pd.concat([base, model.nodes], ignore_index=True)
    spark.createDataFrame(nodes, NODES).coalesce(1).write.parquet(f"{version}/model")
    manifest = {"features": features, "label": label, "model_type": model_type}
    if means:
        manifest["means"] = means
    manifest |= facts or {}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1) \
        .write.text(f"{version}/manifest")


def load_bundle(spark: SparkSession, path: str) -> tuple[TreeModel, dict] | None:
    """Load the newest published model and its manifest; None when there is none.  A
    damaged model raises an error."""
    version = newest_version(spark, path, "manifest/_SUCCESS")
    if version is None:
        return None
    manifest = json.loads(spark.read.text(f"{version}/manifest").first()[0])
    return TreeModel(spark.read.parquet(f"{version}/model").toPandas(), manifest["features"]), manifest


def predict(model: TreeModel, df: DataFrame, out: str = "prediction", indicators: str | None = None) -> DataFrame:
    """Add the model's prediction for every row; features are bound by name.  The model's last
    features may be the indicators ``<indicators>_<value>`` of a text column."""
    dense = [f for f in model.features if indicators is None or not f.startswith(f"{indicators}_")]
    position = {f[len(indicators) + 1:]: i for i, f in enumerate(model.features) if i >= len(dense)} if indicators else {}

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        rows = np.column_stack([c.to_numpy(float) for c in columns[:len(dense)]])
        return pd.Series(model.predict(rows, columns[-1].map(position).fillna(-1).to_numpy(int) if position else None))
    columns = [F.col(c).cast("double") for c in dense] + ([F.col(indicators).cast("string")] if position else [])
    return df.withColumn(out, score(*columns))


def attributions(model: TreeModel, df: DataFrame, out: str = "attributions") -> DataFrame:
    """Add the exact Shapley value of every feature, in the model's order, for every row."""
    @F.pandas_udf("array<double>")
    def explain(*columns: pd.Series) -> pd.Series:
        return pd.Series(list(model.attributions(np.column_stack([c.to_numpy(float) for c in columns]))))
    return df.withColumn(out, explain(*[F.col(c).cast("double") for c in model.features]))


def error_aggs(y: str, p: str, digits: int | None = 4) -> list[Column]:
    """n, wmape, rmse, mae and r2 = 1 - SSE/SST of p against y."""
    e = F.col(p) - F.col(y)
    vals = {
        "wmape": 100 * F.sum(F.abs(e)) / F.sum(F.abs(F.col(y))),
        "rmse": F.sqrt(F.avg(e * e)),
        "mae": F.avg(F.abs(e)),
        "r2": 1 - F.sum(e * e) / (F.count(F.lit(1)) * F.var_pop(F.col(y))),
    }
    from shelfcast.functions import round_half_up
    return [F.count(F.lit(1)).alias("n")] + [
        (round_half_up(v, digits) if digits is not None else v).alias(k) for k, v in vals.items()]


def importances(spark: SparkSession, model: TreeModel, features: list[str]) -> DataFrame:
    """Features ranked by importance with percent share (ties by name)."""
    rows = [(f, model.importances()[f]) for f in features]
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance",
                     (100 * F.col("importance")).alias("share_pct"))
