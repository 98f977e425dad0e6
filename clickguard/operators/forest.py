"""Random forest training, scoring and model storage (MLlib).

The forests learn the four unscaled features. Settings follow a fully grown
forest: 100 trees, depth up to MLlib's maximum of 30, sqrt feature sampling
per split, many bins so thresholds are close to exact, and balanced class
weights passed as ``weightCol``. Training runs on the labelled sample; the
fitted model is shipped to executors to score the whole list.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.operators.sessions import FEATURES

FOREST_PARAMS = {
    "numTrees": 100,
    "maxDepth": 30,
    "maxBins": 1024,
    "featureSubsetStrategy": "sqrt",
    "impurity": "gini",
    "minInstancesPerNode": 1,
    "subsamplingRate": 1.0,
    "bootstrap": True,
}


class SingleClassError(ValueError):
    """The labelled rows hold one class only, so no classifier can be trained."""


def train_forest(train: DataFrame, label: str, features=FEATURES, weight: str | None = "weight", seed: int = 42,
                 **overrides) -> PipelineModel:
    """Fit ``VectorAssembler`` + ``RandomForestClassifier`` on ``train``."""
    classes = [r[0] for r in train.select(label).distinct().collect()]
    if len(classes) < 2:
        raise SingleClassError(f"label '{label}' has a single class {classes}; a forest needs both classes")
    params = {**FOREST_PARAMS, **overrides}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(featuresCol="features", labelCol="_label", seed=seed, **params)
    if weight:
        forest = forest.setWeightCol(weight)
    data = train.withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, forest]).fit(data)


def score(model: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``bot_probability`` (class 1) and ``bot_score`` (1 when the probability exceeds ``threshold``)."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    out = scored.withColumn("bot_probability", prob.cast("double"))
    out = out.withColumn("bot_score", (F.col("bot_probability") > F.lit(threshold)).cast("int"))
    return out.drop("features", "rawPrediction", "probability", "prediction")


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted forest, replacing an earlier copy at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
