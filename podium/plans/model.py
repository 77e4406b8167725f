"""Predicting which entries win a medal.

A Spark ML pipeline: missing measurements are imputed with medians, the
categorical columns (sex, season, sport, committee) are one-hot encoded, and
a logistic regression is fitted with L-BFGS, which aggregates gradients over
the partitions (tree aggregation), so training scales with the cluster.
Entries are split by Games year: earlier Games train the model and the most
recent ones are held out, the honest setting for predicting future winners.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLOURS = ("Gold", "Silver", "Bronze")
CATEGORICAL = ("Sex", "Season", "Sport", "NOC")
NUMERIC = ("Age", "Height", "Weight", "log_event_entrants", "log_squad_size", "inverse_event_nations")
HOLDOUT_FROM_YEAR = 2012


def with_label(entries: DataFrame) -> DataFrame:
    """Normalized entries with ``won_medal`` (1.0 for a real colour, else 0.0),
    the categorical columns' NULLs as an explicit value, and features known
    before any result: how many entries and nations an event has at those
    Games, and how large the committee's squad at those Games is."""
    out = entries.withColumn(
        "won_medal", F.when(F.col("Medal").isin(list(COLOURS)), F.lit(1.0)).otherwise(F.lit(0.0))
    )
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("(missing)")))
    field = out.groupBy("Games", "Event").agg(
        F.count(F.lit(1)).alias("__entrants"), F.count_distinct("NOC").alias("__nations")
    )
    squad = out.groupBy("Games", "NOC").agg(F.count(F.lit(1)).alias("__squad"))
    # Both sides hold one row per (Games, event) or (Games, committee). With
    # adaptive execution Spark broadcasts them once their measured shuffle
    # size is small, and otherwise splits a hot committee's partitions.
    out = out.join(field, ["Games", "Event"], "left").join(squad, ["Games", "NOC"], "left")
    return (
        out.withColumn("log_event_entrants", F.log1p("__entrants"))
        .withColumn("log_squad_size", F.log1p("__squad"))
        .withColumn("inverse_event_nations", F.try_divide(F.lit(1.0), F.col("__nations").cast("double")))
        .withColumn("Year_f", F.col("Year").cast("double"))
        .drop("__entrants", "__nations", "__squad")
    )


def medal_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in NUMERIC]
    return Pipeline(
        stages=[
            Imputer(inputCols=list(NUMERIC), outputCols=imputed, strategy="median"),
            StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=imputed + ["Year_f"] + encoded, outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="won_medal",
                regParam=reg_param,
                maxIter=max_iter,
                standardization=True,
            ),
        ]
    )


@dataclass
class MedalModel:
    model: PipelineModel
    holdout_predictions: DataFrame
    holdout_auc: float
    base_rate: float


def train_medal_model(entries: DataFrame, holdout_from_year: int = HOLDOUT_FROM_YEAR) -> MedalModel:
    """Fit on Games before ``holdout_from_year``; score the Games from then on.

    Returns the fitted pipeline, the held-out predictions and two numbers to
    evaluate them by: the area under the ROC curve and the held-out medal rate.
    """
    labelled = with_label(entries)
    train = labelled.where(F.col("Year") < holdout_from_year)
    test = labelled.where(F.col("Year") >= holdout_from_year)
    model = medal_pipeline().fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="won_medal", rawPredictionCol="rawPrediction").evaluate(scored)
    base = test.agg(F.avg("won_medal")).first()[0]
    predictions = scored.select(
        "ID",
        "Games",
        "Event",
        F.col("NOC").alias("NOC"),
        F.col("won_medal").cast("int").alias("won_medal"),
        vector_to_array("probability")[1].alias("medal_probability"),
        F.col("prediction").cast("int").alias("predicted_medal"),
    )
    return MedalModel(model, predictions, auc, base if base is not None else 0.0)
