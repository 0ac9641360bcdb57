"""Round outcome prediction from the economy and movement figures of round records."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.economy import CT, T
from matchlens.session import materialize
from matchlens.sources.collection import ROUND, read_event_collection, records

# Figures known before or during a round that do not encode its result.
FEATURES = ("ctequipvalue", "tequipvalue", "ctstartmoney", "tstartmoney", "ctsaved", "tsaved", "ctwalk", "twalk")

FOLDS = 5


def round_features(collection: DataFrame) -> DataFrame:
    """Decided rounds with numeric features, the label (1 when CT won) and the fold of the demo."""
    rounds = records(collection, ROUND).where(F.col("winningfaction").isin(CT, T))
    cols = [F.col(c).cast("double").alias(c) for c in FEATURES]
    diffs = [
        (F.col("ctequipvalue") - F.col("tequipvalue")).cast("double").alias("equip_gap"),
        (F.col("ctstartmoney") - F.col("tstartmoney")).cast("double").alias("money_gap"),
    ]
    return rounds.select(
        "doc_id", "demo", *cols, *diffs,
        (F.col("winningfaction") == CT).cast("double").alias("label"),
        # Whole demos share a fold, so no match is seen in both training and prediction.
        F.pmod(F.hash("demo"), F.lit(FOLDS)).alias("fold"),
    )


def fit_predictor(train: DataFrame):
    """Impute missing figures, scale, and fit a logistic regression."""
    inputs = list(FEATURES) + ["equip_gap", "money_gap"]
    imputed = [f"{c}_f" for c in inputs]
    return Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)


def predict_rounds(data: DataFrame) -> DataFrame:
    """Every round's winner, predicted by a model of the other folds' demos.

    Where no other fold has rounds to learn from, both sides are equally likely.
    """
    scored = []
    for fold in range(FOLDS):
        learnt, asked = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
        if learnt.isEmpty():
            scored.append(asked.withColumn("p_ct", F.lit(0.5)).select("doc_id", "label", "p_ct"))
        else:
            p_ct = F.get(vector_to_array(F.col("probability")), 1)
            scored.append(fit_predictor(learnt).transform(asked).select("doc_id", "label", p_ct.alias("p_ct")))
    return reduce(DataFrame.unionByName, scored).select(
        "doc_id",
        F.when(F.col("label") == 1.0, F.lit(CT)).otherwise(F.lit(T)).alias("winner"),
        F.when(F.col("p_ct") > 0.5, F.lit(CT)).otherwise(F.lit(T)).alias("predicted"),
        "p_ct",
    )


def round_win_predictor(spark: SparkSession, folder: str) -> DataFrame:
    """For every decided round: doc_id, actual winner, predicted winner and P(CT wins)."""
    return predict_rounds(materialize(round_features(read_event_collection(spark, folder)), "round-features"))
