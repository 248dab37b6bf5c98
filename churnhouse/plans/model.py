"""Churn propensity: which existing customers look like those already lost.

A logistic regression is fitted with Spark ML on every report contract,
labelled lost (1) or existing (0), from contract, purchase and turnover
attributes. Features are assembled from built-in expressions; the fit and
the scoring run as distributed Spark ML jobs. Existing customers are then
scored and ranked by their probability of being lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.plans.metrics import EXISTING, LOST
from churnhouse.session import materialize

NUMERIC_FEATURES = (
    "months_since_start",
    "product_purchase_count",
    "log_turnover",
    "has_turnover",
    "weighted_count",
    "prolonged",
    "sends_email",
)
CATEGORICAL_FEATURES = ("branch", "status")


def churn_features(customers: DataFrame, as_of) -> DataFrame:
    """Model features of each report contract; ``label`` is 1 for lost.

    Attributes that restate the churn rule itself (the end date, the end
    reason, the last activity date, the tenure up to it and the churn cause) are left out, so the
    model has to learn from behaviour rather than read the answer."""
    turnover = F.col("contract_turnover_wo_vat_usd").cast("double")
    return customers.select(
        "contract_id",
        "lost_or_existing",
        F.when(F.col("lost_or_existing") == LOST, 1.0).otherwise(0.0).alias("label"),
        F.coalesce(F.months_between(F.lit(as_of), F.col("contract_valid_from")), F.lit(0.0)).alias(
            "months_since_start"
        ),
        F.col("product_purchase_count").cast("double").alias("product_purchase_count"),
        F.log1p(F.greatest(F.coalesce(turnover, F.lit(0.0)), F.lit(0.0))).alias("log_turnover"),
        F.when(turnover.isNotNull(), 1.0).otherwise(0.0).alias("has_turnover"),
        F.coalesce(F.col("turnover_weighted_product_purchase_count").cast("double"), F.lit(0.0)).alias(
            "weighted_count"
        ),
        F.when(F.col("flag_prolongation"), 1.0).otherwise(0.0).alias("prolonged"),
        F.when(F.col("flag_send_email"), 1.0).otherwise(0.0).alias("sends_email"),
        F.coalesce(F.col("branch_id").cast("string"), F.lit("none")).alias("branch"),
        F.coalesce(F.lower(F.trim(F.col("contract_status"))), F.lit("none")).alias("status"),
    )


def churn_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES], outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES]
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *[f"{c}_vec" for c in CATEGORICAL_FEATURES]], outputCol="raw_features"
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr])


@dataclass(frozen=True)
class ChurnPropensity:
    model: PipelineModel
    scores: DataFrame  # existing contracts ranked by probability of loss


def fit_churn_propensity(features: DataFrame) -> PipelineModel:
    return churn_pipeline().fit(features)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "contract_id",
        "lost_or_existing",
        "label",
        vector_to_array("probability")[1].alias("lost_probability"),
    )


def churn_propensity(customers: DataFrame, as_of) -> ChurnPropensity:
    """Fit on all report contracts and score the existing ones.

    The features are checkpointed once to the shared folder: the fit passes
    over them several times (indexing, scaling, optimiser iterations, scoring)
    and would otherwise recompute the whole serving layer on each pass."""
    features = materialize(churn_features(customers, as_of))
    model = fit_churn_propensity(features)
    existing = score(model, features.filter(F.col("lost_or_existing") == EXISTING))
    scores = existing.select(
        "contract_id",
        "lost_probability",
        (F.col("lost_probability") >= 0.5).alias("predicted_lost"),
    )
    return ChurnPropensity(model=model, scores=scores)
