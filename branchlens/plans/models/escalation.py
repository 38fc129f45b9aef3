"""Predict which orders will be escalated to head office."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, create_inline_table, literal
from branchlens.operators.joins import union_all
from branchlens.operators.orders import standing_orders
from branchlens.period import DEFAULT_AS_OF, add_months
from branchlens.sources.saved import SavedTable
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.tables import Source, open_tables

# Use only values known at order entry, to avoid target leakage. Null features do not contribute to the score.
_FEATURES = {
    "log_amount": "log1p(abs(order_amount))",
    "no_amount": "CAST(order_amount IS NULL AS DOUBLE)",
    "order_type": "order_type",
    "direct": "CAST(order_direct = 1 AS DOUBLE)",
    "leveraged": "CAST(plan_leveraged = 1 AS DOUBLE)",
    "watched": "CAST(rep_trade_watch = 1 AS DOUBLE)",
}


def build_order_features(orders: DataFrame) -> DataFrame:
    """Return the ``escalated`` label and model features for each order."""
    return orders.selectExpr(
        "order_id",
        "order_entry_date",
        "tier2_user_id IS NOT NULL AS escalated",
        *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
    )


def fit_escalation_model(training_orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed features, so that model size is independent of order-type cardinality.

    Amounts are binned to within a few percent and identical rows are aggregated into weighted examples, so the cost
    per optimiser iteration does not grow with the training set. One example per class with all-null features acts as
    a prior, so that a single-class or empty training set still gives usable probabilities.
    """
    prior = create_inline_table(
        training_orders.sparkSession, [[False], [True]], "escalated"
    )
    binned = training_orders.selectExpr(
        "* EXCEPT (log_amount)", "rint(log_amount * 10) / 10 AS log_amount"
    )
    # Sort the examples so that training is exactly reproducible.
    examples = stage(
        _aggregate_to_weighted_rows(union_all(binned, prior), *_FEATURES).orderBy(
            "label", *_FEATURES
        ),
        "examples",
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1024
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=50, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def _aggregate_to_weighted_rows(orders: DataFrame, *features: str) -> DataFrame:
    return orders.groupBy(
        *to_columns("CAST(escalated AS DOUBLE) AS label", *features)
    ).agg(*to_columns("count(*) AS weight"))


def score_orders(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Return each order's predicted probability of escalation to head office."""
    scored = model.transform(orders).withColumn(
        "probability", vector_to_array("probability")
    )
    return scored.selectExpr("order_id", "escalated", "probability[1] AS score")


def evaluate_model(scores: DataFrame) -> DataFrame:
    """Return a single row of ranking (ROC AUC) and calibration metrics."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="band", weightCol="weight", numBins=0
    )
    auc = evaluator.evaluate(
        _aggregate_to_weighted_rows(scores, "rint(score * 10000) AS band")
    )
    return scores.selectExpr("score", "CAST(escalated AS DOUBLE) AS label").selectExpr(
        "count(*) AS orders",
        "avg(label) AS escalated_share",
        "avg(score) AS mean_score",
        "avg(pow(score - label, 2)) AS brier_score",
        f"IF(min(label) < max(label), {literal(auc)}, NULL) AS area_under_roc",
    )


def escalation_model(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Train the escalation model on orders entered over ``months`` months before ``as_of``, and score all later orders.

    The model is saved and then reloaded for scoring. The scores, with the model path in their metadata, and a table
    of evaluation metrics for those scores are saved alongside it.
    """
    folder = f"{resolve_output_folder(spark, output)}/escalation"
    cutoff = add_months(as_of, -months)
    orders = stage(
        build_order_features(
            standing_orders(open_tables(spark, source)["order_reviews"])
        ),
        "order-features",
    )
    model_folder = f"{folder}/models/{uuid4().hex[:12]}"
    fit_escalation_model(orders.filter(f"order_entry_date < {literal(cutoff)}")).save(
        model_folder
    )

    scored = score_orders(
        PipelineModel.load(model_folder),
        orders.filter(f"order_entry_date >= {literal(cutoff)}"),
    )
    scores = (
        SavedTable(spark, f"{folder}/scores")
        .replace(scored, model=model_folder, trained_before=cutoff)
        .read()
    )
    SavedTable(spark, f"{folder}/quality").replace(
        evaluate_model(scores), model=model_folder
    )
    return scores
