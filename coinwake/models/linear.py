"""Training, persistence and evaluation of linear models with Spark ML."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Hold out every fifth transaction for evaluation.
TRANSACTION_HOLDOUT_CONDITION = "tx_index % 5 = 0"

# A small ridge penalty keeps the fit well defined when features are collinear or the classes are perfectly separable.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class Trained:
    """A fitted model, its examples with a ``prediction`` column, and its holdout metrics."""

    model: PipelineModel
    scored: DataFrame
    report: dict[str, float | None]

    def save(self, target: str) -> "Trained":
        """Write the model to ``target/model`` and the report, as JSON, to ``target/report``."""
        self.model.save(f"{target}/model")
        metric_columns = (
            F.lit(value).cast("double").alias(name)
            for name, value in self.report.items()
        )
        self.scored.sparkSession.range(1, numPartitions=1).select(
            *metric_columns
        ).write.json(f"{target}/report")
        log.info("saved a model to %s; held out: %s", target, self.report)
        return self


def score(df: DataFrame, target: str) -> DataFrame:
    """Add a ``prediction`` column using the model saved under ``target``."""
    return (
        PipelineModel.load(f"{target}/model")
        .transform(df)
        .select(*df.columns, "prediction")
    )


def fit(
    train_df: DataFrame,
    features: Mapping[str, str],
    label: str,
    family: str,
    weight: str = "1",
) -> PipelineModel:
    """Fit a generalised linear model on SQL feature expressions, which become part of the pipeline.

    If the training set is empty, the model predicts the constant that zero coefficients would give.
    """
    if train_df.isEmpty():
        default_prediction = 0.5 if family == "binomial" else 0.0
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {default_prediction}D AS prediction FROM __THIS__"
                )
            ]
        )
    feature_exprs = {f"feature_{name}": expr for name, expr in features.items()}
    select_list = ", ".join(
        f"double({expr}) AS {name}" for name, expr in feature_exprs.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
    ]
    examples = PipelineModel(stages).transform(train_df)
    examples = examples.selectExpr(
        "features", f"double({label}) AS label", f"double({weight}) AS weight"
    )
    regression = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, weightCol="weight", tol=1e-3
    )
    return PipelineModel([*stages, regression.fit(examples)])


def compute_holdout_metrics(
    scored: DataFrame, **metrics: str
) -> dict[str, float | None]:
    """Compute the row count and the given SQL aggregates over the holdout set."""
    aggregates = (f"{expr} AS {name}" for name, expr in metrics.items())
    return (
        scored.filter("held_out")
        .selectExpr("count(*) AS examples", *aggregates)
        .first()
        .asDict()
    )


def train_classifier(
    examples: DataFrame, features: Mapping[str, str], label: str
) -> Trained:
    """Fit a logistic regression and report its Brier score, plus ROC AUC if the holdout set has both classes."""
    model = fit(examples.filter("NOT held_out"), features, label, "binomial")
    scored = model.transform(examples)
    report = compute_holdout_metrics(
        scored,
        positive_share=f"avg(int({label}))",
        brier_score=f"avg(pow(prediction - int({label}), 2))",
    )
    if report["positive_share"] not in (None, 0, 1):
        holdout_df = scored.filter("held_out").selectExpr(
            "prediction AS rawPrediction", f"double({label}) AS label"
        )
        report["roc_area"] = BinaryClassificationEvaluator().evaluate(holdout_df)
    return Trained(model, scored, report)
