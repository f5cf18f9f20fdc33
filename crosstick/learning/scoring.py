"""Train and evaluate binary classifiers using a time-based train/test split."""

import json
import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from crosstick.files import Files
from crosstick.frames import derive
from crosstick.functions.values import double_literal
from crosstick.session import run_concurrently, stage

log = logging.getLogger(__name__)


def fit_classifier(
    train_df: DataFrame, label_column: str, feature_columns: Sequence[str]
) -> tuple[PipelineModel, float]:
    """Fit a logistic regression and return the model and the base rate of the positive class.

    If either class is missing from the training data, fall back to a constant model that predicts the base rate.
    """
    labelled_df = derive(train_df, label=f"double({label_column})")
    base_rate, has_both_classes = labelled_df.selectExpr(
        "coalesce(avg(label), 0.5D)", "min(label) < max(label)"
    ).first()
    if not has_both_classes:
        constant_model = SQLTransformer(
            statement=f"SELECT *, {double_literal(base_rate)} AS score FROM __THIS__"
        )
        return PipelineModel([constant_model]), base_rate
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    return (
        Pipeline(stages=[assembler, LogisticRegression(regParam=0.01, tol=1e-4)]).fit(
            labelled_df
        ),
        base_rate,
    )


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of the positive class."""
    scored_df = model.transform(examples_df)
    if "score" not in scored_df.columns:
        scored_df = scored_df.withColumn("score", vector_to_array("probability")[1])
    return scored_df.selectExpr(*examples_df.columns, "score")


def evaluate_predictions(
    scored_df: DataFrame, label_column: str, base_rate: float
) -> dict[str, float | None]:
    """Compute ROC AUC, mean squared error, and the error of a baseline that always predicts the training base rate."""
    labelled_df = scored_df.selectExpr("score", f"double({label_column}) AS label")
    metrics = labelled_df.selectExpr(
        "count(*) AS examples",
        "count_if(label = 1) AS true_outcomes",
        "avg(pow(score - label, 2)) AS mean_squared_error",
        f"avg(pow({double_literal(base_rate)} - label, 2)) AS constant_mean_squared_error",
    ).first()
    has_both_classes = 0 < metrics.true_outcomes < metrics.examples
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled_df)
        if has_both_classes
        else None
    )
    return metrics.asDict() | {"area_under_roc": auc}


def train_and_score(
    examples_df: DataFrame,
    label_column: str,
    feature_columns: Sequence[str],
    holdout_start_sec: int,
    output: str,
) -> DataFrame:
    """Train on the examples before ``holdout_start_sec`` and score the rest.

    Saves the model to ``output/model`` and its holdout metrics to ``output/quality.json``.
    """
    spark = examples_df.sparkSession
    examples_df = stage(examples_df, "examples")
    model, base_rate = fit_classifier(
        examples_df.filter(f"time_sec < {holdout_start_sec}"),
        label_column,
        feature_columns,
    )
    scored_df = score(model, examples_df.filter(f"time_sec >= {holdout_start_sec}"))
    metrics, _ = run_concurrently(
        spark,
        lambda: evaluate_predictions(scored_df, label_column, base_rate),
        lambda: model.save(f"{output}/model"),
    )
    Files(spark, output).write_text(
        f"{output}/quality.json", json.dumps(metrics, indent=2)
    )
    log.info("held-out quality for %s: %s", label_column, metrics)
    return scored_df
