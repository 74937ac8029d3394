"""Jobs that evaluate a saved model against the labelled repayment histories.

``model_dir`` is the ``payment_model`` directory written by a training job. If omitted, ``STANDARD_MODEL`` is evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.operators import evaluation
from duebook.operators.evaluation import DECISION_THRESHOLD
from duebook.operators.frames import OVERALL, with_overall
from duebook.operators.histories import MAPPINGS, TRAINING_SOURCES, LoanMapping
from duebook.plans.histories import load_labeled, loan_source_mapping
from duebook.plans.scoring import load_model_or_default
from duebook.sources.tables import Inputs


def stored_model_evaluation(
    spark: SparkSession,
    inputs: Inputs,
    *,
    model_dir: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute a model's accuracy and exact AUC per source and overall."""
    scored = with_overall(
        _with_probability(load_labeled(spark, inputs), model_dir), "source"
    )
    metrics = evaluation.evaluate(
        scored, "source", (*TRAINING_SOURCES, OVERALL), threshold
    )
    return metrics.select(
        "source",
        "n_scored",
        (col("tp") + col("fn")).alias("n_repaid"),
        "accuracy",
        "auc",
    )


def model_auc_approx(
    spark: SparkSession,
    inputs: Inputs,
    *,
    model_dir: str | None = None,
    max_gap: float = 0.005,
) -> DataFrame:
    """Approximate a model's AUC with guaranteed lower and upper bounds, without sorting the data."""
    return evaluation.auc_limits(
        _with_probability(load_labeled(spark, inputs), model_dir),
        "source",
        TRAINING_SOURCES,
        max_gap,
    )


def stored_model_confusion(
    spark: SparkSession,
    inputs: Inputs,
    *,
    model_dir: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute a model's confusion matrix."""
    return evaluation.confusion_matrix(
        _with_probability(load_labeled(spark, inputs), model_dir), threshold
    )


def decision_threshold_sweep(
    spark: SparkSession, inputs: Inputs, *, model_dir: str | None = None
) -> DataFrame:
    """Evaluate a model at every decision threshold from 1% to 99%, to help choose the priority cutoffs."""
    return evaluation.threshold_sweep(
        _with_probability(load_labeled(spark, inputs), model_dir)
    )


def stored_model_calibration(
    spark: SparkSession, inputs: Inputs, *, model_dir: str | None = None
) -> DataFrame:
    """Check a model's calibration per source. Expected recovery assumes probabilities match observed repayment rates."""
    return evaluation.calibration(
        _with_probability(load_labeled(spark, inputs), model_dir), "source"
    )


def loan_source_evaluation(
    spark: SparkSession,
    inputs: Inputs,
    *,
    model_dir: str | None = None,
    name: str = "synthetic_banking",
    mapping: LoanMapping = MAPPINGS["synthetic_banking"],
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Evaluate a model on unseen loans from another lender to check how well it generalises."""
    loans = loan_source_mapping(spark, inputs, name=name, mapping=mapping)
    return evaluation.evaluate(
        _with_probability(loans, model_dir), "source", [name], threshold
    )


def _with_probability(df: DataFrame, model_dir: str | None) -> DataFrame:
    return df.withColumn(
        evaluation.PROBABILITY,
        load_model_or_default(df.sparkSession, model_dir).probability(),
    )


JOBS = (
    stored_model_evaluation,
    model_auc_approx,
    stored_model_confusion,
    decision_threshold_sweep,
    stored_model_calibration,
    loan_source_evaluation,
)
