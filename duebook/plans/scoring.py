"""Jobs that rank accounts by expected recovery.

``model_dir`` is the ``payment_model`` folder of a training job. If omitted, ``STANDARD_MODEL`` is used.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import REPORTING_DATE, SEED
from duebook.errors import NoModelError
from duebook.functions.money import Amount
from duebook.operators import scoring
from duebook.operators.currency import FALLBACK_RATE
from duebook.operators.frames import constant_table
from duebook.operators.model import EXTENDED_FEATURES, STANDARD_MODEL, LogisticModel
from duebook.plans.histories import HistorySource, locate_histories
from duebook.plans.ledger import build_accounts, load_accounts
from duebook.plans.training import PAYMENT_MODEL, report_evaluation, train
from duebook.sources.filesystem import exists
from duebook.sources.models import load_model, save_model, invalidate_model
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Inputs
from duebook.sources.workspace import checkpointed

log = logging.getLogger(__name__)

ACCOUNT_RANKINGS = "account_rankings"
LOAN_SOURCES = ("bank_debt", "collections", "synthetic_banking")


def account_rankings(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train the repayment model and rank accounts by expected recovery. Return no rows if no model can be trained."""
    accounts = build_accounts(spark, inputs)
    return _train_and_rank(
        OutputFolder(spark, output_dir),
        accounts,
        locate_histories(spark, inputs),
        seed=seed,
    )


def extended_model_rankings(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    seed: int = SEED,
) -> DataFrame:
    """Train on the loan histories with days past due and the risk flag as extra features, then rank all accounts."""
    output = OutputFolder(spark, output_dir)
    accounts = build_accounts(spark, inputs, as_of)
    sources = locate_histories(spark, inputs, LOAN_SOURCES)
    return _train_and_rank(
        output,
        accounts,
        sources,
        learn_from=LOAN_SOURCES,
        features=EXTENDED_FEATURES,
        seed=seed,
    )


def stored_model_rankings(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Rank all accounts by expected recovery using a saved model, and label each with its priority."""
    output = OutputFolder(spark, output_dir)
    accounts = build_accounts(spark, inputs, as_of)
    # Checkpoint because both the CSV write and the caller use the rankings, and the CSV must keep their sort order.
    rankings = checkpointed(
        scoring.rank_accounts(accounts, snapshot_model(output, model_dir))
    )
    output.write_csv(ACCOUNT_RANKINGS, rankings)
    return rankings


def priority_recovery_summary(
    spark: SparkSession,
    inputs: Inputs,
    *,
    model_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Sum balances and expected recovery by priority and risk tier, for planning collections and write-offs."""
    return scoring.priority_summary(
        load_accounts(spark, inputs, as_of), load_model_or_default(spark, model_dir)
    )


def recovery_worklist(
    spark: SparkSession,
    inputs: Inputs,
    *,
    model_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    share: Amount = 0.8,
) -> DataFrame:
    """Return the highest-value alerted accounts that together cover ``share`` of the expected recovery."""
    return scoring.recovery_worklist(
        load_accounts(spark, inputs, as_of),
        load_model_or_default(spark, model_dir),
        share,
    )


def rand_priority_shift(
    spark: SparkSession,
    inputs: Inputs,
    *,
    model_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    rate: Amount = FALLBACK_RATE,
) -> DataFrame:
    """Report how priorities drop when a model trained on unconverted amounts scores Rand balances."""
    return scoring.priority_shift(
        load_accounts(spark, inputs, as_of),
        load_model_or_default(spark, model_dir),
        rate,
    )


def load_model_or_default(spark: SparkSession, model_dir: str | None) -> LogisticModel:
    """Load the model from ``model_dir``, or return ``STANDARD_MODEL`` if no folder is given."""
    return load_model(spark, model_dir) if model_dir else STANDARD_MODEL


def snapshot_model(output: OutputFolder, model_dir: str | None) -> LogisticModel:
    """Save a copy of the scoring model with the job's outputs for traceability, and return that copy."""
    save_model(
        output.spark,
        load_model_or_default(output.spark, model_dir),
        output.path("model_used"),
    )
    return load_model(output.spark, output.path("model_used"))


def invalidate_previous_model(output: OutputFolder) -> None:
    """Clear the stale model, its reports and rankings after training fails, so they are not mistaken for current."""
    spark = output.spark
    if exists(spark, output.path(PAYMENT_MODEL)):
        invalidate_model(spark, output.path(PAYMENT_MODEL))
    for name in (
        f"{PAYMENT_MODEL}/coefficients",
        f"{PAYMENT_MODEL}/evaluation",
        ACCOUNT_RANKINGS,
    ):
        if output.is_complete(f"{name}.csv"):
            output.write_csv(
                name, constant_table(spark, [], output.read_csv(name).schema)
            )


def _train_and_rank(
    output: OutputFolder,
    accounts: DataFrame,
    sources: Sequence[HistorySource],
    **kwargs,
) -> DataFrame:
    try:
        report_evaluation(train(output, sources, **kwargs), output, PAYMENT_MODEL)
    except NoModelError as error:
        log.warning("skipping the ranking: %s", error)
        invalidate_previous_model(output)
        return scoring.rank_accounts(accounts.limit(0), STANDARD_MODEL)
    rankings = scoring.rank_accounts(
        accounts, load_model(output.spark, output.path(PAYMENT_MODEL))
    )
    output.write_csv(ACCOUNT_RANKINGS, rankings)
    return rankings


JOBS = (
    account_rankings,
    extended_model_rankings,
    stored_model_rankings,
    priority_recovery_summary,
    recovery_worklist,
    rand_priority_shift,
)
