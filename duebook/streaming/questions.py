"""Streaming job for the ``questions`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import questions, reports
from duebook.operators.frames import constant_table
from duebook.operators.ledger import with_balance_and_profit
from duebook.plans.ledger import load_accounts
from duebook.schemas import QUESTIONS
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import load
from duebook.streaming.runner import TriggerOptions, read_stream, run_stream


def stream_question_context(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Enrich each incoming question with metrics for the debtor or portfolio scope that it refers to.

    The metrics are computed and stored once at each startup, so micro-batches never have to scan the ledger.
    """
    output = OutputFolder(spark, output_dir)
    bills_df = with_balance_and_profit(load(spark, data_dir, "master_ledger"))
    summary_df = reports.portfolio_summary(load_accounts(spark, data_dir))
    debtor_metrics_df = output.store(
        "debtor_figures", reports.exposure_by(bills_df, "debtor_id")
    )
    scope_metrics_df = output.store(
        "scope_figures", summary_df.select("scope", "accounts", "total_outstanding")
    )
    context_series = output.series("question_context")

    def with_metrics(questions_df: DataFrame) -> DataFrame:
        return questions.join_question_metrics(
            questions_df, debtor_metrics_df, scope_metrics_df
        ).drop("question")

    def process_batch(questions_df: DataFrame, batch_id: int) -> None:
        context_series.write(batch_id, with_metrics(questions_df))

    run_stream(
        read_stream(spark, data_dir, "questions", pace),
        process_batch,
        output,
        "question_context",
        pace,
    )
    return context_series.read_all(
        with_metrics(constant_table(spark, [], QUESTIONS)).schema
    )


JOBS = (stream_question_context,)
