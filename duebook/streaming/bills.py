"""Streaming jobs for the bills in ``master_ledger``. Each job uses a snapshot of the registry taken at startup."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from duebook.defaults import REPORTING_DATE
from duebook.functions import risk
from duebook.operators import charts, notices, reports
from duebook.operators.frames import constant_table
from duebook.operators.joins import lookup_join
from duebook.operators.ledger import (
    filter_alerted_accounts,
    filter_flagged_debtors,
    find_join_fanout,
    find_duplicate_debtors,
    require_no_fanout,
    build_unified_ledger,
    with_balance_and_profit,
    with_bill_metrics,
)
from duebook.operators.notices import Wording
from duebook.schemas import LEDGER_COLUMNS, MASTER_LEDGER
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import load
from duebook.streaming.runner import (
    TriggerOptions,
    batch_cache,
    read_stream,
    run_stream,
    get_rocksdb_settings,
    make_stateful_writer,
)


def stream_unified_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Enrich incoming bills with risk flags, alert status and tier, and append them to the unified ledger."""
    output = OutputFolder(spark, output_dir)
    account_builder = _AccountBuilder(spark, data_dir, as_of)
    ledger = output.series("unified_ledger")

    def process_batch(bills_df: DataFrame, batch_id: int) -> None:
        ledger.write(batch_id, account_builder.of(bills_df))

    run_stream(
        read_stream(spark, data_dir, "master_ledger", pace),
        process_batch,
        output,
        "unified_ledger",
        pace,
    )
    return ledger.read_all(account_builder.empty.schema)


def stream_monthly_pnl(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain monthly profit and loss totals. There is no watermark, so a late bill always restates its month."""
    output = OutputFolder(spark, output_dir)
    versions = output.series("monthly_pnl")
    totals_df = charts.monthly_pnl(
        with_balance_and_profit(read_stream(spark, data_dir, "master_ledger", pace))
    )
    # Use few partitions: the state is one row per billing date, and every micro-batch commits every state partition.
    settings = {"spark.sql.shuffle.partitions": "4"}
    run_stream(
        totals_df,
        make_stateful_writer(versions),
        output,
        "monthly_pnl",
        pace,
        "complete",
        settings,
    )
    return versions.read_latest(totals_df.schema)


def stream_notice_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    wording: Wording = Wording(),
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Queue an email and an SMS exactly once per alerted bill, no matter how late a duplicate arrives.

    Deduplicating first spreads a skewed debtor's bills across all tasks, and each micro-batch then detects its own
    hot keys for the registry lookup. The trade-off is that every open bill is kept in state, alerted or not.
    """
    output = OutputFolder(spark, output_dir)
    queue = output.series("notice_queue")
    balance = col("remaining_balance")
    flagged_df = filter_flagged_debtors(load(spark, data_dir, "risk_registry")).select(
        "debtor_id"
    )

    def build_drafts(bills_df: DataFrame) -> DataFrame:
        alerts_df = with_bill_metrics(
            lookup_join(bills_df, flagged_df, ["debtor_id"], "semi"), as_of
        ).drop("net_profit")
        tiered_df = alerts_df.withColumn(
            "risk_tier", risk.risk_tier(balance, is_flagged=lit(True))
        )
        return notices.with_drafts(tiered_df, wording).drop(
            "shortened", "sms_char_count"
        )

    def process_batch(bills_df: DataFrame, batch_id: int) -> None:
        with batch_cache() as cache:
            # Fully consuming the batch commits the state, even on replay, and gives the lookup join the batch size.
            cache(bills_df).count()
            queue.write(batch_id, build_drafts(bills_df))

    open_bills_df = with_balance_and_profit(
        read_stream(spark, data_dir, "master_ledger", pace)
    ).where(balance > 0)
    deduplicated_df = _deduplicate_stream(open_bills_df.select(*LEDGER_COLUMNS))
    run_stream(
        deduplicated_df,
        process_batch,
        output,
        "notice_queue",
        pace,
        "update",
        get_rocksdb_settings(spark),
    )
    return queue.read_all(build_drafts(constant_table(spark, [], MASTER_LEDGER)).schema)


def stream_alert_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    count: int = 4,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain a feed of the most overdue alerted accounts per tier. The stored feed is the job's only state."""
    output = OutputFolder(spark, output_dir)
    account_builder = _AccountBuilder(spark, data_dir, as_of)
    versions = output.series("alert_feed")
    schema = reports.alert_feed_by_tier(account_builder.empty).schema

    def process_batch(bills_df: DataFrame, batch_id: int) -> None:
        feed_df = versions.read_latest(schema, before=batch_id).drop("place")
        candidates_df = (
            filter_alerted_accounts(account_builder.of(bills_df))
            .select(*feed_df.columns)
            .unionByName(feed_df)
        )
        versions.write(batch_id, reports.alert_feed_by_tier(candidates_df, count))

    run_stream(
        read_stream(spark, data_dir, "master_ledger", pace),
        process_batch,
        output,
        "alert_feed",
        pace,
    )
    return versions.read_latest(schema)


class _AccountBuilder:
    """Builds accounts from micro-batches of bills, raising an error if the registry join would fan out."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: date):
        self._as_of = as_of
        self._registry = load(spark, data_dir, "risk_registry")
        self._has_repeats = not find_duplicate_debtors(self._registry).isEmpty()
        self.empty = build_unified_ledger(
            constant_table(spark, [], MASTER_LEDGER), self._registry, as_of
        )

    def of(self, bills_df: DataFrame) -> DataFrame:
        if self._has_repeats:
            require_no_fanout(find_join_fanout(bills_df, self._registry))
        return build_unified_ledger(bills_df, self._registry, self._as_of)


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the micro-batch where it first appears. Requires the ``update`` output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation merges them first.
    The timestamp is the micro-batch timestamp, which Spark logs and reuses when it replays the batch.
    """
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    seen_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return seen_df.where("is_new").drop("is_new")


JOBS = (
    stream_unified_ledger,
    stream_monthly_pnl,
    stream_notice_queue,
    stream_alert_feed,
)
