"""Scheduled incremental updates of the published dollar ledger and its notification queue.

State is kept in the output folder: numbered versions of ``ledger`` and ``registry``, a folder per run recording what
it ingested and rejected, and the ``run_log``. A run is committed only once it is logged. Merges are idempotent, so an
interrupted run can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from duebook.defaults import REPORTING_DATE
from duebook.errors import DuebookError
from duebook.operators import ledger_files, notices, registry
from duebook.operators.currency import DOLLARS, get_ledger_currency
from duebook.operators.frames import constant_table
from duebook.operators.ledger import check_join_fanout, build_unified_ledger
from duebook.plans.deliveries import accepted_records
from duebook.plans.ledger import (
    UNIFIED_LEDGER,
    publish_ledger,
    read_published_ledger,
    unified_ledger_build,
)
from duebook.plans.notices import NOTIFICATION_QUEUE
from duebook.schemas import ACCOUNT_COLUMNS, LEDGER_COLUMNS
from duebook.session import temporarily
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Inputs, load
from duebook.sources.workspace import materialise

log = logging.getLogger(__name__)

COMPLETED, FAILED = "completed", "failed"
PREVIOUS_MONTH_END = REPORTING_DATE.replace(day=1) - timedelta(days=1)

# Use zstd to limit storage: every run writes a full copy of the ledger, and old versions are retained.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
_COUNT_COLUMNS = ("new_files", "new_reports", "accounts", "notices")
_RUN_LOG_SCHEMA = (
    "run long, as_of date, started_at timestamp, ended_at timestamp, outcome string, "
    + ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
)


def portfolio_update(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Ingest unprocessed ledger files and registry reports, then republish the ledger and notification queue.

    The first run initialises state from ``risk_registry`` and the dollar ledger published in ``ledger_dir``.
    If ``ledger_dir`` is omitted, it builds the ledger from the inputs.
    """
    return _UpdateRun(
        OutputFolder(spark, output_dir), inputs, ledger_dir, as_of
    ).carry_out()


def portfolio_update_run(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
    missed: Sequence[date] = (PREVIOUS_MONTH_END,),
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Backfill each missed date with the data received by the end of that day (UTC), then run the current update."""
    output = OutputFolder(spark, output_dir)
    for day in sorted(missed):
        _UpdateRun(
            output,
            inputs,
            ledger_dir,
            day,
            datetime.combine(day + timedelta(days=1), time(), UTC),
        ).carry_out()
    return _UpdateRun(output, inputs, ledger_dir, as_of).carry_out()


@dataclass
class _UpdateRun:
    output: OutputFolder
    inputs: Inputs
    ledger_dir: str | None
    as_of: date
    arrived_before: datetime | None = None
    counts: dict[str, int] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.output.spark

    @cached_property
    def number(self) -> int:
        return max(self.output.series("run_log").numbers(), default=0) + 1

    def carry_out(self) -> DataFrame:
        started_at, outcome = datetime.now(UTC), FAILED
        try:
            with temporarily(self.spark, _COMPRESSION_SETTINGS):
                self._publish(self._merge_files(), self._merge_reports())
            outcome = COMPLETED
        finally:
            log.info(
                "update run %d for %s %s: %s",
                self.number,
                self.as_of,
                outcome,
                self.counts,
            )
            entry = (
                self.number,
                self.as_of,
                started_at,
                datetime.now(UTC),
                outcome,
                *map(self.counts.get, _COUNT_COLUMNS),
            )
            self.output.series("run_log").write(
                self.number, constant_table(self.spark, [entry], _RUN_LOG_SCHEMA)
            )
        return self.output.read_table(UNIFIED_LEDGER)

    def _merge_files(self) -> DataFrame:
        versions = self.output.series("ledger")
        run_folder = self._folder(self.number)
        if not versions.numbers():
            versions.write(
                0,
                ledger_files.with_origin(self._first_ledger().select(*LEDGER_COLUMNS)),
            )
        new_files, self.counts["new_files"] = self._take(
            "ledger_files", "file_name", "received_at"
        )
        if not self.counts["new_files"]:
            return versions.read_latest()
        records = accepted_records(run_folder, new_files)
        run_folder.write_table(
            "records_without_bill_key", records.where(~ledger_files.has_bill_key())
        )
        return versions.write_next(
            ledger_files.merge_records(versions.read_latest(), records)
        )

    def _merge_reports(self) -> DataFrame:
        versions = self.output.series("registry")
        if not versions.numbers():
            versions.write(
                0,
                registry.init_registry_state(
                    load(self.spark, self.inputs, "risk_registry")
                ),
            )
        new_reports, self.counts["new_reports"] = self._take(
            "registry_updates", "update_id", "reported_at"
        )
        if not self.counts["new_reports"]:
            return versions.read_latest()
        rejected_reports = registry.deduplicate_reports(new_reports).where(
            isnotnull("problem")
        )
        self._folder(self.number).write_table("rejected_reports", rejected_reports)
        return versions.write_next(
            registry.merge_reports(
                versions.read_latest(), registry.get_latest_reports(new_reports)
            )
        )

    def _publish(self, ledger_df: DataFrame, registry_df: DataFrame) -> None:
        check_join_fanout(ledger_df, registry_df)
        accounts = build_unified_ledger(
            ledger_df, registry_df, self.as_of, also=["last_update_id"]
        )
        published_df = publish_ledger(
            self.output,
            accounts.select(*ACCOUNT_COLUMNS, "source_file", "last_update_id"),
        )
        self.counts["accounts"] = published_df.count()
        self.counts["notices"] = self.output.write_csv(
            NOTIFICATION_QUEUE, notices.notification_queue(published_df)
        )

    def _first_ledger(self) -> DataFrame:
        if not self.ledger_dir:
            return unified_ledger_build(
                self.spark, self.inputs, output_dir=self.output.root, as_of=self.as_of
            )
        accounts = read_published_ledger(self.spark, self.ledger_dir)
        if get_ledger_currency(accounts) != DOLLARS:
            raise DuebookError(
                "delivered files are in dollars, so they cannot be merged into a Rand ledger"
            )
        return accounts

    def _take(
        self, table: str, key_col: str, timestamp_col: str
    ) -> tuple[DataFrame, int]:
        """Return the rows whose key no completed run has ingested and their distinct key count, and record the keys."""
        df = load(self.spark, self.inputs, table)
        keys_table = f"taken_{table}"
        if self.arrived_before:
            df = df.where(col(timestamp_col) < self.arrived_before)
        if self._completed_runs:
            ingested_key_paths = (
                self._folder(run).path(f"{keys_table}.parquet")
                for run in self._completed_runs
            )
            df = df.join(self.spark.read.parquet(*ingested_key_paths), key_col, "anti")
        df = materialise(df)
        return df, self._folder(self.number).write_table(
            keys_table, df.select(key_col).distinct()
        )

    @cached_property
    def _completed_runs(self) -> list[int]:
        run_log = self.output.series("run_log").read_all(_RUN_LOG_SCHEMA)
        return [
            entry.run for entry in run_log.where(col("outcome") == COMPLETED).collect()
        ]

    def _folder(self, run_number: int) -> OutputFolder:
        return OutputFolder(self.spark, self.output.path("runs", f"{run_number:010d}"))


JOBS = (portfolio_update, portfolio_update_run)
