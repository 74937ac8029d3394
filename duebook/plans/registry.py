"""Jobs that load and merge registry reports and analyse their impact on the ledger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from duebook.errors import FanOutError
from duebook.operators import registry
from duebook.operators.ledger import find_join_fanout, require_no_fanout
from duebook.plans.ledger import load_validated_inputs
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Inputs, load
from duebook.sources.workspace import materialise

log = logging.getLogger(__name__)


def registry_updates_load(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and parse raw reports, writing valid and rejected rows to separate tables."""
    output = OutputFolder(spark, output_dir)
    reports = materialise(
        registry.deduplicate_reports(load(spark, inputs, "registry_updates"))
    )
    parsed_reports = registry.parse_report_flags(reports)
    output.write_table(
        "registry_reports", parsed_reports.where(isnull("problem")).drop("problem")
    )
    output.write_table("rejected_reports", reports.where(isnotnull("problem")))
    return parsed_reports


def registry_upsert(
    spark: SparkSession, inputs: Inputs, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert reports into the stored registry, handling late-arriving, duplicate and conflicting records.

    The first run initialises the registry from ``risk_registry``. Each merge writes a new version without
    overwriting the previous one.
    """
    versions = OutputFolder(spark, output_dir).series("registry")
    if not versions.numbers():
        versions.write(
            0, registry.init_registry_state(load(spark, inputs, "risk_registry"))
        )
    latest_reports = registry.get_latest_reports(
        load(spark, inputs, "registry_updates")
    )
    return registry.classify_changes(
        versions.write_next(
            registry.merge_reports(versions.read_latest(), latest_reports)
        )
    )


def registry_fanout_check(
    spark: SparkSession, inputs: Inputs, *, stop_on_failure: bool = False
) -> DataFrame:
    """Find the debtors whose ledger rows would fan out in the join if raw reports were appended to the registry.

    The result is logged. With ``stop_on_failure``, a failed check raises ``FanOutError``.
    """
    registry_keys, report_keys = (
        load(spark, inputs, name).select("debtor_id")
        for name in ("risk_registry", "registry_updates")
    )
    fanout = materialise(
        find_join_fanout(
            load(spark, inputs, "master_ledger"), registry_keys.unionByName(report_keys)
        )
    )
    try:
        require_no_fanout(fanout)
        log.info("fan-out check passed")
    except FanOutError as exc:
        if stop_on_failure:
            raise
        log.warning("fan-out check failed: %s", exc)
    return fanout


def registry_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the ledger and registry, reporting counts and exposure for matched and unmatched debtors."""
    return registry.compute_join_coverage(
        *load_validated_inputs(spark, inputs, spread=False)
    )


def tier_migration(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how accounts and exposure move between risk tiers after applying the new reports."""
    ledger, snapshot = load_validated_inputs(spark, inputs, spread=False)
    latest_reports = registry.get_latest_reports(
        load(spark, inputs, "registry_updates")
    )
    return registry.tier_migration(
        ledger,
        registry.merge_reports(registry.init_registry_state(snapshot), latest_reports),
    )


JOBS = (
    registry_updates_load,
    registry_upsert,
    registry_fanout_check,
    registry_coverage,
    tier_migration,
)
