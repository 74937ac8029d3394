"""Streaming job for the registry reports in ``registry_updates``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from duebook.functions import risk
from duebook.functions.money import total
from duebook.operators import registry
from duebook.operators.frames import unpivot_cases
from duebook.operators.ledger import with_balance_and_profit
from duebook.operators.reports import exposure_by
from duebook.plans.ledger import load_validated_inputs
from duebook.sources.outputs import OutputFolder
from duebook.streaming.runner import TriggerOptions, read_stream, run_stream

_EXPOSURE_TABLE = "debtor_tier_exposure"
_REGISTRY_TABLE = "registry"
_CHANGES_TABLE = "registry_changes"
_TOTALS_TABLE = "tier_exposure"


def stream_tier_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rewrite_every: int = 100,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain exposure per tier as reports arrive, reassigning a debtor's accounts when their flags change.

    The ledger is read only on the first run. After that, each micro-batch writes only the changed debtors
    and adjusts the totals by their exposure. The stored registry (see ``read_current_registry``) is compacted
    into a full snapshot every ``rewrite_every`` micro-batches.
    """
    output = OutputFolder(spark, output_dir)
    change_log = output.series(_CHANGES_TABLE)
    totals = output.series(_TOTALS_TABLE)
    if not totals.numbers():
        _write_initial_state(output, *load_validated_inputs(spark, data_dir))
    exposure_df = output.read_table(_EXPOSURE_TABLE)
    totals_schema = totals.read_latest().schema

    def process_batch(reports_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        latest_df = registry.get_latest_reports(reports_df)
        current_df = registry.get_latest_registry_rows(
            _read_registry_versions(output, before=version).join(
                latest_df, "debtor_id", "semi"
            )
        )
        changes_df = registry.get_registry_changes(current_df, latest_df)
        change_log.write(version, changes_df)
        deltas_df = _compute_exposure_deltas(
            change_log.read([version], changes_df.schema), exposure_df
        )
        totals.write(
            version,
            _aggregate_by_tier(
                deltas_df.unionByName(totals.read_latest(totals_schema, before=version))
            ),
        )
        if version % rewrite_every == 0:
            output.series(_REGISTRY_TABLE).write(
                version,
                registry.get_latest_registry_rows(_read_registry_versions(output)),
            )

    run_stream(
        read_stream(spark, data_dir, "registry_updates", pace),
        process_batch,
        output,
        _TOTALS_TABLE,
        pace,
    )
    return totals.read_latest(totals_schema)


def read_current_registry(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the registry maintained by ``stream_tier_exposure``: one row per debtor with their current flags."""
    return registry.classify_changes(
        registry.get_latest_registry_rows(
            _read_registry_versions(OutputFolder(spark, output_dir))
        )
    )


def _read_registry_versions(
    output: OutputFolder, before: int | None = None
) -> DataFrame:
    """Return the union of the latest registry snapshot and the change log rows written after it."""
    snapshots = output.series(_REGISTRY_TABLE)
    change_log = output.series(_CHANGES_TABLE)
    snapshot_version = snapshots.numbers(before)[-1]
    snapshot_df = snapshots.read([snapshot_version])
    change_versions = [
        version for version in change_log.numbers(before) if version > snapshot_version
    ]
    return snapshot_df.unionByName(change_log.read(change_versions, snapshot_df.schema))


def _write_initial_state(
    output: OutputFolder, ledger_df: DataFrame, snapshot_df: DataFrame
) -> None:
    """Write each debtor's exposure by flagged and unflagged tier, plus version 0 of the registry and the totals."""
    balance = col("remaining_balance")
    per_debtor_df = exposure_by(
        with_balance_and_profit(ledger_df),
        "debtor_id",
        risk.risk_tier(balance, lit(True)).alias("tier_if_flagged"),
        risk.risk_tier(balance, lit(False)).alias("tier_otherwise"),
    )
    # At most three rows per debtor, so joins with this table are not skewed.
    exposure_df = output.store(_EXPOSURE_TABLE, per_debtor_df)
    output.series(_REGISTRY_TABLE).write(0, registry.init_registry_state(snapshot_df))
    tiered_df = exposure_df.join(snapshot_df, "debtor_id", "left").withColumn(
        "risk_tier", _select_tier(risk.flagged())
    )
    output.series(_TOTALS_TABLE).write(0, _aggregate_by_tier(tiered_df))


def _compute_exposure_deltas(
    changes_df: DataFrame, exposure_df: DataFrame
) -> DataFrame:
    """Return deltas that subtract each changed debtor's exposure from the old tier and add it to the new one."""

    def build_delta_columns(sign: int, is_flagged: Column) -> dict[str, Column]:
        amounts = {name: sign * col(name) for name in ("accounts", "total_outstanding")}
        return {"risk_tier": _select_tier(is_flagged), **amounts}

    flag_changes_df = changes_df.where(
        col("was_flagged").eqNullSafe(True) != risk.flagged().eqNullSafe(True)
    )
    deltas = {
        "out": build_delta_columns(-1, col("was_flagged")),
        "in": build_delta_columns(1, risk.flagged()),
    }
    return unpivot_cases(
        flag_changes_df.join(exposure_df, "debtor_id"), "direction", deltas
    ).drop("direction")


def _select_tier(is_flagged: Column) -> Column:
    return when(is_flagged, col("tier_if_flagged")).otherwise(col("tier_otherwise"))


def _aggregate_by_tier(exposure_df: DataFrame) -> DataFrame:
    agg_exprs = (
        F.sum("accounts").alias("accounts"),
        total("total_outstanding").alias("total_outstanding"),
    )
    return exposure_df.groupBy("risk_tier").agg(*agg_exprs).where(col("accounts") > 0)


JOBS = (stream_tier_exposure,)
