"""Maintain the risk registry from raw reports that may be late, duplicated or conflicting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from duebook.functions import risk
from duebook.functions.logic import all_of, all_not_null
from duebook.functions.money import Amount, sum_counts, total
from duebook.functions.text import trim_to_null
from duebook.operators.frames import with_placeholders
from duebook.operators.joins import lookup_join
from duebook.operators.ledger import with_balance_and_profit
from duebook.operators.reports import exposure_by
from duebook.schemas import FLAG_COLUMNS

# Accepted flag values, ignoring case and surrounding spaces. Any other value parses to null (unknown).
TRUE_STRINGS = ("TRUE", "1", "Y")
FALSE_STRINGS = ("FALSE", "0", "N")


def parse_flag(text: Column) -> Column:
    """Parse a flag string into a nullable boolean."""

    def matches_any(values: tuple[str, ...]) -> Column:
        return text.rlike(rf"(?i)\A *({'|'.join(values)}) *\z")

    return when(matches_any(TRUE_STRINGS), True).when(matches_any(FALSE_STRINGS), False)


def deduplicate_reports(updates: DataFrame) -> DataFrame:
    """Drop exact duplicate reports and add a ``problem`` column with the rejection reason, or null if valid."""
    rejection_reason = when(isnull("debtor_id"), "no_debtor_id").when(
        isnull("reported_at"), "no_reported_at"
    )
    return updates.distinct().withColumn("problem", rejection_reason)


def parse_report_flags(reports: DataFrame) -> DataFrame:
    """Parse the flags in ``deduplicate_reports`` output to booleans and count the unparseable flags per row."""
    flags = {name: parse_flag(col(name)) for name in FLAG_COLUMNS}
    invalid_flag_count = sum(
        (trim_to_null(col(name)).isNotNull() & flag.isNull()).cast("int")
        for name, flag in flags.items()
    )
    return reports.select(
        "update_id",
        "debtor_id",
        *(flag.alias(name) for name, flag in flags.items()),
        "reported_at",
        invalid_flag_count.alias("unreadable_flags"),
        "problem",
    )


def get_latest_reports(updates: DataFrame) -> DataFrame:
    """Return each debtor's latest valid report as a ``report`` struct that sorts by timestamp, then update ID."""
    report = struct(
        "reported_at",
        "update_id",
        *(parse_flag(col(name)).alias(name) for name in FLAG_COLUMNS),
    )
    return (
        updates.where(all_not_null("debtor_id", "reported_at"))
        .groupBy("debtor_id")
        .agg(F.max(report).alias("report"))
    )


def init_registry_state(snapshot: DataFrame) -> DataFrame:
    """Convert a registry snapshot to the state schema used by ``merge_reports``.

    Alongside the current flags, the state tracks the report that set them, so a late, older report cannot overwrite
    them. The ``snapshot`` struct preserves the original flags and is null for debtors inserted later.
    """
    return snapshot.select(
        "debtor_id",
        *FLAG_COLUMNS,
        lit(None).cast("timestamp").alias("last_reported_at"),
        lit(None).cast("long").alias("last_update_id"),
        struct(*FLAG_COLUMNS).alias("snapshot"),
    )


def merge_reports(state: DataFrame, latest_reports: DataFrame) -> DataFrame:
    """Upsert ``get_latest_reports`` output into the state. A newer report overwrites both flags, even with nulls."""
    is_newer = _report_is_newer()

    def merge_column(source_col: str, target_col: str) -> Column:
        return (
            when(is_newer, col(f"report.{source_col}"))
            .otherwise(col(target_col))
            .alias(target_col)
        )

    return state.join(latest_reports, "debtor_id", "full").select(
        "debtor_id",
        *(merge_column(name, name) for name in FLAG_COLUMNS),
        merge_column("reported_at", "last_reported_at"),
        merge_column("update_id", "last_update_id"),
        "snapshot",
    )


def get_registry_changes(state: DataFrame, latest_reports: DataFrame) -> DataFrame:
    """Return only the rows ``merge_reports`` would insert or update, with the previous status in ``was_flagged``."""
    return (
        latest_reports.join(state, "debtor_id", "left")
        .where(_report_is_newer())
        .select(
            "debtor_id",
            *(f"report.{name}" for name in FLAG_COLUMNS),
            col("report.reported_at").alias("last_reported_at"),
            col("report.update_id").alias("last_update_id"),
            "snapshot",
            risk.flagged().alias("was_flagged"),
        )
    )


def get_latest_registry_rows(versions: DataFrame) -> DataFrame:
    """Deduplicate versioned registry rows, keeping the row set by each debtor's latest report."""
    row = struct("last_reported_at", "last_update_id", *FLAG_COLUMNS, "snapshot")
    latest = versions.groupBy("debtor_id").agg(F.max(row).alias("row"))
    return latest.select("debtor_id", "row.*").select(*versions.columns)


def classify_changes(state: DataFrame) -> DataFrame:
    """Label each debtor's current flags as ``inserted``, ``updated`` or ``unchanged`` relative to the snapshot."""
    is_unchanged = all_of(
        col(name).eqNullSafe(col(f"snapshot.{name}")) for name in FLAG_COLUMNS
    )
    change_kind = (
        when(isnull("snapshot"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return state.select(
        "debtor_id", *FLAG_COLUMNS, "last_update_id", change_kind.alias("change_kind")
    )


def tier_migration(
    ledger: DataFrame, state: DataFrame, severe_above: Amount = risk.SEVERE_THRESHOLD
) -> DataFrame:
    """Aggregate a raw ledger's account count and balance by tier before (snapshot flags) and after (current flags)."""
    was_flagged = col("snapshot.is_blacklisted") | col("snapshot.has_external_debts")
    flags = state.select(
        "debtor_id", was_flagged.alias("before"), risk.flagged().alias("after")
    )
    # Only true flags affect the tier, so filter out the other debtors before the join.
    bills = lookup_join(
        with_balance_and_profit(ledger),
        flags.where(col("before") | col("after")),
        ["debtor_id"],
    )
    tiers = (
        risk.risk_tier(col("remaining_balance"), col(flag_col), severe_above).alias(
            f"tier_{flag_col}"
        )
        for flag_col in ("before", "after")
    )
    return exposure_by(bills, *tiers)


def compute_join_coverage(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate debtors, accounts and balance by whether the join key is in ``both`` tables, one, or null (``no_id``)."""
    ledger_debtors = exposure_by(with_balance_and_profit(ledger), "debtor_id")
    registry_debtors = registry.select("debtor_id", lit(True).alias("listed"))
    coverage = (
        when(isnull("debtor_id"), "no_id")
        .when(isnull("listed"), "ledger_only")
        .when(isnull("accounts"), "registry_only")
        .otherwise("both")
    )
    debtors = ledger_debtors.join(registry_debtors, "debtor_id", "full").withColumn(
        "coverage", coverage
    )
    return (
        with_placeholders(
            debtors,
            ["coverage"],
            [["both"], ["ledger_only"], ["registry_only"], ["no_id"]],
        )
        .groupBy("coverage")
        .agg(
            count("debtor_id").alias("debtors"),
            sum_counts("accounts").alias("accounts"),
            total("total_outstanding").alias("total_outstanding"),
        )
    )


def _report_is_newer() -> Column:
    """Check whether the joined ``report`` is newer than the one that set the stored flags. Nulls sort first."""
    report_version = struct(
        col("report.reported_at").alias("at"), col("report.update_id").alias("id")
    )
    return report_version > struct(
        col("last_reported_at").alias("at"), col("last_update_id").alias("id")
    )
