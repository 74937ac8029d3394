"""Jobs that build and inspect the modelling table from the repayment histories."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from duebook.errors import SchemaError, UnreadableSourceError
from duebook.functions.money import sum_counts, total
from duebook.operators import histories, quality
from duebook.operators.frames import constant_table, union_all
from duebook.operators.histories import MAPPINGS, TRAINING_SOURCES, HistoryMapping
from duebook.operators.model import EXTENDED_FEATURES
from duebook.schemas import MODELING_DATA
from duebook.sources.tables import (
    Inputs,
    Source,
    load,
    locate_table,
    read_table,
    read_unchecked,
    read_and_verify_table,
)

log = logging.getLogger(__name__)

STANDARD_SOURCES = ("bank_debt", "collections", "invoice_delay")


@dataclass(frozen=True)
class HistorySource:
    """A repayment history's source name, location and column mapping."""

    name: str
    source: Source | None
    mapping: HistoryMapping


@dataclass(frozen=True)
class CombinedHistories:
    """The union of all loaded histories, plus the skip reason for each requested source (None if it loaded)."""

    rows: DataFrame
    warnings: dict[str, str | None]


def modeling_data_build(
    spark: SparkSession,
    inputs: Inputs,
    *,
    sources: Sequence[HistorySource] | None = None,
) -> DataFrame:
    """Build the modelling table from the histories, skipping invalid sources and logging data quality warnings.

    Pass ``sources`` to override the standard sources with custom locations, column mappings or additional histories.
    """
    return union_and_validate(
        spark, locate_histories(spark, inputs) if sources is None else sources
    )


def loan_source_mapping(
    spark: SparkSession,
    inputs: Inputs,
    *,
    name: str = "synthetic_banking",
    mapping: histories.LoanMapping = MAPPINGS["synthetic_banking"],
) -> DataFrame:
    """Map another lender's loans to the modelling schema. ``mapping`` defines the source columns and paid statuses."""
    return histories.standardize(
        load(spark, inputs, name, mapping.schema), name, mapping
    )


def history_profile(
    spark: SparkSession, inputs: Inputs, *, names: Sequence[str] = tuple(MAPPINGS)
) -> DataFrame:
    """Profile every column of the repayment histories, to help write or verify their column mappings."""
    profiles = {
        name: quality.profile_columns(
            read_unchecked(spark, locate_table(spark, inputs, name))
        )
        for name in names
    }
    return union_all(
        profile.select(lit(name).alias("source"), "*")
        for name, profile in profiles.items()
    )


def training_data_checks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check for an empty modelling table, duplicate record keys and negative balances. Failures only log warnings."""
    checks = quality.check_training_data(load_modeling_data(spark, inputs))
    return quality.warn_on_failures(checks, "the modelling table")


def duplicate_record_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the duplicate record keys within each source, with their row counts."""
    return quality.duplicate_keys(load_modeling_data(spark, inputs))


def duplicate_record_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all modelling rows with a duplicate record key, for manual review."""
    return quality.duplicate_rows(load_modeling_data(spark, inputs))


def feature_missing_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count nulls per feature in the labelled data. Training on a feature drops the rows where it is null."""
    feature_cols = [feature.column for feature in EXTENDED_FEATURES]
    return quality.missing_counts(
        load_labeled(spark, inputs), feature_cols, TRAINING_SOURCES
    )


def label_balance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the repayment rate per source and flag sources with a constant label."""
    return quality.label_balance(load_modeling_data(spark, inputs))


def source_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count rows and sources before and after filtering to labelled training rows."""
    return histories.source_counts(load_modeling_data(spark, inputs))


def locate_histories(
    spark: SparkSession, inputs: Inputs, names: Sequence[str] = STANDARD_SOURCES
) -> list[HistorySource]:
    """Locate the named histories in ``inputs`` and pair each with its standard mapping."""
    return [
        HistorySource(name, locate_table(spark, inputs, name), MAPPINGS[name])
        for name in names
    ]


def union_sources(
    spark: SparkSession, sources: Sequence[HistorySource]
) -> CombinedHistories:
    """Union the sources that can be read and mapped, falling back to an empty table with the modelling schema."""
    source_dfs, warnings, total_rows = [], {}, 0
    for history in sources:
        try:
            df, row_count = read_and_verify_table(
                spark, history.source, history.mapping.schema, history.name
            )
            source_dfs.append(histories.standardize(df, history.name, history.mapping))
        except (SchemaError, UnreadableSourceError, AnalysisException) as exc:
            warnings[history.name] = f"skipped history {history.name}: {exc}"
            log.warning(warnings[history.name])
        else:
            warnings[history.name] = None
            total_rows += row_count
    log.info(
        "combined %d rows from %d of %d histories",
        total_rows,
        len(source_dfs),
        len(sources),
    )
    return CombinedHistories(
        union_all(source_dfs or [constant_table(spark, [], MODELING_DATA)]), warnings
    )


def union_and_validate(
    spark: SparkSession, sources: Sequence[HistorySource]
) -> DataFrame:
    """Return the rows from ``union_sources``, logging a warning for each failed data quality check."""
    df = union_sources(spark, sources).rows
    quality.warn_on_failures(quality.check_training_data(df), "the modelling table")
    return df


def summarise_source_status(combined: CombinedHistories) -> DataFrame:
    """Return each requested source's status (``loaded`` or ``skipped``), row counts, total balance and warning."""
    source_stats = combined.rows.groupBy("source").agg(
        count("*").alias("rows"),
        count("outcome_repaid").alias("labeled"),
        F.sum("balance_amount").alias("balance"),
    )
    source_warnings = constant_table(
        combined.rows.sparkSession,
        combined.warnings.items(),
        "source string, warning string",
    )
    return (
        source_stats.unionByName(source_warnings, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            when(count("warning") == 0, "loaded").otherwise("skipped").alias("status"),
            sum_counts("rows").alias("n_rows"),
            sum_counts("labeled").alias("labeled_rows"),
            total("balance").alias("total_balance"),
            F.max("warning").alias("warning"),
        )
    )


def load_modeling_data(
    spark: SparkSession, inputs: Inputs, names: Sequence[str] = STANDARD_SOURCES
) -> DataFrame:
    """Load the named histories as one modelling table. No source is skipped, as partial data gives misleading metrics."""
    return union_all(
        histories.standardize(
            read_table(spark, spec.source, spec.mapping.schema, spec.name),
            spec.name,
            spec.mapping,
        )
        for spec in locate_histories(spark, inputs, names)
    )


def load_labeled(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the labelled rows from the training sources."""
    return histories.filter_labeled_rows(
        load_modeling_data(spark, inputs, TRAINING_SOURCES)
    )


JOBS = (
    modeling_data_build,
    loan_source_mapping,
    history_profile,
    training_data_checks,
    duplicate_record_keys,
    duplicate_record_rows,
    feature_missing_counts,
    label_balance,
    source_counts,
)
