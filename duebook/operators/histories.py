"""Standardization of repayment histories from different source schemas to a common modelling schema.

A mapping defines how a history's columns map to the modelling columns. To add a history of a supported type, configure
an existing mapping with its column names; for a new type, implement the ``HistoryMapping`` protocol.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower
from pyspark.sql.types import IntegerType, StructField, StructType

from duebook.functions.money import sum_counts
from duebook.functions.risk import safe_ratio
from duebook.functions.text import named
from duebook.operators.frames import unpivot_cases
from duebook.schemas import MODELING_DATA, MONEY, text_field

# Lowercase risk levels that set a loan's risk flag.
HIGH_RISK_LEVELS = ("high", "severe", "critical")

# ``bank_debt`` is excluded from training: every debt had some recovery, so its label is constant.
TRAINING_SOURCES = ("collections", "invoice_delay")


class HistoryMapping(Protocol):
    """Maps a source history to the modelling schema."""

    @property
    def schema(self) -> StructType:
        """The required input schema."""

    def values(self, history: DataFrame) -> Mapping[str, Column]:
        """Return expressions for the modelling columns this history can populate. The rest default to null."""


@dataclass(frozen=True)
class RecoveryMapping:
    """Maps debts with expected and actual recovery amounts. Any recovery counts as repayment.

    The ``strategy`` column is used only by the threshold study.
    """

    record_id: str = "id"
    expected: str = "expected_recovery_amount"
    actual: str = "actual_recovery_amount"
    strategy: str = "recovery_strategy"

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                text_field(self.record_id),
                StructField(self.expected, MONEY),
                StructField(self.actual, MONEY),
            ]
        )

    @property
    def study_schema(self) -> StructType:
        return StructType([*self.schema, text_field(self.strategy)])

    def values(self, history: DataFrame) -> Mapping[str, Column]:
        return {
            "record_id": named(self.record_id),
            "outcome_repaid": named(self.actual) > 0,
            "balance_amount": named(self.expected),
            "debt_ratio": lit(1),
        }


@dataclass(frozen=True)
class InvoiceMapping:
    """Maps invoices with a late-payment flag. Days overdue are deliberately excluded to avoid target leakage."""

    record_id: str = "cust_num"
    amount: str = "amount"
    delay_flag: str = "delayflag"

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                text_field(self.record_id),
                StructField(self.amount, MONEY),
                StructField(self.delay_flag, IntegerType()),
            ]
        )

    def values(self, history: DataFrame) -> Mapping[str, Column]:
        return {
            "record_id": named(self.record_id),
            "outcome_repaid": named(self.delay_flag) == 0,
            "balance_amount": named(self.amount),
            "debt_ratio": lit(1),
        }


@dataclass(frozen=True)
class LoanMapping:
    """Maps loans with a status and an optional risk level.

    A loan is repaid only if its status exactly matches one of ``paid_values``; a null status counts as not repaid.
    If the status column is missing, the outcome is null.
    """

    record_id: str = "customer_id"
    balance: str = "outstanding_amount"
    lent: str = "loan_amount"
    days_past_due: str = "days_past_due"
    status: str = "payment_status"
    paid_values: Sequence[str] = ("Paid",)
    risk_level: str | None = "risk_level"

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                text_field(self.record_id),
                StructField(self.balance, MONEY),
                StructField(self.lent, MONEY),
                StructField(self.days_past_due, IntegerType()),
                text_field(self.status, optional=True),
                *([text_field(self.risk_level)] if self.risk_level else []),
            ]
        )

    def values(self, history: DataFrame) -> Mapping[str, Column]:
        exprs = {
            "record_id": named(self.record_id),
            "balance_amount": named(self.balance),
            "debt_ratio": safe_ratio(named(self.balance), named(self.lent)),
            "days_past_due": named(self.days_past_due),
        }
        if self.status in history.columns:
            exprs["outcome_repaid"] = (
                named(self.status).isin(*self.paid_values).eqNullSafe(True)
            )
        if self.risk_level:
            exprs["risk_flag"] = (
                lower(named(self.risk_level)).isin(*HIGH_RISK_LEVELS).eqNullSafe(True)
            )
        return exprs


MAPPINGS: Mapping[str, HistoryMapping] = {
    "bank_debt": RecoveryMapping(),
    "collections": LoanMapping(),
    "invoice_delay": InvoiceMapping(),
    "synthetic_banking": LoanMapping(
        balance="outstanding_balance",
        status="loan_status",
        paid_values=("Closed",),
        risk_level=None,
    ),
}


def standardize(history: DataFrame, source: str, mapping: HistoryMapping) -> DataFrame:
    """Project each history row onto the modelling schema. The input must conform to ``mapping.schema``."""
    exprs = {"source": lit(source), **mapping.values(history)}
    return history.select(
        *(
            exprs.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in MODELING_DATA
        )
    )


def filter_labeled_rows(
    modeling_data: DataFrame, sources: Sequence[str] = TRAINING_SOURCES
) -> DataFrame:
    """Return the training rows: those from the given sources with a non-null outcome."""
    return modeling_data.where(_is_labeled(sources))


def source_counts(
    modeling_data: DataFrame, sources: Sequence[str] = TRAINING_SOURCES
) -> DataFrame:
    """Count the rows and contributing sources in the ``combined`` table and its ``labeled`` subset."""
    stages = {"combined": F.count("*"), "labeled": count_if(_is_labeled(sources))}
    per_source = modeling_data.groupBy("source").agg(
        *(count.alias(stage) for stage, count in stages.items())
    )
    totals = per_source.agg(
        *(sum_counts(stage).alias(f"{stage}_rows") for stage in stages),
        *(count_if(col(stage) > 0).alias(f"{stage}_sources") for stage in stages),
    )
    cases = {
        stage: {"n_rows": col(f"{stage}_rows"), "n_sources": col(f"{stage}_sources")}
        for stage in stages
    }
    return unpivot_cases(totals, "stage", cases)


def _is_labeled(sources: Sequence[str]) -> Column:
    return col("outcome_repaid").isNotNull() & col("source").isin(*sources)
