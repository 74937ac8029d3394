"""Business rules for account alerts, risk tiers and collection priorities.

Flags use three-valued logic: a null flag is never coerced to false, and a null condition never matches.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, when

from duebook.functions.money import Amount, to_decimal

# Risk tiers in descending severity, and the USD balance above which an alerted account is Severe.
SEVERE, CRITICAL, WATCH, CLEAR = TIERS = ("Severe", "Critical", "Watch", "Clear")
SEVERE_THRESHOLD = Decimal(5000)

# Collection priorities, and the minimum repayment probabilities for high and medium priority.
HIGH_PRIORITY = "High Priority"
MEDIUM_PRIORITY = "Medium Priority"
LOW_PRIORITY = "Low Priority - consider write-off"
NOT_FLAGGED = "Not Flagged"
HIGH_PRIORITY_THRESHOLD = 0.6
MEDIUM_PRIORITY_THRESHOLD = 0.3


def days_past_due(billing_month: Column, as_of: date) -> Column:
    """Return the days from billing to the reporting date, with no grace period. Negative for future bills."""
    return datediff(lit(as_of), billing_month)


def flagged() -> Column:
    """Return whether the registry lists the debtor as blacklisted or having external debts."""
    return col("is_blacklisted") | col("has_external_debts")


def critical_alert(balance: Column, is_flagged: Column) -> Column:
    """Return whether the debtor is flagged and has an outstanding balance. Settled accounts never trigger an alert."""
    return (balance > 0) & is_flagged


def risk_tier(
    balance: Column, is_flagged: Column, severe_threshold: Amount = SEVERE_THRESHOLD
) -> Column:
    """Return the account's risk tier. A positive balance with a null flag is Watch; a null balance is Clear."""
    has_alert = critical_alert(balance, is_flagged)
    return (
        when(has_alert & (balance > lit(to_decimal(severe_threshold))), SEVERE)
        .when(has_alert, CRITICAL)
        .when(balance > 0, WATCH)
        .otherwise(CLEAR)
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / max(denominator, 1)`` to guard against tiny or zero debts. Null if either input is null."""
    return numerator.cast("double") / when(denominator < 1, 1.0).otherwise(
        denominator.cast("double")
    )


def collection_priority(
    probability: Column,
    high_threshold: float = HIGH_PRIORITY_THRESHOLD,
    medium_threshold: float = MEDIUM_PRIORITY_THRESHOLD,
) -> Column:
    """Map a repayment probability to a collection priority. A null probability maps to low priority."""
    return (
        when(probability >= high_threshold, HIGH_PRIORITY)
        .when(probability >= medium_threshold, MEDIUM_PRIORITY)
        .otherwise(LOW_PRIORITY)
    )
