"""USD-to-ZAR conversion using logged responses from an exchange rate service."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_from_unix_date,
    floor,
    from_json,
    last,
    lit,
    max_by,
    schema_of_variant,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import DecimalType, StringType, TimestampType

from duebook.errors import DuebookError
from duebook.functions.logic import all_of, all_not_null
from duebook.functions.money import TOTAL_TYPE, Amount, to_decimal, total
from duebook.operators.ledger import with_balance_and_profit
from duebook.schemas import ACCOUNT_AMOUNTS, BILLED_AMOUNTS, RATE, columns

# The ZAR-per-USD rate used when the service returns none, and the schema for parsing the rate from a response.
FALLBACK_RATE = Decimal("16.5")
RESPONSE_SCHEMA = "rates struct<ZAR: variant>"

LIVE = "live"
RATE_RECORD_SCHEMA = columns(
    exchange_rate_used=RATE, fetched_at=TimestampType(), outcome=StringType()
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Currency:
    """A currency's ISO code and the prefix used to format its amounts."""

    code: str
    prefix: str


DOLLARS = Currency("USD", "$")
RAND = Currency("ZAR", "R")


def get_ledger_currency(accounts: DataFrame) -> Currency:
    """Return the currency of a published ledger. A ZAR ledger has an ``exchange_rate_used`` column."""
    return (
        RAND
        if "exchange_rate_used" in (name.strip().lower() for name in accounts.columns)
        else DOLLARS
    )


def parse_rate_responses(
    responses: DataFrame, fallback: Amount = FALLBACK_RATE
) -> DataFrame:
    """Parse the rate from each response. Invalid responses use the fallback, never an earlier response's rate.

    ``outcome`` is ``live``, ``request_failed``, ``bad_body`` (invalid JSON) or ``no_rate`` (missing, non-numeric or
    out of range).
    """
    raw_rate = col("_reply.rates.ZAR")
    is_number = schema_of_variant(raw_rate).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    rate = when(is_number, raw_rate.try_cast(RATE))
    outcome = (
        when(~col("http_status").eqNullSafe(200), "request_failed")
        .when(~_is_json(col("response_body")), "bad_body")
        .when(rate.isNull(), "no_rate")
        .otherwise(LIVE)
    )
    effective_rate = when(col("outcome") == LIVE, rate).otherwise(
        rate_literal(fallback)
    )
    return (
        responses.withColumn(
            "_reply", from_json("response_body", RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn("outcome", outcome)
        .select(
            "fetch_id",
            "fetched_at",
            effective_rate.alias("exchange_rate_used"),
            "outcome",
        )
    )


def resolve_rate(
    responses: DataFrame, as_of: date, fallback: Amount = FALLBACK_RATE
) -> DataFrame:
    """Return one ``RATE_RECORD_SCHEMA`` row for the latest response on or before the UTC date ``as_of``.

    If there is none, the row has the fallback rate and the outcome ``no_reply``.
    """
    rates = parse_rate_responses(responses, fallback).where(
        _fetch_date_utc() <= lit(as_of)
    )
    return rates.agg(
        _latest_response_value(struct(*RATE_RECORD_SCHEMA.names)).alias("last")
    ).select(
        coalesce("last.exchange_rate_used", rate_literal(fallback)).alias(
            "exchange_rate_used"
        ),
        "last.fetched_at",
        coalesce("last.outcome", lit("no_reply")).alias("outcome"),
    )


def convert_inputs(ledger: DataFrame, rate: Amount) -> DataFrame:
    """Convert raw billed amounts, without rounding, before any columns are derived.

    Callers must scale the Severe threshold by the same rate.
    """
    return _scale_amounts(ledger, BILLED_AMOUNTS, rate_literal(rate))


def convert_ledger(accounts: DataFrame, rate: Amount = FALLBACK_RATE) -> DataFrame:
    """Convert a unified ledger's amounts to ZAR without rounding, leaving its alerts and tiers unchanged."""
    if get_ledger_currency(accounts) == RAND:
        raise DuebookError("this ledger is in Rand already")
    return _scale_amounts(accounts, ACCOUNT_AMOUNTS, lit(to_decimal(rate)))


def ensure_rand(accounts: DataFrame, rate: Amount = FALLBACK_RATE) -> DataFrame:
    """Return a unified ledger in ZAR for display, converting it only if it is in USD."""
    return (
        accounts.drop("exchange_rate_used")
        if get_ledger_currency(accounts) == RAND
        else convert_ledger(accounts, rate)
    )


def revalue_months(
    ledger: DataFrame,
    responses: DataFrame,
    as_of: date,
    fallback: Amount = FALLBACK_RATE,
) -> DataFrame:
    """Value each billing date's outstanding balance in ZAR at both the billing-date and reporting-date rates."""
    balances = (
        with_balance_and_profit(ledger)
        .where(col("billing_month").isNotNull() & (col("remaining_balance") > 0))
        .groupBy(col("billing_month").alias("day"))
        .agg(
            count("*").alias("accounts"),
            total("remaining_balance").alias("outstanding_usd"),
        )
    )
    daily_rates = (
        parse_rate_responses(responses, fallback)
        .groupBy(_fetch_date_utc().alias("day"))
        .agg(_latest_response_value(col("exchange_rate_used")).alias("rate"))
    )
    # At most two rows per day regardless of ledger size, so an unpartitioned window can safely forward-fill the rates.
    timeline = balances.unionByName(daily_rates, allowMissingColumns=True)
    day_window = Window.orderBy("day", col("rate").asc_nulls_last())
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    as_of_rate = when(col("day") <= lit(as_of), col("rate"))
    with_rates = timeline.select(
        col("day").alias("billing_month"),
        "accounts",
        "outstanding_usd",
        coalesce(last("rate", True).over(running_window), rate_literal(fallback)).alias(
            "billing_rate"
        ),
        coalesce(
            last(as_of_rate, True).over(full_window), rate_literal(fallback)
        ).alias("reporting_rate"),
    ).where(all_not_null("accounts"))

    # A precision of 25 leaves room for the exact product, which is then rounded only once.
    outstanding_usd = col("outstanding_usd").cast(DecimalType(25, 2))
    return with_rates.withColumns(
        {
            "rand_at_billing": (outstanding_usd * col("billing_rate")).cast(TOTAL_TYPE),
            "rand_at_reporting": (outstanding_usd * col("reporting_rate")).cast(
                TOTAL_TYPE
            ),
        }
    ).withColumn("revaluation", col("rand_at_reporting") - col("rand_at_billing"))


def rate_literal(rate: Amount) -> Column:
    """Return the rate as a literal column with six decimal places."""
    return lit(to_decimal(rate)).cast(RATE)


def _scale_amounts(
    df: DataFrame, amount_cols: Sequence[str], rate: Column
) -> DataFrame:
    dtypes = [df.schema[name].dataType for name in amount_cols]
    scale = max(dtype.scale for dtype in dtypes)
    common_type = DecimalType(
        max(dtype.precision - dtype.scale for dtype in dtypes) + scale, scale
    )
    return df.withColumns(
        {name: col(name).cast(common_type) * rate for name in amount_cols}
    )


def _latest_response_value(value: Column) -> Column:
    return max_by(value, struct("fetched_at", "fetch_id"))


def _fetch_date_utc() -> Column:
    """Return the UTC date of ``fetched_at``, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds("fetched_at") / 86_400).cast("int"))


def _is_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value, allowing duplicate keys, which Spark's variant parser rejects.

    The text is wrapped in an object with a trailing sentinel field, reached only by parsing past the text. Spark
    ignores anything after the wrapper, but only a single value is valid both as a field and as an array's contents.
    """
    wrapped = (
        concat(lit(f'{{"body": {a}'), text, lit(f'{b}, "after": 1}}'))
        for a, b in (("", ""), "[]")
    )
    return all_of(
        from_json(payload, "after int", _STRICT_JSON_OPTIONS)["after"].isNotNull()
        for payload in wrapped
    )
