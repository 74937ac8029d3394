"""Schemas defining the required columns of each input. Extra columns are allowed, and column order is ignored."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(12, 6)


def columns(**column_types: DataType) -> StructType:
    """Build a schema of required, nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def text_field(name: str, optional: bool = False) -> StructField:
    """Build a field for a code that accepts any source type and is read as a string. Optional fields may be absent."""
    return StructField(
        name, StringType(), metadata={"any_type": True, "optional": optional}
    )


MASTER_LEDGER = columns(
    debtor_id=LongType(),
    debtor_name=StringType(),
    billing_month=DateType(),
    original_debt=MONEY,
    amount_paid=MONEY,
    cost_to_acquire=MONEY,
)

RISK_REGISTRY = columns(
    debtor_id=LongType(), is_blacklisted=BooleanType(), has_external_debts=BooleanType()
)

# The unified ledger in dollars.
ACCOUNTS = StructType(
    [
        *MASTER_LEDGER,
        *RISK_REGISTRY[1:],
        *columns(
            remaining_balance=DecimalType(19, 2),
            net_profit=DecimalType(19, 2),
            days_past_due=IntegerType(),
            critical_alert=BooleanType(),
            risk_tier=StringType(),
        ),
    ]
)

REGISTRY_UPDATES = columns(
    update_id=LongType(),
    debtor_id=LongType(),
    is_blacklisted=StringType(),
    has_external_debts=StringType(),
    reported_at=TimestampType(),
)

LEDGER_FILES = columns(
    file_name=StringType(), received_at=TimestampType(), csv_text=StringType()
)

QUESTIONS = columns(question_id=LongType(), question=StringType())

RATE_RESPONSES = columns(
    fetch_id=LongType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    response_body=StringType(),
)

SAVED_QUERIES = columns(query_id=LongType(), sql_text=StringType())

# Repayment history schemas vary by source; ``operators.histories`` maps each to this common schema.
MODELING_DATA = columns(
    source=StringType(),
    record_id=StringType(),
    outcome_repaid=IntegerType(),
    balance_amount=MONEY,
    debt_ratio=DoubleType(),
    days_past_due=IntegerType(),
    risk_flag=IntegerType(),
)

INPUT_SCHEMAS = {
    "master_ledger": MASTER_LEDGER,
    "risk_registry": RISK_REGISTRY,
    "registry_updates": REGISTRY_UPDATES,
    "ledger_files": LEDGER_FILES,
    "questions": QUESTIONS,
    "rate_responses": RATE_RESPONSES,
    "saved_queries": SAVED_QUERIES,
}

LEDGER_COLUMNS = tuple(MASTER_LEDGER.names)
FLAG_COLUMNS = ("is_blacklisted", "has_external_debts")
ACCOUNT_COLUMNS = tuple(ACCOUNTS.names)

BILLED_AMOUNTS = ("original_debt", "amount_paid", "cost_to_acquire")
ACCOUNT_AMOUNTS = (*BILLED_AMOUNTS, "remaining_balance", "net_profit")

# The unified ledger in Rand. Converted amounts are not rounded, and the exchange rate column identifies the currency.
_RAND_TYPES = dict.fromkeys(ACCOUNT_AMOUNTS, DecimalType(26, 2)) | dict.fromkeys(
    BILLED_AMOUNTS, DecimalType(31, 8)
)
RAND_ACCOUNTS = columns(
    **{field.name: field.dataType for field in ACCOUNTS} | _RAND_TYPES,
    exchange_rate_used=RATE,
)
