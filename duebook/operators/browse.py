"""Search, pagination and display formatting for the dashboard's accounts table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    upper,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, IntegralType

from duebook.functions.logic import all_not_null
from duebook.functions.money import format_money
from duebook.functions.risk import CRITICAL, SEVERE
from duebook.functions.text import named
from duebook.operators.counting import ROW_ID, RowCounter
from duebook.operators.ranking import SortKey, get_rows_in_range, get_top_rows
from duebook.operators.sql_access import apply_view
from duebook.schemas import ACCOUNT_AMOUNTS, FLAG_COLUMNS, LEDGER_COLUMNS
from duebook.sources.workspace import checkpointed

# Pages up to this row position use a top-k query; deeper pages would send too many rows through a single task.
MAX_SHALLOW_POSITION = 1000

# All characters, lowercased, that can appear when Spark casts a value of each type to a string.
_ALPHABETS = {
    IntegralType: digits + "-",
    DecimalType: digits + "+-.e",
    DateType: digits + "+-",
    BooleanType: "truefalse",
}


@dataclass(frozen=True)
class TableRequest:
    """A request for one sorted page of the accounts table, from a SQL ``view`` filtered by the ``search`` term."""

    view: str | None = None
    search: str = ""
    sort_by: str = "remaining_balance"
    descending: bool = True
    page: int = 1
    page_size: int = 10


def execute_table_request(accounts: DataFrame, request: TableRequest) -> DataFrame:
    """Return the page with each row's position (``place``) and the ``matching_rows`` total, in a single scan."""
    filtered = filter_by_search_term(apply_view(accounts, request.view), request.search)
    counter = RowCounter(filtered)
    page_args = (request.sort_by, request.descending, request.page, request.page_size)
    # Without the row id as a sort key, Spark would read only the first rows of an already sorted view.
    page = checkpointed(paginate_accounts(counter.rows, *page_args, then=[ROW_ID]))
    # Spark never executes a view it knows to be empty, so its row count is never observed.
    match_count = 0 if page.isEmpty() else counter.total()
    return page.select(
        "place",
        lit(match_count).cast("long").alias("matching_rows"),
        *map(named, filtered.columns),
    )


def filter_by_search_term(accounts: DataFrame, term: str) -> DataFrame:
    """Return the accounts that contain ``term`` in any column, ignoring case. An empty term matches every row."""
    return (
        accounts.where(_searchable_text(accounts, [term]).contains(lower(lit(term))))
        if term
        else accounts
    )


def search_accounts(accounts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Search all columns for all terms in one scan, ignoring case, and return one row per matching term and account."""
    if isinstance(terms, str) or not terms:
        raise ValueError("give a list of one or more search terms")
    match_exprs = [
        when(col("_text").contains(lower(lit(term))), term)
        for term in dict.fromkeys(terms)
    ]
    with_text = accounts.withColumn("_text", _searchable_text(accounts, terms))
    exploded = with_text.select(
        explode(array(*match_exprs)).alias("term"), *map(named, accounts.columns)
    )
    return exploded.where(all_not_null("term"))


def paginate_accounts(
    accounts: DataFrame,
    sort_by: str,
    descending: bool,
    page: int,
    page_size: int,
    then: Sequence[str] = (),
) -> DataFrame:
    """Return one page of the sorted accounts, with each row's position in ``place``.

    Ties are broken by the ledger columns and nulls sort last, so every account appears on exactly one page.
    ``then`` lists additional tiebreaker columns.
    """
    if page < 1 or page_size < 1:
        raise ValueError("pages are numbered from 1 and hold at least one row")
    first = (page - 1) * page_size + 1
    last = page * page_size
    column_names = [name.lower() for name in accounts.columns]
    tiebreakers = [name for name in (*LEDGER_COLUMNS, *then) if name in column_names]
    sort_keys = [SortKey(sort_by.lower(), descending), *map(SortKey, tiebreakers)]
    if last > MAX_SHALLOW_POSITION:
        return (
            get_rows_in_range(accounts, sort_keys, first, last)
            .orderBy("place")
            .limit(page_size)
        )
    ranked = get_top_rows(accounts, [key.order for key in sort_keys], last)
    return ranked.where(col("place") >= first).withColumn(
        "place", col("place").cast("long")
    )


def format_accounts(accounts: DataFrame, prefix: str = "R ") -> DataFrame:
    """Format amounts with a currency prefix, uppercase flags and tiers, and mark alert tiers as ``highlighted``."""
    tier = col("risk_tier")
    flags = (*FLAG_COLUMNS, "critical_alert")
    return accounts.withColumns(
        {
            **{name: format_money(col(name), prefix) for name in ACCOUNT_AMOUNTS},
            **{
                name: when(col(name), "TRUE").when(~col(name), "FALSE")
                for name in flags
            },
            "risk_tier": upper(tier),
            "highlighted": tier.isin(SEVERE, CRITICAL),
        }
    )


def _searchable_text(accounts: DataFrame, terms: Sequence[str]) -> Column:
    # Join with a control character absent from every term, so a match cannot span two columns.
    separator = next(
        char for char in map(chr, count(1)) if all(char not in term for term in terms)
    )
    search_cols = [
        field.name
        for field in accounts.schema
        if any(_can_contain_term(field.dataType, term) for term in terms)
    ]
    return lower(
        concat_ws(separator, *(named(name).cast("string") for name in search_cols))
    )


def _can_contain_term(data_type: DataType, term: str) -> bool:
    """Return False if no value of this type can contain the term, so the column's string cast can be skipped."""
    for type_class, alphabet in _ALPHABETS.items():
        if isinstance(data_type, type_class):
            return set(term.lower()) <= set(alphabet)
    return True
