"""DuckDB reference queries for the ``dashboard`` jobs with their default options."""

from duebook.plans.ledger_sql import WITH_LEDGER
from duebook.schemas import ACCOUNT_AMOUNTS, ACCOUNT_COLUMNS, LEDGER_COLUMNS

DASHBOARD_FIGURES_SQL = f"""{WITH_LEDGER}, viewed AS (
    SELECT 'all' AS view_name, * FROM ledger
    UNION ALL SELECT 'large_alerts', * FROM ledger WHERE critical_alert AND remaining_balance > 5000
    UNION ALL SELECT 'loss_making', * FROM ledger WHERE net_profit < 0
    UNION ALL SELECT 'settled_alerts', * FROM ledger WHERE critical_alert AND remaining_balance <= 0
), commonest AS (
    SELECT view_name, risk_tier AS tier FROM viewed GROUP BY view_name, risk_tier
    QUALIFY row_number() OVER (PARTITION BY view_name ORDER BY count(*) DESC, risk_tier) = 1
)
SELECT view_name, count(risk_tier) AS total_accounts, count(*) FILTER (critical_alert) AS critical_alerts,
       count(*) FILTER (risk_tier = 'Severe') AS severe_accounts,
       coalesce(sum(remaining_balance), 0) AS total_outstanding, coalesce(sum(net_profit), 0) AS total_net_profit,
       coalesce(any_value(tier), 'none') AS commonest_tier
FROM (VALUES ('all'), ('large_alerts'), ('loss_making'), ('settled_alerts')) names(view_name)
LEFT JOIN viewed USING (view_name) LEFT JOIN commonest USING (view_name)
GROUP BY view_name
"""

_RAND_AMOUNTS = ", ".join(
    f"({name}::DECIMAL(25,2) * 16.5)::DECIMAL(23,3) AS {name}"
    for name in ACCOUNT_AMOUNTS
)

RAND_LEDGER_SQL = f"{WITH_LEDGER} SELECT * REPLACE ({_RAND_AMOUNTS}) FROM ledger"

ACCOUNTS_PAGE_SQL = f"""{WITH_LEDGER}
SELECT row_number() OVER (ORDER BY remaining_balance DESC, debtor_id, debtor_name, billing_month,
                                   original_debt, amount_paid, cost_to_acquire) AS place, *
FROM ledger QUALIFY place BETWEEN 21 AND 30
"""

_SEARCH_PREDICATE = " OR ".join(
    f"contains(lower({name}::VARCHAR), lower(term))" for name in ACCOUNT_COLUMNS
)

ACCOUNT_SEARCH_SQL = f"""{WITH_LEDGER}
SELECT * FROM (SELECT unnest(['ÉLVE', 'sever', '2025-02-15', '77.7']) AS term, * FROM ledger) WHERE {_SEARCH_PREDICATE}
"""

_FORMATTED_AMOUNTS = ", ".join(
    f"'R ' || format('{{:,.2f}}', round({name}, 2)) AS {name}"
    for name in ACCOUNT_AMOUNTS
)

ACCOUNTS_DISPLAY_SQL = f"""
SELECT * REPLACE ({_FORMATTED_AMOUNTS},
                  upper(is_blacklisted::VARCHAR) AS is_blacklisted,
                  upper(has_external_debts::VARCHAR) AS has_external_debts,
                  upper(critical_alert::VARCHAR) AS critical_alert, upper(risk_tier) AS risk_tier),
       risk_tier IN ('Severe', 'Critical') AS highlighted
FROM ({RAND_LEDGER_SQL})
"""

LARGE_ALERTS_SQL = f"""{WITH_LEDGER}
SELECT *, rank() OVER (ORDER BY remaining_balance DESC) AS balance_rank
FROM ledger WHERE critical_alert AND remaining_balance > 5000
"""


def _build_table_page_sql(
    request: str, predicate: str, term: str, order: str, page: int
) -> str:
    return f"""
SELECT '{request}' AS request, row_number() OVER (ORDER BY {order}, {", ".join(LEDGER_COLUMNS)}) AS place,
       count(*) OVER () AS matching_rows, * EXCLUDE (term)
FROM (SELECT *, '{term}' AS term FROM ({RAND_LEDGER_SQL})) WHERE ({predicate}) AND ({_SEARCH_PREDICATE})
QUALIFY place BETWEEN {10 * page - 9} AND {10 * page}
"""


TABLE_PAGES_SQL = "UNION ALL".join(
    [
        _build_table_page_sql(
            "large_alerts",
            "critical_alert AND remaining_balance > 5000",
            "CRIT",
            "days_past_due DESC",
            2,
        ),
        _build_table_page_sql("watch", "true", "watch", "debtor_name", 101),
        _build_table_page_sql("amount", "true", "77.7", "remaining_balance DESC", 1),
        _build_table_page_sql("losses", "net_profit < 0", "", "net_profit", 3),
    ]
)
