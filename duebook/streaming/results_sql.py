"""DuckDB reference queries for the output of the streaming jobs after all input has been processed."""

from duebook.plans.ledger_sql import WITH_LEDGER
from duebook.plans.questions_sql import QUESTION_FIGURES_SQL
from duebook.plans.registry_sql import TIER_MIGRATION_SQL

MONTHLY_TOTALS_SQL = """
SELECT billing_month, count(*) AS accounts, coalesce(sum(amount_paid - cost_to_acquire), 0) AS total_net_profit,
       if(total_net_profit >= 0, 'Profit', 'Loss') AS result
FROM master_ledger GROUP BY billing_month
"""

ALERTED_BILLS_SQL = f"""{WITH_LEDGER}
SELECT DISTINCT * EXCLUDE (is_blacklisted, has_external_debts, net_profit, critical_alert)
FROM ledger WHERE critical_alert
"""

ALERT_FEED_BY_TIER_SQL = f"""{WITH_LEDGER}
SELECT risk_tier,
       row_number() OVER (PARTITION BY risk_tier
                          ORDER BY days_past_due DESC, remaining_balance DESC, debtor_id, debtor_name)::INT AS place,
       debtor_id, debtor_name, days_past_due, remaining_balance
FROM ledger WHERE critical_alert QUALIFY place <= 4
"""

UPDATED_TIER_EXPOSURE_SQL = f"""
SELECT tier_after AS risk_tier, sum(accounts)::BIGINT AS accounts, sum(total_outstanding) AS total_outstanding
FROM ({TIER_MIGRATION_SQL}) GROUP BY tier_after
"""

QUESTION_CONTEXT_SQL = f"SELECT * EXCLUDE (critical_alerts, total_net_profit) FROM ({QUESTION_FIGURES_SQL})"
