"""DuckDB SQL equivalents of the ``reports`` jobs with their default options."""

from duebook.plans.ledger_sql import UNIFIED_LEDGER_IN_RAND_SQL, WITH_LEDGER

TIER_EXPOSURE_SQL = f"""{WITH_LEDGER}
SELECT risk_tier, count(*) AS accounts, coalesce(sum(remaining_balance), 0) AS total_outstanding,
       rank() OVER (ORDER BY total_outstanding DESC)::INT AS exposure_rank
FROM ledger GROUP BY risk_tier
"""

PORTFOLIO_KPIS_SQL = f"""{WITH_LEDGER}, totals AS (
    SELECT count(*) AS total_accounts, count(*) FILTER (critical_alert) AS critical_alerts,
           coalesce(sum(remaining_balance) FILTER (critical_alert), 0) AS critical_exposure,
           count(*) FILTER (is_blacklisted) AS blacklisted_accounts,
           coalesce(sum(remaining_balance), 0) AS total_outstanding,
           (sum(remaining_balance) * 100)::HUGEINT AS cents, nullif(count(remaining_balance), 0) AS balances,
           coalesce(sum(net_profit), 0) AS profit
    FROM ledger
)
SELECT * EXCLUDE (cents, balances, profit),
       ((sign(cents) * ((2 * abs(cents) + balances) // (2 * balances)))::DECIMAL(30,0) * 0.01)::DECIMAL(19,2)
           AS average_balance,
       profit AS total_net_profit, if(profit >= 0, 'net profit', 'net loss') AS profit_verdict,
       abs(profit) AS verdict_amount
FROM totals
"""

PORTFOLIO_SUMMARY_SQL = f"""{WITH_LEDGER}, scoped AS (
    SELECT 'all' AS scope, * FROM ledger UNION ALL SELECT 'alerted', * FROM ledger WHERE critical_alert
), tiers AS (
    SELECT scope, string_agg(risk_tier || ': ' || n, ', ' ORDER BY risk_tier) AS breakdown
    FROM (SELECT scope, risk_tier, count(*) AS n FROM scoped GROUP BY ALL) GROUP BY scope
)
SELECT scope, count(risk_tier) AS accounts, count(*) FILTER (critical_alert) AS critical_alerts,
       coalesce(sum(remaining_balance), 0) AS total_outstanding, coalesce(sum(net_profit), 0) AS total_net_profit,
       count(*) FILTER (is_blacklisted) AS blacklisted_accounts,
       count(*) FILTER (has_external_debts) AS external_debt_accounts,
       coalesce(any_value(breakdown), '') AS tier_breakdown
FROM (VALUES ('all'), ('alerted')) scopes(scope) LEFT JOIN scoped USING (scope) LEFT JOIN tiers USING (scope)
GROUP BY scope
"""

TOP_BALANCES_SQL = """
SELECT row_number() OVER (ORDER BY remaining_balance DESC, debtor_id, debtor_name)::INT AS place, *
FROM (SELECT debtor_id, debtor_name, (original_debt - amount_paid)::DECIMAL(19,2) AS remaining_balance
      FROM master_ledger)
QUALIFY place <= 5
"""

ALERT_FEED_SQL = f"""{WITH_LEDGER}
SELECT row_number() OVER (ORDER BY days_past_due DESC, remaining_balance DESC, debtor_id, debtor_name)::INT AS place,
       debtor_id, debtor_name, days_past_due, remaining_balance, coalesce(days_past_due <= 0, true) AS needs_review,
       if(needs_review, 'Alerted but not known to be overdue: please review', days_past_due || ' days overdue')
           AS description
FROM ledger WHERE critical_alert QUALIFY place <= 4
"""

DEBTOR_EXPOSURE_SQL = f"""{WITH_LEDGER}
SELECT debtor_id, count(*) AS accounts, count(*) FILTER (remaining_balance > 0) AS open_accounts,
       coalesce(sum(remaining_balance), 0) AS total_outstanding, coalesce(sum(net_profit), 0) AS total_net_profit,
       max(days_past_due) FILTER (remaining_balance > 0) AS max_days_past_due,
       arg_min(risk_tier, list_position(['Severe', 'Critical', 'Watch', 'Clear'], risk_tier)) AS worst_tier
FROM ledger WHERE debtor_id IS NOT NULL GROUP BY debtor_id
"""

AGING_BY_TIER_SQL = f"""{WITH_LEDGER}
SELECT risk_tier,
       CASE WHEN days_past_due <= 0 THEN 'not_due' WHEN days_past_due <= 30 THEN '1-30'
            WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90'
            WHEN days_past_due <= 180 THEN '91-180' WHEN days_past_due <= 365 THEN '181-365'
            WHEN days_past_due > 365 THEN 'over_365' ELSE 'unknown' END AS age_band,
       count(*) AS accounts, count(DISTINCT debtor_id) AS debtors, sum(remaining_balance) AS total_outstanding,
       total_outstanding::DOUBLE / (sum(total_outstanding) OVER (PARTITION BY risk_tier))::DOUBLE AS share_of_tier
FROM ledger WHERE remaining_balance > 0 GROUP BY risk_tier, age_band
"""

MONTHLY_PNL_SQL = """
SELECT billing_month, coalesce(sum(amount_paid - cost_to_acquire), 0) AS total_net_profit,
       if(total_net_profit >= 0, 'Profit', 'Loss') AS result
FROM master_ledger GROUP BY billing_month
"""

BALANCE_HISTOGRAM_SQL = f"""{WITH_LEDGER}, in_cents AS (
    SELECT critical_alert, (remaining_balance * 100)::HUGEINT AS cents,
           min(cents) OVER () AS lo, max(cents) OVER () AS hi
    FROM ledger WHERE remaining_balance IS NOT NULL
), binned AS (
    SELECT *, if(lo = hi, 1, least(30 * (cents - lo) // (hi - lo) + 1, 30))::INT AS bin FROM in_cents
)
SELECT bin, CASE critical_alert WHEN true THEN 'Critical Alert' WHEN false THEN 'Standard' ELSE 'Unknown' END AS status,
       (30 * lo + (bin - 1) * (hi - lo))::DOUBLE / 3000 AS bin_low,
       (30 * lo + bin * (hi - lo))::DOUBLE / 3000 AS bin_high, count(*) AS accounts
FROM binned GROUP BY ALL
"""

RISK_MATRIX_POINTS_SQL = f"{WITH_LEDGER} SELECT debtor_id, days_past_due, remaining_balance, risk_tier FROM ledger"

RAND_REPORTS_SQL = f"""
WITH ledger AS ({UNIFIED_LEDGER_IN_RAND_SQL}), covered AS (
    SELECT 'scope' AS report, 'all' AS item, * FROM ledger
    UNION ALL SELECT 'scope', 'alerted', * FROM ledger WHERE critical_alert
    UNION ALL SELECT 'scope', 'blacklisted', * FROM ledger WHERE is_blacklisted
    UNION ALL SELECT 'scope', 'external_debts', * FROM ledger WHERE has_external_debts
    UNION ALL SELECT 'tier', risk_tier, * FROM ledger
    UNION ALL SELECT 'month', coalesce(billing_month::VARCHAR, 'NA'), * FROM ledger
    UNION ALL SELECT 'top', place::VARCHAR, * EXCLUDE (place)
              FROM (SELECT row_number() OVER (ORDER BY remaining_balance DESC, debtor_id, net_profit) AS place, *
                    FROM ledger QUALIFY place <= 5)
    UNION ALL BY NAME SELECT 'scope' AS report, unnest(['all', 'alerted', 'blacklisted', 'external_debts']) AS item
), totals AS (
    SELECT report, item, max(debtor_id) FILTER (report = 'top') AS debtor_id, count(risk_tier) AS accounts,
           count(*) FILTER (critical_alert) AS critical_alerts,
           coalesce(sum(remaining_balance), 0) AS total_outstanding, coalesce(sum(net_profit), 0) AS total_net_profit,
           (sum(remaining_balance) * 100)::HUGEINT AS cents, nullif(count(remaining_balance), 0) AS balances
    FROM covered GROUP BY report, item
)
SELECT * EXCLUDE (cents, balances),
       ((sign(cents) * ((2 * abs(cents) + balances) // (2 * balances)))::DECIMAL(30,0) * 0.01)::DECIMAL(26,2)
           AS average_balance,
       if(total_net_profit >= 0, 'Profit', 'Loss') AS result, 'ZAR' AS currency
FROM totals
"""
