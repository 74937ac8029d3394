"""DuckDB reference queries for the ``ledger`` jobs with default options."""

UNIFIED_LEDGER_SQL = """
SELECT m.*, r.is_blacklisted, r.has_external_debts,
       (original_debt - amount_paid)::DECIMAL(19,2) AS remaining_balance,
       (amount_paid - cost_to_acquire)::DECIMAL(19,2) AS net_profit,
       (DATE '2026-06-30' - billing_month)::INT AS days_past_due,
       remaining_balance > 0 AND (is_blacklisted OR has_external_debts) AS critical_alert,
       CASE WHEN critical_alert AND remaining_balance > 5000 THEN 'Severe'
            WHEN critical_alert THEN 'Critical'
            WHEN remaining_balance > 0 THEN 'Watch'
            ELSE 'Clear' END AS risk_tier
FROM master_ledger m LEFT JOIN risk_registry r ON m.debtor_id = r.debtor_id
"""

WITH_LEDGER = f"WITH ledger AS ({UNIFIED_LEDGER_SQL})"

EXCHANGE_RATE_AUDIT_SQL = """
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(response_body) THEN response_body END AS body FROM rate_responses
), quoted AS (
    SELECT *, CASE WHEN json_type(body, '$.rates.ZAR') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract_string(body, '$.rates.ZAR') AS DECIMAL(12,6)) END AS rate
    FROM parsed
)
SELECT fetch_id, fetched_at,
       coalesce(CASE WHEN http_status = 200 THEN rate END, 16.5)::DECIMAL(12,6) AS exchange_rate_used,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
            WHEN body IS NULL THEN 'bad_body'
            WHEN rate IS NULL THEN 'no_rate'
            ELSE 'live' END AS outcome
FROM quoted
"""

_REPORTING_RATE = f"""
coalesce((SELECT exchange_rate_used FROM ({EXCHANGE_RATE_AUDIT_SQL})
          WHERE fetched_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
          ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1), 16.5)::DECIMAL(12,6)
"""

UNIFIED_LEDGER_IN_RAND_SQL = f"""
WITH converted AS (
    SELECT * REPLACE ((original_debt::DECIMAL(25,2) * rate)::DECIMAL(31,8) AS original_debt,
                      (amount_paid::DECIMAL(25,2) * rate)::DECIMAL(31,8) AS amount_paid,
                      (cost_to_acquire::DECIMAL(25,2) * rate)::DECIMAL(31,8) AS cost_to_acquire)
    FROM (SELECT *, {_REPORTING_RATE} AS rate FROM master_ledger)
)
SELECT c.* EXCLUDE (rate), r.is_blacklisted, r.has_external_debts,
       round(original_debt - amount_paid, 2)::DECIMAL(26,2) AS remaining_balance,
       round(amount_paid - cost_to_acquire, 2)::DECIMAL(26,2) AS net_profit,
       (DATE '2026-06-30' - billing_month)::INT AS days_past_due,
       remaining_balance > 0 AND (is_blacklisted OR has_external_debts) AS critical_alert,
       CASE WHEN critical_alert AND remaining_balance > 5000 * rate THEN 'Severe'
            WHEN critical_alert THEN 'Critical'
            WHEN remaining_balance > 0 THEN 'Watch'
            ELSE 'Clear' END AS risk_tier,
       rate AS exchange_rate_used
FROM converted c LEFT JOIN risk_registry r ON c.debtor_id = r.debtor_id
"""

MONTHLY_RAND_REVALUATION_SQL = f"""
WITH audit AS ({EXCHANGE_RATE_AUDIT_SQL}), months AS (
    SELECT billing_month, count(*) AS accounts, sum(original_debt - amount_paid) AS outstanding_usd
    FROM master_ledger WHERE billing_month IS NOT NULL AND original_debt > amount_paid GROUP BY billing_month
), rated AS (
    SELECT *,
           coalesce((SELECT exchange_rate_used FROM audit WHERE epoch_us(fetched_at) < epoch_us(billing_month + 1)
                     ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1), 16.5)::DECIMAL(12,6) AS billing_rate,
           {_REPORTING_RATE} AS reporting_rate
    FROM months
)
SELECT *, round(outstanding_usd * billing_rate, 2) AS rand_at_billing,
       round(outstanding_usd * reporting_rate, 2) AS rand_at_reporting,
       rand_at_reporting - rand_at_billing AS revaluation
FROM rated
"""

LEDGER_QUALITY_CHECKS_SQL = """
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed FROM (
    SELECT 'no_rows' AS check_name, (count(*) = 0)::INT AS violations FROM master_ledger
    UNION ALL SELECT 'duplicate_debtor_id', count(*) FROM master_ledger
              WHERE debtor_id IN (SELECT debtor_id FROM master_ledger GROUP BY debtor_id HAVING count(*) > 1)
    UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM master_ledger))
              FROM master_ledger
    UNION ALL SELECT 'negative_debt', count(*) FROM master_ledger WHERE original_debt < 0
)
"""

CRITICAL_ACCOUNTS_SQL = f"{WITH_LEDGER} SELECT * FROM ledger WHERE critical_alert"

SETTLED_ACCOUNTS_SQL = f"""{WITH_LEDGER}
SELECT debtor_id, original_debt, amount_paid, remaining_balance, is_blacklisted, has_external_debts, critical_alert
FROM ledger WHERE remaining_balance <= 0
"""
