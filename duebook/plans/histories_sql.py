"""DuckDB reference queries for the ``histories`` jobs with default options."""

MODELING_DATA_SQL = """
SELECT 'bank_debt' AS source, id::VARCHAR AS record_id, (actual_recovery_amount > 0)::INT AS outcome_repaid,
       expected_recovery_amount AS balance_amount, 1::DOUBLE AS debt_ratio, NULL::INT AS days_past_due,
       NULL::INT AS risk_flag
FROM bank_debt
UNION ALL
SELECT 'collections', customer_id, coalesce(payment_status = 'Paid', false)::INT, outstanding_amount,
       CASE WHEN loan_amount IS NOT NULL THEN outstanding_amount::DOUBLE / greatest(loan_amount, 1)::DOUBLE END,
       days_past_due, coalesce(lower(risk_level) IN ('high', 'severe', 'critical'), false)::INT
FROM collections
UNION ALL
SELECT 'invoice_delay', cust_num, (delayflag = 0)::INT, amount, 1, NULL, NULL FROM invoice_delay
"""

WITH_HISTORIES = f"""WITH modeling_data AS ({MODELING_DATA_SQL}), labeled AS (
    SELECT * FROM modeling_data WHERE source <> 'bank_debt' AND outcome_repaid IS NOT NULL
)"""

LOAN_SOURCE_MAPPING_SQL = """
SELECT 'synthetic_banking' AS source, customer_id AS record_id,
       coalesce(loan_status = 'Closed', false)::INT AS outcome_repaid, outstanding_balance AS balance_amount,
       CASE WHEN loan_amount IS NOT NULL THEN outstanding_balance::DOUBLE / greatest(loan_amount, 1)::DOUBLE END
           AS debt_ratio,
       days_past_due, NULL::INT AS risk_flag
FROM synthetic_banking
"""

DUPLICATE_RECORD_KEYS_SQL = f"""{WITH_HISTORIES}
SELECT source, record_id, count(*) AS n FROM modeling_data GROUP BY ALL HAVING n > 1
"""

DUPLICATE_RECORD_ROWS_SQL = f"""{WITH_HISTORIES}
SELECT *, count(*) OVER (PARTITION BY source, record_id) AS key_rows FROM modeling_data QUALIFY key_rows > 1
"""

TRAINING_DATA_CHECKS_SQL = f"""{WITH_HISTORIES}
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed FROM (
    SELECT 'no_rows' AS check_name, (count(*) = 0)::INT AS violations FROM modeling_data
    UNION ALL SELECT 'duplicate_rows', count(*) FROM ({DUPLICATE_RECORD_ROWS_SQL})
    UNION ALL SELECT 'negative_balance', count(*) FROM modeling_data WHERE balance_amount < 0
)
"""

FEATURE_MISSING_COUNTS_SQL = f"""{WITH_HISTORIES}, counted AS (
    SELECT name, count(source) AS n_rows,
           [count(balance_amount), count(debt_ratio), count(days_past_due), count(risk_flag)] AS present
    FROM (VALUES ('collections'), ('invoice_delay'), ('all')) names(name) LEFT JOIN labeled ON name IN (source, 'all')
    GROUP BY name
)
SELECT *, n_missing / nullif(n_rows, 0) AS share_missing FROM (
    SELECT name AS source, unnest(['balance_amount', 'debt_ratio', 'days_past_due', 'risk_flag']) AS feature, n_rows,
           n_rows - unnest(present) AS n_missing
    FROM counted
)
"""

LABEL_BALANCE_SQL = f"""{WITH_HISTORIES}
SELECT source, count(*) AS n, avg(outcome_repaid) AS pct_repaid, count(DISTINCT outcome_repaid) = 1 AS constant_label
FROM modeling_data WHERE outcome_repaid IS NOT NULL GROUP BY source
"""

SOURCE_COUNTS_SQL = f"""{WITH_HISTORIES}
SELECT 'combined' AS stage, count(*) AS n_rows, count(DISTINCT source) AS n_sources FROM modeling_data
UNION ALL SELECT 'labeled', count(*), count(DISTINCT source) FROM labeled
"""
