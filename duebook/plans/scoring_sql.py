"""DuckDB SQL equivalents of the ``scoring`` jobs with the standard model."""

from duebook.plans.ledger_sql import WITH_LEDGER

_PRIORITY = """CASE WHEN {0} >= 0.6 THEN 'High Priority' WHEN {0} >= 0.3 THEN 'Medium Priority'
                    ELSE 'Low Priority - consider write-off' END"""

_WITH_SCORED = f"""{WITH_LEDGER}, scored AS (
    SELECT *, remaining_balance::DOUBLE / greatest(original_debt, 1)::DOUBLE AS ratio,
           1 / (1 + exp(-(1.2e0 - 0.00015e0 * remaining_balance::DOUBLE - 1.5e0 * ratio))) AS p,
           1 / (1 + exp(-(1.2e0 - 0.00015e0 * (remaining_balance * 16.5)::DOUBLE - 1.5e0 * ratio))) AS p_in_rand,
           (p * remaining_balance::DOUBLE)::DECIMAL(19,2) AS expected_recovery_value,
           if(NOT critical_alert, 'Not Flagged', {_PRIORITY.format("p")}) AS worth_pursuing
    FROM ledger
)"""

ACCOUNT_RANKINGS_SQL = f"""{_WITH_SCORED}
SELECT debtor_id, debtor_name, remaining_balance, critical_alert, risk_tier, p AS predicted_payment_probability,
       expected_recovery_value, worth_pursuing,
       if(p IS NULL, NULL, rank() OVER (ORDER BY expected_recovery_value DESC)) AS recovery_rank
FROM scored
"""

PRIORITY_SUMMARY_SQL = f"""{_WITH_SCORED}
SELECT worth_pursuing, risk_tier, count(*) AS accounts, coalesce(sum(remaining_balance), 0) AS total_outstanding,
       coalesce(sum(expected_recovery_value), 0) AS total_expected_recovery
FROM scored GROUP BY ALL
"""

RECOVERY_WORKLIST_SQL = f"""{_WITH_SCORED}
SELECT debtor_id, billing_month, remaining_balance, expected_recovery_value,
       coalesce(sum(expected_recovery_value) OVER (ORDER BY expected_recovery_value DESC
                                                   GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS value_ahead,
       rank() OVER (ORDER BY expected_recovery_value DESC) AS recovery_rank
FROM scored WHERE critical_alert
QUALIFY value_ahead * 5 < 4 * sum(expected_recovery_value) OVER ()
"""

PRIORITY_SHIFT_SQL = f"""{_WITH_SCORED}
SELECT {_PRIORITY.format("p")} AS priority_usd, {_PRIORITY.format("p_in_rand")} AS priority_rand,
       count(*) AS accounts, sum(remaining_balance) AS outstanding_usd
FROM scored WHERE critical_alert GROUP BY ALL
"""
