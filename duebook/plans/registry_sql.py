"""DuckDB reference queries for the ``registry`` jobs with default options."""

from duebook.plans.ledger_sql import WITH_LEDGER

_PARSE_FLAG = """CASE WHEN upper(trim({0}, ' ')) IN ('TRUE', '1', 'Y') THEN true
                WHEN upper(trim({0}, ' ')) IN ('FALSE', '0', 'N') THEN false END"""
_IS_INVALID_FLAG = (
    f"(coalesce(trim({{0}}, ' '), '') NOT IN ('', 'NA') AND {_PARSE_FLAG} IS NULL)::INT"
)

TYPED_REPORTS_SQL = f"""
SELECT DISTINCT update_id, debtor_id, {_PARSE_FLAG.format("u.is_blacklisted")} AS is_blacklisted,
       {_PARSE_FLAG.format("u.has_external_debts")} AS has_external_debts, reported_at,
       {_IS_INVALID_FLAG.format("u.is_blacklisted")} + {_IS_INVALID_FLAG.format("u.has_external_debts")} AS unreadable_flags,
       CASE WHEN debtor_id IS NULL THEN 'no_debtor_id' WHEN reported_at IS NULL THEN 'no_reported_at' END AS problem
FROM registry_updates u
"""

MERGED_REGISTRY_SQL = f"""
WITH latest AS (
    SELECT * FROM ({TYPED_REPORTS_SQL}) WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY debtor_id ORDER BY reported_at DESC, update_id DESC) = 1
)
SELECT debtor_id, l.is_blacklisted, l.has_external_debts, update_id AS last_update_id,
       CASE WHEN r.debtor_id IS NULL THEN 'inserted'
            WHEN l.is_blacklisted IS DISTINCT FROM r.is_blacklisted
              OR l.has_external_debts IS DISTINCT FROM r.has_external_debts THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM latest l LEFT JOIN risk_registry r USING (debtor_id)
UNION ALL
SELECT *, NULL, 'unchanged' FROM risk_registry ANTI JOIN latest USING (debtor_id)
"""

REGISTRY_FANOUT_SQL = """
WITH listed AS (
    SELECT debtor_id, count(*) AS registry_rows
    FROM (SELECT debtor_id FROM risk_registry UNION ALL SELECT debtor_id FROM registry_updates) GROUP BY debtor_id
)
SELECT debtor_id, registry_rows, count(*) AS ledger_rows, sum(registry_rows - 1)::BIGINT AS extra_rows
FROM master_ledger JOIN listed USING (debtor_id) WHERE registry_rows > 1 GROUP BY debtor_id, registry_rows
"""

REGISTRY_COVERAGE_SQL = """
WITH matched AS (
    SELECT CASE WHEN m.debtor_id IS NULL THEN 'no_id' WHEN r.debtor_id IS NULL THEN 'ledger_only' ELSE 'both' END
               AS coverage,
           m.debtor_id, 1 AS account, original_debt - amount_paid AS balance
    FROM master_ledger m LEFT JOIN risk_registry r ON m.debtor_id = r.debtor_id
    UNION ALL
    SELECT 'registry_only', debtor_id, NULL, NULL FROM risk_registry ANTI JOIN master_ledger USING (debtor_id)
)
SELECT coverage, count(DISTINCT debtor_id) AS debtors, count(account) AS accounts,
       coalesce(sum(balance), 0) AS total_outstanding
FROM (VALUES ('both'), ('ledger_only'), ('registry_only'), ('no_id')) kinds(coverage) LEFT JOIN matched USING (coverage)
GROUP BY coverage
"""

TIER_MIGRATION_SQL = f"""{WITH_LEDGER}
SELECT risk_tier AS tier_before,
       CASE WHEN (m.is_blacklisted OR m.has_external_debts) AND remaining_balance > 5000 THEN 'Severe'
            WHEN (m.is_blacklisted OR m.has_external_debts) AND remaining_balance > 0 THEN 'Critical'
            WHEN remaining_balance > 0 THEN 'Watch'
            ELSE 'Clear' END AS tier_after,
       count(*) AS accounts, coalesce(sum(remaining_balance), 0) AS total_outstanding
FROM ledger LEFT JOIN ({MERGED_REGISTRY_SQL}) m USING (debtor_id) GROUP BY ALL
"""
