"""DuckDB reference queries for the ``questions`` jobs with default options, excluding free-text output."""

from duebook.plans.ledger_sql import WITH_LEDGER
from duebook.plans.reports_sql import PORTFOLIO_KPIS_SQL, TOP_BALANCES_SQL

_EXTRACT_DEBTOR_ID = r"TRY_CAST(regexp_extract(question, '(?i)debtor[_[:space:]]?([0-9]+)', 1) AS BIGINT)"

KEYWORD_FIGURES_SQL = f"""
WITH kpis AS ({PORTFOLIO_KPIS_SQL})
SELECT question_id,
       CASE WHEN regexp_matches(lower(question), 'critical|flagged|alert') THEN 'critical'
            WHEN regexp_matches(lower(question), 'profit|loss') THEN 'profit'
            WHEN regexp_matches(lower(question), 'blacklist') THEN 'blacklist'
            WHEN regexp_matches(lower(question), 'average|mean balance') THEN 'average'
            WHEN regexp_matches(lower(question), 'how many accounts|total accounts') THEN 'count'
            WHEN regexp_matches(lower(question), 'top|largest|biggest') THEN 'top'
            ELSE 'help' END AS intent,
       CASE intent WHEN 'critical' THEN (SELECT critical_alerts FROM kpis)
                   WHEN 'blacklist' THEN (SELECT blacklisted_accounts FROM kpis)
                   WHEN 'count' THEN (SELECT total_accounts FROM kpis) END AS accounts,
       CASE intent WHEN 'critical' THEN (SELECT critical_exposure FROM kpis)
                   WHEN 'profit' THEN (SELECT total_net_profit FROM kpis)
                   WHEN 'average' THEN (SELECT average_balance FROM kpis) END AS amount,
       CASE intent WHEN 'top' THEN (
           SELECT coalesce(string_agg(coalesce(debtor_id::VARCHAR, 'NA'), ',' ORDER BY place), '')
           FROM ({TOP_BALANCES_SQL})) END AS top_ids
FROM questions
"""

ACCOUNT_LOOKUP_SQL = f"""{WITH_LEDGER}
SELECT question_id, ledger.* FROM questions JOIN ledger ON debtor_id = {_EXTRACT_DEBTOR_ID}
"""

QUESTION_FIGURES_SQL = f"""{WITH_LEDGER}, asked AS (
    SELECT question_id, if({_EXTRACT_DEBTOR_ID} IN (SELECT debtor_id FROM ledger), {_EXTRACT_DEBTOR_ID}, NULL) AS debtor_id,
           regexp_matches(lower(question), 'flagged|critical|worth pursuing') AS about_alerts
    FROM questions
), figures AS (
    SELECT subject, count(*) AS n, count(*) FILTER (critical_alert) AS alerts, sum(remaining_balance) AS balance,
           sum(net_profit) AS profit
    FROM (SELECT unnest([debtor_id::VARCHAR, 'all', if(critical_alert, 'alerted', NULL)]) AS subject, * FROM ledger)
    GROUP BY subject
)
SELECT question_id, if(debtor_id IS NOT NULL, 'debtor', if(about_alerts, 'alerted', 'all')) AS scope, debtor_id,
       coalesce(n, 0) AS accounts, coalesce(alerts, 0) AS critical_alerts, coalesce(balance, 0) AS total_outstanding,
       coalesce(profit, 0) AS total_net_profit
FROM asked LEFT JOIN figures ON subject = coalesce(debtor_id::VARCHAR, if(about_alerts, 'alerted', 'all'))
"""
