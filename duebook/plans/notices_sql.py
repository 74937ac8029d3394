"""DuckDB reference queries for the ``notices`` jobs with default options."""

from duebook.plans.ledger_sql import WITH_LEDGER

SMS_LENGTH_FALLBACK_SQL = f"""{WITH_LEDGER}, drafts AS (
    SELECT *, '$' || format('{{:,.2f}}', remaining_balance) AS amount, coalesce(days_past_due::VARCHAR, 'NA') AS late,
           'Account ' || debtor_id || ': ' || amount || ' is ' || late || ' days late. Pay in 7 days or reply HELP.'
               AS long_form,
           debtor_id || ': ' || amount || ', ' || late || 'd late. Pay in 7 days.' AS short_form
    FROM ledger WHERE critical_alert
)
SELECT debtor_id, remaining_balance, days_past_due, if(length(long_form) > 70, short_form, long_form) AS sms_draft,
       length(sms_draft)::INT AS sms_char_count, length(long_form) > 70 AS shortened
FROM drafts
"""
