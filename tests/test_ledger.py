import logging
from datetime import date
from decimal import Decimal

import pytest

from duebook.defaults import REPORTING_DATE
from duebook.errors import FanOutError
from duebook.operators import currency
from duebook.operators.ledger import check_join_fanout, build_unified_ledger
from duebook.plans import ledger, ledger_sql
from tests import sample_tables
from tests.support import (
    assert_matches_sql,
    job_name,
    read_csv_output,
    settings,
    table,
    write_tables,
)


@pytest.mark.parametrize(
    "job, sql",
    [
        (ledger.unified_ledger_build, ledger_sql.UNIFIED_LEDGER_SQL),
        (ledger.unified_ledger_in_rand, ledger_sql.UNIFIED_LEDGER_IN_RAND_SQL),
        (ledger.exchange_rate_audit, ledger_sql.EXCHANGE_RATE_AUDIT_SQL),
        (ledger.monthly_rand_revaluation, ledger_sql.MONTHLY_RAND_REVALUATION_SQL),
        (ledger.ledger_quality_checks, ledger_sql.LEDGER_QUALITY_CHECKS_SQL),
        (ledger.critical_accounts, ledger_sql.CRITICAL_ACCOUNTS_SQL),
        (ledger.settled_accounts, ledger_sql.SETTLED_ACCOUNTS_SQL),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, any_data, job, sql):
    assert_matches_sql(job(spark, any_data), sql, any_data)


def test_risk_rules(spark):
    # (debt, amount paid, registry flags or None if unregistered, expected alert, expected tier)
    cases = [
        (5000, 5000, (True, True), False, "Clear"),
        (100, 150, (True, False), False, "Clear"),
        (6000, 1000, (True, False), True, "Critical"),
        ("6000.01", 1000, (False, True), True, "Severe"),
        (9000, 0, (False, False), False, "Watch"),
        (9000, 0, None, None, "Watch"),
        (200, 0, (True, None), True, "Critical"),
        (200, 0, (False, None), None, "Watch"),
        (200, 200, None, False, "Clear"),
        (200, None, (True, True), None, "Clear"),
    ]
    ledger_df = table(
        spark,
        "master_ledger",
        [(i, "x", "2026-06-01", *case[:2], 0) for i, case in enumerate(cases)],
    )
    registry_df = table(
        spark,
        "risk_registry",
        [(i, *case[2]) for i, case in enumerate(cases) if case[2]],
    )
    accounts = (
        build_unified_ledger(ledger_df, registry_df, REPORTING_DATE)
        .orderBy("debtor_id")
        .collect()
    )
    assert [(row.critical_alert, row.risk_tier) for row in accounts] == [
        case[3:] for case in cases
    ]
    assert {row.days_past_due for row in accounts} == {29}


@pytest.mark.parametrize(
    "job", [ledger.unified_ledger_build, ledger.unified_ledger_in_rand], ids=job_name
)
def test_registry_join_fanout_fails_job_before_writing(spark, tmp_path, job):
    tables = sample_tables.EDGE_CASE_ROWS | {
        "risk_registry": [*sample_tables.REGISTRY, (2, True, True)]
    }
    with pytest.raises(FanOutError, match="such as 2, and would add 3 row"):
        job(spark, write_tables(tmp_path / "in", **tables), output_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_fanout_check_ignores_unmatched_duplicate_keys(spark):
    registry_df = table(
        spark, "risk_registry", [(99, True, True), (None, True, True)] * 2
    )
    check_join_fanout(table(spark, "master_ledger", sample_tables.LEDGER), registry_df)


def test_publish_overwrites_csv_and_logs_alert_count(
    spark, odd_data, small_data, tmp_path, caplog
):
    ledger.unified_ledger_build(spark, small_data, output_dir=tmp_path)
    with caplog.at_level(logging.INFO, "duebook"):
        ledger.unified_ledger_build(spark, odd_data, output_dir=tmp_path)
    published = read_csv_output(tmp_path / "unified_ledger.csv")
    expected_names = [
        "NA" if row[1] is None else row[1] for row in sample_tables.LEDGER
    ]
    assert sorted(record["debtor_name"] for record in published) == sorted(
        expected_names
    )
    assert sum(record["debtor_id"] == "NA" for record in published) == 3
    assert "8 of 19 accounts are alerted" in caplog.text


def test_records_applied_exchange_rate(spark, odd_data, tmp_path, caplog):
    ledger.unified_ledger_in_rand(spark, odd_data, output_dir=tmp_path)
    assert read_csv_output(tmp_path / "exchange_rate_used.csv") == [
        {
            "exchange_rate_used": "17.123457",
            "fetched_at": "2026-06-30T23:00:00.000000Z",
            "outcome": "live",
        }
    ]
    assert "fallback" not in caplog.text


@pytest.mark.parametrize(
    "as_of, outcome",
    [(date(2025, 6, 30), "request_failed"), (date(2020, 1, 1), "no_reply")],
)
def test_missing_live_rate_uses_fallback_and_warns(
    spark, odd_data, caplog, as_of, outcome
):
    accounts = ledger.unified_ledger_in_rand(spark, odd_data, as_of=as_of)
    assert {row.exchange_rate_used for row in accounts.collect()} == {Decimal("16.5")}
    assert f"({outcome}); using the fallback" in caplog.text


def test_rate_dates_use_utc_regardless_of_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Africa/Johannesburg"}):
        responses_df = table(spark, "rate_responses", sample_tables.RATE_RESPONSES)
        assert currency.resolve_rate(
            responses_df, REPORTING_DATE
        ).first().exchange_rate_used == Decimal("17.123457")


def test_json_body_with_trailing_content_is_invalid(spark):
    suffixes = ["]", "}", ",1", ',"a":1', "{}", " \n"]
    responses = [
        (i, "2026-01-01T00:00", 200, '{"rates": {"ZAR": 17}}' + suffix)
        for i, suffix in enumerate(suffixes)
    ]
    audit_df = currency.parse_rate_responses(
        table(spark, "rate_responses", responses)
    ).orderBy("fetch_id")
    assert [row.outcome for row in audit_df.collect()] == ["bad_body"] * 5 + ["live"]
