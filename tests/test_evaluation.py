from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from duebook.operators.frames import constant_table
from duebook.plans import evaluation, evaluation_sql
from tests.brute_force import pairwise_auc, standard_probability
from tests.support import (
    assert_matches_sql,
    read_input_rows,
    job_name,
    collect_sorted_rows,
    run_sql,
)

SCORES = st.lists(
    st.tuples(st.integers(0, 20).map(lambda k: k / 20), st.integers(0, 1)), max_size=60
)


def make_scored_df(spark, rows):
    return constant_table(
        spark,
        [("a", *row) for row in rows],
        "team string, probability double, outcome_repaid int",
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (evaluation.stored_model_evaluation, evaluation_sql.MODEL_EVALUATION_SQL),
        (evaluation.stored_model_confusion, evaluation_sql.CONFUSION_SQL),
        (evaluation.decision_threshold_sweep, evaluation_sql.THRESHOLD_SWEEP_SQL),
        (evaluation.stored_model_calibration, evaluation_sql.CALIBRATION_SQL),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, any_data, job, sql):
    assert_matches_sql(job(spark, any_data), sql, any_data)


def test_approximate_auc_bounds_contain_exact_auc(spark, any_data):
    exact = collect_sorted_rows(run_sql(evaluation_sql.MODEL_EVALUATION_SQL, any_data))
    estimated = collect_sorted_rows(evaluation.model_auc_approx(spark, any_data))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, auc), (_, _, estimate, lower, upper) in zip(exact, estimated):
        if auc is None:
            assert (estimate, lower, upper) == (None, None, None)
        else:
            assert (
                lower <= min(auc, estimate)
                and max(auc, estimate) <= upper <= lower + 0.005
            )


def test_evaluates_model_on_external_loan_source(spark, any_data):
    loans = read_input_rows(any_data, "synthetic_banking")
    complete_loans = [
        (balance, principal, status == "Closed")
        for _, balance, principal, _, status in loans
        if None not in (balance, principal)
    ]
    probabilities = [
        standard_probability(principal, principal - balance)
        for balance, principal, _ in complete_loans
    ]
    labels = [is_closed for *_, is_closed in complete_loans]
    confusion = Counter(
        (probability > 0.5, is_closed)
        for probability, is_closed in zip(probabilities, labels)
    )
    metrics = evaluation.loan_source_evaluation(spark, any_data).first()
    assert metrics[:3] == ("synthetic_banking", len(loans), len(complete_loans))
    assert (metrics.tp, metrics.fp, metrics.tn, metrics.fn) == (
        confusion[1, 1],
        confusion[1, 0],
        confusion[0, 0],
        confusion[0, 1],
    )
    assert metrics.auc == pytest.approx(pairwise_auc(probabilities, labels))
