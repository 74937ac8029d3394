import uuid

import pytest
from duebook.operators.questions import extract_debtor_id
from duebook.sources.tables import load
from tests.support import explain_plan, collect_sorted_rows


def test_extract_debtor_id_casts_only_matching_questions(spark, odd_data):
    questions_df = load(spark, odd_data, "questions")
    debtor_ids_df = questions_df.select(
        "question_id", extract_debtor_id(questions_df.question).alias("debtor_id")
    )
    assert "try_cast(regexp_extract" not in explain_plan(debtor_ids_df)
    assert collect_sorted_rows(debtor_ids_df.dropna()) == [
        (10, 2),
        (11, 8),
        (14, 99),
        (16, 4),
        (17, 5),
    ]
