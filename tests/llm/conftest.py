import pytest

from duebook.operators.frames import constant_table
from duebook.sources.workspace import materialise
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, blank and very long texts, duplicate rows and IDs, and column name conflicts."""
    return materialise(
        with_conflicting_columns(
            constant_table(spark, EDGE_CASE_ROWS, DOCUMENTS)
        ).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return constant_table(spark, [], DOCUMENTS)
