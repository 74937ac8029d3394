import pytest
from pyspark import TaskContext

import corpus_pipeline
from duebook.llm import mixing
from duebook.llm.__main__ import main
from duebook.operators.frames import constant_table
from duebook.sources.workspace import materialise
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    random_text,
)
from tests.support import assert_same_rows

# Synthetic corpus: clean texts, followed by the texts each stage should drop.
TEXTS = {doc_id: random_text(doc_id, 120) for doc_id in range(100, 160)}
TEXTS |= {doc_id: random_text(doc_id).replace(" ", " | ") for doc_id in range(200, 230)}
TEXTS |= {
    1: TEXTS[100].capitalize(),
    2: TEXTS[100],
    300: replace_random_words(TEXTS[101], 1, 1),
    301: replace_random_words(TEXTS[101], 2, 2),
}
TEXTS |= {400: f"{random_text(400)} {random_text('exam', 25)}"}
EXPECTED_DROPPED_IDS = [set(range(200, 230)), {1, 2}, {300, 301}, {400}]

STAGES = pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id in (*range(120, 160), *range(200, 220))
    ]
    tables = {
        "documents": make_documents(spark, TEXTS),
        "labels": constant_table(spark, labels, "doc_id long, quality int"),
        "benchmark": constant_table(
            spark, [(1, random_text("exam", 25))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def with_task_failures(df):
    """Return the same rows, injecting a failure partway through each task's first attempt."""

    def fail_once(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("executor lost")
            yield batch

    return df.mapInArrow(fail_once, df.schema)


def test_each_stage_drops_expected_documents_despite_task_failures(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, EXPECTED_DROPPED_IDS):
        input_docs = docs
        docs = materialise(stage(spark, with_task_failures(docs), folder))
        assert_same_rows(docs, input_docs.where(~input_docs.doc_id.isin(*dropped_ids)))


def test_pipeline_outputs_mixture_of_clean_documents(spark, as_on_a_cluster, folder):
    clean_docs = make_documents(
        spark, {doc_id: TEXTS[doc_id] for doc_id in range(100, 160)}
    )
    assert_same_rows(corpus_pipeline.run(spark, folder), mixing.mix_sources(clean_docs))


def test_cli_runs_single_job(spark, folder, tmp_path):
    main(["benchmark_leaks", folder, str(tmp_path / "leaks")])
    assert collect_by_doc_id(
        spark.read.parquet(str(tmp_path / "leaks")).where("contaminated")
    ).keys() == {400}


@STAGES
def test_stage_does_not_modify_edge_case_rows(spark, folder, odd_docs, stage):
    result = stage(spark, odd_docs, folder).drop(*mixing.ADDED_COLUMNS)
    assert result.dtypes == odd_docs.dtypes
    assert set() < set(result.collect()) <= set(odd_docs.collect())


@STAGES
def test_stage_handles_empty_input(spark, folder, no_docs, stage):
    assert stage(spark, materialise(no_docs), folder).isEmpty()
