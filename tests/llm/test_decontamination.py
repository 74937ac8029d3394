import math
from collections import Counter

import pytest

from duebook.llm import decontamination, queries
from duebook.operators.frames import constant_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    make_documents,
    replace_random_words,
    read_input_table,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (
        item_id,
        random_text(f"q{item_id}", 10 + 7 * item_id),
        random_text(f"a{item_id}", 1 + 3 * item_id),
    )
    for item_id in range(12)
]
BENCHMARK_ITEMS.append(
    (12, random_text("short question", 9), random_text("long answer", 80))
)


def items(spark, rows=BENCHMARK_ITEMS):
    return constant_table(spark, rows, "item_id long, question string, answer string")


def benchmark_item_text(item_id):
    return " ".join(BENCHMARK_ITEMS[item_id][1:])


def test_finds_all_dataset_leaks_without_false_positives(
    spark, as_on_a_cluster, medium_data
):
    texts = [
        text.casefold() for text in read_input_table(medium_data, "benchmark").text
    ]
    docs = read_input_table(medium_data, "documents").itertuples()
    expected = {
        row.doc_id: sum(text in row.text.casefold() for text in texts) for row in docs
    }
    assert {
        row.doc_id: row.n_items
        for row in queries.benchmark_leaks(spark, medium_data).collect()
    } == expected
    assert sum(expected.values()) > 10


def test_finds_items_regardless_of_passage_boundaries(spark):
    texts = [
        f"{random_text(offset, offset)} {benchmark_item_text(offset % 13)} {random_text(-offset, offset % 3 * 40)}"
        for offset in range(140)
    ]
    matches = decontamination.find_contamination(
        make_documents(spark, texts), items(spark)
    )
    assert collect_sorted_rows(matches.drop("text_hash", "bm25")) == [
        (offset, offset % 13, 1.0, 1.0) for offset in range(140)
    ]


def test_matching_respects_word_order_and_ignores_case_and_punctuation(spark):
    texts = [
        benchmark_item_text(3).upper().replace(" ", ",\n"),
        replace_random_words(benchmark_item_text(6), 0, 2),
        f"{random_text(1)} {BENCHMARK_ITEMS[12][1]} {random_text(2)}",
        " ".join(sorted(benchmark_item_text(3).split())),
        " ".join(benchmark_item_text(5).split()[:12]),
        BENCHMARK_ITEMS[2][2],
    ]
    matches = {
        row.doc_id: row
        for row in decontamination.find_contamination(
            make_documents(spark, texts), items(spark)
        ).collect()
    }
    assert {doc_id: row.item_id for doc_id, row in matches.items()} == {
        0: 3,
        1: 6,
        2: 12,
    }
    assert 1.5 < matches[1].question_overlap + matches[1].answer_overlap < 2
    assert (matches[2].question_overlap, matches[2].answer_overlap) == (1, 0)


def test_score_matches_bm25_formula(spark):
    doc_freq = Counter(
        word
        for item_id in range(13)
        for word in set(benchmark_item_text(item_id).split())
    )
    words = benchmark_item_text(1).split()
    expected = sum(
        math.log(14 / (doc_freq[word] + 0.5))
        * tf
        * 2.2
        / (tf + 1.2 * (0.25 + 0.75 * len(words) / 32))
        for word, tf in Counter(words).items()
    )
    matches = decontamination.find_contamination(
        make_documents(spark, [benchmark_item_text(1)]), items(spark)
    )
    assert matches.first().bm25 == pytest.approx(expected)


def test_sharded_index_matches_single_index(spark):
    docs = make_documents(
        spark,
        [
            replace_random_words(benchmark_item_text(item_id), item_id, item_id // 4)
            for item_id in range(13)
        ],
    )
    sharded_matches = decontamination.find_contamination(
        docs, items(spark), max_index_bytes=2500
    )
    assert_same_rows(
        sharded_matches, decontamination.find_contamination(docs, items(spark))
    )
    assert sharded_matches.count() == 13


def test_split_items_uses_last_sentence_as_answer(spark):
    rows = [(1, "Two and two. How many? Four."), (2, "Just one."), (3, None)]
    split_df = decontamination.split_items(
        constant_table(spark, rows, "item_id long, text string")
    )
    assert collect_sorted_rows(split_df) == [
        (1, "Two and two. How many? ", "Four."),
        (2, "Just one.", ""),
        (3, None, None),
    ]


def test_handles_edge_case_rows(spark, odd_docs):
    rows = [
        (1, None, None),
        (2, "él", "él"),
        (None, random_text(8, 20), None),
        (4, None, LONG_TEXT[-139:]),
    ]
    rows += [(5, random_text(70), "")] * 2
    edge_case_items = with_conflicting_columns(items(spark, rows))
    marked = decontamination.mark_contaminated(odd_docs, edge_case_items).collect()
    assert Counter(row.doc_id for row in marked) == Counter(EDGE_CASE_IDS)
    leaks = Counter(
        (row.doc_id, leak.item_id, *leak[2:]) for row in marked for leak in row.leaks
    )
    assert leaks == Counter(
        [(None, None, 1.0, None), (-9, 4, None, 1.0), (7, 5, 1.0, None)]
    )
    clean_docs = odd_docs.where(
        ~odd_docs.text.isin(random_text(8), random_text(70), LONG_TEXT).eqNullSafe(True)
    )
    assert_same_rows(
        decontamination.drop_contaminated(odd_docs, edge_case_items), clean_docs
    )


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    assert decontamination.mark_contaminated(no_docs, items(spark)).isEmpty()
    assert decontamination.drop_contaminated(odd_docs, items(spark, [])).count() == len(
        EDGE_CASE_IDS
    )


def test_flags_long_verbatim_span_regardless_of_overlap_ratio(spark):
    # The benchmark items and copied spans are synthetic.
    rows = [
        (0, random_text("medium", 55), random_text("reply", 4)),
        (1, random_text("essay", 450), random_text("solution", 50)),
    ]
    words = [f"{question} {answer}".split() for _, question, answer in rows]
    spans = [
        (0, 10, 29),
        (1, 100, 200),
        *((1, start, size) for start in range(488) for size in (12, 13)),
    ]
    docs = make_documents(
        spark,
        [
            "x " * (start % 70) + " ".join(words[item_id][start:][:size])
            for item_id, start, size in spans
        ],
    )
    matches = decontamination.find_contamination(docs, items(spark, rows)).collect()
    expected = [
        (doc_id, item_id)
        for doc_id, (item_id, _, size) in enumerate(spans)
        if size >= 13
    ]
    assert sorted((row.doc_id, row.item_id) for row in matches) == expected
    assert {row.doc_id: row.question_overlap for row in matches if row.doc_id < 2} == {
        0: 29 / 55,
        1: 200 / 450,
    }
    assert any(row.bm25 is None for row in matches)
    assert decontamination.drop_contaminated(docs, items(spark, rows)).count() == 488
