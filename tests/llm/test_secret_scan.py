"""All credentials in this module are synthetic test data generated from random characters."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from duebook.llm import queries, secret_scan
from duebook.llm.automata import infer_automaton
from duebook.llm.specimens import generate_synthetic_credentials
from duebook.operators.frames import constant_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    collect_by_doc_id,
    make_documents,
    random_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

LETTERS_AND_DIGITS = string.ascii_letters + string.digits


def random_string(seed, length, alphabet=LETTERS_AND_DIGITS):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def demo_key(seed):
    return f"demo_{random_string(seed, 28)}"


def serial(seed):
    return f"SN-{random_string(seed, 8, string.digits)}-{random_string(seed, 10, string.ascii_uppercase)}"


def hex_key(seed):
    return random_string(seed, 32, "0123456789abcdef")


def make_credentials(spark, rows):
    return constant_table(spark, rows, "format string, value string")


@pytest.fixture(scope="module")
def model(spark):
    credentials = [
        (factory.__name__, factory(seed))
        for factory in (demo_key, serial)
        for seed in range(80)
    ]
    long_word_docs = make_documents(
        spark, [random_text(seed, 4).replace(" ", "") for seed in range(200)]
    )
    return secret_scan.fit_secret_formats(
        long_word_docs,
        make_credentials(spark, [*credentials, (None, "x"), ("serial", None)]),
    )


def base_spans(text):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (kind, match, min_length)
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match, min_length in matches
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_yields_small_automaton_that_generalises():
    automaton = infer_automaton(map(demo_key, range(100)))
    assert len(automaton.states) < 40
    assert all(
        sum(2**log_prob for log_prob, _ in state.values()) == pytest.approx(1)
        for state in automaton.states
    )
    held_out_scores = [
        automaton.log_likelihood(demo_key(seed)) for seed in range(100, 200)
    ]
    assert min(held_out_scores) > -28 * math.log2(62) - 15
    assert (
        automaton.log_likelihood("dome" + demo_key(0)[4:]) < min(held_out_scores) - 10
    )
    assert automaton.log_likelihood(serial(0)) == -math.inf


def test_detects_unseen_credentials_without_context_and_ignores_lookalikes(
    spark, model
):
    secrets = [
        factory(seed) for factory in (demo_key, serial) for seed in range(1000, 1100)
    ]
    lookalikes = [
        text
        for n in range(100)
        for text in (
            random_string(n, 33),
            random_string(n, 22),
            "item" + demo_key(n)[4:],
        )
    ]
    results = collect_by_doc_id(
        secret_scan.find_secrets(
            make_documents(spark, [f"😀 ({value})." for value in secrets + lookalikes]),
            model,
        )
    )
    spans = [
        [span[:4] for span in results[doc_id].spans] for doc_id in range(len(results))
    ]
    assert (
        spans[:200]
        == [[("format", 3, 36, "demo_key")]] * 100
        + [[("format", 3, 25, "serial")]] * 100
    )
    assert not any(spans[200:])


def test_applies_fixed_rules_and_learns_formats_from_their_matches(spark, tmp_path):
    texts = [
        f"é😀 Api_Key' : \"{hex_key(1)}\" AKIA{'Q' * 16} AKIA{'Q' * 15} {'a' * 23}",
        "token=token=abcdef passwd=short secret=token: abcdef paſſword=abcdefgh toKen=abcdefgh password\t=abcdefgh",
        *(f"{random_text(seed)} secret: {demo_key(seed)}" for seed in range(60)),
        f"pasted {demo_key('unlabelled')} here",
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_sorted_rows(queries.secret_spans(spark, str(tmp_path)))
    for (_, *counts, digest, spans, _), text in zip(results, texts, strict=True):
        expected = [":".join(map(str, span)) for span in base_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in secret_scan.RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if not span.startswith("format")
        ] == expected
    assert results[-1][5] == "format:7:40"


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        "😀 token = 'abcdef'",
        f"{'0' * 23}apikey={'f' * 24}",
        f"AKIA{'Q' * 16}SECRET:abcdef",
    ]
    expected = [
        "assign:2:17",
        "hex:0:24,assign:23:54,hex:30:54",
        "access:0:26,assign:20:33",
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_by_doc_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, spans in enumerate(expected):
        assert [
            span
            for span in results[doc_id].spans.split(",")
            if not span.startswith("format")
        ] == spans.split(",")
        assert results[doc_id].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_detects_well_known_tokens_without_corpus_examples(spark, tmp_path):
    tokens = [
        row.value for row in generate_synthetic_credentials(spark, 5, seed=1).collect()
    ]
    lookalikes = [random_string(token, len(token)) for token in tokens]
    make_documents(
        spark, [f"see {value}, or" for value in tokens + lookalikes]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spans = [
        row[5]
        for row in collect_sorted_rows(queries.secret_spans(spark, str(tmp_path)))
    ]
    assert spans == [f"format:4:{4 + len(token)}" for token in tokens] + [""] * len(
        lookalikes
    )


def test_word_based_passwords_do_not_cause_false_positives_on_long_words(spark):
    passwords = make_credentials(
        spark,
        [("password", random_text(seed, 3).replace(" ", "")) for seed in range(50)],
    )
    docs = make_documents(
        spark,
        [
            f"{random_text(seed)} {random_text(-seed, 3).replace(' ', '')}"
            for seed in range(100, 300)
        ],
    )
    results = secret_scan.find_secrets(
        docs, secret_scan.fit_secret_formats(docs, passwords)
    )
    assert not any(row.spans for row in results.collect())


def test_redaction_merges_overlapping_spans_and_covers_end_of_long_text(spark, model):
    docs = make_documents(
        spark,
        [f"é token={hex_key(1)}XY, {serial(5)}", f"{LONG_TEXT} {demo_key(500)}", None],
    )
    redacted = [
        row[1]
        for row in collect_sorted_rows(secret_scan.redact_secrets(docs, model, "#"))
    ]
    assert redacted == ["é token=#, #", f"{LONG_TEXT} #", None]


def test_handles_edge_case_rows(odd_docs):
    model = secret_scan.fit_secret_formats(
        odd_docs, secret_scan.extract_rule_credentials(odd_docs)
    )
    results = secret_scan.find_secrets(odd_docs, model).collect()
    assert Counter(row.doc_id for row in results) == Counter(EDGE_CASE_IDS) and not any(
        row.spans for row in results
    )
    assert_same_rows(secret_scan.redact_secrets(odd_docs, model), odd_docs)


def test_handles_empty_input(no_docs):
    model = secret_scan.fit_secret_formats(
        no_docs, secret_scan.extract_rule_credentials(no_docs)
    )
    assert model.formats == () and secret_scan.find_secrets(no_docs, model).isEmpty()


def test_detects_credential_format_at_unseen_lengths(spark):
    training_values = [
        f"demo_{random_string(length, length)}" for length in range(20, 80)
    ]
    docs = make_documents(
        spark, [f"{random_text(value)} secret: {value}" for value in training_values]
    )
    model = secret_scan.fit_secret_formats(
        docs, secret_scan.extract_rule_credentials(docs)
    )
    secrets = [
        f"demo_{random_string(-length, length - 5)}"
        for length in (12, 20, 50, 100, 300)
    ]
    non_secrets = [
        "demo",
        "demo_",
        "demo_x",
        random_text(1),
        f"item_{random_string(1, 7)}",
    ]
    results = collect_by_doc_id(
        secret_scan.find_secrets(
            make_documents(spark, [f"é ..{value}." for value in secrets + non_secrets]),
            model,
        )
    )
    spans = [
        [span[:3] for span in results[doc_id].spans] for doc_id in range(len(results))
    ]
    assert spans == [[("format", 4, 4 + len(value))] for value in secrets] + [[]] * len(
        non_secrets
    )


@pytest.mark.parametrize("length", [12, 300])
def test_learns_short_and_long_credential_formats(spark, length):
    *training_values, held_out = (
        f"pin_{random_string(seed, length - 4)}" for seed in range(61)
    )
    docs = make_documents(spark, [f"{held_out} {random_text(1, 3000)}"])
    model = secret_scan.fit_secret_formats(
        docs, make_credentials(spark, [("pin", value) for value in training_values])
    )
    assert [
        span[:4] for span in secret_scan.find_secrets(docs, model).first().spans
    ] == [("format", 0, length, "pin")]


def test_batch_prefilter_keeps_all_candidates_accepted_by_scoring(spark, model):
    fragments = [
        factory(seed)[: 4 + seed]
        for factory in (demo_key, serial, hex_key)
        for seed in range(40)
    ]
    fragments += [" ", ".", "..", "=", "===", "é", ", ", "word"] * 20
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 9))
        for seed in range(1000)
    ]
    results = collect_by_doc_id(
        secret_scan.find_secrets(make_documents(spark, texts), model)
    )
    for doc_id, text in enumerate(texts):
        expected = [
            match.span()
            for match in re.finditer(secret_scan.CANDIDATE_PATTERN, text)
            if model.best_format(match[0])
        ]
        assert [
            span[1:3] for span in results[doc_id].spans if span.kind == "format"
        ] == expected


def test_does_not_flag_identifiers_by_prefix_alone(spark):
    identifiers = "npm_config npm_package hf_hub hf_transfer sk_live_ sk_live_key glpat-token ASIAPACIFIC"
    model = secret_scan.fit_secret_formats(
        make_documents(spark, [LONG_TEXT, identifiers]),
        generate_synthetic_credentials(spark),
    )
    assert (
        secret_scan.find_secrets(make_documents(spark, [identifiers]), model)
        .first()
        .spans
        == []
    )
