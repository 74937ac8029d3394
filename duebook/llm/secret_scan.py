"""Secret scanning with fixed rules and with credential formats inferred from examples.

The rules detect a credential by a preceding keyword or a known pattern. The inferred formats detect other strings
with the same structure, regardless of context.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, inline, log2, when

from duebook.llm.automata import Automaton, infer_automaton
from duebook.llm.tasks import apply_text_udf, distribute_library
from duebook.llm.texts import iter_chunks, lag_values, utf8_bytes
from duebook.llm.training import draw_sample

# Fixed rules as (pattern, minimum secret length): a value assigned to a sensitive name, a cloud access key id, and a
# long hexadecimal string. The secret is the last capture group.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
INFERRED_KIND = "format"
KINDS = (*RULES, INFERRED_KIND)

# Candidates to test against the inferred formats: any run of credential characters, without leading or trailing dots.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-](?:[A-Za-z0-9+/_.-]*[A-Za-z0-9+/_-])?={0,2}"

# Runs of 16 or more credential characters are excluded from the background model.
_LONG_RUN_PATTERN = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
# The prefix that credentials of the same type often share, such as "ghp_".
_PREFIX_PATTERN = re.compile(r"(?:[A-Za-z0-9]+[_.-])?")
_OFFSET_TYPE = pa.int32()
_SPAN_TYPE = pa.struct(
    dict(
        kind=pa.string(),
        start=_OFFSET_TYPE,
        end=_OFFSET_TYPE,
        format=pa.string(),
        bits=pa.float64(),
        match_start=_OFFSET_TYPE,
    )
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, format: string, bits: double, match_start: int>>"
# Credential characters keep their ASCII code. Every other byte maps to a word boundary.
_BOUNDARY_CODE = 0
_CHAR_CODES = np.array(
    [
        byte if re.match(rb"[\w+/.=-]", bytes([byte])) else _BOUNDARY_CODE
        for byte in range(256)
    ],
    np.int16,
)


@dataclass(frozen=True)
class CredentialFormat:
    """An inferred format, with its examples' length statistics and allowed log-likelihood shortfall per character."""

    name: str
    automaton: Automaton
    shortest: int
    length_spread: float
    slack_per_char: float

    def is_typical(self, candidate: str, background_log_probs: np.ndarray) -> bool:
        """Check whether a string accepted by the automaton is typical, given its per-step background log probabilities.

        An identifier such as ``npm_config`` outscores the background only because of its prefix. The variable
        characters must therefore offset a penalty for missing ones, which is larger the less the example lengths vary.
        """
        log_probs, expected = self.automaton.trace(candidate)
        length_penalty = (
            (self.shortest - len(candidate))
            * math.log2(math.e)
            / (0.5 + self.length_spread)
        )
        long_enough = (
            length_penalty <= 0
            or (log_probs - background_log_probs)[:-1][expected[:-1] < -1].sum()
            >= length_penalty
        )
        return long_enough and (
            expected - log_probs
        ).sum() <= self.slack_per_char * len(candidate)


@dataclass(frozen=True)
class SecretModel:
    """The inferred formats, and a background model of character bigram log2 probabilities in ordinary corpus words."""

    formats: tuple[CredentialFormat, ...]
    background: np.ndarray
    min_bits: float

    def best_format(self, candidate: str) -> tuple[str, float] | None:
        """Return the most likely matching format and its log-odds against the background in bits, or ``None``."""
        codes = [_BOUNDARY_CODE, *candidate.encode(), _BOUNDARY_CODE]
        background_log_probs = self.background[codes[:-1], codes[1:]]
        background_score = background_log_probs.sum()
        scored = [
            (fmt.automaton.log_likelihood(candidate), fmt) for fmt in self.formats
        ]
        above_threshold = [
            (score, fmt)
            for score, fmt in scored
            if score - background_score >= self._needed_lead(fmt, len(candidate))
        ]
        matches = [
            (score, fmt.name)
            for score, fmt in above_threshold
            if fmt.is_typical(candidate, background_log_probs)
        ]
        if not matches:
            return None
        score, name = max(matches)
        return name, float(score - background_score)

    def contenders(self, texts: pa.LargeStringArray) -> Iterator[tuple[int, str]]:
        """Yield each candidate's row index and string, pruning those whose log-odds upper bound is too low."""
        encoded = utf8_bytes(texts)
        # Surround each text with boundary codes so that a run cannot span adjacent texts.
        codes = np.insert(_CHAR_CODES[encoded.values], encoded.offsets, _BOUNDARY_CODE)
        starts, ends = _candidate_bounds(codes)
        bigram_log_probs = np.append(self.background[codes[:-1], codes[1:]], 0)
        bigram_log_probs[ends - 1] = self.background[codes[ends - 1], _BOUNDARY_CODE]
        log_prob_sums = np.add.reduceat(
            bigram_log_probs, np.stack((starts, ends), 1).ravel()
        )[::2]
        background_scores = (
            self.background[_BOUNDARY_CODE, codes[starts]] + log_prob_sums
        )
        may_match = np.zeros(len(starts), bool)
        for fmt in self.formats:
            max_log_odds = (
                fmt.automaton.ceilings(codes, starts, ends) - background_scores
            )
            may_match |= max_log_odds >= self._needed_lead(fmt, ends - starts)
        rows = (
            np.searchsorted(
                encoded.offsets + np.arange(len(encoded.offsets)), starts[may_match]
            )
            - 1
        )
        decoded = codes.astype(np.uint8).tobytes().decode()
        for row, start, end in zip(
            rows.tolist(), starts[may_match].tolist(), ends[may_match].tolist()
        ):
            yield row, decoded[start:end]

    def _needed_lead(
        self, fmt: CredentialFormat, length: int | np.ndarray
    ) -> float | np.ndarray:
        """Return the log-odds threshold in bits.

        Unusual short words are common, so the threshold is scaled up for strings shorter than the shortest example.
        """
        return self.min_bits * np.maximum(fmt.shortest / length, 1)


def extract_rule_credentials(docs: DataFrame) -> DataFrame:
    """Extract each credential matched by the fixed rules as ``value``, labelled with the rule name as ``format``."""

    def extract_credentials(texts: pa.LargeStringArray) -> pa.Array:
        credentials = [[] for _ in range(len(texts))]
        for row, kind, match in _iter_rule_matches(texts):
            credentials[row].append((kind, match[match.lastindex]))
        return pa.array(
            credentials,
            pa.list_(pa.struct({"format": pa.string(), "value": pa.string()})),
        )

    return docs.select(
        inline(
            apply_text_udf(
                extract_credentials, "array<struct<format: string, value: string>>"
            )
        )
    )


def fit_secret_formats(
    docs: DataFrame,
    credentials: DataFrame,
    max_examples: int = 3_000,
    max_chars: int = 768_000,
    min_examples: int = 5,
    min_bits: float = 10.0,
    tolerance: float = 0.25,
    seed: int = 0,
) -> SecretModel:
    """Infer automata for each ``format`` in the labelled ``credentials`` from its ``value`` strings of any length.

    Training uses at most ``max_examples`` distinct values and ``max_chars`` characters in total, stratified by format
    and length bucket. A prefix shared by at least ``min_examples`` values gets its own automaton. Rows with nulls,
    values that do not match ``CANDIDATE_PATTERN`` and formats with fewer than ``min_examples`` values are ignored. The
    background model is fitted on all words in ``docs`` shorter than 16 characters.

    A candidate of any length is accepted if its shortfall from the expected log-likelihood exceeds that of the format's
    least typical example by at most ``tolerance`` bits per character, and its log-odds against the background are at
    least ``min_bits``. Below the shortest example's length, that threshold scales inversely (double at half the
    length), and a fixed prefix alone is not enough to match.
    """
    valid_credentials = (
        credentials.select("format", "value")
        .dropna()
        .where(col("value").rlike(rf"\A{CANDIDATE_PATTERN}\z"))
    )
    length = F.length("value")
    bucketed = valid_credentials.distinct().withColumn(
        "band", concat_ws(" ", "format", floor(4 * log2(length)))
    )
    # The unpartitioned window is safe on a bounded sample. Its ordering roughly balances characters across buckets.
    cumulative_chars = F.sum(length).over(
        Window.orderBy((col("draw") + 1) * length, "format", "value")
    )
    sample = draw_sample(bucketed, "value", max_examples, seed, "band").withColumn(
        "so_far", cumulative_chars
    )
    examples = defaultdict(list)
    for row in (
        sample.where(col("so_far") <= max_chars)
        .orderBy("draw", "format", "value")
        .collect()
    ):
        examples[row["format"]].append(row["value"])
    prefix_groups = [
        (name, values)
        for name in sorted(examples)
        for values in _group_by_prefix(examples[name], min_examples)
    ]
    return SecretModel(
        tuple(_infer_format(name, values, tolerance) for name, values in prefix_groups),
        _fit_background_model(docs),
        min_bits,
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start offset and then in ``KINDS`` order.

    A span has a ``kind`` and zero-based code point offsets ``start`` and ``end`` (exclusive). Spans from an inferred
    format also include the ``format`` name and the log-odds in ``bits``. Spans of different kinds may overlap.
    ``start`` points to the secret itself and ``match_start`` to the full match, which for an assignment is its name.

    Null or empty text has no spans, and long text is never truncated. Results depend on the text alone, so null ids
    and duplicate rows pass through and other columns are ignored. Empty input gives an empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    spans = apply_text_udf(
        lambda texts: pa.array(
            _find_spans(texts, model_bc.value), pa.list_(_SPAN_TYPE)
        ),
        _SPANS_SCHEMA,
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping spans. Null texts and other columns are preserved."""
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def redact_text(text: str, spans: list[tuple]) -> str:
        parts, cursor = [], 0
        for _, start, end, *_ in spans:
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.LargeStringArray) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), _find_spans(texts, model_bc.value)),
            pa.string(),
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), apply_text_udf(redact_batch, "string"))
    )


def _iter_matches(
    texts: pa.LargeStringArray, pattern: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row index, match)`` for each regex match, prefiltering the texts with a linear-time search."""
    compiled = re.compile(pattern, re.ASCII)
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist()):
        for match in compiled.finditer(text):
            yield row, match


def _iter_rule_matches(
    texts: pa.LargeStringArray,
) -> Iterator[tuple[int, str, re.Match]]:
    for kind, (pattern, min_length) in RULES.items():
        for row, match in _iter_matches(texts, pattern):
            if len(match[match.lastindex]) >= min_length:
                yield row, kind, match


def _find_spans(texts: pa.LargeStringArray, model: SecretModel) -> list[list[tuple]]:
    spans = [[] for _ in range(len(texts))]
    for row, kind, match in _iter_rule_matches(texts):
        spans[row].append(
            (kind, *match.span(match.lastindex), None, None, match.start())
        )
    predictions = defaultdict(dict)
    for row, candidate in set(model.contenders(texts)):
        if prediction := model.best_format(candidate):
            predictions[row][candidate] = prediction
    for row, accepted in predictions.items():
        matches = (
            match
            for match in re.finditer(CANDIDATE_PATTERN, texts[row].as_py())
            if match[0] in accepted
        )
        spans[row] += [
            (INFERRED_KIND, *match.span(), *accepted[match[0]], match.start())
            for match in matches
        ]
    return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]


def _candidate_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each ``CANDIDATE_PATTERN`` match. ``codes`` must end with a boundary code."""
    non_dot_indices = np.flatnonzero(codes != ord("."))
    in_candidate = ((codes != _BOUNDARY_CODE) & (codes != ord("=")))[non_dot_indices]
    transitions = np.flatnonzero(np.diff(in_candidate, prepend=False))
    starts = non_dot_indices[transitions[::2]]
    ends = non_dot_indices[transitions[1::2] - 1] + 1
    for _ in range(2):
        ends += codes[ends] == ord("=")
    return starts, ends


def _group_by_prefix(values: list[str], min_examples: int) -> list[list[str]]:
    """Group values by prefix, pooling rare prefixes in a fallback group that takes all values if it is too small."""
    by_prefix = defaultdict(list)
    for value in values:
        by_prefix[_PREFIX_PATTERN.match(value)[0]].append(value)
    groups = {
        prefix: group
        for prefix, group in by_prefix.items()
        if prefix and len(group) >= min_examples
    }
    if ungrouped := [
        value for value in values if _PREFIX_PATTERN.match(value)[0] not in groups
    ]:
        groups[""] = ungrouped if len(ungrouped) >= min_examples else values
    return [group for group in groups.values() if len(group) >= min_examples]


def _infer_format(name: str, values: list[str], tolerance: float) -> CredentialFormat:
    """Infer a credential format from example values.

    Scores on training data are optimistic, so the threshold is calibrated with an automaton fitted on half the values.
    """
    calibration_automaton = infer_automaton(values[::2])
    lengths = [len(value) for value in values]
    traces = (
        (*calibration_automaton.trace(value), len(value))
        for value in values
        if math.isfinite(calibration_automaton.log_likelihood(value))
    )
    max_shortfall = max(
        (expected - log_probs).sum() / length for log_probs, expected, length in traces
    )
    return CredentialFormat(
        name,
        infer_automaton(values),
        min(lengths),
        np.std(lengths),
        max_shortfall + tolerance,
    )


def _fit_background_model(docs: DataFrame) -> np.ndarray:
    distribute_library(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        _count_background_bigrams, "before long, after long, count long"
    )
    counts = np.full((128, 128), 0.5)
    for prev_code, next_code, count in (
        partial_counts.groupBy("before", "after").sum("count").collect()
    ):
        counts[prev_code, next_code] += count
    return np.log2(counts / counts.sum(1, keepdims=True))


def _count_background_bigrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count character bigrams, excluding long runs so that secrets in the corpus do not skew the background model."""
    counts = np.zeros((128, 128), np.int64)
    for batch in batches:
        for texts in iter_chunks(batch["text"]):
            background_bytes = utf8_bytes(
                pc.replace_substring_regex(texts, _LONG_RUN_PATTERN, " ")
            )
            codes = background_bytes.with_values(_CHAR_CODES[background_bytes.values])
            counts += np.bincount(
                lag_values(codes, _BOUNDARY_CODE) * 128 + codes.values,
                minlength=counts.size,
            ).reshape(128, 128)
    counts[_BOUNDARY_CODE, _BOUNDARY_CODE] = 0
    prev_codes, next_codes = np.nonzero(counts)
    yield pa.record_batch(
        {
            "before": prev_codes,
            "after": next_codes,
            "count": counts[prev_codes, next_codes],
        }
    )
