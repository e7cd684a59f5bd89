"""Secret detection and redaction using three regex patterns and character-level networks.

The patterns match values assigned to a credential keyword, access key IDs and long hex strings.
Two further types of candidate are scored in context, each by its own network: strings that look
machine-generated, and credential values (the full value after a keyword, or a URL password). A
candidate is reported if its calibrated probability reaches a threshold tuned for a target recall.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    left,
    lit,
    pmod,
    right,
    struct,
    xxhash64,
)

from bookgauge.llm.calibration import Calibration, fit_calibration, threshold_for_recall
from bookgauge.llm.char_network import CharNetwork, Snippet, train_network
from bookgauge.llm.secret_examples import invented_findings, invented_logins
from bookgauge.llm.snippet_training import (
    Example,
    compute_margin_histogram,
    train_on_table,
)
from bookgauge.llm.words import to_python_strings
from bookgauge.llm.workers import (
    Columns,
    add_text_derived_columns,
    map_batches,
    iter_slices,
    whole_text,
)
from bookgauge.sources.scratch import materialize, temporary_tables

# Finding kind -> (regex whose only capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
MODEL_KIND = "model"
FINDING_KINDS = (*PATTERNS, MODEL_KIND)

# A candidate is a long run of token characters with a digit and a letter, or a mid-word capital.
TOKEN = re.compile(r"[A-Za-z0-9+/_][A-Za-z0-9+/_.-]{8,}[A-Za-z0-9+/_]={0,2}")
MACHINE_GENERATED_PATTERN = r"[0-9]|[a-z][A-Z]"

# A value after a credential keyword is also a candidate, regardless of length or characters. It is
# quoted or ends at whitespace. Only an unassigned plain word ("the secret of") is skipped as prose.
CREDENTIAL_NAME = (
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|auth|bearer"
    r"|(?:api|access|secret|private)[_ -]?key)"
)
NAMED_VALUE = re.compile(
    CREDENTIAL_NAME
    + r"""(?:["']?[ \t]*(?P<assigns>=>|:=|[:=]+)[ \t]*|[ \t]+(?:is:?[ \t]+)?)"""
    r"""(?:"((?:\\.|[^"\\\n])*+)"|'((?:\\.|[^'\\\n])*+)'|(\S+))"""
)
PLAIN_WORD = re.compile(r"\W*+(?:[^\W\d_]++(?:[-'’][^\W\d_]++)*+\W*+)?")
URL_PASSWORD = re.compile(r"://[^\s:/]*:([^\s/]+)@")

# Known false positives: hostnames, filenames and timestamps.
NON_SECRET_PATTERN = re.compile(
    r"(?i).*\.(com|org|net|edu|html?|pdf|png|jpg|txt)|\d{4}-\d\d-\d\dT\d\d"
)

CONTEXT_BEFORE, CONTEXT_AFTER = 20, 6
PLACEHOLDER = "[SECRET]"

Span = tuple[int, int]
RowSpan = tuple[int, Span]

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in PATTERNS.items()
}
_CREDENTIAL_CONTEXT_PATTERN = f"{CREDENTIAL_NAME}|{URL_PASSWORD.pattern}"
_PREFILTER_PATTERN = "|".join(
    [MACHINE_GENERATED_PATTERN, *(pattern for pattern, _ in PATTERNS.values())]
)


class Finding(NamedTuple):
    """A secret spanning code points `[start, end)`. Regex findings have no probability.

    The full match begins `lead` code points earlier, at the keyword the secret is assigned to.
    """

    kind: str
    start: int
    end: int
    probability: float | None = None
    lead: int = 0


@dataclass(frozen=True)
class SecretClassifier:
    """A network with its margin-to-probability calibration and decision threshold."""

    network: CharNetwork
    calibration: Calibration
    threshold: float

    def accepted(self, snippets: dict[RowSpan, Snippet]) -> dict[RowSpan, float]:
        """Return the probability of each snippet that scores at or above the threshold."""
        probs = self.calibration(self.network.margins(list(snippets.values()))).tolist()
        return {
            row_span: prob
            for row_span, prob in zip(snippets, probs)
            if prob >= self.threshold
        }


@dataclass(frozen=True)
class SecretScanner(SecretClassifier):
    """A classifier for machine-generated strings, plus a `logins` classifier for credential values.

    They are separate because a credential keyword is a useful signal for machine-generated strings,
    whereas nearly all credential values follow one.
    """

    logins: SecretClassifier

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings in each text, sorted by start offset and then by kind."""
        findings: list[list[Finding]] = [[] for _ in range(len(texts))]
        token_snippets, login_snippets = {}, {}
        for row, text, credential_spans in _prefilter_texts(texts):
            findings[row], token_spans = _match_patterns(
                text
            ), _find_machine_generated_spans(text)
            for span, is_covered in _label_candidates(
                text, findings[row], token_spans | credential_spans
            ):
                if not is_covered and span in credential_spans:
                    login_snippets[row, span] = _extract_snippet(text, *span)
                if (
                    not is_covered
                    and span in token_spans
                    and not NON_SECRET_PATTERN.fullmatch(text, *span)
                ):
                    token_snippets[row, span] = _extract_snippet(text, *span)
        probs = self.logins.accepted(login_snippets) | self.accepted(token_snippets)
        last_end = (0, 0)
        # Skip model findings that are fully contained in another model finding.
        for row, (start, end) in sorted(
            probs, key=lambda loc: (loc[0], loc[1][0], -loc[1][1])
        ):
            if (row, end) > last_end:
                findings[row].append(
                    Finding(MODEL_KIND, start, end, probs[row, (start, end)])
                )
                last_end = row, end
        return [
            sorted(hits, key=lambda hit: (hit.start, FINDING_KINDS.index(hit.kind)))
            for hits in findings
        ]


def label_findings(docs: DataFrame) -> DataFrame:
    """Label candidates by rule, returning `before`, `value`, `after` and `is_secret`.

    Candidates covered by a pattern are positives. Email addresses, hostnames, filenames and
    timestamps are negatives, unless they overlap a credential value or URL password. All other
    candidates are dropped, since they include the secrets that the patterns miss.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            rows = []
            for _, text, credential_spans in _prefilter_texts(texts):
                credential_mask = _coverage_mask(text, credential_spans)
                spans = _find_machine_generated_spans(text) | credential_spans
                for (start, end), is_covered in _label_candidates(
                    text, _match_patterns(text), spans
                ):
                    snippet = _extract_snippet(text, start, end)
                    looks_benign = snippet.after[
                        :1
                    ] == "@" or NON_SECRET_PATTERN.fullmatch(snippet.value)
                    if is_covered or (
                        looks_benign and not credential_mask[start:end].any()
                    ):
                        rows.append((*snippet, is_covered))
            if rows:
                yield list(zip(*rows))

    schema = "before string, value string, after string, is_secret boolean"
    return map_batches(docs.select(whole_text().alias("text")), schema, label_batches)


def train_scanner(
    findings: DataFrame, recall: float = 0.98, *, invented: int = 8000
) -> SecretScanner:
    """Train a scanner on the output of `label_findings`, or on manually reviewed findings.

    Every labelled finding is used with its full value, deduplicated by value, context and label.
    `invented` is the number of synthetic examples to add; these suffice if there are no findings.
    A quarter of the values is held out to calibrate the network and to lower the threshold from 0.5
    until the target `recall` is met on both the full holdout set and its synthetic subset.
    """

    def flag_credential_values(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            snippets = zip(
                *(to_python_strings(batch[field]) for field in Snippet._fields)
            )
            is_credential = [
                (len(b), len(b + v)) in _find_credential_spans(b + v + a)
                for b, v, a in snippets
            ]
            yield *batch.columns, is_credential

    before, value, after = map(whole_text, Snippet._fields)
    labelled = findings.dropna(subset="is_secret").select(
        right(before, lit(CONTEXT_BEFORE)).alias("before"),
        value.alias("value"),
        left(after, lit(CONTEXT_AFTER)).alias("after"),
        "is_secret",
    )
    schema = (
        "before string, value string, after string, positive boolean, announced boolean"
    )
    with temporary_tables(findings.sparkSession):
        examples_df = materialize(
            map_batches(labelled.distinct(), schema, flag_credential_values)
        )
        total_count, credential_count = examples_df.agg(
            count("*"), count_if("announced")
        ).first()
        if total_count + invented < 2:
            raise ValueError(
                "a scanner needs labelled or invented findings to learn from"
            )
        token_model = login_model = _train_classifier(
            examples_df, invented_findings(invented), recall
        )
        if credential_count + invented >= 2:
            login_model = _train_classifier(
                examples_df.where("announced"), invented_logins(invented), recall
            )
    return SecretScanner(
        token_model.network, token_model.calibration, token_model.threshold, login_model
    )


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Scan the full `text` and add a `findings` array of structs with the fields of `Finding`.

    Each pattern yields its leftmost non-overlapping matches, but findings of different kinds may
    overlap. Findings are sorted by start offset and then by kind. A null or empty text has none.
    """
    scanner_bc = docs.sparkSession.sparkContext.broadcast(scanner)
    fields = (
        "kind: string, start: bigint, end: bigint, probability: double, lead: bigint"
    )
    schema = f"findings array<struct<{fields}>>"
    return add_text_derived_columns(
        docs, schema, lambda texts: [scanner_bc.value.find(texts)]
    )


def redact_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Replace each run of overlapping findings in `text` with a placeholder.

    Null texts and texts without findings are left unchanged.
    """
    scanner_bc = docs.sparkSession.sparkContext.broadcast(scanner)

    def redact_batch(texts: pa.Array) -> Columns:
        findings_by_row = enumerate(scanner_bc.value.find(texts))
        return [
            [
                _redact(texts[row].as_py(), hits) if hits else None
                for row, hits in findings_by_row
            ]
        ]

    redacted_df = add_text_derived_columns(
        docs.select(struct("*").alias("row"), "text"), "redacted string", redact_batch
    )
    updated_row = col("row").withField("text", coalesce("redacted", "row.text"))
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def _train_classifier(
    labelled_df: DataFrame, invented: list[Example], recall: float
) -> SecretClassifier:
    examples = [
        (Snippet(before[-CONTEXT_BEFORE:], value, after[:CONTEXT_AFTER]), label)
        for (before, value, after), label in invented
    ]
    synthetic_holdout = examples[::4]
    synthetic_train = [example for i, example in enumerate(examples) if i % 4]
    is_holdout = pmod(xxhash64("value"), lit(4)) == 0
    holdout_df = labelled_df.where(is_holdout)
    train_df = labelled_df.where(~is_holdout)
    if synthetic_train:
        snippets, labels = zip(*synthetic_train)
        initial_network = train_network(snippets, np.array(labels))
    else:
        initial_network = CharNetwork.untrained(np.random.default_rng(0))
        # With too few findings to split, use all of them for both training and calibration.
        if holdout_df.isEmpty() or train_df.isEmpty():
            holdout_df = train_df = labelled_df
    return _calibrate_classifier(
        train_on_table(train_df, initial_network, synthetic_train),
        holdout_df,
        synthetic_holdout,
        recall,
    )


def _calibrate_classifier(
    network: CharNetwork, holdout_df: DataFrame, invented: list[Example], recall: float
) -> SecretClassifier:
    synthetic_margins = network.margins([snippet for snippet, _ in invented])
    synthetic_labels = np.array([label for _, label in invented], bool)
    synthetic_histogram = (
        synthetic_margins,
        synthetic_labels,
        np.ones(len(invented), np.int64),
    )
    margins, is_secret, counts = map(
        np.concatenate,
        zip(compute_margin_histogram(holdout_df, network), synthetic_histogram),
    )
    calibration = fit_calibration(margins, is_secret, counts)
    overall_threshold = threshold_for_recall(
        calibration(margins[is_secret]), recall, counts[is_secret]
    )
    # Easy positives in a large corpus must not mask low recall on synthetic-only formats.
    synthetic_threshold = threshold_for_recall(
        calibration(synthetic_margins[synthetic_labels]), recall
    )
    return SecretClassifier(
        network, calibration, min(overall_threshold, synthetic_threshold)
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str, set[Span]]]:
    """Yield the row index, text and credential spans of each text that passes a fast regex check."""
    has_credential_context = pc.match_substring_regex(
        texts, _CREDENTIAL_CONTEXT_PATTERN
    ).to_numpy(False)
    may_match = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(False)
    rows = np.flatnonzero(has_credential_context | may_match)
    for row, text in zip(rows.tolist(), to_python_strings(texts.take(rows))):
        yield row, text, (
            _find_credential_spans(text) if has_credential_context[row] else set()
        )


def _find_credential_spans(text: str) -> set[Span]:
    """Return the spans of URL passwords and of values that follow a credential keyword."""
    spans = {match.span(1) for match in URL_PASSWORD.finditer(text)}
    pos = 0
    while match := NAMED_VALUE.search(text, pos):
        start, end = match.span(match.lastindex)
        is_assigned_or_quoted = match["assigns"] or end < match.end()
        if start < end and (
            is_assigned_or_quoted or not PLAIN_WORD.fullmatch(text, start, end)
        ):
            spans.add((start, end))
        # The value may contain another keyword whose value extends further, as in "secret token: x".
        keywords = re.compile(CREDENTIAL_NAME).finditer(text, start, end + len(" key"))
        pos = max(
            (keyword.start() for keyword in keywords if keyword.start() < end),
            default=end,
        )
    return spans


def _match_patterns(text: str) -> list[Finding]:
    return [
        Finding(kind, *match.span(1), lead=match.start(1) - match.start())
        for kind, (_, min_length) in PATTERNS.items()
        for match in _COMPILED_PATTERNS[kind].finditer(text)
        if len(match[1]) >= min_length
    ]


def _find_machine_generated_spans(text: str) -> set[Span]:
    spans = set()
    for match in TOKEN.finditer(text):
        token = match[0]
        is_word = token.isalpha() and token.islower()
        has_letter = token != token.swapcase()
        if not is_word and has_letter and re.search(MACHINE_GENERATED_PATTERN, token):
            spans.add(match.span())
    return spans


def _label_candidates(
    text: str, findings: list[Finding], spans: set[Span]
) -> list[tuple[Span, bool]]:
    """Pair each candidate span with whether the findings fully cover it."""
    covered = _coverage_mask(
        text, ((finding.start, finding.end) for finding in findings)
    )
    return [
        ((start, end), bool(covered[start:end].all())) for start, end in sorted(spans)
    ]


def _coverage_mask(text: str, spans: Iterable[Span]) -> np.ndarray:
    covered = np.zeros(len(text), bool)
    for start, end in spans:
        covered[start:end] = True
    return covered


def _extract_snippet(text: str, start: int, end: int) -> Snippet:
    before = text[max(start - CONTEXT_BEFORE, 0) : start]
    return Snippet(before, text[start:end], text[end : end + CONTEXT_AFTER])


def _redact(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += text[cursor : finding.start], PLACEHOLDER
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
