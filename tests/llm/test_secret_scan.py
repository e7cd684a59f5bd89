"""Tests for the secret scanner. All credentials are fake and grant no access."""

from dataclasses import replace
from hashlib import sha256
from random import Random
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pytest

from bookgauge.llm import char_network, snippet_training
from bookgauge.llm.calibration import fit_calibration, threshold_for_recall
from bookgauge.llm.char_network import CharNetwork, Snippet
from bookgauge.llm.queries import secret_findings
from bookgauge.llm.secret_examples import invented_findings, invented_logins
from bookgauge.llm.secret_scan import (
    find_secrets,
    label_findings,
    redact_secrets,
    train_scanner,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, add_conflicting_columns

HEX_STRING = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP000TEST"
SNIPPETS = [
    Snippet("a key: ", "x7Gq" * 9, " é"),
    Snippet("", "plain", ""),
    Snippet("=", "1", "."),
]


@pytest.fixture(scope="module")
def scanner(no_docs):
    return train_scanner(label_findings(no_docs))


def find_spans(scanner, text, *kinds):
    return [
        finding[:3]
        for finding in scanner.find(pa.array([text]))[0]
        if finding.kind in kinds
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'😀 Token = "{HEX_STRING}"', [("assign", 11, 43), ("hex", 11, 43)]),
        ("API_KEY':abcdefgh apikey=abcdefg", [("assign", 9, 17)]),
        ("token=secret: longenough", []),
        ("secret=password=longenough", [("assign", 7, 26)]),
        ("to\u212aen=longenough password\t=longenough", []),
        (
            f"x{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:15]} {HEX_STRING[1:]} {HEX_STRING.upper()}",
            [("access", 1, 18)],
        ),
        ("a" * 32, [("hex", 0, 32)]),
    ],
)
def test_patterns_match_leftmost_and_skip_short_values(scanner, text, expected):
    assert find_spans(scanner, text, "assign", "access", "hex") == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([True, False, True])
    network = CharNetwork(
        *(layer.astype(float) for layer in CharNetwork.untrained(rng))
    )

    def compute_loss(name, perturbation):
        margins = network._replace(
            **{name: getattr(network, name) + perturbation}
        ).margins(SNIPPETS)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    gradients = network.gradients(char_network.encode_snippets(SNIPPETS), labels)
    for name, gradient in gradients._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert loss_delta == pytest.approx(np.sum(gradient * step), 1e-4)


def test_margins_are_independent_of_tile_size_and_batching(scanner, monkeypatch):
    unbatched_margins = [scanner.network.margins([snippet])[0] for snippet in SNIPPETS]
    monkeypatch.setattr(char_network, "TILE", 7)
    assert scanner.network.margins(SNIPPETS) == pytest.approx(
        unbatched_margins, abs=1e-3
    )


def test_gradients_are_independent_of_tile_size(monkeypatch):
    network = CharNetwork.untrained(np.random.default_rng(0))
    batch = char_network.encode_snippets(SNIPPETS), np.array([True, False, True])
    untiled_gradients = network.gradients(*batch)
    monkeypatch.setattr(char_network, "TILE", 7)
    for tiled, expected in zip(network.gradients(*batch), untiled_gradients):
        assert tiled == pytest.approx(expected, abs=1e-5)


def make_labelled_findings(spark, mislabelled_id=-1):
    """Build 3,000 fake keys and 3,000 file names, optionally flipping the label of one row."""
    return spark.range(6000, numPartitions=2).selectExpr(
        "'see ' AS before",
        "if(id % 2 = 1, md5(string(id)), concat('page', id, '.html')) AS value",
        "string(null) AS after",
        f"(id % 2 = 1) != (id = {mislabelled_id}) AS is_secret",
    )


def test_single_flipped_label_changes_network_or_calibration(spark, monkeypatch):
    monkeypatch.setattr(snippet_training, "SHARD_CHARACTERS", 100_000)
    train_flip_df = make_labelled_findings(spark, 3)
    holdout_flip_df = make_labelled_findings(spark, 132)
    datasets = (
        make_labelled_findings(spark),
        train_flip_df,
        holdout_flip_df.union(holdout_flip_df).repartition(3),
    )
    baseline, retrained, recalibrated = (
        train_scanner(df, invented=0) for df in datasets
    )
    assert not np.array_equal(retrained.network.output, baseline.network.output)
    assert all(map(np.array_equal, recalibrated.network, baseline.network))
    assert recalibrated.calibration.slope != pytest.approx(
        baseline.calibration.slope, 1e-3
    )
    unseen = {
        "key": Snippet("see ", HEX_STRING, ""),
        "file": Snippet("see ", "page7001.html", ""),
    }
    assert list(baseline.accepted(unseen)) == ["key"]


def test_margin_histogram_preserves_calibration_and_recall(spark, scanner):
    labelled_df = (
        make_labelled_findings(spark)
        .fillna("")
        .withColumnRenamed("is_secret", "positive")
    )
    bin_margins, bin_labels, counts = snippet_training.compute_margin_histogram(
        labelled_df, scanner.network
    )
    assert counts[bin_labels].sum() == counts[~bin_labels].sum() == 3000
    *snippet_columns, labels = zip(*labelled_df.collect())
    margins = scanner.network.margins(list(map(Snippet, *snippet_columns)))
    is_secret = np.array(labels)
    calibration = fit_calibration(bin_margins, bin_labels, counts)
    assert calibration(margins) == pytest.approx(
        fit_calibration(margins, is_secret)(margins), abs=0.01
    )
    assert (
        threshold_for_recall(np.array([0.3, 0.1, 0.2]), 0.75, np.array([5, 2, 1]))
        == 0.2
    )


def test_calibration_recovers_coefficients_and_threshold_meets_target_recall():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 20_000)
    is_positive = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 0.7 * margins))
    calibration = fit_calibration(margins, is_positive)
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (0.7, -1), abs=0.05
    )
    probabilities = calibration(margins[is_positive])
    assert (
        0.95
        <= np.mean(probabilities >= threshold_for_recall(probabilities, 0.95))
        < 0.951
    )


@pytest.mark.parametrize("invented", [invented_findings, invented_logins])
def test_recall_and_false_positive_rate_on_unseen_examples(scanner, invented):
    snippets, labels = zip(*invented(3000, seed=1))
    flagged = np.array(
        [bool(findings) for findings in scanner.find(pa.array(map("".join, snippets)))]
    )
    assert (
        flagged[np.array(labels)].mean() >= 0.95
        and flagged[~np.array(labels)].mean() <= 0.03
    )


def test_model_detects_tokens_not_covered_by_patterns(scanner):
    rng = Random(0)
    for prefix in ("ghp_", "npm_", "sk-", ""):
        token = prefix + "".join(rng.choices(ascii_letters + digits, k=36))
        spans = find_spans(scanner, f"Log in with {token}.", "model")
        assert spans == [("model", 12, 12 + len(token))]
    benign_text = (
        "Write to jane.42@mail8.example.com or call +1 (555) 555-0100 about getElementsByName, "
        "docs/chapter12/index.html and 4000123412341234 from 192.168.100.200 on 2025-03-04T10:00."
    )
    assert scanner.find(pa.array([benign_text])) == [[]]


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        # All of these credentials are fake.
        ('password = "', "p@ssW0rd!24#x", '"'),
        ("pwd: ", "hunter2x9", " and more"),
        ("The secret password is ", "Tr0ub4dor&3", ""),
        ("password=", "longenough7!tail#2", "\n"),
        ("{'passwd': '", "blue h0rse #7 staple", "'}"),
        ("postgres://ann:", "s3cr@t!x", "@db.example.com/shop"),
        ("https://ann:", "Winter2031abc", "@example.com"),
    ],
)
def test_detects_full_span_of_assigned_values_and_url_passwords(
    scanner, before, value, after
):
    spans = find_spans(scanner, before + value + after, "model")
    assert ("model", len(before), len(before + value)) in spans


def test_ignores_prose_and_placeholders_after_keyword(scanner):
    texts = [
        "The secret of a token gesture.",
        "password = ${DB_PASSWORD}",
        "token: None",
        'pwd=""',
    ]
    assert scanner.find(pa.array(texts)) == [[]] * len(texts)


def test_url_password_is_not_labelled_negative(spark):
    # The credentials and email address are fake.
    docs = documents(spark, ["ftp://ann:Winter2031abc@host or ann.1234567@example.org"])
    assert_same_rows(
        label_findings(docs).select("value", "is_secret"), [("ann.1234567", False)]
    )


def test_hostname_is_not_flagged_at_any_threshold(scanner):
    assert find_spans(replace(scanner, threshold=0), "mail9.example.com", "model") == []


def test_edge_case_rows_have_no_findings_and_are_not_redacted(odd_docs, scanner):
    docs = add_conflicting_columns(odd_docs, "findings redacted row")
    assert [row.findings for row in find_secrets(docs, scanner).collect()] == [
        []
    ] * docs.count()
    assert_same_rows(redact_secrets(docs, scanner), docs.collect())
    assert find_secrets(docs.limit(0), scanner).collect() == []


def test_redacts_all_secrets_at_end_of_long_text(spark, scanner):
    filler = "é word " * 200_000
    redacted_df = redact_secrets(
        documents(spark, [f'{filler}token = "{HEX_STRING}" {FAKE_ACCESS_KEY}']), scanner
    )
    assert redacted_df.first().text == f'{filler}token = "[SECRET]" [SECRET]'
    assert find_secrets(redacted_df, scanner).first().findings == []


def test_query_returns_counts_spans_and_digest(spark, tmp_path):
    docs = documents(
        spark,
        [f"{FAKE_ACCESS_KEY} secret:{HEX_STRING} to ann.1234567@example.org", None],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labelled_df = label_findings(docs).select("value", "is_secret")
    assert_same_rows(
        labelled_df,
        [(FAKE_ACCESS_KEY, True), (HEX_STRING, True), ("ann.1234567", False)],
    )
    spans = "access:0:17,assign:18:57,hex:25:57"
    assert_same_rows(
        secret_findings(spark, str(tmp_path)),
        [
            (0, 1, 1, 1, sha256(spans.encode()).hexdigest(), spans),
            (1, 0, 0, 0, sha256().hexdigest(), ""),
        ],
    )


def test_query_starts_assignment_spans_at_keyword_and_sorts_by_offset(spark, tmp_path):
    # All of these credentials are fake.
    cases = {
        f'😀 Token = "{HEX_STRING}"': (1, 0, 1, "assign:2:43,hex:11:43"),
        f"db_password':  '{FAKE_ACCESS_KEY}' apikey=short": (
            1,
            1,
            0,
            "assign:3:33,access:16:33",
        ),
        f"{HEX_STRING}api_key=abcdefgh": (1, 0, 1, "hex:0:33,assign:32:48"),
        "a secret=abcdefgh token=abcdefgh": (2, 0, 0, "assign:2:17,assign:18:32"),
    }
    documents(spark, cases).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    for row, (*counts, spans) in zip(rows, cases.values(), strict=True):
        assert row[1:5] == (*counts, sha256(spans.encode()).hexdigest())
        assert [
            span for span in row.spans.split(",") if "model" not in span
        ] == spans.split(",")
