"""Finding personal data. All names, addresses, numbers and credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_rows, collect_column
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    create_documents_df,
)
from tests.samples import table
from txnrisk.llm import queries
from txnrisk.llm.char_tagger import WINDOW_CORE, CharTagger
from txnrisk.llm.crf import viterbi_decode
from txnrisk.llm.personal_data import (
    SPANS_TYPE,
    find_personal_data,
    fit_tagger,
    label_by_rules,
)
from txnrisk.llm.pii_patterns import BASE_KINDS, BASE_RULES, find_rule_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, match: str) -> bool:
        digits = re.sub(r"\D", "", match)
        luhn = sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return {
            "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, True)

    candidates = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in candidates
        if is_valid_match(kind, match[0])
    ]


def generate_labelled_text(
    rng: random.Random,
) -> tuple[str, list[tuple[str, int, int]]]:
    """Generate text and spans for a titled name and a badge number, with capitalised and numeric distractors."""
    text, spans = "", []
    name, distractor = (word.title() + "ov" for word in generate_words(rng, 2, 500))
    parts = [
        ("name", "Dr. ", name),
        ("badge", "", f"#{rng.randrange(10**5)}"),
        ("", "", distractor),
        ("", "", "4711"),
    ]
    for kind, prefix, value in rng.sample(parts, len(parts)):
        text += " ".join([*generate_words(rng, rng.randrange(1, 60)), prefix])
        spans += [(kind, len(text), len(text) + len(value))] * bool(kind)
        text += f"{value} "
    return text, spans


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    edge_cases = [
        (None, None),
        ("", [("name", 0, 5)]),
        ("x", [None, (None, 0, 1), ("name", 1, 1), ("name", None, 1)]),
    ]
    return fit_tagger(
        table(
            spark,
            f"text string, spans {SPANS_TYPE}",
            [*(generate_labelled_text(rng) for _ in range(300)), *edge_cases],
        )
    )


def path_scores(
    emissions: np.ndarray, transitions: np.ndarray, paths: np.ndarray
) -> np.ndarray:
    return emissions[np.arange(len(emissions)), paths].sum(1) + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(1)


def test_rule_spans_match_reference_patterns():
    rng = random.Random(2)
    fragments = [
        *"a.@_-+ ()é🛒",
        "1",
        "25",
        "256",
        "007",
        ".1.2",
        "4111 1111 ",
        "4111111111111111",
        "+1 555",
        "b@c.d",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    expected = list(map(find_reference_spans, texts))
    assert {kind for spans in expected for kind, *_ in spans} == set(BASE_KINDS)
    assert find_rule_spans(pa.array(texts), BASE_RULES) == expected


def test_rules_scan_long_character_runs_in_linear_time():
    text = "a" * 10**6 + " @ " + "1" * 10**6 + " 1.1.1." + "0" * 10**4
    assert find_rule_spans(pa.array([text]), BASE_RULES) == [
        [("ip", 2 * 10**6 + 4, len(text))]
    ]


def test_gradients_match_finite_differences_of_brute_force_loss():
    model = CharTagger(["a", "b"], 2, 3)
    rng = np.random.default_rng(3)
    float64_params = (rng.normal(size=param.shape) for param in model.parameters())
    model.embedding, model.lstm, model.readout, model.transitions = float64_params
    symbols = rng.integers(3, size=(5, 1))
    tags = rng.integers(3, size=(5, 1))
    all_paths = np.array(list(product(range(3), repeat=5)))

    def compute_loss() -> float:
        emissions = model.emissions(symbols)[:, :, 0]
        log_partition = np.logaddexp.reduce(
            path_scores(emissions, model.transitions, all_paths)
        )
        return log_partition - path_scores(emissions, model.transitions, tags.T)[0]

    for param, gradient in zip(model.parameters(), model.gradients(symbols, tags)):
        perturbation = 1e-7 * rng.normal(size=param.shape)
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_globally_optimal_path_across_windows(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(2, 3, 8))
    transitions = 2 * rng.normal(size=(3, 3))
    decoded = viterbi_decode(emissions, transitions, np.arange(8) % 4 > 0).T.reshape(
        2, 8
    )
    paths = np.array(list(product(range(3), repeat=8)))
    for tags, doc_emissions in zip(
        decoded, emissions.transpose(2, 0, 1).reshape(2, 8, 3)
    ):
        scores = (
            path_scores(doc_emissions, transitions, paths)
            + transitions[0, paths[:, 0]]
            + transitions[paths[:, -1], 0]
        )
        assert path_scores(doc_emissions, transitions, tags[None]) == path_scores(
            doc_emissions, transitions, paths[[scores.argmax()]]
        )


def test_detects_held_out_spans_not_covered_by_rules(spark, tagger):
    rng = random.Random(4)
    texts, labels = zip(*(generate_labelled_text(rng) for _ in range(100)))
    rows = find_personal_data(documents(spark, texts), tagger).collect()
    predicted = {(row.doc_id, *span) for row in rows for span in row.spans}
    expected = {
        (doc_id, *span) for doc_id, spans in enumerate(labels) for span in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_detects_spans_across_window_boundaries(tagger):
    texts = [
        ("lo " * 200)[-length:] + "#12345 ka"
        for length in range(WINDOW_CORE - 10, WINDOW_CORE + 3)
    ]
    assert tagger.find_spans(texts) == [
        [("badge", len(text) - 9, len(text) - 3)] for text in texts
    ]


def test_preserves_base_spans_and_redacts_all_spans(spark, tagger):
    text = "🛒 ka #777 lo a@b.org mi +4111111111111111 tu"
    (row,) = find_personal_data(documents(spark, [text]), tagger, redact=True).collect()
    assert row.base_spans == [("email", 13, 20), ("card", 25, 41)]
    assert {("badge", 5, 9), *row.base_spans} <= set(row.spans)
    assert (
        row.redacted.startswith("🛒 ka [BADGE] lo [EMAIL] mi ")
        and "1" not in row.redacted
    )


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, tagger):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "ka " * 100_000 + "a@b.org")] * 2]
    result = find_personal_data(
        with_conflicting_columns(create_documents_df(spark, rows), "spans"), tagger
    )
    assert (
        collect_column(result, result.base_spans["start"])
        == [[]] * len(EDGE_CASE_TEXTS) + [[300_000]] * 2
    )


@pytest.mark.parametrize("texts", [[], [None, "nothing here"]])
def test_returns_only_rule_matches_when_trained_without_labelled_spans(spark, texts):
    tagger = fit_tagger(label_by_rules(documents(spark, texts)))
    assert find_personal_data(documents(spark, texts), tagger).count() == len(texts)
    assert find_personal_data(documents(spark, ["a@b.org"]), tagger).first().spans == [
        ("email", 0, 7)
    ]


def test_query_preserves_base_spans_and_detects_secrets_with_few_false_positives(
    spark, small_dir
):
    texts = dict(
        collect_rows(
            queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    rows = queries.personal_data_spans(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        sorted_spans = sorted(
            find_reference_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        base_spans = [f"{kind}:{start}:{end}" for kind, start, end in sorted_spans]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(row.spans.split(","))
    assert all(
        "secret" in row.spans for row in rows if 'token = "' in texts[row.doc_id]
    )
    assert (
        sum(
            bool(row.spans)
            for row in rows
            if not re.search("[0-9@]", texts[row.doc_id])
        )
        <= len(rows) / 200
    )
