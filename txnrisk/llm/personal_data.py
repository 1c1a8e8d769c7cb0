"""Detect and redact personal data (PII) using validated regex matches and a trained character tagger.

The tagger (``char_tagger``) is trained on labelled spans. Spark extracts a bounded, balanced set of short
examples from the labelled texts, and the network is fitted in NumPy. Its few thousand weights are then
serialized with the tasks, which scan each full text once, without a shuffle.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, inline_outer, row_number, xxhash64

from txnrisk.llm.batches import MIB, sample_distinct, map_slices, sanitize_text
from txnrisk.llm.char_tagger import PADDING, CharTagger, encode_symbols
from txnrisk.llm.pii_patterns import (
    BASE_KINDS,
    BASE_RULES,
    LABELLING_RULES,
    Span,
    find_rule_spans,
)

SPANS_TYPE = "array<struct<kind string, start int, end int>>"
EXAMPLE_LENGTH = 112

# Patterns for sampling unlabelled background examples: text that resembles personal data, and ordinary text.
_BACKGROUND_PATTERNS = {
    "digits": r"[0-9]",
    "capitals": r"[A-Z]{4}",
    "symbols": r"[^\w\s.,]",
    "long word": r"\w{16}",
    "line end": r"\n|\Z",
    "start": r"\A",
    "plain": r"(?s).",
}


def label_by_rules(documents: DataFrame, max_documents: int = 10_000) -> DataFrame:
    """Label up to ``max_documents`` texts with rule-based ``spans``, for training without manual labels."""
    sample = sample_distinct(
        documents.select(sanitize_text().alias("text")), col("text"), max_documents
    )

    def label_batch(texts: pa.Array) -> list[pa.Array]:
        return [_to_span_array(find_rule_spans(texts, LABELLING_RULES))]

    return map_slices(sample, label_batch, f"spans {SPANS_TYPE}")


def fit_tagger(
    labelled: DataFrame, examples_per_kind: int = 500, steps: int = 400
) -> CharTagger:
    """Train a tagger on ``text`` and its ``spans`` (``kind``, ``start``, ``end``; code points, end exclusive).

    At most ``examples_per_kind`` examples per span kind and per background pattern are collected to the
    driver. Null, incomplete and empty spans are ignored. Where spans overlap, the first in the list takes
    precedence. If there are no spans, the tagger has no kinds and detects nothing.
    """

    @arrow_udf(f"array<struct<group string, text string, spans {SPANS_TYPE}>>")
    def extract_examples_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        example_type = pa.struct(
            [
                ("group", pa.string()),
                ("text", pa.string()),
                ("spans", _to_span_array([]).type),
            ]
        )
        return pa.array(
            map(_extract_examples, texts.to_pylist(), spans.to_pylist()),
            pa.list_(example_type),
        )

    examples = labelled.select(
        inline_outer(extract_examples_udf(sanitize_text(), "spans"))
    ).dropna()
    rank = row_number().over(
        Window.partitionBy("group").orderBy(xxhash64("text", "spans"))
    )
    sample = (
        examples.withColumn("place", rank)
        .where(col("place") <= examples_per_kind)
        .collect()
    )
    sample.sort(key=lambda example: (example.group, example.place))

    tagger = CharTagger(
        sorted({span.kind for example in sample for span in example.spans})
    )
    if tagger.kinds:
        tags = np.zeros((EXAMPLE_LENGTH, len(sample)), np.int64)
        for column, example in enumerate(sample):
            for kind, start, end in reversed(example.spans):
                tags[start:end, column] = tagger.kinds.index(kind) + 1
        tagger.fit(
            np.column_stack([encode_symbols(example.text) for example in sample]),
            tags,
            steps,
        )
    return tagger


def find_personal_data(
    documents: DataFrame,
    tagger: CharTagger,
    redact: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``base_spans`` (rule matches) and ``spans`` (rule matches plus tagger predictions) for each ``text``.

    Spans are (``kind``, ``start``, ``end``) in code points, sorted by start and then by kind in the order
    email, ip, card, phone, others. A predicted span is dropped if it is contained in a base span or overlaps
    one of the same kind. With ``redact``, a ``redacted`` column is added with spans replaced by ``[KIND]``.
    ``keep`` lists the input columns to return; the default is all except those replaced by output columns.

    Null text is treated as empty and has no spans. Texts are never truncated and need about 60 bytes of
    memory per character. Each input row produces one output row, including duplicates and rows with nulls.
    Empty input produces empty output.
    """

    def detect_spans(texts: pa.Array) -> list[pa.Array]:
        strings = texts.to_pylist()
        base_spans = find_rule_spans(texts, BASE_RULES)
        spans = [
            _sort_spans(base + _filter_new_spans(predicted, base))
            for base, predicted in zip(base_spans, tagger.find_spans(strings))
        ]
        columns = [_to_span_array(map(_sort_spans, base_spans)), _to_span_array(spans)]
        return (
            [*columns, pa.array(map(_redact_spans, strings, spans), pa.string())]
            if redact
            else columns
        )

    schema = f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return map_slices(
        documents,
        detect_spans,
        f"{schema}, redacted string" if redact else schema,
        keep,
        MIB // 2,
    )


def _extract_examples(
    text: str, labels: list[dict] | None
) -> list[tuple[str, str, list[Span]]]:
    """Extract a text window, with its spans, around each span and around one match per background pattern."""
    complete_labels = (
        label for label in labels or () if label and None not in label.values()
    )
    spans = [
        (label["kind"], max(label["start"], 0), min(label["end"], len(text)))
        for label in complete_labels
    ]
    spans = [span for span in spans if span[1] < span[2]]
    centres = [(f"span {kind}", (start + end) // 2) for kind, start, end in spans]
    random_offset = random.Random(text).randint(0, len(text))
    for name, pattern in _BACKGROUND_PATTERNS.items():
        if match := re.compile(pattern).search(text, random_offset) or re.search(
            pattern, text
        ):
            centres.append((name, match.start()))

    half_length = EXAMPLE_LENGTH // 2
    padded = chr(PADDING) * half_length + text + chr(PADDING) * half_length
    examples = []
    starts, ends = np.array([span[1:] for span in spans], np.int64).reshape(-1, 2).T
    for group, centre in centres:
        shift = half_length - centre
        overlapping = (
            spans[row]
            for row in np.flatnonzero(
                (ends + shift > 0) & (starts + shift < EXAMPLE_LENGTH)
            )
        )
        window_spans = [
            (kind, max(start + shift, 0), end + shift)
            for kind, start, end in overlapping
        ]
        examples.append((group, padded[centre : centre + EXAMPLE_LENGTH], window_spans))
    return examples


def _filter_new_spans(
    predicted_spans: list[Span], base_spans: list[Span]
) -> list[Span]:
    if not predicted_spans or not base_spans:
        return predicted_spans
    kinds, starts, ends = map(np.array, zip(*base_spans))

    def is_new(kind: str, start: int, end: int) -> bool:
        return not np.any(
            (starts <= start) & (end <= ends)
            | (kinds == kind) & (starts < end) & (start < ends)
        )

    return [span for span in predicted_spans if is_new(*span)]


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span[1], (*BASE_KINDS, span[0]).index(span[0]))
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _to_span_array(spans) -> pa.Array:
    return pa.array(
        spans,
        pa.list_(
            pa.struct(
                [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
            )
        ),
    )
