"""Score and filter documents by quality using ordinal regression on hashed text features.

The features are a text's words and stems, plus the relative frequency of each word shape (``Aa,`` or
``A!!``) and of consecutive repeated words. Word features are binary, so an offensive word has the same weight
in a long text as in a short one. Spark hashes and selects features from a bounded sample of rated
documents, ``ordinal`` fits the model, and scoring is one pass over all documents without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    inline,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from txnrisk.functions.values import as_column, finite_or_null
from txnrisk.llm.arrays import offsets_to_row_indices, sorted_distinct
from txnrisk.llm.batches import map_slices, sanitize_text
from txnrisk.llm.ordinal import SparseMatrix, fit_cumulative_link, tail_probabilities
from txnrisk.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    CASE_SENSITIVE_TRANSLATION,
    hash_words,
    split_words,
)
from txnrisk.session import stored

JUNK, TOXIC, GOOD = range(3)

# Scale factor for relative frequency features. Binary word features have a value of 1.
SHARE_SCALE = 8.0
# Approximate a word's stem by its prefix, so that rare forms share a feature with common ones.
STEM_BYTES = 4

_WORD_SHAPE_TRANSLATION = re.sub(
    rb"[a-z\x80-\xFF]",
    b"a",
    re.sub(rb"[A-Z]", b"A", re.sub(rb"[0-9]", b"9", CASE_SENSITIVE_TRANSLATION)),
)
_FEATURE_BITS = 32
_REPEATED_WORD_FEATURE = 0


class QualityModel(NamedTuple):
    """A fitted model: sorted feature hashes, their ``weights``, and the ``thresholds`` between sorted ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to a grade: ``JUNK``, ``TOXIC`` (but well written), or ``GOOD``.

    The grade is null if a flag needed to determine it is null.
    """
    toxicity_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, GOOD)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_rated: int = 20_000,
    max_features: int = 4096,
    max_entries: int = 1_000_000,
    l1_penalty: float = 1.0,
) -> QualityModel:
    """Fit a model on the documents listed in ``ratings`` (``doc_id``, numeric ``grade``; higher is better).

    At most ``max_rated`` distinct texts are sampled by hash. The features most associated with the grade
    are selected, up to ``max_features`` features and ``max_entries`` non-zero entries in total. These
    limits bound the size of the training matrix on the driver.

    Ratings without an id or a finite grade are ignored, as are texts without words. Texts with multiple
    ratings, under one or more ids, are deduplicated to their lowest grade. If only one grade occurs, the
    model always predicts it. If there are none, it predicts null: see ``score_quality``.
    """
    sample = _sample_rated_features(documents, ratings, max_rated)
    labels = sample.select("key", "grade").toArrow().sort_by("key")
    grades, grade_indices = np.unique(labels["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.empty(0, np.int64), np.empty(0), np.empty(0), grades)

    entries = sample.select("key", "grade", inline(arrays_zip("features", "values")))
    features = _select_top_features(
        entries, grades[grade_indices], max_features, max_entries
    )
    matrix = _build_feature_matrix(entries, labels["key"].to_numpy(), features)
    weights, thresholds = fit_cumulative_link(
        matrix, len(features), grade_indices, l1_penalty
    )
    return QualityModel(
        features[weights != 0], weights[weights != 0], thresholds, grades
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Score each full ``text``, adding ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true if it is at least ``min_probability``.
    ``keep`` lists the input columns to return; the default is all except those replaced by output columns.

    Null, empty or blank texts get null scores and are not kept. A model fitted without ratings returns
    null scores and keeps all non-blank texts. Each input row produces one output row, including duplicates
    and rows with nulls. Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> list:
        matrix = extract_hashed_features(texts)
        indices = np.searchsorted(model.features, matrix.columns)
        in_model = np.append(model.features, -1)[indices] == matrix.columns
        scores = SparseMatrix(
            len(texts),
            matrix.rows[in_model],
            indices[in_model],
            matrix.values[in_model],
        ).times(model.weights)
        has_words = np.bincount(matrix.rows, minlength=len(texts)) > 0
        if not len(model.grades):
            return [
                pa.nulls(len(texts), pa.float64()),
                pa.nulls(len(texts), pa.float64()),
                has_words,
            ]
        tail_probs = tail_probabilities(scores, model.thresholds)
        expected_grade = (-np.diff(tail_probs) * model.grades).sum(axis=1)
        tail_probability = tail_probs[:, np.searchsorted(model.grades, min_grade)]
        score_columns = [
            pa.array(values, mask=~has_words)
            for values in (expected_grade, tail_probability)
        ]
        return [*score_columns, has_words & (tail_probability >= min_probability)]

    return map_slices(
        documents,
        score_batch,
        "expected_grade double, tail_probability double, kept boolean",
        keep,
    )


def select_by_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their columns unchanged."""
    packed = documents.select(
        "text", struct(*map(as_column, documents.columns)).alias("document")
    )
    return (
        score_quality(packed, model, min_grade, min_probability, ["document"])
        .where("kept")
        .select("document.*")
    )


def extract_hashed_features(texts: pa.Array) -> SparseMatrix:
    """Return a sparse matrix with one row per text and 32-bit feature hashes as columns, sorted by row."""
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    shapes = split_words(texts, _WORD_SHAPE_TRANSLATION)
    word_rows = offsets_to_row_indices(words.offsets)
    vocabulary = words.vocabulary.to_pylist()
    word_keys = _pack_row_feature_keys(word_rows, hash_words(vocabulary)[words.ids])
    # Pad stems and shapes with a space so that they don't collide with identically spelled words.
    stem_keys = _pack_row_feature_keys(
        word_rows,
        hash_words([word[:STEM_BYTES] + b" " for word in vocabulary])[words.ids],
    )
    binary_keys = sorted_distinct(np.concatenate([word_keys, stem_keys]))

    short_shapes = [
        b" " + re.sub(rb"([aA9])\1+", rb"\1", shape)
        for shape in shapes.vocabulary.to_pylist()
    ]
    repeat_keys = _pack_row_feature_keys(
        word_rows[1:][word_keys[1:] == word_keys[:-1]],
        np.uint64(_REPEATED_WORD_FEATURE),
    )
    freq_keys = np.concatenate(
        [
            _pack_row_feature_keys(
                offsets_to_row_indices(shapes.offsets),
                hash_words(short_shapes)[shapes.ids],
            ),
            repeat_keys,
        ]
    )
    freq_keys, counts = np.unique(freq_keys, return_counts=True)
    # Smooth with a pseudocount of ten words to keep relative frequencies small in very short texts.
    n_words = np.maximum(np.diff(words.offsets), np.diff(shapes.offsets)) + 10

    keys = np.concatenate([binary_keys, freq_keys])
    values = np.concatenate(
        [
            np.ones(len(binary_keys)),
            SHARE_SCALE * counts / n_words[freq_keys >> _FEATURE_BITS],
        ]
    )
    order = np.argsort(keys, kind="stable")
    return SparseMatrix(
        len(texts),
        *np.divmod(keys[order], 1 << _FEATURE_BITS),
        values[order].astype(np.float32),
    )


def _pack_row_feature_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return rows << _FEATURE_BITS | (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(
        np.int64
    )


def _sample_rated_features(
    documents: DataFrame, ratings: DataFrame, max_rated: int
) -> DataFrame:
    """Sample rated texts and return the ``key``, ``grade``, ``features`` and feature ``values`` of each."""
    texts = documents.select("doc_id", xxhash64(sanitize_text()).alias("key"), "text")
    doc_grades = (
        ratings.groupBy("doc_id")
        .agg(F.min(finite_or_null(col("grade").cast("double"))).alias("grade"))
        .dropna()
    )
    text_grades = (
        texts.join(doc_grades, "doc_id")
        .groupBy("key")
        .agg(F.min("grade").alias("grade"))
    )
    sample = texts.join(
        broadcast(text_grades.orderBy("key").limit(max_rated)), "key"
    ).dropDuplicates(["key"])

    def extract_feature_lists(batch: pa.Array) -> list[pa.Array]:
        matrix = extract_hashed_features(batch)
        offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1))
        return [
            pa.ListArray.from_arrays(offsets, entries)
            for entries in (matrix.columns, matrix.values)
        ]

    hashed = map_slices(
        sample,
        extract_feature_lists,
        "features array<long>, values array<float>",
        ["key", "grade"],
    )
    return stored(hashed.where(size("features") > 0), "rated-features")


def _select_top_features(
    entries: DataFrame, grades: np.ndarray, max_features: int, max_entries: int
) -> np.ndarray:
    """Return the sorted hashes of the features with the largest effect on the grade.

    Features must occur in at least three texts, and are ranked by effect size minus two standard errors.
    Significance alone would favour frequent words, which fill the matrix but have negligible effects.
    """
    trend = F.sum(col("values") * (col("grade") - float(grades.mean()))) / float(
        grades.std()
    )
    z_score = F.abs(trend) / sqrt(F.sum(col("values") * col("values")))
    # Round so that floating-point summation order doesn't affect tie-breaking.
    effect_size = F.round((z_score - 2) / sqrt(count("*")), 6)
    feature_stats = entries.groupBy("features").agg(
        effect_size.alias("shift"), count("*").alias("n_texts")
    )
    top_features = (
        feature_stats.where("n_texts >= 3")
        .orderBy(desc("shift"), "features")
        .limit(max_features)
        .toArrow()
    )
    return np.sort(
        top_features["features"].to_numpy()[
            np.cumsum(top_features["n_texts"].to_numpy()) <= max_entries
        ]
    )


def _build_feature_matrix(
    entries: DataFrame, keys: np.ndarray, features: np.ndarray
) -> SparseMatrix:
    """Collect the sample's selected features into a sparse matrix.

    Spark indexes, groups and sorts the entries, so each takes only 8 bytes to send to the driver.
    """
    columns = np.arange(len(features), dtype=np.int32)
    feature_index = entries.sparkSession.createDataFrame(
        pa.table({"features": features, "column": columns})
    )
    entry = struct("column", "values")
    grouped = (
        entries.join(broadcast(feature_index), "features")
        .groupBy("key")
        .agg(sort_array(collect_list(entry)))
    )
    matched_keys, entry_lists = (
        column.combine_chunks() for column in grouped.toArrow().sort_by("key").columns
    )
    rows = np.repeat(
        np.searchsorted(keys, matched_keys.to_numpy()),
        entry_lists.value_lengths().to_numpy(),
    )
    return SparseMatrix(
        len(keys),
        rows,
        *(field.to_numpy() for field in entry_lists.flatten().flatten()),
    )
