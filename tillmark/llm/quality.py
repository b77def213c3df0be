"""Quality classifier that predicts grades by ordinal regression on hashed text features.

A single weight vector scores each text, and ordered thresholds convert the score into the
probability of reaching each grade. Features are word presence and word shape frequencies. Word
shapes capture all-caps text, markup and repetition regardless of language.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    size,
    struct,
    tanh,
    when,
    xxhash64,
)

from tillmark.llm.expressions import text_bytes
from tillmark.llm.frames import select_with_doc_id, join_on_doc_id
from tillmark.llm.ordinal import SparseRows, fit_cumulative_link, chi_squared_scales
from tillmark.llm.words import Words, splitmix64_mix, iter_text_batches
from tillmark.llm.workers import release_memory, with_memory_cleanup
from tillmark.workspace import materialize_table

_HASH_BITS = 18
_NUM_FEATURES = 1 << _HASH_BITS
_EXAMPLES_SCHEMA = "draw long, grade long, columns array<int>, values array<float>"
_MODEL_SCHEMA = "grades array<long>, thresholds array<double>, weights array<double>, converged boolean"

# Maps a byte to its character class: a, A or 0 for letters and digits, itself for punctuation.
_CLASS_OF_BYTE = np.where(np.arange(256) < 128, np.arange(256), ord("a"))
for _members in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _CLASS_OF_BYTE[list(_members.encode())] = ord(_members[0])


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Ordinal model with ascending `grades`, score thresholds between them, and feature weights."""

    grades: list[int]
    thresholds: list[float]
    weights: np.ndarray
    converged: bool = True

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table."""
        row = (self.grades, self.thresholds, self.weights.tolist(), self.converged)
        spark.createDataFrame([row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        [row] = spark.read.parquet(path).collect()
        return cls(row.grades, row.thresholds, np.array(row.weights), row.converged)


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_features: int = 5_000_000,
    penalty: float = 0.3,
) -> QualityModel:
    """Train a model on the `documents` (doc_id, text) that have `ratings` (doc_id, grade).

    Samples up to `max_examples` full texts by document ID hash, or fewer if their total feature
    count exceeds `max_features`. Null grades and texts without words are ignored, and a document
    with multiple ratings uses its lowest grade. With only one distinct grade, the model always
    predicts that grade; with none, it predicts null.
    """
    texts = select_with_doc_id(documents, text_bytes())
    valid_ratings = select_with_doc_id(ratings, col("grade").cast("long")).dropna()
    min_grades = valid_ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    rated = min_grades.join(texts, "doc_id", "semi")
    sampled = (
        rated.withColumn("draw", xxhash64("doc_id")).orderBy("draw").limit(max_examples)
    )
    examples = join_on_doc_id(texts, sampled, "inner").mapInArrow(
        _to_training_examples, _EXAMPLES_SCHEMA
    )
    examples = examples.where(size("columns") > 0).groupBy("draw", "grade")
    examples = examples.agg(F.max(struct("columns", "values")).alias("text"))
    materialized = materialize_table(examples.select("draw", "grade", "text.*"))
    sample = _collect_within_budget(materialized, max_features)

    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades.tolist(), [], np.zeros(_NUM_FEATURES))
    rows = np.repeat(
        np.arange(len(sample), dtype=np.int32), pc.list_value_length(sample["values"])
    )
    columns, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")
    )
    features = SparseRows(len(sample), rows, columns, values)
    scales = chi_squared_scales(features, levels, _NUM_FEATURES)
    scaled = features._replace(values=values * scales.astype(np.float32)[columns])
    weights, thresholds, converged = fit_cumulative_link(
        scaled, levels, _NUM_FEATURES, penalty
    )
    return QualityModel(
        grades.tolist(), thresholds.tolist(), weights * scales, converged
    )


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score and grade the full text of each row in `documents` (doc_id, text) without a shuffle.

    Returns `doc_id`, `score`, `grade` (the median), `expected_grade`, `tail_probability`
    (P(grade >= `min_grade`)) and `kept` (whether that probability is at least `min_probability`).

    Null texts and texts without words get null predictions and are not kept. A model without grades
    keeps all remaining texts. Null and duplicate IDs are preserved, extra columns are ignored, and
    empty input produces empty output.
    """
    score = col("score")
    median = lit(None)
    expected = lit(None)
    if model.grades:
        median = expected = when(score.isNotNull(), model.grades[0])
    for (lower, higher), threshold in zip(pairwise(model.grades), model.thresholds):
        median += (higher - lower) * (score >= threshold).cast("int")
        expected += (higher - lower) * _probability_above(score, threshold)
    return documents.select("doc_id", _score(model).alias("score")).select(
        "doc_id",
        "score",
        median.cast("long").alias("grade"),
        expected.cast("double").alias("expected_grade"),
        _tail_probability(model, score, min_grade).alias("tail_probability"),
        _is_kept(model, score, min_grade, min_probability).alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows `grade_documents` keeps, preserving all columns and avoiding a shuffle."""
    return documents.where(_is_kept(model, _score(model), min_grade, min_probability))


def text_features(texts: Sequence[bytes]) -> SparseRows:
    """Build two L2-normalized hashed feature blocks: word presence and sqrt shape frequencies."""
    words = Words(texts)
    text_indices = words.owners()
    hashes = words.hashes()

    def count_features(
        feature_hashes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = (feature_hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
        flat_indices, counts = np.unique(
            text_indices << _HASH_BITS | columns, return_counts=True
        )
        return flat_indices >> _HASH_BITS, flat_indices & (_NUM_FEATURES - 1), counts

    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    shapes = 2 * np.minimum((words.ends - words.starts) // 4, 5) + is_repeat
    for offsets in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _CLASS_OF_BYTE[words.data[offsets]]

    word_rows, word_columns, _ = count_features(hashes)
    shape_rows, shape_columns, counts = count_features(
        splitmix64_mix(shapes.astype(np.uint64))
    )
    frequencies = [
        1 / np.bincount(word_rows)[word_rows],
        counts / words.counts[shape_rows],
    ]
    return SparseRows(
        len(texts),
        np.concatenate([word_rows, shape_rows]),
        np.concatenate([word_columns, shape_columns]),
        np.sqrt(np.concatenate(frequencies)),
    )


@with_memory_cleanup
def _to_training_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            features = text_features(texts)
            order = np.argsort(features.rows, kind="stable")
            offsets = np.searchsorted(
                features.rows[order], range(len(texts) + 1)
            ).astype(np.int32)
            columns = pa.ListArray.from_arrays(
                offsets, features.columns[order].astype(np.int32)
            )
            values = pa.ListArray.from_arrays(
                offsets, features.values[order].astype(np.float32)
            )
            keys = batch.select(["draw", "grade"])[rows]
            yield keys.append_column("columns", columns).append_column("values", values)


def _collect_within_budget(examples: DataFrame, max_features: int) -> pa.Table:
    """Collect `examples` in `draw` order, up to a total of `max_features` features."""
    sizes = (
        examples.select("draw", size("columns").alias("size")).toArrow().sort_by("draw")
    )
    sample_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"], dtype=np.int64) <= max_features
    ]
    within_budget = (
        col("draw") <= int(sample_keys[-1]) if len(sample_keys) else lit(False)
    )
    return examples.where(within_budget).toArrow().sort_by("draw")


def _score(model: QualityModel) -> Column:
    weights = model.weights.astype(np.float32)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = [pa.array([], pa.float64())]
        for _, batch in iter_text_batches(texts):
            features = text_features(batch)
            is_empty = np.bincount(features.rows, minlength=len(batch)) == 0
            scores.append(pa.array(features.times(weights), mask=is_empty))
        release_memory()
        return pa.concat_arrays(scores)

    return quality_score(text_bytes())


def _probability_above(score: Column, threshold: float) -> Column:
    return (1 + tanh((score - threshold) / 2)) / 2


def _tail_probability(model: QualityModel, score: Column, min_grade: int) -> Column:
    if not model.grades:
        return lit(None).cast("double")
    cutpoints = [-np.inf, *model.thresholds, np.inf]
    return _probability_above(
        score, cutpoints[sum(grade < min_grade for grade in model.grades)]
    )


def _is_kept(
    model: QualityModel, score: Column, min_grade: int, min_probability: float
) -> Column:
    meets_threshold = _tail_probability(model, score, min_grade) >= min_probability
    return coalesce(meets_threshold, score.isNotNull())
