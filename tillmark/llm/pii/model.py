"""Train, calibrate and tune thresholds for the boosted trees that score candidate PII spans."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    exp,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from tillmark.llm.boosting import BoostedTrees, fit_boosted_trees, fit_calibration
from tillmark.llm.ordinal import sigmoid
from tillmark.llm.pii.features import span_features
from tillmark.llm.pii.generators import (
    KINDS,
    LOOSE_GENERATORS,
    find_candidate_spans,
    with_context,
)

_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self, span: Column) -> Column:
        """Return the calibrated probability that a candidate span is PII."""
        logit = self.slope * self.trees.margin(span_features(span)) + self.intercept
        return 1 / (1 + exp(-logit))

    def to_json(self) -> str:
        """Serialize the model to a JSON string."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "SpanModel":
        """Deserialize a model from the output of `to_json`."""
        fields = json.loads(text)
        return cls(**{**fields, "trees": BoostedTrees(**fields["trees"])})


def fit_span_model(
    examples: DataFrame, max_candidates: int = 20_000, miss_cost: float = 2.0
) -> SpanModel:
    """Train on `examples`, each with a `text` and all of its PII `spans` (kind, start, end).

    A candidate is positive if its intersection over union (IoU) with a labelled span of the same
    kind is at least 0.5. Up to `max_candidates` candidates are sampled by text hash. Candidates
    from a quarter of the texts are held out to calibrate the probabilities and select the
    minimum-cost threshold per kind, where a false negative costs `miss_cost` false positives.

    Null texts and spans are treated as empty. Raises `ValueError` unless the sample contains both
    positive and negative candidates.
    """

    def matches_candidate(span: Column) -> Column:
        overlap = least(span["end"], "proposal.end") - greatest(
            span["start"], "proposal.start"
        )
        union = greatest(span["end"], "proposal.end") - least(
            span["start"], "proposal.start"
        )
        return (span["kind"] == lit(KINDS)[col("proposal.kind")]) & (
            2 * overlap >= union
        )

    text = col("text")
    candidate = explode(
        with_context(text, find_candidate_spans(text, LOOSE_GENERATORS))
    ).alias("proposal")
    candidates = examples.select(xxhash64("text").alias("draw"), "spans", candidate)
    labelled = candidates.select(
        "draw",
        "proposal.kind",
        coalesce(exists("spans", matches_candidate), lit(False)),
        span_features(col("proposal")).alias("features"),
    )
    sample = labelled.orderBy("draw", "features").take(max_candidates)
    if len({row[2] for row in sample}) < 2:
        raise ValueError("the examples must give both right and wrong proposals")
    text_hashes, kinds, labels, features = map(np.array, zip(*sample))

    holdout = text_hashes % _HOLDOUT_MODULUS == 0
    trees = fit_boosted_trees(features[~holdout], labels[~holdout])
    margins = trees.margins(features[holdout])
    kinds = kinds[holdout]
    labels = labels[holdout]
    slope, intercept = fit_calibration(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {}
    for generator in LOOSE_GENERATORS:
        mask = kinds == KINDS.index(generator.kind)
        thresholds[generator.kind] = find_min_cost_threshold(
            probs[mask], labels[mask], miss_cost
        )
    return SpanModel(trees, slope, intercept, thresholds)


def find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by proximity to the Bayes-optimal one."""
    bayes_threshold = 1 / (1 + miss_cost)

    def compute_cost(threshold: float) -> tuple[float, float]:
        predictions = probs >= threshold
        error_cost = miss_cost * np.sum(labels & ~predictions) + np.sum(
            predictions & ~labels
        )
        return error_cost, abs(threshold - bayes_threshold)

    return min(
        [bayes_threshold, *(percent / 100 for percent in range(1, 100))],
        key=compute_cost,
    )
