"""Segment rule tuning that widens score bounds so fewer customers fall into the catch-all.

Rules depend only on the three RFM scores, so Spark first aggregates customers into 125 score cells.
The search over those cells is exhaustive, so it finds the optimal rule set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.operators.customer_reports import rfm_cell_grid
from tillmark.rules import (
    CATCH_ALL,
    SCORE_CELLS,
    SCORE_COLUMNS,
    STANDARD_RULES,
    MAX_SCORE,
    SegmentRule,
    cell_labels,
)
from tillmark.schemas import BIGINT, DOUBLE, INT, TEXT, struct

_BOUND_COLUMNS = [f"{axis}_{end}" for axis in "rfm" for end in ("min", "max")]
_PROFILE_FIELDS = {
    "customers": BIGINT,
    "churn_rate_pct": DOUBLE,
    "avg_monetary": DOUBLE,
}
_REPORT_SCHEMA = struct(
    rule_rank=INT,
    segment=TEXT,
    **dict.fromkeys(_BOUND_COLUMNS, INT),
    **{
        f"{name}_{suffix}": dtype
        for name, dtype in _PROFILE_FIELDS.items()
        for suffix in ("before", "after")
    },
)

Rules = tuple[SegmentRule, ...]


@dataclass(frozen=True)
class Guardrails:
    """Limits on how far a segment's membership, churn rate and spend may drift during tuning."""

    min_kept_share: float = 0.9
    max_churn_shift_pct: float = 5.0
    max_spend_shift: float = 0.25


DEFAULT_GUARDRAILS = Guardrails()


class _CellMetrics:
    """Customer metrics per RFM score cell. Methods take a boolean mask that selects cells."""

    def __init__(self, master: DataFrame) -> None:
        grid = (
            rfm_cell_grid(master)
            .toArrow()
            .sort_by([(score, "ascending") for score in SCORE_COLUMNS])
        )
        self._customers, self._churned, self._revenue = (
            grid[name].to_numpy()
            for name in ("customers", "churned_customers", "revenue")
        )

    def count(self, mask: np.ndarray) -> int:
        return int(self._customers[mask].sum())

    def profile(self, mask: np.ndarray) -> tuple[int, float | None, float | None]:
        """Return the customer count, churn rate and average spend of the selected cells."""
        if not (count := self.count(mask)):
            return 0, None, None
        return (
            count,
            100 * self._churned[mask].sum() / count,
            self._revenue[mask].sum() / count,
        )

    def keeps_meaning(
        self, old_mask: np.ndarray, new_mask: np.ndarray, guardrails: Guardrails
    ) -> bool:
        """Return whether a segment stays within the guardrails when its cells change."""
        count, churn, spend = self.profile(old_mask)
        new_count, new_churn, new_spend = self.profile(new_mask)
        if not count or not new_count:
            return count == new_count
        return (
            self.count(old_mask & new_mask) >= guardrails.min_kept_share * count
            and abs(new_churn - churn) <= guardrails.max_churn_shift_pct
            and abs(new_spend - spend) <= guardrails.max_spend_shift * spend
        )


def generate_widened_rules(rule: SegmentRule) -> Iterator[tuple[int, SegmentRule]]:
    """Yield (number of changed bounds, rule) for every subset of bounds widened by one score."""
    widened_bounds = {
        bound: getattr(rule, bound) + (1 if "max" in bound else -1)
        for bound in _BOUND_COLUMNS
    }
    valid_changes = [
        (bound, value)
        for bound, value in widened_bounds.items()
        if 1 <= value <= MAX_SCORE
    ]
    for count in range(len(valid_changes) + 1):
        for changes in combinations(valid_changes, count):
            yield count, replace(rule, **dict(changes))


def _find_best_rules(
    metrics: _CellMetrics, base_rules: Rules, guardrails: Guardrails
) -> Rules:
    """Find the widened rules that minimise catch-all customers, breaking ties by fewest changes.

    This uses dynamic programming over the rules in order. Later rules depend only on which cells
    are assigned and which belong to labels that appear again, so prefixes with the same state are
    merged.
    """
    base_labels = np.array(cell_labels(base_rules), object)
    finalized = object()
    states: dict[tuple, tuple[int, Rules]] = {(None,) * len(SCORE_CELLS): (0, ())}
    for i, base_rule in enumerate(base_rules):
        is_last_for_label = base_rule.label not in [
            CATCH_ALL,
            *(rule.label for rule in base_rules[i + 1 :]),
        ]
        previous_states, states = states, {}
        for num_changes, rule in generate_widened_rules(base_rule):
            matches = np.array([rule.matches(*cell) for cell in SCORE_CELLS])
            for state, (prefix_changes, prefix_rules) in previous_states.items():
                labels = np.array(state, object)
                labels[matches & np.equal(labels, None)] = rule.label
                if is_last_for_label:
                    if not metrics.keeps_meaning(
                        base_labels == rule.label, labels == rule.label, guardrails
                    ):
                        continue
                    labels[labels == rule.label] = finalized
                if (
                    prefix_changes + num_changes
                    < states.get(tuple(labels), (np.inf,))[0]
                ):
                    states[tuple(labels)] = prefix_changes + num_changes, (
                        *prefix_rules,
                        rule,
                    )

    def compute_cost(candidate: tuple[int, Rules]) -> tuple[int, int]:
        return (
            metrics.count(np.array(cell_labels(candidate[1])) == CATCH_ALL),
            candidate[0],
        )

    return min(states.values(), key=compute_cost)[1]


def tune_segment_rules(
    master: DataFrame,
    rules: Sequence[SegmentRule] = STANDARD_RULES,
    guardrails: Guardrails = DEFAULT_GUARDRAILS,
) -> DataFrame:
    """Return one row per segment with its tuned bounds and size, churn and spend before and after.

    Each bound changes by at most one score. The catch-all segment is last and has null bounds.
    """
    metrics = _CellMetrics(master)
    tuned_rules = _find_best_rules(metrics, tuple(rules), guardrails)
    labels_by_suffix = {
        "before": np.array(cell_labels(rules)),
        "after": np.array(cell_labels(tuned_rules)),
    }
    rows = [
        *({"segment": rule.label, **asdict(rule)} for rule in tuned_rules),
        {"segment": CATCH_ALL},
    ]
    for rank, row in enumerate(rows, start=1):
        row["rule_rank"] = rank
        for suffix, labels in labels_by_suffix.items():
            profile = metrics.profile(labels == row["segment"])
            row |= {
                f"{name}_{suffix}": value
                for name, value in zip(_PROFILE_FIELDS, profile)
            }
    report = pa.table(
        {name: [row.get(name) for row in rows] for name in _REPORT_SCHEMA.names}
    )
    return master.sparkSession.createDataFrame(report, _REPORT_SCHEMA)
