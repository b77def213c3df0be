"""Rules that map recency, frequency and monetary scores to business segments."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

MAX_SCORE = 5
SCORE_COLUMNS = ("r_score", "f_score", "m_score")
CATCH_ALL = "Others"

# Every combination of the three scores, in ascending order.
SCORE_CELLS = tuple(product(range(1, MAX_SCORE + 1), repeat=len(SCORE_COLUMNS)))


@dataclass(frozen=True)
class SegmentRule:
    """A segment label and its inclusive RFM score bounds."""

    label: str
    r_min: int = 1
    r_max: int = MAX_SCORE
    f_min: int = 1
    f_max: int = MAX_SCORE
    m_min: int = 1
    m_max: int = MAX_SCORE

    def matches(self, r: int, f: int, m: int) -> bool:
        """Return whether all three scores are within the rule's bounds."""
        return (
            self.r_min <= r <= self.r_max
            and self.f_min <= f <= self.f_max
            and self.m_min <= m <= self.m_max
        )


# Standard segments and their score bounds. Rules overlap; the first match takes precedence.
STANDARD_RULES = (
    SegmentRule("Champions", r_min=4, f_min=4, m_min=4),
    SegmentRule("Loyal Customers", r_min=3, f_min=3, m_min=3),
    SegmentRule("New Customers", r_min=4, f_max=2),
    SegmentRule("Potential Loyalist", r_min=3, f_max=2, m_max=2),
    SegmentRule("At Risk", r_max=2, f_min=4, m_min=4),
    SegmentRule("Cant Lose Them", r_max=2, f_min=3),
    SegmentRule("Hibernating", r_max=2, f_max=2, m_max=2),
    SegmentRule("Lost", r_max=1, f_max=1),
)
SEGMENTS = (*(rule.label for rule in STANDARD_RULES), CATCH_ALL)


def cell_labels(rules: Sequence[SegmentRule]) -> list[str]:
    """Return the first matching rule's label, or `CATCH_ALL`, for each cell in `SCORE_CELLS`."""
    return [
        next((rule.label for rule in rules if rule.matches(*cell)), CATCH_ALL)
        for cell in SCORE_CELLS
    ]
