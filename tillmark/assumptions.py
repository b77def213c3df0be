"""Business assumptions for segmentation, customer lifetime value (CLV) and churn."""

from dataclasses import dataclass

from tillmark.rules import STANDARD_RULES, SegmentRule

DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class Assumptions:
    """Business parameters used to assign segments, estimate CLV and flag churn.

    Attributes:
        churn_days: Inactivity threshold. A customer inactive for longer than this has churned.
        lifespan_months: Expected customer lifespan.
        floor_days: Minimum tenure used to calculate the purchase rate. Without it, two
            orders on consecutive days would extrapolate to sixty orders a month.
        segment_rules: Ordered rules mapping scores to segments. The first match applies.
    """

    churn_days: int = 90
    lifespan_months: int = 12
    floor_days: int = 30
    segment_rules: tuple[SegmentRule, ...] = STANDARD_RULES

    def __post_init__(self) -> None:
        if self.churn_days < 0:
            raise ValueError("churn_days must not be negative")
        if self.lifespan_months < 1 or self.floor_days < 1:
            raise ValueError("lifespan_months and floor_days must be at least 1")


DEFAULT_ASSUMPTIONS = Assumptions()
