"""Customer segmentation, lifetime value and churn from raw invoice lines, on Apache Spark."""

from tillmark.assumptions import Assumptions
from tillmark.session import build_session

__all__ = ["Assumptions", "build_session"]
