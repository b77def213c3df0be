"""PII detection and redaction using only Spark expressions, with no shuffle.

High-recall patterns generate candidate spans, which may overlap. Boosted trees score each candidate
on its format and context, and the calibrated probability is compared with a per-kind threshold.
Four kinds with a strict format are always redacted, regardless of the model.
"""

from tillmark.llm.pii.detection import find_personal_data
from tillmark.llm.pii.examples import synthetic_examples
from tillmark.llm.pii.model import SpanModel, fit_span_model

__all__ = ["SpanModel", "find_personal_data", "fit_span_model", "synthetic_examples"]
