"""PII detection and redaction, using only built-in Spark functions on the executors."""

from deedbook.llm.pii.candidates import BASE_KINDS
from deedbook.llm.pii.detection import find_personal_data, redact_personal_data
from deedbook.llm.pii.training import SpanModel, default_model, fit_span_model

__all__ = [
    "BASE_KINDS",
    "SpanModel",
    "default_model",
    "find_personal_data",
    "fit_span_model",
    "redact_personal_data",
]
