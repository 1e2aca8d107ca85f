"""Secret detection: regexes generate candidates, and a character-level network classifies each in context."""

from deedbook.llm.secrets.candidates import BASE_KINDS
from deedbook.llm.secrets.scan import find_secrets, redact_secrets, unlabelled_findings
from deedbook.llm.secrets.training import SecretModel, default_model, fit_secret_model

__all__ = [
    "BASE_KINDS",
    "SecretModel",
    "default_model",
    "find_secrets",
    "fit_secret_model",
    "redact_secrets",
    "unlabelled_findings",
]
