"""License text and notice detection: winnowed fingerprints generate candidates, and banded alignment scores them."""

from deedbook.llm.licenses.scan import scan_licenses
from deedbook.llm.licenses.templates import CATEGORIES, TEMPLATES, Template

__all__ = ["CATEGORIES", "TEMPLATES", "Template", "scan_licenses"]
