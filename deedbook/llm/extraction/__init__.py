"""Main text extraction from web pages using per-host wrapper induction."""

from deedbook.llm.extraction.wrappers import extract_main_text, induce_wrappers

__all__ = ["extract_main_text", "induce_wrappers"]
