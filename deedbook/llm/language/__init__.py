"""Nearest-centroid language identification, with multiple centroids per language."""

from deedbook.llm.language.model import UNDETERMINED, LanguageModel, identify_language
from deedbook.llm.language.training import fit_language_model

__all__ = ["UNDETERMINED", "LanguageModel", "fit_language_model", "identify_language"]
