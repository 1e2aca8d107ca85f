"""Exact similarity self-join of texts, using Jaccard similarity over word n-grams."""

from deedbook.llm.jaccard.join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from deedbook.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "similar_pairs", "similarity_classes"]
