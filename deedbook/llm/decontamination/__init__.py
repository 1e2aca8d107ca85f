"""Detection of verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval."""

from deedbook.llm.decontamination.leaks import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from deedbook.llm.decontamination.search import Search

__all__ = ["Search", "contamination_report", "drop_contaminated", "find_leaks"]
