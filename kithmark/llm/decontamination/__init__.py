"""Benchmark decontamination: retrieve test items for every training passage by BM25, then verify the overlap."""

from kithmark.llm.decontamination.index import Search, split_questions
from kithmark.llm.decontamination.search import drop_contaminated, find_contamination

__all__ = ["Search", "drop_contaminated", "find_contamination", "split_questions"]
