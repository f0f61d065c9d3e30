"""Similarity and partitioning settings for the Jaccard self-join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column


@dataclass(frozen=True)
class Similarity:
    """Match criteria: ``words`` is the shingle size and ``percent`` the minimum Jaccard similarity for a link."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    def links[T: (np.ndarray, Column)](self, overlap: T, size_a: T, size_b: T) -> T:
        """Return whether two sets with the given sizes and overlap meet the similarity threshold."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)

    def could_link(self, max_overlap: Column, size: Column) -> Column:
        """Return whether a set could meet the threshold by sharing ``max_overlap`` of its ``size`` shingles."""
        return 100 * max_overlap >= self.percent * size


@dataclass(frozen=True)
class Layout:
    """Partitioning and skew tuning parameters. None of them affects the result."""

    task_shingles: int = 2_000_000
    """Number of shingles a task sorts at a time."""
    rare_holders: int = 16
    """Maximum number of distinct sets a rare shingle occurs in. Only rare shingles produce per-pair rows."""
    block_sets: int = 512
    """Target number of sets on each side of a tile."""
    block_runs: int = 500_000
    """Target number of runs on each side of a tile."""
    fragment_runs: int = 2_048
    """Number of runs per fragment of a tile."""
    probe_every: int = 256
    """Sample one in this many documents to detect hot shingles, which are too frequent to send to a single task."""
    hot_probes: int = 16
    """Minimum number of sampled documents a shingle must occur in to be considered hot."""
    max_hot: int = 1_000_000
    """Maximum number of hot shingles sent to tasks, most frequent first. The rest are partitioned normally."""
