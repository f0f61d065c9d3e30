"""Exact Jaccard self-join on word shingles using vertical partitioning (based on Rong et al., 2017).

1. Documents with identical shingle sets are deduplicated to one representative.
2. Shingles are ordered globally, rare before common. Shingles that occur in exactly the same documents are
   adjacent in this order and are shuffled as a single weighted *run*.
3. The order is partitioned into fragments. Partial overlaps are computed independently per fragment and summed per
   pair, so texts are never compared directly.
4. Documents that could match on common shingles alone may form very large groups. Their overlaps are computed and
   summed in tiles, which return link counts and a spanning forest instead of pairs.
"""

from kithmark.llm.jaccard.join import drop_near_duplicates, near_duplicate_classes
from kithmark.llm.jaccard.settings import Layout, Similarity

__all__ = ["Layout", "Similarity", "drop_near_duplicates", "near_duplicate_classes"]
