"""Threshold retrieval using block-max WAND (Ding and Suel, 2011)."""

import numpy as np

from kithmark.llm.words import runs


class BlockMaxIndex:
    """Inverted index with posting lists sorted by unit, storing the maximum impact per list and per block.

    A unit's score for a query is the sum of its impacts for the query terms. Impacts are integers so that
    upper bounds and scores can be compared exactly.
    """

    def __init__(
        self,
        terms: np.ndarray,
        units: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ) -> None:
        """Build the index from one or more postings, each a 64-bit term, a zero-based unit ID and an impact."""
        order = np.lexsort((units, terms))
        self._units = units[order]
        self._impacts = impacts[order]
        self._unit_count = int(units.max()) + 1
        self._firsts, lengths = runs(terms[order])
        self._terms, self._ends = terms[order][self._firsts], self._firsts + lengths
        self._term_maxima = np.maximum.reduceat(self._impacts, self._firsts)
        list_ids = np.repeat(np.arange(len(lengths)), lengths)
        self._keys = list_ids * self._unit_count + self._units

        block_starts = np.flatnonzero(
            (np.arange(len(list_ids)) - self._firsts[list_ids]) % block_size == 0
        )
        last = np.append(block_starts[1:], len(list_ids)) - 1
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._block_reach = np.where(
            last + 1 == self._ends[list_ids[last]],
            self._unit_count - 1,
            self._units[last],
        )
        self._block_keys = list_ids[block_starts] * self._unit_count + self._block_reach

        bits = len(self._terms).bit_length() + 3
        self._sieve_shift = np.uint64(64 - bits)
        self._sieve = np.zeros(2**bits, bool)
        self._sieve[self._terms >> self._sieve_shift] = True

    def find_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the given terms that are in the index, and their posting list IDs."""
        positions = np.flatnonzero(self._sieve[terms >> self._sieve_shift])
        list_ids = np.minimum(
            np.searchsorted(self._terms, terms[positions]), len(self._terms) - 1
        )
        is_indexed = self._terms[list_ids] == terms[positions]
        return positions[is_indexed], list_ids[is_indexed]

    def scores(self, list_ids: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Score ``units`` against one query, given as distinct posting list IDs, without applying a threshold."""
        keys = list_ids * self._unit_count + units[:, None]
        positions = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return (self._impacts[positions] * (self._keys[positions] == keys)).sum(axis=1)

    def retrieve(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a (query, unit, score) row for every score at or above the threshold.

        ``query_ids`` and ``list_ids`` give the distinct terms of a batch of queries. Each query term has its own
        cursor, and all queries advance in lockstep.
        """
        results = [np.empty((0, 3), np.int64)]
        cursors = self._firsts[list_ids]
        while len(cursors):
            order = np.argsort(
                query_ids * self._unit_count + self._units[cursors], kind="stable"
            )
            query_ids = query_ids[order]
            list_ids = list_ids[order]
            cursors = cursors[order]
            starts, lengths = runs(query_ids)
            units = self._units[cursors]
            pivots = self._pivots(list_ids, units, starts, lengths, threshold)
            cursor_pivots = np.repeat(pivots, lengths)
            leading = np.flatnonzero(
                (units <= cursor_pivots) & (cursor_pivots < self._unit_count)
            )
            groups = np.repeat(np.arange(len(starts)), lengths)[leading]

            blocks = np.searchsorted(
                self._block_keys,
                list_ids[leading] * self._unit_count + cursor_pivots[leading],
            )
            is_candidate = (
                np.bincount(groups, self._block_maxima[blocks], len(starts))
                >= threshold
            )
            is_aligned = is_candidate & (units[starts] == pivots)
            scored = is_aligned[groups]
            scores = np.bincount(
                groups[scored], self._impacts[cursors[leading[scored]]], len(starts)
            ).astype(np.int64)
            results.append(
                np.column_stack([query_ids[starts], pivots, scores])[
                    scores >= threshold
                ]
            )

            # If the block-max bound is below the threshold, no unit can match until a block ends or another list joins.
            skip_targets = np.minimum.reduceat(
                np.where(units > cursor_pivots, units, self._unit_count), starts
            )
            np.minimum.at(skip_targets, groups, self._block_reach[blocks] + 1)
            targets = np.where(is_candidate, pivots + is_aligned, skip_targets)
            cursors[leading] = np.searchsorted(
                self._keys, list_ids[leading] * self._unit_count + targets[groups]
            )
            is_active = (cursor_pivots < self._unit_count) & (
                cursors < self._ends[list_ids]
            )
            query_ids = query_ids[is_active]
            list_ids = list_ids[is_active]
            cursors = cursors[is_active]
        return np.concatenate(results)

    def _pivots(
        self,
        list_ids: np.ndarray,
        units: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return each query's first unit whose summed list maxima reach the threshold, or the unit count if none."""
        upper_bounds = self._term_maxima[list_ids]
        cumulative_bounds = np.cumsum(upper_bounds)
        pivot_idx = np.searchsorted(
            cumulative_bounds,
            cumulative_bounds[starts] - upper_bounds[starts] + threshold,
        )
        return np.where(
            pivot_idx < starts + lengths,
            units.take(pivot_idx, mode="clip"),
            self._unit_count,
        )
