"""Query the index with every passage of the corpus and verify the retrieved candidates."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema

from kithmark.functions.names import unique_column_name
from kithmark.llm.batches import map_batches, apply_batch_udf
from kithmark.llm.decontamination.index import (
    FULL_SCORE,
    Search,
    IndexShard,
    build_shards,
    get_item_part_hashes,
)
from kithmark.llm.words import (
    TokenizedTexts,
    distinct_pairs,
    ngram_hashes,
    concat_ranges,
    split_at_punctuation,
)
from kithmark.plans.partitioning import skew_aware_join
from kithmark.plans.scratch import save

_LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, leaked string, score double, question_overlap double, answer_overlap double, "
    "start bigint, end bigint"
)


class _WordOverlap(NamedTuple):
    """Matched word counts per item part, first and last matching word positions, and whether a signature matched."""

    counts: list[int]
    first: int
    last: int
    telltale: bool


def find_contamination(
    documents_df: DataFrame, items_df: DataFrame, search: Search = Search()
) -> DataFrame:
    """Return one row for each pair of a document and a test item leaked in it.

    An item has leaked if the document contains its entire question, a long enough n-gram from it, or a large enough
    fraction of its question or answer; :class:`Search` defines the thresholds.

    ``documents_df`` needs ``doc_id`` and ``text``; ``items_df`` needs ``item_id``, ``question`` and ``answer``; other
    columns are ignored. Each row has both ids, the ``leaked`` part (``question``, ``answer`` or ``both``), the best
    BM25 ``score`` from 0 to 1, the fractions of matched words as ``question_overlap`` and ``answer_overlap``, and the
    ``start`` and ``end`` of the match in code points. If there are several matches, the one with the most matched
    words is reported, with ties going to the earliest.

    Null texts, questions and answers are treated as empty, and an empty part has zero overlap. Null ids are preserved.
    Items are deduplicated, but duplicate documents are each reported. Texts are never truncated or shuffled. If either
    input is empty, the result is empty.
    """
    texts_df = documents_df.select(col("doc_id").cast("bigint"), "text")
    leaks_df = documents_df.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)
    schema = to_arrow_schema(leaks_df.schema)
    for shard in build_shards(items_df, search):
        leaks_df = leaks_df.union(
            map_batches(
                texts_df, partial(_search_batches, shard, search, schema), _LEAKS_SCHEMA
            )
        )
    return leaks_df


def drop_contaminated(
    documents_df: DataFrame, items_df: DataFrame, search: Search = Search()
) -> DataFrame:
    """Drop documents that :func:`find_contamination` would flag, leaving the other rows unchanged.

    Each row is checked by its own text, so ids may be null or duplicated. The first index shard filters rows
    as they are read, without a shuffle. Additional shards produce text digests for an anti join, so that no task holds
    more than one shard.
    """
    predicates = [
        _contains_leak(documents_df, shard, search)
        for shard in build_shards(items_df, search)
    ]
    if not predicates:
        return documents_df
    first_predicate, *other_predicates = predicates
    if other_predicates:
        join_key = unique_column_name("digest", documents_df)
        digest = unhex(sha2("text", 256))
        digest_dfs = (
            documents_df.filter(has_leak).select(digest.alias(join_key))
            for has_leak in other_predicates
        )
        contaminated = save(reduce(DataFrame.union, digest_dfs).distinct())
        documents_df = skew_aware_join(
            documents_df.withColumn(join_key, digest),
            contaminated,
            [join_key],
            "left_anti",
        ).drop(join_key)
    return documents_df.filter(~first_predicate)


def _contains_leak(
    documents_df: DataFrame, shard: IndexShard, search: Search
) -> Column:
    """Return a boolean column indicating whether the text leaks any item in the shard."""

    def flag_leaks(texts: pa.Array) -> pa.Array:
        leak_indices = [
            text_idx
            for text_idx, *_ in _find_verified_leaks(
                split_at_punctuation(texts), shard, search
            )
        ]
        return pa.array(np.isin(np.arange(len(texts)), leak_indices))

    return apply_batch_udf(documents_df, "text", flag_leaks, "boolean")


def _search_batches(
    shard: IndexShard,
    search: Search,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_at_punctuation(batch["text"])
        leaks, spans = [], []
        for text_idx, first, last, leak in _find_verified_leaks(words, shard, search):
            leaks.append({"doc_id": batch["doc_id"][text_idx].as_py(), **leak})
            spans.append((words.starts[first], words.ends[last]))
        if leaks:
            for leak, (start, end) in zip(
                leaks, words.code_points(np.array(spans)).tolist(), strict=True
            ):
                leak.update(start=start, end=end)
            yield pa.RecordBatch.from_pylist(leaks, schema)


def _find_verified_leaks(
    words: TokenizedTexts, shard: IndexShard, search: Search
) -> Iterator[tuple[int, int, int, dict]]:
    """Yield the text index, first and last matching word positions, and details of each verified leak."""
    hashes, bounds = words.hashes(), words.bounds()
    for (text_idx, item_idx), passage_scores in _retrieve_candidates(
        hashes, bounds, shard, search
    ).items():
        parts = get_item_part_hashes(shard.items, item_idx)
        margin = sum(map(len, parts))
        windows = _passage_windows(
            sorted(passage_scores),
            margin,
            search.passage_words,
            bounds[text_idx],
            bounds[text_idx + 1],
        )
        overlaps = (
            _find_word_overlap(parts, hashes, window, search) for window in windows
        )
        leaks = [overlap for overlap in overlaps if _is_leak(parts, overlap, search)]
        if leaks:
            counts, first, last, _ = max(leaks, key=lambda overlap: sum(overlap.counts))
            details = _classify_leak(parts, counts, search)
            score = min(max(passage_scores.values()) / FULL_SCORE, 1.0)
            yield text_idx, first, last, {
                "item_id": shard.items["item_id"][item_idx].as_py(),
                "score": score,
                **details,
            }


def _retrieve_candidates(
    hashes: np.ndarray, bounds: np.ndarray, shard: IndexShard, search: Search
) -> dict[tuple[int, int], dict[int, int]]:
    """Map each candidate (text, item) pair to the start offsets and best scores of the passages that retrieve it."""
    stride = search.passage_words - search.unit_words
    passage_counts = np.maximum(-(-(np.diff(bounds) - search.unit_words) // stride), 1)
    text_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
    starts = bounds[text_indices] + stride * concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    ends = np.minimum(starts + search.passage_words, bounds[text_indices + 1])

    def build_query_terms(
        positions: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.searchsorted(positions, starts)
        lengths = np.maximum(
            np.searchsorted(positions, ends - search.term_words, "right") - offsets, 0
        )
        return distinct_pairs(
            np.repeat(np.arange(len(starts)), lengths),
            term_ids[concat_ranges(offsets, lengths)],
        )

    candidates: dict[tuple[int, int], dict[int, int]] = defaultdict(dict)
    queries, terms = build_query_terms(
        *shard.index.find_terms(ngram_hashes(hashes, search.term_words))
    )
    for passage, unit, score in shard.index.retrieve(
        queries, terms, math.ceil(search.min_score * FULL_SCORE)
    ).tolist():
        scores = candidates[int(text_indices[passage]), int(shard.unit_items[unit])]
        scores[starts[passage]] = max(score, scores.get(starts[passage], 0))

    # A signature n-gram may score below the threshold if it spans two units or consists of common terms.
    for length, index in shard.telltales.items():
        for passage, item_idx, _ in index.retrieve(
            *build_query_terms(*index.find_terms(ngram_hashes(hashes, length))), 1
        ).tolist():
            scores = candidates[int(text_indices[passage]), item_idx]
            if starts[passage] not in scores:
                query_terms = terms[
                    slice(*np.searchsorted(queries, [passage, passage + 1]))
                ]
                units = np.arange(
                    *np.searchsorted(shard.unit_items, [item_idx, item_idx + 1])
                )
                scores[starts[passage]] = int(
                    shard.index.scores(query_terms, units).max()
                )
    return candidates


def _passage_windows(
    starts: list[int], margin: int, length: int, text_start: int, text_end: int
) -> list[slice]:
    """Pad each passage by ``margin``, clip it to the text bounds, and merge overlapping or adjacent windows."""
    windows: list[slice] = []
    for start in starts:
        window_start = max(start - margin, text_start)
        if windows and window_start <= windows[-1].stop:
            window_start = windows.pop().start
        windows.append(slice(window_start, min(start + length + margin, text_end)))
    return windows


def _find_word_overlap(
    parts: list[np.ndarray], hashes: np.ndarray, window: slice, search: Search
) -> _WordOverlap:
    """Compute a window's overlap with an item from per-part n-grams and signatures, which may span both parts."""
    answer_start = len(parts[0])
    matched = np.zeros(sum(map(len, parts)), bool)
    endpoints = []

    def mark_matches(item_ngrams: np.ndarray, length: int, offset: int = 0) -> bool:
        window_ngrams = ngram_hashes(hashes[window], length)
        hits = np.flatnonzero(np.isin(window_ngrams, item_ngrams))
        if len(hits):
            matched[
                offset
                + np.flatnonzero(np.isin(item_ngrams, window_ngrams[hits]))[:, None]
                + np.arange(length)
            ] = True
            endpoints.extend(
                (window.start + hits[0], window.start + hits[-1] + length - 1)
            )
        return len(hits) > 0

    for part, offset in zip(parts, (0, answer_start), strict=True):
        length = max(min(search.match_words, len(part)), 1)
        mark_matches(ngram_hashes(part, length), length, offset)
    signature_matches = [
        mark_matches(ngrams, length)
        for length, ngrams in search.telltales(*parts).items()
    ]
    counts = [int(matched[:answer_start].sum()), int(matched[answer_start:].sum())]
    return _WordOverlap(
        counts,
        min(endpoints, default=window.stop),
        max(endpoints, default=window.start),
        any(signature_matches),
    )


def _overlap_ratios(parts: list[np.ndarray], counts: list[int]) -> list[float]:
    return [
        count / max(len(part), 1) for part, count in zip(parts, counts, strict=True)
    ]


def _is_leak(parts: list[np.ndarray], overlap: _WordOverlap, search: Search) -> bool:
    """Return whether a signature n-gram matched, or both the word count and overlap ratio thresholds are met."""
    has_min_words = sum(overlap.counts) >= min(search.min_words, sum(map(len, parts)))
    return overlap.telltale or (
        has_min_words
        and max(_overlap_ratios(parts, overlap.counts)) >= search.min_overlap
    )


def _classify_leak(parts: list[np.ndarray], counts: list[int], search: Search) -> dict:
    """Return which part of the item leaked, along with the question and answer overlap ratios."""
    question_ratio, answer_ratio = _overlap_ratios(parts, counts)
    leaked = (
        "both"
        if min(question_ratio, answer_ratio) >= search.min_overlap
        else "question" if question_ratio > answer_ratio else "answer"
    )
    return {
        "leaked": leaked,
        "question_overlap": question_ratio,
        "answer_overlap": answer_ratio,
    }
