"""BM25 index of the test items. Postings are computed in Spark and sent to tasks in shards of bounded size."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    count,
    explode,
    flatten,
    left,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    substring_index,
    when,
    xxhash64,
)

from kithmark.llm.batches import map_batches
from kithmark.llm.decontamination.wand import BlockMaxIndex
from kithmark.llm.expressions import text_or_empty
from kithmark.llm.words import ngram_hashes, split_at_punctuation
from kithmark.plans.partitioning import skew_aware_join
from kithmark.plans.scratch import Saved, materialize, save

FULL_SCORE = 2**24

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1, B = 1.2, 0.75


@dataclass(frozen=True)
class Search:
    """Retrieval settings and leak detection thresholds. Word matching ignores case and punctuation."""

    term_words: int = 2
    """N-gram size of an index term, in words."""
    unit_words: int = 32
    """Maximum words per index unit. Items are split into units so that partial matches of long items are found."""
    passage_words: int = 128
    """Words per query passage. Consecutive passages overlap by ``unit_words``."""
    min_score: float = 0.25
    """Minimum BM25 score to retrieve a unit, as a fraction of the score of an exact match."""
    match_words: int = 5
    """An item's word counts as matched if it is in a matching n-gram of this size. Shorter items are ignored."""
    min_overlap: float = 0.5
    """Minimum fraction of matched words for a question or answer to count as leaked."""
    min_words: int = 12
    """Minimum number of matched words for a ``min_overlap`` leak, unless the entire item matches."""
    shard_words: int = 1_000_000
    """Target number of item words per index shard. Each additional shard costs another pass over the corpus."""
    run_words: int = 13
    """A matching n-gram of this size is always a leak, regardless of overlap ratio or score."""

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.term_words
            <= self.match_words
            <= self.unit_words // 2
            < self.passage_words // 2
        ):
            raise ValueError(
                "terms must fit into matches, matches twice into units, and units into passages"
            )
        if not (0 < self.min_score <= 1 and 0 < self.min_overlap <= 1):
            raise ValueError("min_score and min_overlap must be above 0 and at most 1")
        if self.run_words < self.term_words:
            raise ValueError("terms must fit into runs")

    def telltales(
        self, question: np.ndarray, answer: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return an item's signature n-gram hashes, keyed by size and indexed by start word. Matching any is a leak.

        Signatures are all ``run_words``-grams, plus a shorter question in full if it has at least ``match_words`` words.
        """
        signatures = {
            self.run_words: ngram_hashes(
                np.concatenate([question, answer]), self.run_words
            )
        }
        if self.match_words <= len(question) < self.run_words:
            signatures[len(question)] = ngram_hashes(question, len(question))
        return {length: ngrams for length, ngrams in signatures.items() if len(ngrams)}


@dataclass(frozen=True)
class IndexShard:
    """A searchable index over a subset of the test items."""

    index: BlockMaxIndex
    unit_items: np.ndarray
    """Maps each unit to its row in ``items``."""
    items: pa.Table
    """``item_id`` and the word hashes of ``question`` and ``answer``."""
    telltales: dict[int, BlockMaxIndex]
    """One inverted index per n-gram size, mapping signatures from :meth:`Search.telltales` to rows of ``items``."""


def get_item_part_hashes(items: pa.Table, row: int) -> list[np.ndarray]:
    """Return the word hashes of an item's question and answer as separate arrays."""
    return [
        items[part][row].values.to_numpy().view(np.uint64)
        for part in ("question", "answer")
    ]


def split_questions(items_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Split each item's text into ``question`` and ``answer`` columns.

    The answer is the text after the last question mark. Text without one is treated as a completion task, with the
    last third of its words as the answer.
    """
    text = text_or_empty(text_col)
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    prompt_length = ceil(size(words) * 2 / 3).cast("int")
    suffix = substring_index(text, "?", -1)
    prompt = F.slice(words, 1, prompt_length)
    completion = F.slice(words, prompt_length + 1, size(words))
    has_question = text.contains("?")
    question = when(
        has_question, left(text, F.length(text) - F.length(suffix))
    ).otherwise(array_join(prompt, " "))
    answer = when(has_question, suffix).otherwise(array_join(completion, " "))
    return items_df.withColumns({"question": question, "answer": answer})


def build_shards(items_df: DataFrame, search: Search) -> Iterator[IndexShard]:
    """Deduplicate and index the items. Term statistics are global, so scores do not depend on the sharding."""
    hashed = save(
        _hash_items(items_df, search).withColumn("item", monotonically_increasing_id()),
        words=F.sum(size("question") + size("answer")),
        units=F.sum(size("units")),
        terms=F.sum(size(flatten("units"))),
    )
    if not hashed.count:
        return
    postings_df = materialize(_build_postings(hashed))
    num_shards = math.ceil(hashed.measures["words"] / search.shard_words)
    for shard_id in range(num_shards):
        in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard_id
        shard_items = (
            hashed.rows.filter(in_shard).drop("units").toArrow().sort_by("item")
        )
        if shard_items.num_rows:
            item, unit, term, impact = (
                column.to_numpy()
                for column in postings_df.filter(in_shard).toArrow().columns
            )
            unit_keys, unit_ids = np.unique(
                np.searchsorted(shard_items["item"].to_numpy(), item) << 32 | unit,
                return_inverse=True,
            )
            index = BlockMaxIndex(term.view(np.uint64), unit_ids, impact)
            shard_items = shard_items.combine_chunks()
            yield IndexShard(
                index,
                unit_keys >> 32,
                shard_items,
                _index_signature_ngrams(shard_items, search),
            )


def _index_signature_ngrams(
    items: pa.Table, search: Search
) -> dict[int, BlockMaxIndex]:
    ngrams_by_length: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
    for row in range(items.num_rows):
        for length, ngrams in search.telltales(
            *get_item_part_hashes(items, row)
        ).items():
            ngrams_by_length[length][row] = np.unique(ngrams)

    def build_index(ngrams_by_row: dict[int, np.ndarray]) -> BlockMaxIndex:
        rows = np.repeat(list(ngrams_by_row), list(map(len, ngrams_by_row.values())))
        return BlockMaxIndex(
            np.concatenate(list(ngrams_by_row.values())), rows, np.ones_like(rows)
        )

    return {
        length: build_index(ngrams_by_row)
        for length, ngrams_by_row in ngrams_by_length.items()
    }


def _hash_items(items_df: DataFrame, search: Search) -> DataFrame:
    """Hash each distinct item's words and the terms of its ``units``, dropping items shorter than ``match_words``."""

    def hash_words(texts: pa.Array) -> list[np.ndarray]:
        words = split_at_punctuation(texts)
        return np.split(words.hashes().view(np.int64), words.bounds()[1:-1])

    def hash_unit_terms(question: np.ndarray, answer: np.ndarray) -> list[np.ndarray]:
        words = np.concatenate([question, answer]).view(np.uint64)
        units = np.array_split(words, max(1, math.ceil(len(words) / search.unit_words)))
        return [ngram_hashes(unit, search.term_words).view(np.int64) for unit in units]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes_type = pa.list_(pa.int64())
        for batch in batches:
            questions = hash_words(batch["question"])
            answers = hash_words(batch["answer"])
            terms = pa.array(
                list(map(hash_unit_terms, questions, answers)), pa.list_(hashes_type)
            )
            columns = [
                batch["item_id"],
                pa.array(questions, hashes_type),
                pa.array(answers, hashes_type),
                terms,
            ]
            yield pa.record_batch(columns, ["item_id", "question", "answer", "units"])

    distinct_df = items_df.select(
        col("item_id").cast("bigint"), "question", "answer"
    ).distinct()
    schema = "item_id bigint, question array<bigint>, answer array<bigint>, units array<array<bigint>>"
    return map_batches(distinct_df, hash_batches, schema).filter(
        size("question") + size("answer") >= search.match_words
    )


def _build_postings(hashed: Saved) -> DataFrame:
    """Return ``item``, ``unit``, ``term`` and ``impact``: BM25 weights normalized to sum to ``FULL_SCORE`` per unit."""
    num_units = hashed.measures["units"]
    term_freqs_df = materialize(
        hashed.rows.select("item", posexplode("units").alias("unit", "terms"))
        .select(
            "item",
            "unit",
            size("terms").alias("length"),
            explode("terms").alias("term"),
        )
        .groupBy("item", "unit", "length", "term")
        .agg(count("*").alias("repeats"))
    )
    doc_freqs = save(term_freqs_df.groupBy("term").agg(count("*").alias("holders")))
    idf = log1p((num_units - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = K1 * (
        1 - B + B * col("length") * num_units / hashed.measures["terms"]
    )
    weight = idf * col("repeats") * (K1 + 1) / (col("repeats") + length_norm)
    impact = ceil(
        weight / F.sum(weight).over(Window.partitionBy("item", "unit")) * FULL_SCORE
    )
    return skew_aware_join(term_freqs_df, doc_freqs, ["term"]).select(
        "item", "unit", "term", impact.alias("impact")
    )
