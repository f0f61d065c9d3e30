"""Sentence segmentation and cue extraction for batches of texts.

A cue is a lexical feature: a lowercase word, a prefix followed by ``*``, or a stem (the word minus a short suffix)
followed by ``-``. Prefixes and stems let the model recognise unseen compounds and inflected forms.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithmark.llm.words import TokenizedTexts, distinct_pairs, split_at_punctuation

PREFIX_LENGTHS = (4, 5, 6)
SUFFIX_LENGTHS = (1, 2, 3, 4)
MIN_STEM_LENGTH = 3


@dataclass(frozen=True)
class Sentences:
    """Sentences in a batch, delimited by a newline or by a ``.``, ``!`` or ``?`` not directly followed by a word."""

    words: TokenizedTexts
    of_word: np.ndarray
    """Sentence index of each word."""
    first_words: np.ndarray
    """Word offset of each sentence, followed by the total word count."""
    bounds: np.ndarray
    """Sentence offset of each text, followed by the total sentence count."""

    @classmethod
    def split(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences. A text without words produces no sentences."""
        words = split_at_punctuation(texts)
        punctuation = np.flatnonzero(
            (words.data == ord("."))
            | (words.data == ord("!"))
            | (words.data == ord("?"))
        )
        delimiters = np.concatenate(
            [
                punctuation[~words.in_word[punctuation + 1]],
                np.flatnonzero(words.data == ord("\n")),
            ]
        )
        is_start = np.zeros(len(words.codes) + 1, bool)
        is_start[np.searchsorted(words.starts, delimiters)] = is_start[0] = True
        first_words = np.flatnonzero(is_start)
        return cls(
            words,
            np.cumsum(is_start[:-1]) - 1,
            first_words,
            np.searchsorted(first_words, words.bounds()),
        )

    def texts(self) -> np.ndarray:
        """Return the index of the text that each sentence belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def all_cues(self) -> pa.Array:
        """Return the distinct cues in the batch."""
        return pa.concat_arrays(self._cues_of_vocabulary()).drop_null().unique()

    def cue_places(self, cues: pa.Array) -> np.ndarray:
        """Return a matrix with one column per vocabulary word: its cues' indices in ``cues``, or -1 if absent."""
        forms = self._cues_of_vocabulary()
        return (
            pc.index_in(pa.concat_arrays(forms), cues)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(forms), -1)
        )

    def hits(self, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, cue index) pairs for all occurrences of ``cues``."""
        cue_indices = self.cue_places(cues)
        hit_words = np.flatnonzero((cue_indices >= 0).any(axis=0)[self.words.codes])
        matches = cue_indices[:, self.words.codes[hit_words]]
        return distinct_pairs(
            np.broadcast_to(self.of_word[hit_words], matches.shape)[matches >= 0],
            matches[matches >= 0],
        )

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point offsets of each given sentence, from its first word's start to its last word's end."""
        starts = self.words.starts[self.first_words[indices]]
        ends = self.words.ends[self.first_words[indices + 1] - 1]
        return tuple(self.words.code_points(np.stack([starts, ends])))

    def _cues_of_vocabulary(self) -> list[pa.Array]:
        words = self.words.vocabulary
        lengths = pc.utf8_length(words)

        def truncate(stop: int, marker: str, min_length: int) -> pa.Array:
            truncated = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, stop), marker, ""
            )
            return pc.if_else(pc.greater_equal(lengths, min_length), truncated, None)

        prefixes = (truncate(length, "*", length) for length in PREFIX_LENGTHS)
        return [
            words,
            *prefixes,
            *(
                truncate(-length, "-", MIN_STEM_LENGTH + length)
                for length in SUFFIX_LENGTHS
            ),
        ]
