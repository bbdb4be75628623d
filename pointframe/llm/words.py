"""Batch word tokenization and hashed word features for scoring models."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from pointframe.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    positions_within_runs,
    mix64,
    run_start_mask,
)


class Vocabulary(NamedTuple):
    """Distinct lowercase words, stored as concatenated code points with each word's start offset and length."""

    letters: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    def prefix_hashes(self, sizes: Sequence[int]) -> np.ndarray:
        """Return one row of word prefix hashes per prefix size, plus a final row of whole-word hashes."""
        char_hashes = mix64(
            self.letters
            + (positions_within_runs(self.lengths).astype(np.uint64) << np.uint64(32))
        )
        sums = np.append(np.uint64(0), char_hashes.cumsum())
        prefix_lens = np.minimum.outer([*sizes, sys.maxsize], self.lengths)
        return mix64(
            sums[self.firsts + prefix_lens]
            - sums[self.firsts]
            + np.array([*sizes, 0], np.uint64)[:, None]
        )

    def trigram_hashes(self) -> np.ndarray:
        """Return the hash of the trigram centred on each character, zero-padded at word boundaries."""
        prev_chars = np.roll(self.letters, 1)
        next_chars = np.roll(self.letters, -1)
        prev_chars[self.firsts] = next_chars[self.firsts + self.lengths - 1] = 0
        return mix64(
            prev_chars << np.uint64(42) | self.letters << np.uint64(21) | next_chars
        )


class Words(NamedTuple):
    """The words of a batch of texts, in order, each with its text index, character offsets and vocabulary index."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    entries: np.ndarray
    vocabulary: Vocabulary

    def continues(self) -> np.ndarray:
        """Return a mask that is False for the first word of each text."""
        return ~run_start_mask(self.owners)


class WordSplitter:
    """Tokenizes texts into runs of letters and combining marks that contain at least one letter."""

    def __init__(self) -> None:
        characters = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._folded = np.zeros(len(characters), np.uint32)
        self._is_letter = np.zeros(len(characters), bool)
        for run in regex.finditer(r"(\p{L}+)|\p{M}+", characters):
            self._folded[slice(*run.span())], self._is_letter[slice(*run.span())] = (
                np.arange(*run.span()),
                bool(run[1]),
            )
        for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", characters):
            self._folded[ord(upper_char)] = ord(upper_char.lower()[0])

    def __call__(self, texts: pa.Array) -> Words:
        decoded = [
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        lowercased = self._folded.take(
            np.frombuffer("\n".join(["", *decoded, ""]).encode("utf-32-le"), "<u4")
        )
        in_word = lowercased > 0
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        encoded = to_binary_array(
            lowercased[in_word], np.append(0, (ends - starts).cumsum())
        ).dictionary_encode()
        vocab_bytes, offsets = flatten_to_bytes(encoded.dictionary)
        code_points = vocab_bytes.view(np.uint32)
        offsets = offsets // 4
        vocabulary = Vocabulary(
            code_points.astype(np.uint64), offsets[:-1], np.diff(offsets)
        )

        word_ids = encoded.indices.to_numpy()
        has_letter = np.logical_or.reduceat(
            self._is_letter[code_points], vocabulary.firsts
        )[word_ids]
        starts = starts[has_letter]
        ends = ends[has_letter]
        word_ids = word_ids[has_letter]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in decoded)])
        text_ids = np.repeat(
            np.arange(len(decoded)), np.diff(np.searchsorted(starts, text_starts))
        )
        return Words(
            text_ids,
            starts - text_starts[text_ids],
            ends - text_starts[text_ids],
            word_ids,
            vocabulary,
        )
