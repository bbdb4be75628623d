"""Turning documents into token ids, cut into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from pointframe.llm.arrays import (
    split_batches_by_size,
    to_binary_array,
    flatten_to_bytes,
    positions_within_runs,
)
from pointframe.llm.frames import (
    select_id_and_text,
    limit_arrow_batch_size,
    deduplicate_by_id,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_BATCH_BYTES = 3 << 20
_WORDS_PER_CALL, _WORDS_REMEMBERED = 128, 150_000
# The first UTF-8 byte of every character that can count as white space.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's token ids followed by ``end_id``, in pieces of at most ``capacity`` ids.

    Only a longer document is cut, and then all pieces but its first are full. The columns are
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``
    (unsigned 32-bit numbers, little-endian). ``tokenizer_file`` is a file of the ``tokenizers``
    library on the submitting machine; no special tokens are added but ``end_id``.

    A null or empty text is the end id alone. Rows without an id are left out, rows that share one
    count as the one with the greatest text, and an empty table gives no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _Encoder(definition.value)
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            ids, bounds = encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, bounds[1:], end_id),
                np.diff(bounds) + 1,
                capacity,
            )

    texts = deduplicate_by_id(
        select_id_and_text(docs, id_col, text_col), "doc_id"
    ).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


class _Encoder:
    """Gives the ids of a batch of texts in a row, and their bounds."""

    def __init__(self, definition: str):
        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _supports_per_word_encoding(self._tokenizer)
            else None
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = flatten_to_bytes(texts)
        if self._token_bytes is None:
            ids = [
                np.array(own, TOKEN_ID_DTYPE)
                for own in self._encode_each(data, text_bounds)
            ]
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])
        is_cut = _word_start_mask(data)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        id_bytes, word_bounds = flatten_to_bytes(
            self._look_up(to_binary_array(data, cuts))
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            word_bounds[np.searchsorted(cuts, text_bounds)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word. Only those that no earlier batch had are encoded, each once."""
        n_known = len(self._known_words)
        numbered = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(numbered.dictionary[n_known:])]
        )
        self._known_words, self._known_ids = (
            numbered.dictionary[:_WORDS_REMEMBERED],
            ids[:_WORDS_REMEMBERED],
        )
        return ids.take(numbered.indices[n_known:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Words are encoded many at a time, and then told apart by the sizes of their tokens."""
        data, bounds = flatten_to_bytes(words)
        starts_call = ~_word_start_mask(data)[bounds] | (
            np.arange(len(bounds)) % _WORDS_PER_CALL == 0
        )
        ids = np.fromiter(
            chain.from_iterable(self._encode_each(data, bounds[starts_call])),
            TOKEN_ID_DTYPE,
        )
        return to_binary_array(
            ids, np.searchsorted(self._token_bytes[ids].cumsum(), bounds, "right")
        )

    def _encode_each(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
        for start, end in pairwise(bounds):
            text = data[start:end].tobytes().decode()
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """For every byte and the end: whether it is a space before a visible character."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[spaces] = ~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)
    return is_start


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Whether this is a byte-level BPE whose tokens spell the text exactly and never reach across ``_word_starts``."""
    model = tokenizer.model
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(model, models.BPE)
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and tokenizer.normalizer is None
        and not splitter.add_prefix_space
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(
            " " in token.content or token.lstrip or token.rstrip for token in added
        )
        and None not in map(tokenizer.token_to_id, splitter.alphabet())
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """The size of each id's text. A byte-level vocabulary spells every byte as one character."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // capacity)
    owners = np.repeat(np.arange(len(sizes)), n_pieces)
    numbers = positions_within_runs(n_pieces)
    ends = (sizes - (n_pieces - 1) * capacity)[owners] + numbers * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owners),
            "piece": numbers.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(ids, np.append(0, lengths.cumsum())).cast(
                pa.binary()
            ),
        }
    )
