import os
import random
import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pointframe.llm import jobs
from pointframe.llm.packing import (
    EXCHANGE_FLOORS,
    assemble_sequences,
    best_two_fit,
    pack_pieces,
)
from pointframe.llm.tokens import TOKEN_ID_DTYPE, tokenize_into_pieces
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import read_input_rows, sorted_rows
from tests.llm.corpus import make_docs, generate_text


def get_tokenizer_path(filename=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_pieces(texts, capacity, tokenizer_file=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def pack_sequentially(lengths, capacity, min_exchange_length=1):
    """Pack a list of lengths with a reference implementation of best-two-fit."""
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        sequence = []
        for length in list(unpacked):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        gap = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if sequence[-1] < sum(pair) <= gap and pair[1] >= min_exchange_length
        ]
        if pairs and len(sequence) > 1:
            unpacked = sorted([*unpacked, sequence.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                unpacked.remove(length)
        yield sorted(sequence)


def get_sequence_lengths(packed, capacity):
    """Return the sorted piece lengths per sequence, asserting that pieces are contiguous and within capacity."""
    rows = sorted(
        map(tuple, packed.select("sequence_id", "offset", "length").collect())
    )
    sequences = []
    for sequence_id, pieces in groupby(rows, lambda row: row[0]):
        _, offsets, lengths = zip(*pieces)
        assert sequence_id == len(sequences) and sum(lengths) <= capacity
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        sequences.append(sorted(lengths))
    return sequences


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(deadline=None, max_examples=300)
def test_histogram_packing_matches_sequential_packing(lengths):
    patterns = best_two_fit(np.bincount(np.array(lengths, int), minlength=21))
    assert [
        sorted(pattern.elements()) for pattern, n in patterns for _ in range(n)
    ] == list(pack_sequentially(lengths, 20))


def test_pair_exchange_uses_fewer_sequences_than_greedy_packing():
    patterns = list(best_two_fit(np.bincount([4, 4, 3, 3, 3, 3], minlength=11)))
    assert sum(n for _, n in patterns) == 2 and patterns[0][0] == Counter([4, 3, 3])


def test_packing_matches_plan_regardless_of_partitioning(spark):
    rng = random.Random(10)
    lengths = [17] * 100 + [rng.randint(1, 64) for _ in range(200)]
    rows = [(doc_id, 0, length, "x") for doc_id, length in enumerate(lengths)]
    pieces = create_local_dataframe(
        spark, rows, "doc_id int, piece int, length int, rank string"
    )
    packed = pack_pieces(pieces, 64)
    plans = [
        list(pack_sequentially(lengths, 64, int(64 * fraction)))
        for fraction in EXCHANGE_FLOORS
    ]
    assert get_sequence_lengths(packed, 64) == min(plans, key=len)
    assert sorted_rows(packed) == sorted_rows(pack_pieces(pieces.repartition(7), 64))
    assert sorted_rows(packed, *pieces.columns) == sorted_rows(pieces)


def test_packs_duplicate_pieces_and_rejects_oversized_pieces(spark):
    pieces = create_local_dataframe(
        spark,
        [(None, 0, 3), (None, 0, 3), (1, 0, 5)],
        "doc_id int, piece int, length int",
    )
    assert get_sequence_lengths(pack_pieces(pieces, 6), 6) == [[5], [3, 3]]
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 4)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    rng = random.Random(11)
    parts = [
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        " ",
        " ",
        "　",
        "'s",
        "a",
        "é",
        "語",
        "7",
        "!",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        generate_text(rng, 20_000),
        *("".join(rng.choices(parts, k=30)) for _ in range(500)),
    ]
    pieces = tokenize_into_pieces(
        make_docs(spark, texts), get_tokenizer_path(name), 2, 16
    )
    assert sorted_rows(pieces) == sorted(expected_pieces(enumerate(texts), 16, name))


def test_assembled_sequences_contain_piece_token_ids(spark):
    rng = random.Random(12)
    docs = make_docs(spark, [generate_text(rng, rng.randint(0, 30)) for _ in range(40)])
    packed = pack_pieces(
        tokenize_into_pieces(docs.union(docs), get_tokenizer_path(), 2, 32), 32
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_job_packs_all_tokens_near_optimally(spark, data_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in read_input_rows(data_dir, "documents")
    ]
    expected = sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(texts, 1024)
    )
    packed = jobs.pack_documents(spark, data_dir)
    assert (
        sorted_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        len(get_sequence_lengths(packed, 1024))
        <= 1.005 * sum(piece[3] for piece in expected) / 1024
    )
