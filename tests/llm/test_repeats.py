import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointframe.llm import jobs
from pointframe.llm.repeats import remove_repeats
from pointframe.llm.suffix_table import END_SYMBOL, build_suffix_table
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import read_input_rows, sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    replace_random_words,
    make_docs,
    generate_text,
)


def remove_repeats_brute_force(texts, min_bytes):
    """Yield the removed spans and retained bytes of each text by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [
            hash(data[offset : offset + min_bytes])
            for offset in range(len(data) - min_bytes + 1)
        ]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(encoded, windows):
        keep_mask = bytearray(b"\1" * len(data))
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                keep_mask[offset : offset + min_bytes] = bytes(min_bytes)
        yield [run.span() for run in re.finditer(b"\0+", keep_mask)], bytes(
            compress(data, keep_mask)
        )


def assert_equals_brute_force(spark, texts, min_bytes, **options):
    results = collect_by_id(
        remove_repeats(make_docs(spark, texts), min_bytes, **options)
    )
    assert len(results) == len(texts)
    for doc_id, (spans, retained_bytes) in enumerate(
        remove_repeats_brute_force(texts, min_bytes)
    ):
        assert (list(map(tuple, results[doc_id].spans)), results[doc_id].kept) == (
            spans,
            retained_bytes,
        )


@given(
    st.lists(st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=8),
    st.sampled_from([1, 4, 1000]),
)
@settings(deadline=None, max_examples=80)
def test_suffix_table_matches_naive_suffix_sort(tmp_path_factory, strings, page_rows):
    table_dir = tmp_path_factory.mktemp("tables")
    text = [symbol for string in strings for symbol in (*string, END_SYMBOL)]
    suffixes = sorted(
        (text[offset : text.index(END_SYMBOL, offset)], offset)
        for offset in range(len(text))
    )
    expected_lcp = [
        0,
        *(
            len(os.path.commonprefix([a, b]))
            for (a, _), (b, _) in zip(suffixes, suffixes[1:])
        ),
    ]

    pages = list(
        build_suffix_table(np.array(text, np.uint16), table_dir.as_uri(), page_rows)
    )
    bwt, lcp, starts = (np.concatenate(column).tolist() for column in zip(*pages))
    assert (starts, lcp, bwt) == (
        [offset for _, offset in suffixes],
        expected_lcp,
        [text[offset - 1] for _, offset in suffixes],
    )
    assert max(len(page.bwt) for page in pages) <= page_rows and not list(
        table_dir.iterdir()
    )


def test_multi_page_suffix_table_spills_to_disk(tmp_path):
    pages = build_suffix_table(
        np.array([1, 2, 1, 2, END_SYMBOL] * 5, np.uint16),
        tmp_path.as_uri(),
        page_rows=8,
    )
    next(pages)
    assert len(list(tmp_path.iterdir())) == 1


def test_repeats_near_minimum_length_match_brute_force(spark):
    rng = random.Random(8)
    passage = generate_text(rng, 200)
    base = generate_text(rng, 500, "cc")
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 400,
        "b" * 401,
        "ab" * 3_000,
        base,
        base,
        generate_text(rng, 40_000) + base,
    ]
    texts += [replace_random_words(rng, base, 6) for _ in range(10)]
    for size in (399, 400, 401):
        shared = generate_text(rng, 100)[:size]
        texts += [f"<{shared}>", f"[{shared}]"]
    texts += [
        f"{passage}|{passage}",
        "1" + passage[::-1][:300],
        passage[::-1][300:600] + "2",
        passage[::-1],
    ]
    assert_equals_brute_force(spark, texts, 400)


@pytest.mark.parametrize(("min_bytes", "max_excerpts"), [(1, 512), (12, 512), (40, 2)])
def test_splitting_skewed_groups_preserves_results(spark, min_bytes, max_excerpts):
    rng = random.Random(min_bytes)
    common = "".join(rng.choices("ab\0", k=30))
    texts = [
        "".join(rng.choices(["a", "b", common], [9, 9, 1], k=rng.randint(0, 60)))
        for _ in range(150)
    ]
    assert_equals_brute_force(
        spark, [*texts, "é"], min_bytes, max_excerpts=max_excerpts
    )


def test_handles_null_or_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (1, "abcdefgh", "x"),
        (1, "abcdefgh", "y"),
        (None, "abcdefgh", None),
        (2, "0000", ""),
        (2, "zzzzz", ""),
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, spans string"
    )
    assert sorted_rows(remove_repeats(docs, 4), "doc_id", "n_bytes", "kept") == [
        (1, 8, b"abcdefgh"),
        (2, 5, b""),
    ]


def test_job_matches_brute_force(spark, data_dir):
    docs = read_input_rows(data_dir, "documents")
    expected = []
    for doc, (spans, retained_bytes) in zip(
        docs, remove_repeats_brute_force([doc["text"] for doc in docs], 400)
    ):
        size = len(doc["text"].encode())
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert sorted_rows(jobs.repeated_passages(spark, data_dir)) == sorted(expected)
