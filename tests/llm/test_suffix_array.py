import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import documents, odd_rows, generate_text
from tillhouse.llm import suffix_array
from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.llm.multikey import multikey_argsort


def brute_force_dedup(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = Counter()
    for row, text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        span_count = sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask.tolist())
        )
        results[
            row[0],
            len(text),
            span_count,
            np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
        ] += 1
    return results


def assert_matches_brute_force(spark, rows, length, **options):
    result_df = suffix_array.remove_repeated_strings(
        documents(spark, rows), length, **options
    )
    actual = [
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert Counter(actual) == brute_force_dedup(rows, length)


def generate_overlapping_texts(seed, length):
    """Concatenate random substrings of one source text to get overlapping matches of all lengths."""
    rng = random.Random(seed)
    source = generate_text(seed, 2 * length, "bb")

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, length * 3 // 2)]

    return [
        (doc_id, "".join(sample_substring() for _ in range(rng.randint(0, 4))))
        for doc_id in range(40)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(0, 3)] * 4)))
def test_multikey_argsort_matches_builtin_sort(rows):
    order = multikey_argsort(np.array(rows, np.uint64).reshape(-1, 4))
    assert [rows[index] for index in order] == sorted(rows)
    assert sorted(order) == list(range(len(rows)))


@pytest.mark.parametrize(
    "length, bucket_suffixes", [(200, 30_000), (200, 2), (33, 3), (8, 5)]
)
def test_matches_brute_force_on_overlapping_texts(spark, length, bucket_suffixes):
    assert_matches_brute_force(
        spark,
        generate_overlapping_texts(length, length),
        length,
        bucket_suffixes=bucket_suffixes,
    )


def test_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    at_threshold = generate_text(1)[:200]
    below_threshold = generate_text(2)[:199]
    split_text = generate_text(3)[:200]
    texts = [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"E{below_threshold}F",
        f"G{below_threshold}H",
        split_text,
        split_text[:99],
        split_text[99:],
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "z" * 200, "y" * 201, "ab" * 400])), 200
    )


def test_oversized_group_is_split_and_compared_across_buckets(spark, monkeypatch):
    shared_text = generate_text(1)[:30]
    rows = [
        (n, generate_text(n % 37, 3) + shared_text + generate_text(n % 23, 3))
        for n in range(120)
    ]
    rows += [(n, generate_text(2)) for n in range(200, 260)]
    original_sample_splitters = suffix_array._sample_splitters
    splitters = []

    def spy_sample_splitters(*args):
        splitters.extend(original_sample_splitters(*args))
        return splitters

    monkeypatch.setattr(suffix_array, "_sample_splitters", spy_sample_splitters)
    assert_matches_brute_force(spark, rows, 48, bucket_suffixes=20)
    assert any(
        len(splitter) > suffix_array.MinimizerWindows(48).lead for splitter in splitters
    )


def test_periodic_text_emits_few_suffixes_but_is_fully_removed(spark):
    periodic_text = "x".join("word " * count for count in (9000, 41, 39))
    rows = [(1, f"start {'a' * 150_000} end"), (2, periodic_text)]
    assert_matches_brute_force(spark, rows, 200)
    texts_df = select_keyed_texts(documents(spark, rows))
    texts_df = texts_df.selectExpr("doc", "binary(text) AS text", "array(-1) AS lonely")
    assert (
        suffix_array._extract_suffixes(
            texts_df, suffix_array.MinimizerWindows(200)
        ).count()
        < 1100
    )


def test_span_ending_inside_multibyte_character_leaves_valid_utf8(spark):
    rows = [(1, "keep 0123456789ä"), (2, "0123456789ö")]
    result_df = suffix_array.remove_repeated_strings(
        documents(spark, rows), 10
    ).orderBy("doc_id")
    assert [(bytes(row.kept), row.text) for row in result_df.collect()] == [
        (b"keep \xa4", "keep "),
        (b"\xb6", ""),
    ]


def test_handles_edge_case_rows(spark):
    # This passage crosses the first chunk boundary of the long document.
    boundary_text = generate_text(10, 30_000)[suffix_array.CHUNK_WINDOWS - 100 :][:230]
    assert_matches_brute_force(spark, [*odd_rows(), (20, boundary_text)], 200)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)
