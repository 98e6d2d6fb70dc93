"""Test the jobs on realistic documents against reference implementations of their operators."""

import hashlib
from collections import Counter

import pytest

from tests.llm.building import count_rows_by
from tests.llm.test_mixing import compute_expected_targets, words
from tests.llm.test_simhash import (
    brute_force_edges,
    find_connected_components,
    reference_fingerprint,
)
from tests.llm.test_suffix_array import brute_force_dedup
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return read_table(spark, small_dir).select("doc_id", "text", "source").collect()


def test_suffix_array_dedup(spark, small_dir, rows):
    result = jobs.suffix_array_dedup(spark, small_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"]
    assert count_rows_by(
        result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, kept_bytes in brute_force_dedup(rows, 200)
    )


def test_simhash_dedup(spark, small_dir, rows):
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in rows}
    components = find_connected_components(
        fingerprints.values(), brute_force_edges(set(fingerprints.values()), 3)
    )
    expected = Counter(
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    )
    result = jobs.simhash_dedup(spark, small_dir)
    assert count_rows_by(result, "doc_id", "fingerprint", "component_id") == expected


def test_source_mix(spark, small_dir, rows):
    source_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += words(row.text)
    sampled_sizes = dict(
        jobs.source_mix(spark, small_dir).groupBy("source").sum("taken").collect()
    )
    assert sampled_sizes == pytest.approx(
        compute_expected_targets(source_sizes), abs=0.5
    )


def test_sentence_span_dedup_empties_duplicates_and_leaves_most_documents_unchanged(
    spark, small_dir, rows
):
    results = {
        row.doc_id: row for row in jobs.sentence_span_dedup(spark, small_dir).collect()
    }
    seen = set()
    for doc_id, text, _ in sorted(rows):
        result = results[doc_id]
        assert (result.text == text) == (result.n_removed == 0)
        assert result.text == "" or text not in seen or result.n_sentences < 3
        seen.add(text)
    assert sum(result.n_removed == 0 for result in results.values()) > 0.7 * len(rows)
