import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.llm.building import count_rows_by, documents, odd_rows, generate_text
from tests.workload import workload
from tillhouse.llm import simhash
from tillhouse.session import materialize


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def assert_groups(spark, rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = find_connected_components(
        fingerprints, brute_force_edges(set(fingerprints), 3)
    )
    expected = Counter()
    for row, fingerprint in zip(rows, fingerprints, strict=True):
        member_ids = [
            other[0]
            for other, other_fingerprint in zip(rows, fingerprints, strict=True)
            if other_fingerprint in components[fingerprint]
        ]
        min_doc_id = min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )
        expected[row[0], to_signed_int64(fingerprint), min_doc_id] += 1
    result_df = simhash.find_near_duplicate_groups(documents(spark, rows))
    assert count_rows_by(result_df, "doc_id", "fingerprint", "component_id") == expected
    return components


@pytest.mark.parametrize("distance, block_size", [(3, 256), (3, 2), (1, 256), (5, 256)])
def test_spanning_edges_preserve_connected_components(spark, distance, block_size):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(value)
            flipped_bits = rng.sample(
                range(64), rng.randint(distance - 1, distance + 1)
            )
            value ^= sum(1 << bit for bit in flipped_bits)
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.build_spanning_edges(
        fingerprints_df, distance, block_size
    ).collect()
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges]
    assert find_connected_components(
        fingerprints, unsigned_edges
    ) == find_connected_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )


def test_dense_component_yields_spanning_forest_instead_of_all_pairs(spark):
    hypercube_df = spark.range(2**10).toDF("fingerprint")
    assert (
        simhash.build_spanning_edges(hypercube_df, 3).count()
        < len(brute_force_edges(range(2**10), 3)) / 8
    )


def test_near_duplicates_are_grouped_transitively(spark):
    words, rows = generate_text(1, 1500).split(), []
    for doc_id in range(30, 0, -1):
        words[doc_id * 40] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    components = assert_groups(
        spark, [*rows, (40, generate_text(2)), (41, "Two\xa0WORDS É"), (42, "two")]
    )
    assert any((a ^ b).bit_count() > 3 for a in components for b in components[a])


def test_handles_edge_case_rows(spark):
    assert_groups(spark, odd_rows(long_words=70_000))


def test_dedup_keeps_one_full_row_per_group(spark):
    rows = [
        (5, generate_text(1)),
        (3, generate_text(1).upper()),
        (None, generate_text(1)),
        (7, generate_text(2)),
        (7, generate_text(2)),
    ]
    docs_df = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert count_rows_by(deduped_df, "doc_id", "kept") == {
        (3, "extra"): 1,
        (7, "extra"): 1,
    }


def test_handles_empty_input(spark):
    assert_groups(spark, [])


def test_anchor_join_is_not_broadcast_even_for_small_input(spark):
    fingerprints_df = materialize(
        spark.range(100).selectExpr("xxhash64(id) AS fingerprint")
    )
    with workload(spark) as metrics:
        simhash.build_spanning_edges(fingerprints_df, 3).collect()
    assert (
        "SortMergeJoin Inner" in metrics.plans
        and "BroadcastHashJoin Inner" not in metrics.plans
    )


def test_fingerprint_representatives_are_not_broadcast(spark):
    docs_df = spark.range(20).selectExpr("id AS doc_id", "string(id % 10) AS text")
    groups_df = simhash.find_near_duplicate_groups(docs_df)
    with workload(spark) as metrics:
        assert sum(row.kept for row in groups_df.collect()) == 10
    assert "Broadcast" not in metrics.plans
