from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.building import documents, odd_rows, generate_text
from tillhouse.llm import jobs
from tillhouse.llm.packing import (
    PackingLayout,
    best_fit_decreasing,
    pack_documents,
    write_packed,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16)), st.integers(16, 20))
def test_best_fit_decreasing_matches_linear_search(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in loads if load + size <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_written_sequences_contain_every_token_exactly_once(
    spark, model, tmp_path, id_bytes
):
    layout = PackingLayout(
        sequence_length=100, id_bytes=id_bytes, pad_id=7, shard_tokens=5000
    )
    rows = odd_rows() + [(n, generate_text(n, n % 40)) for n in range(100, 300)]
    reference_tokenizer = SentencePieceProcessor(model_proto=model.proto)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = (*reference_tokenizer.encode(text or ""), reference_tokenizer.eos_id())
        expected.update(
            (doc_id, offset, ids[offset : offset + 100])
            for offset in range(0, len(ids), 100)
        )

    write_packed(documents(spark, rows), model, str(tmp_path / "packed"), layout)
    sequences = spark.read.parquet(str(tmp_path / "packed")).collect()
    actual = Counter()
    all_ids = layout.matrix([row.input_ids for row in sequences]).tolist()
    all_positions = layout.matrix([row.position_ids for row in sequences]).tolist()
    for row, ids, positions in zip(sequences, all_ids, all_positions, strict=True):
        segments = zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens), strict=True
        )
        for doc_id, offset, (start, stop) in segments:
            actual[doc_id, offset, tuple(ids[start:stop])] += 1
            assert positions[start:stop] == list(range(stop - start))
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert set(ids[row.n_tokens :]) <= {7} and not any(positions[row.n_tokens :])
    assert actual == expected

    shard_sizes = Counter(row.shard for row in sequences)
    assert max(shard_sizes.values()) < 60
    expected_keys = {
        (shard, index) for shard, count in shard_sizes.items() for index in range(count)
    }
    assert {(row.shard, row.sequence) for row in sequences} == expected_keys


def test_heavily_duplicated_row_does_not_cause_shard_skew(spark, model, override):
    override({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    packed_df = pack_documents(
        documents(spark, [(1, generate_text(1))] * 2000), model, PackingLayout()
    )
    shard_sizes = Counter(row.shard for row in packed_df.select("shard").collect())
    assert max(shard_sizes.values()) < 0.35 * shard_sizes.total()


def test_realistic_documents_pack_with_minimal_padding(spark, small_dir, tmp_path):
    packed_df = jobs.packed_sequences(spark, small_dir, str(tmp_path / "packed"))
    assert packed_df.agg({"n_tokens": "avg"}).first()[0] > 0.99 * 2048


def test_empty_input(spark, model, tmp_path):
    assert write_packed(
        documents(spark, []), model, str(tmp_path / "packed"), PackingLayout()
    ).isEmpty()


def test_rejects_dtype_too_small_for_token_ids(spark, model):
    with pytest.raises(ValueError, match="do not fit"):
        pack_documents(documents(spark, []), model, PackingLayout(id_bytes=1))
