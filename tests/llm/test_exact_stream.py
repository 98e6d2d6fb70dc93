import hashlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql
from tests.llm.building import (
    make_documents_table,
    count_rows_by,
    documents,
    odd_rows,
    generate_text,
)
from tillhouse.llm import jobs, sql
from tillhouse.llm.exact_stream import (
    ExactDeduplicator,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tillhouse.sources.tables import AppendTable

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[(row[1] or "").encode().lower()].append(row[0])
    expected = Counter()
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return expected


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "new docs"
    source_dir.mkdir()
    return source_dir


def write_documents_file(source, name, rows):
    pq.write_table(
        make_documents_table(rows), source / f"{name}.parquet", row_group_size=4
    )


def run_deduplicator(spark, source, **options):
    deduplicator = ExactDeduplicator(
        spark, str(source), str(source.parent / "state"), **options
    )
    deduplicator.start().awaitTermination()
    return deduplicator


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(jobs.exact_dedup(spark, small_dir), small_dir, sql.EXACT_DEDUP)


def test_edge_cases_match_brute_force(spark, source):
    rows = [*odd_rows(), (20, "Äb"), (21, "äb"), (22, "ÄB")]
    write_documents_file(source, "all", rows)
    groups = find_exact_duplicate_groups(spark, str(source))
    assert count_rows_by(groups, *DEDUP_RESULT_COLUMNS) == brute_force_dedup(rows)
    assert (
        groups.filter("doc_id = 22").first().digest
        == hashlib.sha256("Äb".encode()).hexdigest()
    )


def test_state_and_original_ids_persist_across_restart(spark, source):
    first_batch = [(5, "one"), (6, "two")]
    second_batch = [(9, "ONE"), (1, "Two"), (2, "three")]
    write_documents_file(source, "early", first_batch)
    run_deduplicator(spark, source)
    write_documents_file(source, "late", second_batch)
    deduplicator = run_deduplicator(spark, source)
    results = count_rows_by(
        deduplicator.verdicts(), "doc.doc_id", "original_id", "is_copy"
    )
    assert results == Counter(
        [(5, 5, False), (6, 6, False), (9, 5, True), (1, 6, True), (2, 2, False)]
    )
    assert count_rows_by(
        deduplicator.groups(), *DEDUP_RESULT_COLUMNS
    ) == brute_force_dedup(first_batch + second_batch)


def test_hash_collisions_do_not_merge_distinct_texts(spark, source):
    rows = [(doc_id, generate_text(doc_id % 40, 5)) for doc_id in range(100)]
    write_documents_file(source, "early", rows[:50])
    run_deduplicator(spark, source, digest_digits=1)
    write_documents_file(source, "late", rows[50:])
    groups = run_deduplicator(spark, source, digest_digits=1).groups()
    assert count_rows_by(groups, *DEDUP_RESULT_COLUMNS) == brute_force_dedup(rows)


def test_retry_of_failed_batch_is_idempotent(spark, source, monkeypatch):
    rows = [(1, "one"), (2, "one"), (3, "two")]
    write_documents_file(source, "all", rows)
    original_append = AppendTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", append_then_fail)
        run_deduplicator(spark, source)
    assert count_rows_by(
        run_deduplicator(spark, source).groups(), *DEDUP_RESULT_COLUMNS
    ) == brute_force_dedup(rows)


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs = documents(
        spark, [(1, "a"), (2, "A"), (None, "a"), (3, "b"), (3, "b"), (None, None)]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert count_rows_by(deduplicated_df, "doc_id", "text") == Counter(
        [(2, "A"), (3, "b"), (None, None)]
    )


def test_empty_input(spark, source):
    assert find_exact_duplicate_groups(spark, str(source)).isEmpty()
