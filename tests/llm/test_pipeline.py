import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.building import (
    SYLLABLES,
    make_documents_table,
    count_rows_by,
    documents,
    odd_rows,
    generate_text,
)
from tillhouse.cli import build_parser, discover_jobs
from tillhouse.llm import jobs
from tillhouse.session import materialize

STAGES = dict(corpus_pipeline.STAGES)
MAX_DOC_ID = 2**63 - 1


def count_doc_ids(docs_df):
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [(n, generate_text(n, 50), "aa", "ab"[n % 2]) for n in range(20)]
    rows += [
        (20, "0123 456", "aa", "a"),
        (21, "qwxz jjvq fgyh", None, "a"),
        (22, generate_text(0, 50).upper(), "aa", "a"),
        (23, generate_text(1, 50).replace(" ", "\n"), "aa", "b"),
    ]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    ids_by_stage = []
    for stage in STAGES.values():
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append(count_doc_ids(docs_df))

    after_language_id, after_exact_dedup, after_simhash, after_mix, after_encoding = (
        ids_by_stage
    )
    assert after_language_id == Counter([*range(20), 22, 23])
    assert after_exact_dedup == after_language_id - Counter([0])
    assert after_simhash == after_exact_dedup - Counter([23])
    # The first source is capped at two epochs, which leaves one epoch for the second.
    assert (
        after_mix
        == after_encoding
        == {doc_id: 2 - doc_id % 2 for doc_id in after_simhash}
    )
    pipeline_df = corpus_pipeline.run(spark, str(tmp_path))
    columns = ("doc_id", "n_tokens", "parity", "round_trip")
    assert count_rows_by(pipeline_df, *columns) == count_rows_by(docs_df, *columns)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [1, 6, None, None, 8, 8, 8, -10, 11, 12, MAX_DOC_ID]),
        ("exact_dedup", [3, 4, 5, 6, None, 8, 8, -10, 11, 12, MAX_DOC_ID]),
        ("simhash_dedup", [1, 2, 5, 6, None, 8, 8, -10, 11, 12]),
        ("source_mix", [1, 5, 6, None, None, 8, 8, 8, -10, 11, 12, MAX_DOC_ID]),
        ("sentencepiece_ids", [row[0] for row in odd_rows(0)]),
    ],
)
def test_stage_handles_edge_case_rows(spark, name, kept):
    docs_df = documents(spark, odd_rows())
    result_df = materialize(STAGES[name](spark, docs_df, "unused"))
    if name == "source_mix":
        assert Counter(kept) <= count_doc_ids(result_df) <= Counter(kept * 2)
    else:
        assert count_doc_ids(result_df) == Counter(kept)
    assert name == "sentencepiece_ids" or result_df.dtypes == docs_df.dtypes


@pytest.mark.parametrize("are_exact", [True, False])
def test_language_id_retains_clean_documents_despite_repetitive_duplicates(
    spark, are_exact
):
    clean_rows = [
        (n, generate_text(n, 40, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    # Synthetic noise: a third of the rows consist of a single repeated word.
    noise_rows = [
        (n, "kalo " * 40_000 + ("" if are_exact else str(n))) for n in range(100, 130)
    ]
    retained_ids = count_doc_ids(
        STAGES["language_id"](
            spark, documents(spark, clean_rows + noise_rows), "unused"
        )
    )
    assert [doc_id for doc_id, *_ in clean_rows if doc_id not in retained_ids] == []


def test_language_id_retains_clean_documents_despite_duplicates_with_many_ngrams(spark):
    clean_rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["aa"] * 20 + ["bb"] * 380)
    ]
    # Synthetic noise: every character in the text is distinct.
    noise_rows = [
        (n, "".join(map(chr, range(0x4E00, 0x9E00)))) for n in range(400, 600)
    ]
    retained_ids = count_doc_ids(
        STAGES["language_id"](
            spark, documents(spark, clean_rows + noise_rows), "unused"
        )
    )
    assert [doc_id for doc_id, *_ in clean_rows if doc_id not in retained_ids] == []


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert STAGES[name](spark, documents(spark, []), "unused").isEmpty()


@pytest.mark.parametrize("name", ["exact_dedup", "simhash_dedup", "source_mix"])
def test_stage_shuffles_full_rows_at_most_once(spark, override, name):
    override({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = STAGES[name](spark, documents(spark, [(1, generate_text(1))]), "unused")
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) <= 1
    assert "hashpartitioning(cast(" not in plan


def test_jobs_are_exposed_as_cli_commands():
    parser = build_parser(discover_jobs(jobs))
    args = parser.parse_args(["source_mix", "data", "--weights", "3", "1"])
    assert (args.job, args.weights) == (jobs.source_mix, [3, 1])
