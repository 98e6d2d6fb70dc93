import random
from collections import Counter

from tests.llm.building import count_rows_by, documents, odd_rows, generate_text
from tillhouse.llm.sentence_spans import remove_repeated_spans


def run_span_dedup(spark, rows, **options):
    result_df = remove_repeated_spans(documents(spark, rows), **options)
    return {row.doc_id: row.text for row in result_df.collect()}


def test_matches_sequential_reference(spark):
    rng = random.Random(1)
    sentence_pool = ["One two.", "Three!", "Is it 3.5?", '"Yes."', "Fünf..."]
    corpus = [rng.choices(sentence_pool, k=rng.randint(0, 9)) for _ in range(60)]
    seen, expected = set(), Counter()
    for doc_id, sentences in enumerate(corpus):
        removed = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            removed |= set(range(start, start + 3)) if span in seen else set()
            seen.add(span)
        deduped_text = "".join(
            f"{text} " for i, text in enumerate(sentences) if i not in removed
        )
        expected[doc_id, deduped_text, len(sentences), len(removed)] += 1

    rows = [
        (doc_id, "".join(f"{text} " for text in doc))
        for doc_id, doc in enumerate(corpus)
    ]
    result_df = remove_repeated_spans(documents(spark, rows))
    assert (
        count_rows_by(result_df, "doc_id", "text", "n_sentences", "n_removed")
        == expected
    )


def test_keeps_first_occurrence_regardless_of_sentence_separator(spark):
    rows = [
        (2, "Own. A b.\nC d.  E f.\nEnd"),
        (1, "A b. C d. E f."),
        (3, "A b. C d. Other."),
    ]
    assert run_span_dedup(spark, rows) == {1: rows[1][1], 2: "Own. End", 3: rows[2][1]}


def test_removes_duplicates_within_document_and_in_text_without_spaces(spark):
    rows = [(1, "a\nb\nc\nx\na\nb\nc"), (2, "甲。乙。丙。丁。甲。乙。丙。")]
    assert run_span_dedup(spark, rows) == {1: "a\nb\nc\nx\n", 2: "甲。乙。丙。丁。"}


def test_single_long_sentence_counts_as_span(spark):
    passage = generate_text(1, 55).replace(".", "") + "."
    rows = [(1, f"First. {passage} Then."), (2, f"Second. {passage} Last.")]
    assert run_span_dedup(spark, rows) == {1: rows[0][1], 2: "Second. Last."}


def test_handles_edge_case_rows(spark):
    rows = odd_rows()
    # The null doc_id sorts first, so the identical text in doc_id 1 is treated as the duplicate.
    expected = Counter((row[0], "" if row[0] == 1 else row[1] or "") for row in rows)
    assert (
        count_rows_by(remove_repeated_spans(documents(spark, rows)), "doc_id", "text")
        == expected
    )


def test_handles_empty_input(spark):
    assert run_span_dedup(spark, []) == {}
