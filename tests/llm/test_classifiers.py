"""Tests for character n-grams and the language and toxicity classifiers built on them."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.building import (
    SYLLABLES,
    count_rows_by,
    documents,
    odd_rows,
    generate_text,
)
from tillhouse.llm import jobs, language, ngrams, toxicity
from tillhouse.llm.corpus import read_table

# A made-up word that serves as the toxic term in these tests.
TOXIC_WORD = "grubwaffle"


def count_all_ngrams(texts, ngram_sizes):
    chunks = ngrams.iter_hashed_ngrams(texts, ngram_sizes)
    return Counter(
        pair for chunk in chunks for pair in zip(*map(list, chunk), strict=True)
    )


def test_ngrams_ignore_case_punctuation_and_chunk_boundaries(monkeypatch):
    texts = ["Ab, CD!", None, "ab cd", generate_text(1)]
    unchunked_counts = count_all_ngrams(texts, (3, 5))
    per_text = [
        {ngram for text_index, ngram in unchunked_counts if text_index == i}
        for i in range(3)
    ]
    assert per_text[0] == per_text[2] and len(per_text[0]) == 5 + 3 and not per_text[1]
    monkeypatch.setattr(ngrams, "CHUNK_CHARS", 7)
    assert count_all_ngrams(texts, (3, 5)) == unchunked_counts


def test_tally_preserves_counts_when_key_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(ngrams, "MAX_TALLY_KEYS", 64)
    chunks = np.random.default_rng(1).integers(0, 100, (30, 20))
    total = Counter()
    for keys, counts in ngrams.tally(chunks):
        total.update(dict(zip(keys, counts, strict=True)))
    assert total == Counter(chunks.ravel())


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang)
        for lang in SYLLABLES
        for n in range(100, 130)
    ]
    return documents(spark, rows + odd_rows())


def test_language_id_accuracy_on_held_out_documents(spark, small_dir):
    predictions = jobs.language_id(spark, small_dir).join(
        read_table(spark, small_dir), "doc_id"
    )
    outcomes = count_rows_by(
        predictions.filter("held_out"), col("lang_pred") == col("lang")
    )
    assert outcomes.total() > 250 and outcomes[(True,)] / outcomes.total() >= 0.98


def test_language_id_handles_edge_cases(spark, labelled):
    # "x" is in the training set and must not be displaced by the long document. "q" is unseen.
    filters = language.train_language_filters(labelled)
    docs = documents(spark, [*odd_rows(), (13, "q")])
    for row in language.with_language(docs, filters).collect():
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score) == ("und", 0)
        elif row.text == "q":
            assert (row.lang_pred, row.score) == ("aa", 0)
        else:
            assert row.lang_pred == (row.lang or "aa") and 0.7 < row.score <= 1
    filtered_df = language.filter_by_language(docs, filters)
    assert filtered_df.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == {
        1,
        6,
        None,
        8,
        -10,
        11,
        12,
        2**63 - 1,
    }
    assert language.filter_by_language(docs, filters, languages=["bb"]).count() == 1


def test_scores_correct_for_bloom_filter_false_positives(labelled):
    filters = language.train_language_filters(labelled, filter_bits=11)
    assert filters.false_positive_rates.min() > 0.15
    unseen_text = "".join(
        map(chr, np.random.default_rng(1).integers(0x4E00, 0x9F00, 20_000))
    )
    langs, scores = filters.predict(
        [unseen_text, *(generate_text(1, 80, lang) for lang in SYLLABLES)]
    )
    assert scores[0] < 0.05 and scores[1:].min() > 0.9
    assert langs[1:] == list(SYLLABLES)


def test_language_with_many_rare_ngrams_is_not_filtered_out(spark):
    code_points = np.random.default_rng(1).zipf(1.3, (20, 5000)) % 5000 + 0x4E00
    docs = documents(
        spark, [(0, "".join(map(chr, text)), "zz") for text in code_points]
    )
    filters = language.train_language_filters(docs)
    assert filters.own_coverage[0] < 0.5
    assert language.filter_by_language(docs, filters).count() == 20


def test_language_bitmask_supports_more_than_eight_languages(spark):
    texts = {
        f"l{n}": "".join(chr(0x4E00 + 10 * n + k) for k in range(10)) * 3
        for n in range(19)
    }
    docs = documents(spark, [(0, text, lang) for lang, text in texts.items()])
    assert language.train_language_filters(docs).predict(list(texts.values()))[
        0
    ] == list(texts)


def test_empty_training_set_predicts_undetermined_language(spark):
    filters = language.train_language_filters(documents(spark, []))
    predictions = language.with_language(documents(spark, [(1, "word")]), filters)
    assert count_rows_by(predictions, "lang_pred", "score") == {("und", 0): 1}
    assert language.with_language(documents(spark, []), filters).isEmpty()


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_dir):
    scores = jobs.toxicity_scores(spark, large_dir).filter("held_out")
    labelled_scores = scores.join(read_table(spark, large_dir, "labels"), "doc_id")
    confusion_matrix = count_rows_by(labelled_scores, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )


def test_log_count_ratio_counts_an_ngram_once_per_text(spark):
    rows = [("ab " * 200_000, 1), ("ab", 1), ("ab", 0), ("", 0), ("", 0)]
    examples = spark.createDataFrame(rows, "text string, label int")
    ((_, ngram),) = count_all_ngrams(["ab"], toxicity.NGRAM_SIZES)
    ratios = toxicity._log_count_ratios(examples, positives=2, negatives=3)
    ngram_row = ratios.filter(col("ngram") == int(ngram)).first()
    rate = 2.5 / 6
    assert ngram_row.ratio == pytest.approx(
        math.log((2 + rate) / rate * (1 - rate) / (2 - rate))
    )


def test_duplicate_examples_do_not_change_toxicity_model(spark):
    rows = [
        (generate_text(n) + f" {TOXIC_WORD}" * (n % 4 == 0), int(n % 4 == 0))
        for n in range(100)
    ]
    rows.append((f"{generate_text(100, 300, 'bb')} {TOXIC_WORD}", 1))
    baseline_model, model_with_duplicates = (
        toxicity.train_classifier(
            spark.createDataFrame(examples, "text string, label int")
        )
        for examples in (rows, rows + rows[-1:] * 50)
    )
    assert len(baseline_model.ngrams) and np.array_equal(
        model_with_duplicates.ngrams, baseline_model.ngrams
    )
    texts = [generate_text(200), f"{generate_text(201)} {TOXIC_WORD}"]
    assert model_with_duplicates.predict(texts) == pytest.approx(
        baseline_model.predict(texts), abs=1e-4
    )
    assert list(model_with_duplicates.predict(texts) >= 0.5) == [False, True]


@pytest.mark.parametrize("broadcast_labels", [1000, 0])
def test_toxicity_handles_edge_cases(spark, monkeypatch, broadcast_labels):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_LABELS", broadcast_labels)
    rows = [
        (n, generate_text(n) + f" {TOXIC_WORD}" * (n % 4 == 0)) for n in range(100, 300)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(100, 300)]
    label_rows += [(100, 0), (101, None), (None, 1), (2, 0), (8, 0), (999, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    examples = toxicity.join_labels(documents(spark, rows + odd_rows()), labels)
    assert count_rows_by(examples, "label") == {(1,): 50, (0,): 154}

    toxic_suffix_row = (50, f"{generate_text(50, 30_000)} {TOXIC_WORD.upper()}!")
    docs = documents(spark, [*odd_rows(), toxic_suffix_row])
    scored = toxicity.with_toxicity(docs, toxicity.train_classifier(examples)).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.predicted] == [50]


@pytest.mark.parametrize("marks, predicted", [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_toxicity_prediction_is_constant_without_both_classes(spark, marks, predicted):
    examples = spark.createDataFrame(
        [("word", label) for label in marks], "text string, label int"
    )
    model = toxicity.train_classifier(examples)
    scored = toxicity.with_toxicity(documents(spark, [(1, "word"), (2, None)]), model)
    assert count_rows_by(scored, "predicted") == {(predicted,): 2}
    assert toxicity.with_toxicity(documents(spark, []), model).isEmpty()
