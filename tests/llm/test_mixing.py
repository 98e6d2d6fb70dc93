import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.building import count_rows_by, documents, odd_rows, generate_text
from tillhouse.llm.mixing import mix_corpus, weights_by_source, plan_mix, cyclic_weights

MIX_OPTIONS = {"weights": cyclic_weights((5, 2, 1)), "scale": 1.5, "max_epochs": 2}


def words(text):
    return len((text or "").encode().split())


def compute_expected_targets(sizes):
    """Allocate the word budget by weight, repeatedly redistributing any excess over the epoch cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle((5, 2, 1)), strict=False)), {}
    while weights:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        capped = {source: 2 * sizes[source] for source in shares}
        capped = {source: cap for source, cap in capped.items() if shares[source] > cap}
        targets |= capped or shares
        weights = {
            source: weights[source] for source in weights if source not in targets
        }
    return targets


def uneven_rows():
    rng = random.Random(1)
    sources = [
        "Z",
        "a",
        "b",
        "hot",
        "hot",
        "hot",
        "hot",
        "hot",
        "hot",
        "é",
        "￿",
        "🙂",
        None,
    ]
    rows = [
        (n, generate_text(n, rng.randint(0, 50)), "aa", rng.choice(sources))
        for n in range(300)
    ]
    return [
        *rows,
        (300, "", "aa", "empty"),
        *[(301, generate_text(1, 9), "aa", "hot")] * 100,
    ]


@pytest.fixture(params=[uneven_rows, odd_rows, list])
def docs(request, spark, override):
    override({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return documents(spark, request.param())


def test_each_source_is_sampled_to_its_exact_budget(docs):
    input_rows = docs.collect()
    plan = plan_mix(docs, **MIX_OPTIONS).collect()
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        (row.doc_id, row.source, words(row.text)) for row in input_rows
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(float(target)) for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        epochs = [Fraction(row.taken, row.size) for row in rows if row.size] or [0]
        assert max(epochs) <= 2 and max(epochs) - min(epochs) <= 1
        assert sum(doc_epochs.denominator > 1 for doc_epochs in epochs) <= 1


def test_mixed_corpus_matches_planned_word_counts(docs):
    planned_counts = Counter()
    sampled_counts = Counter()
    for row in plan_mix(docs, **MIX_OPTIONS).collect():
        planned_counts[row.doc_id, row.source] += row.taken
    mixed_df = mix_corpus(docs, **MIX_OPTIONS)
    texts = {row.text or "" for row in docs.collect()}
    for row in mixed_df.collect():
        sampled_counts[row.doc_id, row.source] += words(row.text)
        assert any(text.startswith(row.text) for text in texts)
        assert (row.n_chars, row.taken) == (len(row.text), "extra")
    assert mixed_df.dtypes == docs.dtypes
    assert sampled_counts == planned_counts


def test_sampling_depends_on_seed_but_not_partitioning(spark, override):
    def collect_plan(docs, seed):
        return count_rows_by(
            plan_mix(docs, **MIX_OPTIONS, seed=seed), "doc_id", "taken"
        )

    docs = documents(spark, uneven_rows())
    baseline = collect_plan(docs, seed=0)
    override({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_plan(docs.repartition(7), seed=0) == baseline
    assert collect_plan(docs, seed=1) != baseline


def test_explicit_weights_upsample_small_source_and_exclude_unlisted_sources(spark):
    sizes = {"small": 10, "large": 100, "unwanted": 50, None: 40}
    rows = [
        (n, generate_text(n, size), "aa", source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    weights = weights_by_source({"small": 2, "large": 1, None: 1})
    plan = plan_mix(documents(spark, rows), weights, scale=0.5, max_epochs=3)
    assert dict(plan.select("source", "taken").collect()) == {
        "small": 30,
        "large": 35,
        "unwanted": 0,
        None: 35,
    }
