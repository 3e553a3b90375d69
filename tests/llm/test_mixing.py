"""Tests for source mixing against hand-computed budgets and a sequential reference sampler."""

import hashlib
import random
from collections import Counter
from itertools import count

import pytest

from slotcast.errors import ConfigurationError
from slotcast.llm.mixing import WILDCARD, Mixture, compute_leaf_budgets, mix_sources
from slotcast.llm.queries import training_mixture
from tests.llm.support import generate_rows, make_text, with_conflicting_columns
from tests.support import get_data_dir, collect_sorted_rows, table

SIZED_DOCS_SCHEMA = "doc_id long, domain string, lang string, source string, size long"
TEXT_DOCS_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_unused_budget_to_siblings_before_ancestors(spark):
    tokens_by_path = {
        ("web", "en", "a"): 10,
        ("web", "en", "b"): 1000,
        ("web", "de", "a"): 1000,
        ("books", "en", "c"): 20,
        ("books", "de", "c"): 30,
        ("code", None, "d"): 1000,
        ("code", None, "banned"): 1000,
    }
    docs_df = table(
        spark,
        SIZED_DOCS_SCHEMA,
        [(i, *path, size) for i, (path, size) in enumerate(tokens_by_path.items())],
    )
    weights = {
        ("web",): 2,
        (WILDCARD, "en"): 3,
        ("books", "en"): 0.5,
        ("code", None, "banned"): 0,
    }
    mixture = Mixture(weights, total_tokens=1000, max_epochs=2, tokens="size")
    budgets = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(docs_df, mixture).collect()
    }
    assert [budgets[path] for path in tokens_by_path] == [20, 430, 150, 40, 60, 300, 0]


def test_each_leaf_fills_budget_from_prefix_of_shuffled_epochs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["cold", "rare", None]
    rows = [
        (i, *rng.choices("xy", k=2), rng.choice(sources), rng.randint(1, 99))
        for i in range(900)
    ]
    docs_df = table(spark, SIZED_DOCS_SCHEMA, rows)
    mixture = Mixture({("x",): 0.7}, share=1.1, max_epochs=2.5, tokens="size", seed=7)
    budgets = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(docs_df, mixture).collect()
    }
    assert sum(budgets.values()) == sum(row[4] for row in rows) * 11 // 10

    expected = []
    for path, remaining in budgets.items():
        leaf_rows = [row for row in rows if row[1:4] == path]
        epochs = count()
        while remaining:
            epoch = next(epochs)
            leaf_rows.sort(
                key=lambda row: hashlib.md5(b"7:%d:%d" % (epoch, row[0])).digest()
            )
            for doc_id, *_, size in leaf_rows:
                expected += (
                    [(doc_id, epoch, size, min(size, remaining))] if remaining else []
                )
                remaining -= min(size, remaining)
    actual = collect_sorted_rows(
        mix_sources(docs_df, mixture), "doc_id", "epoch", "n_tokens", "tokens_used"
    )
    assert actual == sorted(expected) and {row[1] for row in actual} == {0, 1, 2}


def test_skewed_source_is_balanced_across_partitions_in_shuffle_join(spark):
    rows = [
        (i, "x", "y", "hot" if i % 4 else f"cold{i % 100}", 1 + i % 9)
        for i in range(4000)
    ]
    docs_df = table(spark, SIZED_DOCS_SCHEMA, rows)
    mixture = Mixture(share=0.9, tokens="size")
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    try:
        mixed_rows = (
            mix_sources(docs_df, mixture)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    finally:
        for name in conf_overrides:
            spark.conf.unset(name)
    assert (
        sum(row.tokens_used for row in mixed_rows)
        == sum(row[4] for row in rows) * 9 // 10
    )
    partition_counts = Counter(row.task for row in mixed_rows if row.source == "hot")
    assert len(partition_counts) == 8 and max(partition_counts.values()) < 1.5 * min(
        partition_counts.values()
    )


def test_edge_case_rows_with_budget_exceeding_corpus_size(spark):
    rows = [
        (1, "a", None),
        (2, "a", " "),
        (3, None, "x y"),
        (3, None, "x y"),
        (None, "a", "z"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, TEXT_DOCS_SCHEMA, [*rows, (4, "b", make_text(50_000, 1))])
    )
    result_df = mix_sources(docs_df, Mixture(levels=("source",), total_tokens=10**15))
    assert result_df.columns == [*docs_df.columns, "n_tokens", "tokens_used"]
    assert collect_sorted_rows(result_df, "doc_id", "epoch", "tokens_used", "path") == [
        (None, 0, 1, "mine"),
        (3, 0, 2, "mine"),
        (3, 0, 2, "mine"),
        (4, 0, 50_000, "mine"),
    ]


def test_empty_input(spark):
    assert mix_sources(
        table(spark, TEXT_DOCS_SCHEMA, []), Mixture(levels=("source",))
    ).isEmpty()


def test_query_fills_budget_without_python_udfs(spark):
    mixed_df = training_mixture(spark, get_data_dir("sf0.01"))
    total_words = sum(
        len(row["text"].encode().split()) for row in generate_rows("documents")
    )
    tokens_by_domain = dict(
        collect_sorted_rows(mixed_df.groupBy("domain").sum("tokens_used"))
    )
    assert sum(tokens_by_domain.values()) == total_words
    assert tokens_by_domain["web"] / tokens_by_domain["news"] == pytest.approx(
        0.45 / 0.18, rel=1e-4
    )
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize(
    "weights", [{("web",): -1}, {(): 1}, {("a", "b", "c", "d"): 1}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ConfigurationError):
        Mixture(weights)
