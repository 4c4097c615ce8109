import random

import pytest
from pyspark.sql import functions as F

from spellgrid.llm import queries
from spellgrid.llm.mixing import sample_mixture, keyword_topic, rake, token_count
from tests.llm.support import (
    make_documents,
    sort_rows,
    edge_case_rows,
    executed_plan,
    random_text,
)
from tests.support import make_dataframe, collect_sorted

SCHEMA = "doc_id LONG, source STRING, lang STRING, weight STRING, tokens LONG"


def correlated_rows():
    rng = random.Random(0)
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "fr"], [4, 1] if source == "web" else [1, 1])[0]
        yield doc_id, source, lang, rng.choice("xxy"), rng.randint(
            1, 50 if source else 99
        )


def totals(df, group_col, value_col):
    return dict(df.groupBy(group_col).agg(F.sum(value_col)).collect())


@pytest.mark.usefixtures("no_broadcasts")
def test_sample_matches_all_target_marginals(spark):
    corpus = make_dataframe(spark, list(correlated_rows()), SCHEMA)
    source_weights = {"web": 2, "books": 2, None: 1, "absent": 9}
    cells = rake(
        corpus, {"source": source_weights, "lang": 0.0, "weight": 1.0}, "tokens", 0.3
    )
    sample = sample_mixture(corpus, cells)
    corpus_totals = totals(corpus, "weight", "tokens")
    budget = 0.3 * sum(corpus_totals.values())
    targets = {
        "source": {"web": 0.4 * budget, "books": 0.4 * budget, None: 0.2 * budget},
        "lang": {"en": budget / 2, "fr": budget / 2},
        "weight": {value: 0.3 * tokens for value, tokens in corpus_totals.items()},
    }
    for column, target in targets.items():
        assert totals(sample, column, F.expr("tokens * probability")) == pytest.approx(
            target, 1e-3
        )
        assert totals(sample.where("sampled"), column, "tokens") == pytest.approx(
            target, 0.08
        )


def test_rare_source_is_fully_sampled_and_unlisted_source_is_dropped(spark):
    source_tokens = [("rare", 10), ("web", 800), ("spam", 190), ("void", None)]
    corpus = make_dataframe(
        spark, [(n, s, "en", "x", t) for n, (s, t) in enumerate(source_tokens)], SCHEMA
    )
    cells = rake(corpus, {"source": {"rare": 1, "web": 1}}, "tokens", 0.4)
    actual = collect_sorted(sample_mixture(corpus, cells), "doc_id", "probability")
    assert [probability for _, probability in actual[:3]] == pytest.approx([1, 0.25, 0])


def test_token_count_and_keyword_topic(spark):
    corpus = make_documents(
        spark, [(1, None), (2, " a\tb\n"), (3, "law and code"), (4, "code")]
    )
    topic = keyword_topic("text", {"legal": ["law"], "technical": ["code"]}, "general")
    assert collect_sorted(corpus.select("doc_id", token_count("text"), topic)) == [
        (1, 1, "general"),
        (2, 3, "general"),
        (3, 4, "legal"),
        (4, 2, "technical"),
    ]


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_assigns_probability_to_every_row_without_python_udfs(spark, rows):
    corpus = make_documents(spark, rows).withColumns(
        {"source": F.lit(None), "lang": F.lit("en")}
    )
    sample = queries.balanced_sample(corpus)
    assert collect_sorted(sample, "probability") == [(0.5,)] * len(rows)
    assert not any(
        node in executed_plan(sample) for node in ("Python", "Arrow", "Pandas")
    )


def test_source_mixture_report_matches_balanced_sample(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        *[(n, random_text(n, n) + " a@b" * (n % 2)) for n in range(60)],
    ]
    source = F.when(F.col("doc_id") % 3 == 0, "web")
    corpus = make_documents(spark, rows).withColumns(
        {"source": source, "lang": F.lit("en")}
    )
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.source_mixture(spark, str(tmp_path)).drop("probability")
    sample = queries.balanced_sample(corpus).withColumn("n_tokens", token_count("text"))
    assert sort_rows(report.collect()) == sort_rows(
        sample.select(*report.columns).collect()
    )
    assert not any("documents.parquet" in path for path in report.inputFiles())
