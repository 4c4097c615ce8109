import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spellgrid.llm.decontamination import benchmark_overlap
from spellgrid.scratch import stage
from spellgrid.sources.inputs import read_table
from tests.llm.support import make_documents, edge_case_rows
from tests.support import read_parquet_rows, collect_sorted


def test_packed_corpus_excludes_low_quality_duplicate_and_contaminated_documents(
    spark, data_dir
):
    packed = collect_sorted(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "n_tokens"
    )
    packed_ids = {doc_id for doc_id, *_ in packed}
    assert [start for _, start, _ in packed] == [
        0,
        *[start + n for _, start, n in packed[:-1]],
    ]

    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(data_dir, "documents")
    }
    assert (
        0.25 * len(texts) < len({texts[doc_id] for doc_id in packed_ids}) == len(packed)
    )
    low_quality_ids = {
        row["doc_id"]
        for row in read_parquet_rows(data_dir, "labels")
        if row["quality"] == 0
    }
    assert len(low_quality_ids & packed_ids) <= 0.05 * len(low_quality_ids)
    tables = [read_table(spark, data_dir, name) for name in ("documents", "benchmark")]
    overlap = benchmark_overlap(*tables)
    assert packed_ids.isdisjoint(
        row.doc_id for row in overlap.filter("contaminated").collect()
    )


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_each_stage_handles_edge_cases_and_preserves_schema(spark, data_dir, rows):
    null_string = F.lit(None).cast("string")
    docs = stage(
        make_documents(spark, rows).withColumns(
            {"lang": null_string, "source": null_string}
        )
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, apply_filter in filters:
        filtered = apply_filter(spark, docs, data_dir)
        assert filtered.dtypes == docs.dtypes, name
        assert set(collect_sorted(filtered)) <= set(collect_sorted(docs)), name
    assert pack(spark, docs, data_dir).count() == len(rows)
