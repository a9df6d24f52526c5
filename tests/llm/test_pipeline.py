import pandas as pd
import pytest

import corpus_pipeline
from tablewright.sources.tables import read_table
from tablewright.workspace import stash
from tests.llm.corpus import make_edge_case_documents

STAGES = dict(corpus_pipeline.STAGES)


def collect_stage_results(spark, docs, folder):
    results = {}
    for name, stage in STAGES.items():
        docs = stash(stage(spark, docs, folder))
        results[name] = docs.toPandas()
    return results


@pytest.fixture(scope="module")
def staged(spark, larger_data_dir):
    return collect_stage_results(
        spark, read_table(spark, larger_data_dir, "documents"), larger_data_dir
    )


def test_each_stage_applies_its_transformation(staged, larger_data_dir):
    tables = ("documents", "labels", "benchmark")
    docs, labels, items = (
        pd.read_parquet(f"{larger_data_dir}/{name}.parquet") for name in tables
    )
    non_toxic, deduplicated, decontaminated, masked, mixed = staged.values()
    assert all(
        pdf.dtypes.equals(docs.dtypes)
        for pdf in (non_toxic, deduplicated, decontaminated, masked)
    )

    retention_rate = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] > 0.98 and retention_rate[1] < 0.4
    assert (
        non_toxic.text.duplicated().any() and not deduplicated.text.duplicated().any()
    )
    is_contaminated = deduplicated.text.map(
        lambda text: any(item in text for item in items.text)
    )
    assert is_contaminated.any() and set(decontaminated.doc_id) == set(
        deduplicated.doc_id[~is_contaminated]
    )
    assert (
        decontaminated.text.str.contains("@mail").any()
        and not masked.text.str.contains("@mail").any()
    )
    assert (
        set(masked.doc_id) == set(decontaminated.doc_id)
        and (masked.n_chars == masked.text.str.len()).all()
    )
    words_in, words_out = (
        pdf.text.str.split().str.len().sum() for pdf in (masked, mixed)
    )
    assert (
        words_out == pytest.approx(1.5 * words_in, abs=masked.source.nunique() / 2)
        and mixed.epoch.max() == 2
    )


def test_end_to_end_run_matches_staged_output(spark, staged, larger_data_dir):
    actual = corpus_pipeline.run(spark, larger_data_dir).toPandas()
    assert sorted(actual.itertuples(index=False)) == sorted(
        staged["mixing"].itertuples(index=False)
    )


def test_all_stages_handle_edge_case_rows(spark, data_dir):
    docs = make_edge_case_documents(spark)
    *filtered, mixed = collect_stage_results(spark, docs, data_dir).values()
    assert [len(pdf) for pdf in filtered] == [11, 9, 9, 9]
    assert all(
        list(pdf.columns[: len(docs.columns)]) == docs.columns
        for pdf in (*filtered, mixed)
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    results = collect_stage_results(
        spark, read_table(spark, data_dir, "documents").limit(0), data_dir
    )
    assert all(pdf.empty for pdf in results.values())
