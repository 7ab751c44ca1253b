import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    count_row_values,
    documents,
    generate_text,
)
from tests.support import add_parquet_file, load

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = {n: generate_text(n) for n in range(100, 200)}

# High-quality text containing a made-up toxic word.
TOXIC_DOCS = {
    n: f"grubwit {generate_text(n)} grubwit {generate_text(n + 100, 5)} grubwit"
    for n in range(400, 440)
}

# Synthetic documents, keyed by the stage that must remove them.
BAD_DOCS_BY_STAGE = {
    "quality_classifier": {
        n: " | ".join(generate_text(n).split()) for n in range(200, 230)
    }
    | TOXIC_DOCS,
    "exact_dedup": {50: CLEAN_DOCS[100].capitalize(), 51: CLEAN_DOCS[100]},
    "simhash_near_dedup": {300: f"{LONG_TEXT} ba"},
    "benchmark_decontamination": {301: f"{generate_text(301)} {BENCHMARK_ITEM}"},
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        {5: LONG_TEXT}
        | CLEAN_DOCS
        | {
            n: text
            for bad_docs in BAD_DOCS_BY_STAGE.values()
            for n, text in bad_docs.items()
        }
    )
    labels = [dict(doc_id=n, quality=int(n < 200), toxic=0) for n in range(120, 220)]
    labels += [dict(doc_id=n, quality=1, toxic=1) for n in range(400, 425)]
    add_parquet_file(
        data_dir,
        "documents",
        pa.table(
            {"doc_id": list(texts), "text": list(texts.values()), "kept": list(texts)}
        ),
    )
    add_parquet_file(data_dir, "labels", pa.Table.from_pylist(labels))
    add_parquet_file(
        data_dir, "benchmark", pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]})
    )
    return str(data_dir)


def test_each_stage_removes_its_bad_documents_from_previous_output(
    spark, corpus_dir, out
):
    packed_df = corpus_pipeline.run(spark, corpus_dir, out)
    input_rows = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    for name, bad_docs in BAD_DOCS_BY_STAGE.items():
        output_rows = pq.read_table(f"{out}/{name}").sort_by("doc_id").to_pylist()
        assert output_rows == [
            row for row in input_rows if row["doc_id"] not in bad_docs
        ]
        input_rows = output_rows
    assert set(count_row_values(packed_df, "doc_id")) == {
        (n,) for n in (5, *CLEAN_DOCS)
    }


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, out, monkeypatch
):
    started_stages = []

    def run_pipeline(last_condition: str, resume: bool):
        def make_filter_stage(condition: str):
            def stage(spark, docs, sf_dir):
                started_stages.append(condition)
                return docs.filter(condition)

            return stage

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [
                ("a", make_filter_stage("doc_id < 100")),
                ("b", make_filter_stage(last_condition)),
            ],
        )
        return corpus_pipeline.run(spark, corpus_dir, out, resume)

    failing_condition = "IF(doc_id = 51, raise_error('lost'), true)"
    with pytest.raises(PySparkException):
        run_pipeline(failing_condition, resume=False)
    with pytest.raises(ValueError, match="earlier run"):
        run_pipeline("doc_id > 5", resume=False)
    for _ in range(2):
        assert count_row_values(run_pipeline("doc_id > 5", resume=True), "doc_id") == {
            (50,): 1,
            (51,): 1,
        }
    assert started_stages == ["doc_id < 100", failing_condition, "doc_id > 5"]


# Document IDs that each stage retains from EDGE_CASE_DOCS.
EXPECTED_IDS_BY_STAGE = {
    "quality_classifier": [1, 2, 3, 5, 6, 6, 6, 8, None, None],
    "exact_dedup": [2, 3, 5, 6, 6, 8, None],
    "simhash_near_dedup": [1, 5, 6, 6, 8, None],
    "benchmark_decontamination": [1, 2, 3, 5, 6, 6, 6, 8, None, None],
    "best_fit_packing": [1, 2, 3, 5, 6, 6, 6, 8, None, None],
}


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_every_stage_handles_edge_cases_and_empty_input(
    spark, together, corpus_dir, name, is_empty
):
    @together
    def check(name, is_empty):
        input_df = documents(spark, [] if is_empty else EDGE_CASE_DOCS)
        result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, corpus_dir)
        if name == "best_fit_packing":
            result_df = result_df.filter("piece = 0")
        else:
            assert result_df.dtypes == input_df.dtypes
        assert result_df.toArrow().sort_by("doc_id")["doc_id"].to_pylist() == (
            [] if is_empty else EXPECTED_IDS_BY_STAGE[name]
        )


def test_empty_tables_pass_through_every_stage(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        add_parquet_file(tmp_path, name, load(small_dir, name)[:0])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
