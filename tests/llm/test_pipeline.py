from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from cartwright.sources.scratch import get_scratch_dir
from tests.llm.support import (
    write_corpus,
    document_rows,
    make_documents_df,
    edge_case_texts,
    random_text,
)
from tests.support import SimulatedCrash, collect_multiset


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    question = random_text("question", 20)
    clean_rows = [
        (n, random_text(n, 100), "en", ["web", "books", None][n % 3]) for n in range(60)
    ]
    # The email address is synthetic.
    pii_row = (100, f"{random_text(100, 100)} someone@example.org")
    low_quality_row = (101, random_text(101, 100).replace(" ", " | "))
    duplicates = [(102, clean_rows[0][1]), (103, f"{clean_rows[1][1]} and more")]
    contaminated_row = (104, f"{random_text(104, 80)} {question}")
    edge_case_duplicate = edge_case_texts()[6]
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, question)])

    input_df = docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            pii_row,
            low_quality_row,
            *duplicates,
            contaminated_row,
            *edge_case_texts(),
        ],
    )
    changes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        before = collect_multiset(docs_df.select("doc_id", "text"))
        docs_df = spark.read.parquet(str(tmp_path / name))
        after = collect_multiset(docs_df.select("doc_id", "text"))
        changes.append((before - after, after - before))
        assert docs_df.dtypes == input_df.dtypes

    short_rows = [row for row in edge_case_texts() if len((row[1] or "").split()) < 20]
    assert changes == [
        (Counter([low_quality_row, *short_rows]), {}),
        (Counter([*duplicates, edge_case_duplicate]), {}),
        ({contaminated_row: 1}, {}),
        ({pii_row: 1}, {(100, f"{random_text(100, 100)} [email]"): 1}),
    ]
    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    total_words = sum(len(text.split()) for _, text in after)
    assert abs(sum(len(row.text.split()) for row in mixed_rows) - total_words) <= 1
    assert max(row.epoch for row in mixed_rows) == 3


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_run_resumes_reprocesses_changed_input_and_cleans_up_scratch(
    spark, tmp_path, warehouse, stop_before, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2:4])
    texts = [random_text(n, 30) for n in range(3)]
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    existing_step_dirs = set(scratch_dir.glob("*/step-*"))

    def write_input(benchmark_text):
        write_corpus(
            tmp_path,
            documents=document_rows(enumerate(texts)),
            benchmark=[(1, benchmark_text)],
        )

    def run_pipeline():
        output_df = corpus_pipeline.run(spark, str(tmp_path), store_dir=warehouse.root)
        versions = [
            warehouse.version(name).number for name, _ in corpus_pipeline.STAGES
        ]
        return sorted(row.doc_id for row in output_df.collect()), versions

    write_input(texts[0])
    stop_before("personal_data")
    with pytest.raises(SimulatedCrash):
        run_pipeline()
    assert run_pipeline() == ([1, 2], [1, 1])
    write_input(texts[1])
    assert run_pipeline() == ([0, 2], [2, 2])
    assert set(scratch_dir.glob("*/step-*")) == existing_step_dirs
