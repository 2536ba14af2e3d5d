import runpy
import sys

import pytest

from tests.llm.support import write_corpus, document_rows


def run(monkeypatch, *arguments):
    monkeypatch.setattr(sys, "argv", ["cartwright.llm", *arguments])
    runpy.run_module("cartwright.llm", run_name="__main__")


def test_help_lists_jobs(monkeypatch, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(monkeypatch, "--help")
    assert (
        exc_info.value.code == 0 and "near_duplicate_groups" in capsys.readouterr().out
    )


def test_job_prints_result_rows(spark, monkeypatch, capsys, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=document_rows([(1, "Under the MIT License.")])
    )
    run(monkeypatch, "license_matches", corpus_dir)
    assert "MIT" in capsys.readouterr().out
