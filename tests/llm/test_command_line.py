"""Test the CLI for the corpus operators."""

import os

from spokehouse.llm.__main__ import main
from spokehouse.sql_specs import sql_spec
from spokehouse.storage.scratch import get_scratch_root
from tests.comparison import assert_matches_sql


def test_job_writes_output_and_cleans_up_scratch_files(
    spark, sample_dir, tmp_path, monkeypatch
):
    def list_nonempty_scratch_dirs():
        return {
            dir_path for dir_path, _, files in os.walk(get_scratch_root(spark)) if files
        }

    monkeypatch.setattr("spokehouse.llm.__main__.build_session", lambda: spark)
    dirs_before = list_nonempty_scratch_dirs()
    output_path = str(tmp_path / "result")
    main(["quality_rules", sample_dir, output_path])
    assert list_nonempty_scratch_dirs() == dirs_before
    assert_matches_sql(
        spark.read.parquet(output_path), sql_spec("quality_rules"), sample_dir
    )
