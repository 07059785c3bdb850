"""The command line lists jobs and runs one into a Parquet folder."""

import os

import pytest

from vitrine.__main__ import available_jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("top_products", "topic_backfill", "stream_top_products"):
        assert name in out
    assert len(available_jobs()) >= 60


def test_run_job_to_parquet(spark, tables_root, tmp_path):
    tables_dir = os.path.join(tables_root, "sf0.001")
    target = str(tmp_path / "top")
    assert main(["top_products", tables_dir, "--day", "2024-07-08", "--output", target]) == 0
    rows = spark.read.parquet(target).collect()
    assert 0 < len(rows) <= 10


def test_rejects_unknown_parameters(tables_root):
    with pytest.raises(SystemExit):
        main(["top_countries", tables_root, "--country", "DE"])
