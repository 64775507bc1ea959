from datetime import date

import pytest

from tests.tables import run
from wardcast import cli


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out and name in parser.format_help()


def test_exit_status_and_saved_result(spark, tables, out, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = tables(training_runs=[run(1), run(2, rate=0.9)])
    promote_args = [
        "promote_run",
        "--data-dir",
        data_dir,
        "--output-dir",
        out,
        "--run-id",
    ]
    assert cli.main([*promote_args, "1", "--save-to", f"{out}/result"]) == 0
    assert spark.read.parquet(f"{out}/result").first().stage == "Production"
    assert cli.main([*promote_args, "2"]) == 1
    assert "under_rate_ok" in capsys.readouterr().err
