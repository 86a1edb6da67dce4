from datetime import date

import pytest

from gridmix import catalog
from gridmix.cli import main
from gridmix.storage.report import RejectedInputError
from tests.compare import rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in catalog.jobs())


def test_job_accepts_options_and_writes_output(spark, small_data, tmp_path):
    output_path = f"{tmp_path}/curve"
    main(
        [
            "capacity_curve",
            "--data",
            small_data,
            "--as-of",
            "2020-02-29",
            "--out",
            output_path,
        ]
    )
    assert rows(spark.read.parquet(output_path))[-1][0] == date(2020, 2, 29)


def test_strict_mode_raises_and_writes_rejection_report(spark, medium_data, tmp_path):
    with pytest.raises(RejectedInputError, match="refused_responses"):
        main(
            [
                "weather_history",
                "--data",
                medium_data,
                "--strict",
                "--report",
                str(tmp_path),
            ]
        )
    assert spark.read.parquet(f"{tmp_path}/refused_responses").count() > 0
