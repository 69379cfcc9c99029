import inspect

import pytest

from mentionrank.cli import build_parser, main
from mentionrank.jobs import JOBS
from tests.helpers import assert_same_rows, run_reference_sql, rows_of, utc


def test_help_lists_every_job_with_description(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and inspect.getdoc(job) for name, job in JOBS.items())


def test_options_are_passed_to_job(spark, tiny_dir, lake_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    options = [
        "--lake-dir",
        lake_dir,
        "--week-end",
        "2024-01-15",
        "--output",
        output_dir,
    ]
    main(["weekly_mention_counts", tiny_dir, *options])
    assert set(rows_of(spark.read.parquet(output_dir), "end_date")) == {
        (utc("2024-01-15"),)
    }


def test_streaming_job_accepts_files_per_batch(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    main(
        [
            "stream_count_upserts",
            tiny_dir,
            "--files-per-batch",
            "1",
            "--output",
            output_dir,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_dir),
        run_reference_sql("stream_count_upserts", tiny_dir),
    )


def test_leaderboard_via_service_requires_lake_dir_and_run_stamp(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["leaderboard_via_service", "in"])
    assert "required: --lake-dir, --run-stamp" in capsys.readouterr().err


def test_parses_catalog_options():
    options = [
        "--stop-words",
        "der",
        "die",
        "--bracket-patterns",
        "--shop",
        "https://a.example/",
    ]
    args = build_parser().parse_args(["chain_weekly_jobs", "in", *options])
    assert (args.stop_words, args.bracket_patterns) == (["der", "die"], [])
    assert args.shop == "https://a.example/"
