"""Tests for running jobs and passing their parameters from the command line."""

from datetime import date

from cinetill.__main__ import build_parser, main
from cinetill.jobs import all_jobs
from cinetill.sources.store import load_tables


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_prints_report_to_stdout(make_shop, capsys):
    shop = make_shop(
        movies=[(1, "Tide"), (2, "Tidings")],
        movie_attributes=[(1, "genre", "War"), (2, "genre", "Short")],
    )
    main(["search_page", shop, "--text", "tid", "--genres", "War", "Drama", "--n", "5"])
    stdout = capsys.readouterr().out
    assert "Tide" in stdout and "Tidings" not in stdout


def test_job_publishes_tables_and_writes_report(spark, make_shop, out_dir, tmp_path):
    report_dir = str(tmp_path / "report")
    options = [
        "--out-dir",
        out_dir,
        "--as-of",
        "2022-02-03",
        "--report-dir",
        report_dir,
    ]
    main(["open_new_carts", make_shop(customers=[(5,)]), *options])
    assert load_tables(spark, out_dir)["shop_orders"].first().orderdate == date(
        2022, 2, 3
    )
    assert spark.read.parquet(report_dir).first().customerid == 5
