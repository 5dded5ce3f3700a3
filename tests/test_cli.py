"""End-to-end tests for the command-line interface."""

from hirehouse.catalogue import all_queries
from hirehouse.cli import main
from hirehouse.streaming.appends import CandidateAppend
from tests.support import assert_rows, get_sample_data_dir


def test_queries_can_be_listed_and_run(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )

    output_dir = str(tmp_path / "result")
    extracts_dir = get_sample_data_dir("sf0.001")
    assert (
        main(
            [
                "query",
                "audit_stamp",
                "--extracts",
                extracts_dir,
                "--run-time",
                "2025-03-04",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(output_dir).selectExpr("string(snapshot_date)").distinct(),
        [("2025-03-04",)],
    )

    assert main(["query", "audit_stamp", "--extracts", str(tmp_path)]) == 1
    assert "no extract of table person_in_charge" in capsys.readouterr().err
