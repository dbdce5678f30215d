from datetime import date

from phenorisk import cli
from tests.comparison import assert_same_rows, run_sql


def test_passes_options_to_entry_point(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--date-from",
        "2025-02-01",
        "--municipality-ids",
        "1",
        "2",
        "--output",
        output_path,
    ]
    cli.main(["captures_range", awkward_dir, *options])
    expected_sql = """
        SELECT capture_id FROM captures JOIN plots USING (plot_id)
        WHERE capture_date >= '2025-02-01' AND municipality_id IN (1, 2)
    """
    assert_same_rows(
        spark.read.parquet(output_path).select("capture_id"),
        run_sql(awkward_dir, expected_sql),
    )


def test_prints_preview_when_output_is_omitted(spark, awkward_dir, capsys):
    cli.main(["recent_weather", awkward_dir, "--count", "2", "--station-ids", "3"])
    assert capsys.readouterr().out.count("2024-12-") == 2
