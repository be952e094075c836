import pytest

from passerby.cli import main
from passerby.sources.feeds import FOOTFALL
from tests.builders import footfall, write_csv
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments) -> None:
    main([str(argument) for argument in arguments])


def test_end_to_end_from_deliveries_to_filtered_report(spark, folder, tmp_path, capsys):
    model_dir = tmp_path / "model"
    write_csv(
        tmp_path / "march" / "footfall.csv",
        FOOTFALL,
        [footfall(population=10.0), footfall(population=5.0, day=20)],
    )
    write_csv(
        tmp_path / "fixes" / "footfall_fix.csv", FOOTFALL, [footfall(population=12.0)]
    )

    run("sites", folder.path, model_dir)
    run("clean", "footfall", tmp_path / "march", model_dir)
    run("merge", tmp_path / "fixes", model_dir)
    filters = ["--site-names", "Arcade", "--date-to", "2025-03-10"]
    run("report", "headline_kpis", model_dir, *filters, "--save", tmp_path / "result")

    assert "1 files cleaned, 0 skipped" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).select("year_month", "population"),
        [("2025-03", 12.0)],
    )


def test_list_prints_report_descriptions(capsys):
    run("list")
    assert (
        "The ten screens that delivered the most impressions" in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["report", "nonsense", "."], "no report nonsense"),
        (["report", "lost_screens", ".", "--hours", "8"], "takes no selection"),
        (["watch", "nowhere", "elsewhere"], "no folder for any of the feeds"),
        (["sites", "nowhere", "elsewhere"], "neither sites_active.parquet"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        run(*arguments)
