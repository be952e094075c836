"""Run the jobs and reports from the command line."""

import argparse
import dataclasses
import datetime
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from passerby.jobs.clean import clean_folder
from passerby.jobs.intake import rebuild
from passerby.jobs.publish import UnfinishedModelError, publish
from passerby.jobs.reexports import merge_reexports
from passerby.jobs.refresh import refresh
from passerby.jobs.sites import publish_sites
from passerby.plans import catalog
from passerby.selection import Selection, SelectionError
from passerby.sources.feeds import FEEDS, FOOTFALL, LayoutError
from passerby.sources.inbox import FolderInbox
from passerby.sources.model_files import read_model_files, build_cast_report
from passerby.sources.releases import ReleaseStore
from passerby.sources.warehouse import CLEAN_TABLES, Warehouse
from passerby.streaming.control import await_queries
from passerby.streaming.ingest import start_ingest

_FILTER_FIELDS = [field.name for field in dataclasses.fields(Selection)]


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("passerby").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        LayoutError,
        SelectionError,
        UnfinishedModelError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(f"passerby: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="passerby", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(command=run)
        for name in positionals:
            added.add_argument(
                name, choices={"feed": FEEDS, "table": CLEAN_TABLES}.get(name)
            )
        return added

    def reading_csv(run, *positionals: str) -> argparse.ArgumentParser:
        added = command(run, *positionals)
        added.add_argument(
            "--multiline",
            action="store_true",
            help="let quoted fields of feed files hold line breaks",
        )
        return added

    held_back = {
        "nargs": "+",
        "default": (),
        "metavar": "FILE",
        "help": "deliveries to leave for a later run",
    }
    reading_csv(_refresh, "input", "output").add_argument("--hold-back", **held_back)
    reading_csv(_rebuild, "archive", "output")
    command(_publish, "model", "root")
    command(_restore, "root").add_argument("release", type=int)
    command(_releases, "root").add_argument(
        "--keep", type=int, default=2, help="how many releases must stay readable"
    )
    command(_sites, "input", "output").add_argument(
        "--separator", default=",", help="of sheets given as CSV"
    )
    reading_csv(_clean, "feed", "folder", "output").add_argument(
        "--format", choices=("parquet", "csv")
    )
    reading_csv(_merge, "folder", "output")
    reading_csv(_watch, "input", "output").add_argument(
        "--poll-every", help="keep running, e.g. '10 minutes'"
    )
    command(_retype, "table", "folder").add_argument(
        "--save", metavar="PATH", help="write the typed table there"
    )
    command(_list)

    report = reading_csv(_report, "name", "data")
    report.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to this new folder"
    )
    report.add_argument("--rows", type=int, default=100, help="rows to show")
    report.add_argument("--output-dir", help="where a job writes its tables")
    report.add_argument(
        "--filters-dir",
        help="where the selections and campaigns tables are, if not with the data",
    )
    report.add_argument("--code", help="the site that cell_drilldown opens")
    report.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        help="the day that cell_drilldown opens",
    )
    filters = report.add_argument_group("selection")
    for name in _FILTER_FIELDS:
        flag = "--" + name.replace("_", "-")
        if name.startswith("date_"):
            filters.add_argument(
                flag, type=datetime.date.fromisoformat, metavar="YYYY-MM-DD"
            )
        else:
            filters.add_argument(
                flag, type=int if name == "hours" else str, nargs="+", metavar="VALUE"
            )
    return parser


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("passerby")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _refresh(options: argparse.Namespace) -> None:
    """Write every table of the reporting model from the site sheets and the three feeds."""
    held_back = dict.fromkeys(FEEDS, options.hold_back)
    refresh(
        _get_spark_session(),
        options.input,
        options.output,
        held_back,
        options.multiline,
    ).show(truncate=False)


def _rebuild(options: argparse.Namespace) -> None:
    """Clean every file in the three folders of an archive anew, whatever its name."""
    spark = _get_spark_session()
    archive = FolderInbox.at(spark, options.archive, options.multiline, any_name=True)
    rebuild(archive, Warehouse(spark, options.output)).groupBy("feed").sum(
        "raw_rows", "clean_rows"
    ).show()


def _publish(options: argparse.Namespace) -> None:
    """Publish a refreshed model as the next release, without disturbing the reports that are running."""
    print(
        f"release {publish(Warehouse(_get_spark_session(), options.model), options.root).number} published"
    )


def _restore(options: argparse.Namespace) -> None:
    """Make an earlier release the current one again, without copying it."""
    restored = ReleaseStore(_get_spark_session(), options.root).restore(options.release)
    print(f"release {options.release} restored as release {restored.number}")


def _releases(options: argparse.Namespace) -> None:
    """List the releases, and the folders that the latest of them no longer read."""
    releases = ReleaseStore(_get_spark_session(), options.root)
    print("releases:", *releases.numbers())
    print("no longer read:", *releases.unused_folders(options.keep), sep="\n  ")


def _sites(options: argparse.Namespace) -> None:
    """Build and publish the site table from the four site sheets."""
    spark = _get_spark_session()
    sites = publish_sites(
        Warehouse(spark, options.input),
        Warehouse(spark, options.output),
        options.separator,
    )
    print(f"{sites.count()} sites published")


def _clean(options: argparse.Namespace) -> None:
    """Load and clean one feed's folder of monthly CSV files."""
    warehouse = Warehouse(_get_spark_session(), options.output, options.format)
    outcome = clean_folder(
        options.folder, FEEDS[options.feed], warehouse, options.multiline
    )
    print(
        f"{len(outcome.done)} files cleaned, {len(outcome.skipped)} skipped",
        *outcome.skipped,
        sep="\n  ",
    )


def _merge(options: argparse.Namespace) -> None:
    """Merge a folder of corrected footfall CSV files into the stored table."""
    spark = _get_spark_session()
    inbox = FolderInbox.of_feed(spark, FOOTFALL, options.folder, options.multiline)
    merged = merge_reexports(inbox, Warehouse(spark, options.output))
    print(f"{merged.count()} footfall rows stored")


def _watch(options: argparse.Namespace) -> None:
    """Clean the files of all three feeds that have arrived since the last run."""
    landing, warehouse = (
        Warehouse(_get_spark_session(), folder)
        for folder in (options.input, options.output)
    )
    await_queries(
        start_ingest(
            landing, warehouse, options.poll_every, multiline=options.multiline
        )
    )


def _retype(options: argparse.Namespace) -> None:
    """Load a folder of monthly Parquet files whose column types disagree, and show the values that don't fit."""
    spark = _get_spark_session()
    if options.save:
        read_model_files(spark, options.folder, options.table).write.parquet(
            options.save
        )
    unfit = build_cast_report(spark, options.folder, options.table).filter(
        "unfit_values > 0"
    )
    for row in unfit.orderBy("source_file", "metric").toLocalIterator():
        print(
            f"{row.source_file}: {row.metric}: {row.unfit_values} of {row.row_count} values unfit"
        )


def _list(_: argparse.Namespace) -> None:
    """List the reports."""
    for name, report in catalog.get_plans_by_name().items():
        print(f"{name:30}{inspect.getdoc(report)}")


def _report(options: argparse.Namespace) -> None:
    """Run a report on a folder of raw tables, or on the output of a refresh."""
    report = catalog.get_plans_by_name().get(options.name)
    if report is None:
        raise SystemExit(
            f"passerby: there is no report {options.name}; see 'passerby list'."
        )

    def given(names: Sequence[str]) -> dict:
        return {
            name: value
            for name in names
            if (value := getattr(options, name)) is not None
        }

    parameters = given(("output_dir", "filters_dir", "code", "date"))
    if options.multiline:
        parameters["multiline"] = True
    if filters := given(_FILTER_FIELDS):
        parameters["selection"] = Selection(**filters)
    if unknown := sorted(
        parameters.keys() - inspect.signature(report).parameters.keys()
    ):
        raise SystemExit(f"passerby: {options.name} takes no {' or '.join(unknown)}.")

    result = report(_get_spark_session(), options.data, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.orderBy(*result.columns).show(options.rows, truncate=False)
