"""Compare each exact-result report with its SQL statement on sample, corrupted and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from passerby.plans import catalog, sql
from tests.builders import InputFolder
from tests.compare import assert_matches_sql, connect_duckdb

STATEMENTS = sql.load_statements()


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, damaged_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""
    empty_input = InputFolder(tmp_path_factory.mktemp("empty"))
    input_dirs = {
        "sample": sample_dir,
        "damaged": damaged_dir,
        "empty": str(empty_input.path),
    }

    def run_comparison(tables: str, name: str) -> None:
        assert_matches_sql(
            catalog.get_plans_by_name()[name](spark, input_dirs[tables]),
            connect_duckdb(input_dirs[tables]),
            STATEMENTS[name],
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.function is test_report_matches_its_sql
    )
    with ThreadPoolExecutor(6) as executor:
        yield {
            (params["tables"], params["name"]): executor.submit(
                run_comparison, **params
            )
            for params in selected_params
        }
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "damaged", "empty"])
def test_report_matches_its_sql(comparisons, tables, name):
    comparisons[tables, name].result()
