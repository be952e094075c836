"""Predicates and aggregates for selecting one aggregation level of the footfall cube.

The feed mixes totals with their breakdowns. A person seen in three different hours is counted in three
hourly rows but only once in the daily row, and segments overlap in the same way, so an unfiltered sum
overcounts several times over. Every metric filters to its level with one of these predicates. Counts
are additive across radii.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from passerby.vocabulary import KPIS, WHOLE_DAY_HOUR

IS_GRAND_TOTAL = "is_grand_total = 1"
IS_DAILY = f"hour = {WHOLE_DAY_HOUR}"
IS_HOURLY = f"hour <> {WHOLE_DAY_HOUR}"
IS_VALID_HOUR = "(hour >= 0 AND hour <= 23)"
IS_DAILY_TOTAL = f"({IS_DAILY} AND {IS_GRAND_TOTAL})"
IS_HOURLY_TOTAL = f"({IS_GRAND_TOTAL} AND {IS_HOURLY})"
IS_DAILY_OR_HOURLY_TOTAL = f"({IS_GRAND_TOTAL} AND hour IS NOT NULL)"
HAS_DATE = "date IS NOT NULL"
IS_KNOWN_SITE = "known_site"


def conditional_agg_sql(
    agg_func: str, column: str, condition: str | None = None
) -> str:
    """Build SQL that aggregates the rows matching ``condition``, so one scan can compute several levels."""
    return f"{agg_func}({column})" + (
        f" FILTER (WHERE {condition})" if condition else ""
    )


def conditional_sum(column: str, alias: str, condition: str | None = None) -> Column:
    """Sum a column over the rows matching ``condition``. The result is null if there are no values."""
    return expr(f"{conditional_agg_sql('sum', column, condition)} AS {alias}")


def kpi_sums(condition: str | None = None, names: str = "{}") -> list[Column]:
    """Return sums of the three published KPIs, aliased using the format string ``names``."""
    return [
        conditional_sum(column, names.format(kpi), condition)
        for kpi, column in KPIS.items()
    ]


def kpi_rollup_sums(condition: str | None = None) -> list[Column]:
    """Return sums that roll up the KPI columns produced by ``kpi_sums``."""
    return [conditional_sum(kpi, kpi, condition) for kpi in KPIS]
