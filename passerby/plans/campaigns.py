"""Client reports: projected audience for saved selections and delivered audience for campaigns.

The ``selections`` and ``campaigns`` tables change daily while the model is refreshed monthly, so they can
be stored in a separate ``filters_dir``. By default they are read from ``data_dir``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from passerby.functions.cube import HAS_DATE
from passerby.jobs.exports import export_campaigns, export_pages
from passerby.jobs.reexports import reexport_rows
from passerby.model import Model
from passerby.operators import affinity, audience, campaigns, kpis, saved_selections
from passerby.operators.audience import AUDIENCE_MEASURE
from passerby.operators.campaigns import PROFILE_WEIGHTS, Campaigns
from passerby.operators.saved_selections import SavedSelections
from passerby.sources.feeds import FOOTFALL
from passerby.sources.inbox import open_inbox
from passerby.sources.warehouse import Warehouse


def _open(
    spark: SparkSession, data_dir: str, filters_dir: str | None, table: str
) -> tuple[Model, DataFrame]:
    model = Model(spark, data_dir)
    return model, Warehouse(spark, filters_dir or model.tables.root).read(table)


def _resolve_selections(model: Model, selections: DataFrame) -> SavedSelections:
    return SavedSelections(selections, model.sites(*saved_selections.SITE_COLUMNS))


def _load_selections(
    spark: SparkSession, data_dir: str, filters_dir: str | None
) -> tuple[Model, SavedSelections]:
    """Load the saved selections and the model, filtered to the months they cover."""
    model, selections = _open(spark, data_dir, filters_dir, "selections")
    selection_set = _resolve_selections(model, selections)
    return model.for_months(selection_set.scope.takes_month), selection_set


def _load_campaigns(
    spark: SparkSession, data_dir: str, filters_dir: str | None
) -> tuple[Model, Campaigns]:
    """Load the campaigns and the model, filtered to the months they cover."""
    model, campaigns_df = _open(spark, data_dir, filters_dir, "campaigns")
    campaign_set = Campaigns(campaigns_df, model.sites())
    return model.for_months(campaign_set.scope.takes_month), campaign_set


def pre_campaign_report(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return the headline audience and report header for each saved selection."""
    model, selection_set = _load_selections(spark, data_dir, filters_dir)
    return selection_set.headlines(model.footfall())


def top_sites_by_audience(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return the top 20 screens by target audience for each saved selection."""
    model, selection_set = _load_selections(spark, data_dir, filters_dir)
    return saved_selections.best_sites(
        selection_set.ages(model.footfall(), model.age_profiles(), ["code"])
    )


def selection_age_profile(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return each saved selection's target audience by age bracket and gender, within its sites, days and hours."""
    model, selection_set = _load_selections(spark, data_dir, filters_dir)
    return selection_set.age_profile(model.footfall(), model.age_profiles())


def selection_demographics_matrix(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return the population, target audience by gender and seven age brackets per saved selection and hour."""
    model, selection_set = _load_selections(spark, data_dir, filters_dir)
    return selection_set.demographics_matrix(model.footfall(), model.age_profiles())


def selection_class_profile(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return each saved selection's audience by social grade, occupation and industry."""
    model, selection_set = _load_selections(spark, data_dir, filters_dir)
    return selection_set.class_profile(model.footfall(), model.demographics())


def selection_segment_mix(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return each saved selection's travel mode and visitor type mix."""
    model, selection_set = _load_selections(spark, data_dir, filters_dir)
    return selection_set.segment_mix(model.footfall())


def selection_affinity(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return each saved selection's brand affinity by category."""
    model, selections = _open(spark, data_dir, filters_dir, "selections")
    return _resolve_selections(model, selections).category_affinity(model.affinity())


def report_page_export(
    spark: SparkSession,
    data_dir: str,
    filters_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the data for all ten report pages of each saved selection."""
    model, selections = _open(spark, data_dir, filters_dir, "selections")
    return export_pages(model, selections, Warehouse.at_or_scratch(spark, output_dir))


def post_campaign_report(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return the audience and impressions each campaign delivered across its booked screens, dates and hours."""
    model, campaign_set = _load_campaigns(spark, data_dir, filters_dir)
    return campaign_set.delivery(campaign_set.delivery_cells(model.footfall()))


def campaign_site_delivery(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return each campaign's delivery by booked screen, including screens with no delivery."""
    model, campaign_set = _load_campaigns(spark, data_dir, filters_dir)
    return campaign_set.site_delivery(campaign_set.delivery_cells(model.footfall()))


def campaign_daily_delivery(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return each campaign's daily delivery for the report's trend chart."""
    model, campaign_set = _load_campaigns(spark, data_dir, filters_dir)
    return campaign_set.daily_delivery(campaign_set.delivery_cells(model.footfall()))


def campaign_demographics(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return each campaign's audience by age bracket and gender."""
    model, campaign_set = _load_campaigns(spark, data_dir, filters_dir)
    return campaign_set.age_profile(
        campaign_set.cells(model.footfall().filter(HAS_DATE), PROFILE_WEIGHTS),
        model.age_profiles(),
    )


def campaign_class_profile(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return each campaign's audience by social grade, occupation and industry."""
    model, campaign_set = _load_campaigns(spark, data_dir, filters_dir)
    return campaign_set.class_profile(
        campaign_set.cells(model.footfall().filter(HAS_DATE), AUDIENCE_MEASURE),
        model.demographics(),
    )


def campaign_affinity(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return the brand affinity of each campaign's audience for the months and hours it ran."""
    model, campaign_set = _load_campaigns(spark, data_dir, filters_dir)
    return campaign_set.category_affinity(model.affinity())


def post_campaign_export(
    spark: SparkSession,
    data_dir: str,
    filters_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all six sections of each campaign's report and return the written rows."""
    model, campaigns_df = _open(spark, data_dir, filters_dir, "campaigns")
    return campaigns.union_report_sections(
        export_campaigns(
            model, campaigns_df, Warehouse.at_or_scratch(spark, output_dir)
        )
    )


def campaign_restatement(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return the campaigns affected by pending footfall re-exports, with their metrics before and after a merge."""
    model, campaigns_df = _open(spark, data_dir, filters_dir, "campaigns")
    inbox = open_inbox(spark, data_dir)
    reexports = reexport_rows(
        inbox,
        [delivery for delivery in inbox.deliveries(FOOTFALL) if not delivery.missing],
    )
    return campaigns.compute_restatement(
        campaigns_df,
        model.sites(),
        lambda scope: model.for_months(scope.takes_month).footfall(),
        reexports,
    )


def client_figures(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return the primary metric of five client reports in long format, to compare a model before and after a change."""
    model, campaigns_df = _open(spark, data_dir, filters_dir, "campaigns")
    campaign_set = Campaigns(campaigns_df, model.sites())
    footfall = model.site_footfall()
    by_month = ["year_month"]
    age_audience = audience.compute_audience_by_age(
        footfall, model.age_profiles(), by_month
    )
    class_audience = audience.compute_audience_by_class(
        footfall, model.demographics(), by_month
    )
    campaign_delivery = campaign_set.delivery(
        campaign_set.delivery_cells(model.footfall())
    )
    reports = {
        "headline_kpis": (
            kpis.compute_headline_kpis(footfall),
            "year_month",
            "NULL",
            "ots",
        ),
        "post_campaign_report": (campaign_delivery, "campaign_id", "NULL", "ots"),
        "age_audience": (age_audience, "year_month", "age_bracket", "audience"),
        "class_audience": (class_audience, "year_month", "segment_column", "audience"),
        "affinity_by_category": (
            affinity.aggregate_by_category(model.affinity()),
            "category",
            "NULL",
            "avg_index",
        ),
    }
    metric_dfs = (
        df.selectExpr(f"'{name}'", f"string({item})", f"string({series})", value)
        for name, (df, item, series, value) in reports.items()
    )
    return reduce(DataFrame.union, metric_dfs).toDF("report", "item", "series", "value")
