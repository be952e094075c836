"""Jobs that export a single analysis as a table or a map layer."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import asc_nulls_last, count

from passerby.model import Model
from passerby.operators import clusters, forecast, pages, viewsheds
from passerby.operators.campaigns import PROFILE_WEIGHTS, Campaigns
from passerby.operators.saved_selections import SavedSelections
from passerby.runtime import materialise, run_concurrently
from passerby.sources.feeds import FOOTFALL
from passerby.sources.warehouse import Warehouse
from passerby.vocabulary import KPIS

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 15
_AUDIT_KEY_COLUMNS = (
    "code",
    "year",
    "month",
    "day",
    "hour",
    "radius",
    "movement_modality",
    "visitation_modality",
)


def load_audit_table(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``footfall_audit`` with the 24 raw columns, and log its row count and a preview sorted by key."""
    observation = Observation()
    observed_df = raw_df.selectExpr(*FOOTFALL.columns).observe(
        observation, count("*").alias("rows")
    )
    audit_df = warehouse.replace("footfall_audit", observed_df)
    first_rows_df = audit_df.orderBy(*map(asc_nulls_last, _AUDIT_KEY_COLUMNS)).limit(
        PREVIEW_ROWS
    )
    preview_df = warehouse.replace("footfall_audit_preview", first_rows_df)
    logger.info("footfall_audit: %d rows loaded", observation.get["rows"])
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Preview:\n%s", "\n".join(str(tuple(row)) for row in preview_df.collect())
        )
    return audit_df


def export_viewsheds(sites_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the viewing circles to ``viewsheds.geojsonl``, one GeoJSON feature per line."""
    features_df = materialise(viewsheds.build_geojson_features(sites_df))
    features_df.select("feature").write.mode("overwrite").text(
        f"{warehouse.root}/viewsheds.geojsonl"
    )
    return features_df


def export_pages(
    model: Model, selections_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``report_pages`` with the ten pages of each selection, partitioned by page."""
    sites_df = materialise(model.sites(*pages.SITE_COLUMNS))
    saved_selections = SavedSelections(selections_df, sites_df)
    pruned_model = model.for_months(saved_selections.scope.takes_month)
    # A selection's date range does not apply to brand affinity.
    fact_dfs = (
        pruned_model.footfall(),
        pruned_model.age_profiles(),
        pruned_model.demographics(),
        model.affinity(),
    )
    report = pages.ReportPages(saved_selections, sites_df, *fact_dfs)

    def write_page(name: str) -> None:
        warehouse.replace_folder("report_pages", f"page={name}", report.page(name))

    run_concurrently(
        warehouse.spark, (partial(write_page, name) for name in pages.PAGES)
    )
    return warehouse.read("report_pages")


def export_campaigns(
    model: Model, campaigns_df: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the six post-campaign report tables and return the written tables, keyed by section.

    Bookings are resolved once and footfall is aggregated once, so the sections are consistent. If joining the
    aggregates to the bookings requires a shuffle, four sections reuse that join.
    """
    campaigns = Campaigns(campaigns_df, model.sites(), reused=True)
    model = model.for_months(campaigns.scope.takes_month)
    measures = {**KPIS, **PROFILE_WEIGHTS}
    cells = campaigns.cells(model.footfall(), measures)
    shared_cells = campaigns.shared_cells(cells, measures)
    section_builders = {
        "ages": lambda: campaigns.age_profile(shared_cells, model.age_profiles()),
        "classes": lambda: campaigns.class_profile(shared_cells, model.demographics()),
        "affinity": lambda: campaigns.category_affinity(model.affinity()),
        "summary": lambda: campaigns.delivery(shared_cells),
        "sites": lambda: campaigns.site_delivery(shared_cells),
        "days": lambda: campaigns.daily_delivery(cells),
    }

    def write_section(section: str) -> DataFrame:
        return warehouse.replace(f"campaign_{section}", section_builders[section]())

    return dict(
        zip(
            section_builders,
            run_concurrently(
                warehouse.spark,
                (partial(write_section, name) for name in section_builders),
            ),
        )
    )


def export_clusters(
    model: Model, warehouse: Warehouse, num_clusters: int = 5
) -> DataFrame:
    """Cluster the sites by audience, and write each cluster's mean profile and size to ``audience_clusters``."""
    clustered_df = clusters.cluster_sites(
        clusters.build_site_vectors(model.site_footfall(), model.age_profiles()),
        num_clusters,
    )
    warehouse.replace("audience_clusters", clusters.summarise_clusters(clustered_df))
    return clustered_df


def export_forecast(footfall_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the latest month's backtest to ``footfall_forecast``, and log the model and mean-baseline errors."""
    observation = Observation()
    predictions_df = forecast.backtest_latest_month(
        forecast.compute_daily_actuals(footfall_df)
    )
    forecast_df = warehouse.replace(
        "footfall_forecast",
        predictions_df.observe(observation, *forecast.error_metric_exprs()),
    )
    logger.info(
        "%(days)s held-out days: model error %(model_error)s, baseline error %(baseline_error)s",
        observation.get,
    )
    return forecast_df
