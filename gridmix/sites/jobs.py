"""Jobs that process the planning register.

A wind site is an operational record with a wind technology, coordinates and an operational date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.national_grid import with_lat_lon
from gridmix.operators.nearest import join_nearest_point
from gridmix.sites import capacity, clusters, extracts, geography, history, register
from gridmix.sites.clusters import CLUSTER_COUNT, MAX_ITERATIONS, SiteClusters
from gridmix.sites.features import FeatureSpace
from gridmix.sites.register import read_wind_sites
from gridmix.sites.stores import RegisterStore, StatusHistoryStore
from gridmix.sources import workbooks
from gridmix.sources.tables import read_register, read_table
from gridmix.storage.report import RejectionReport
from gridmix.storage.workspace import checkpoint, new_work_dir

PLANNED_STATUSES = ("Under Construction", "Awaiting Construction")

_POSITION_COLUMNS = ("ref_id", "technology_type", "latitude", "longitude")


def _read_site_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_lat_lon(read_wind_sites(spark, data_dir)).select(*_POSITION_COLUMNS)


def wind_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored register's wind sites with latitude, longitude and null capacity set to 0."""
    return with_lat_lon(read_wind_sites(spark, data_dir))


def wind_sites_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    cluster_count: int = CLUSTER_COUNT,
    max_iterations: int = MAX_ITERATIONS,
    inbox: str | None = None,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Clean, geolocate and cluster the wind sites in the latest extract's raw workbooks.

    ``inbox`` is a directory of XLSX files to read instead of the stored workbooks. Rejected
    workbooks are reported for all extracts, not just the latest.
    """
    files = workbooks.read_workbooks(spark, data_dir, inbox)
    records = workbooks.filter_latest_extract(
        workbooks.read_records(files, report or RejectionReport()), files
    )
    sites = register.filter_wind_sites(records.drop("source_file", "extract_date"))
    return clusters.with_clusters(with_lat_lon(sites), cluster_count, max_iterations)


def grid_to_lat_lon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's national grid coordinates to lat/lon for maps and weather services."""
    records = read_register(spark, data_dir)
    return with_lat_lon(records.select("ref_id", "x_coordinate", "y_coordinate"))


def register_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records and megawatts removed by each cleaning rule, to audit data loss."""
    return register.compute_cleaning_funnel(read_register(spark, data_dir))


def duplicate_site_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wind sites registered under multiple ids, which inflate the capacity curve."""
    return register.find_duplicate_sites(read_wind_sites(spark, data_dir))


def capacity_curve(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute daily installed wind capacity from the first site to ``as_of`` (default: today)."""
    return capacity.compute_installed_capacity(read_wind_sites(spark, data_dir), as_of)


def regional_capacity_curves(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Compute wind capacity growth by region and technology, with a row for every month."""
    return capacity.compute_regional_curves(read_wind_sites(spark, data_dir), as_of)


def capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up wind site totals by county, with ``detail`` identifying the subtotal level."""
    return capacity.rollup_by_location(read_wind_sites(spark, data_dir))


def operator_capacity_ranking(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank each country's top operators by wind capacity, with their share of its total."""
    return capacity.rank_operators_by_capacity(read_wind_sites(spark, data_dir), count)


def site_map_points(
    spark: SparkSession, data_dir: str, *, category: str = "technology_type"
) -> DataFrame:
    """Build map points for the wind sites, coloured by a register column or by ``cluster``."""
    sites = with_lat_lon(read_wind_sites(spark, data_dir))
    if category == "cluster":
        sites = clusters.with_clusters(sites)
    return geography.build_map_points(sites, category)


def capacity_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind capacity into 10 km grid cells, for maps with too many sites to plot."""
    return geography.build_density_grid(read_wind_sites(spark, data_dir))


def site_nearest_weather_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each wind site to its nearest weather point, as a proxy for the site's weather."""
    sites = _read_site_positions(spark, data_dir).drop("technology_type")
    return join_nearest_point(sites, read_table(spark, data_dir, "weather_points"))


def wind_farm_complexes(
    spark: SparkSession, data_dir: str, *, link_metres: float = 500
) -> DataFrame:
    """Group wind sites that are phases or extensions of the same physical wind farm."""
    return geography.group_into_complexes(read_wind_sites(spark, data_dir), link_metres)


def site_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind sites' clustering features, for inspection or use in other models."""
    sites = _read_site_positions(spark, data_dir)
    return FeatureSpace.learn(sites).apply(sites).drop("latitude", "longitude")


def site_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    cluster_count: int = CLUSTER_COUNT,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster wind sites by position and technology. Labels are deterministic."""
    labelled = clusters.with_clusters(
        _read_site_positions(spark, data_dir), cluster_count, max_iterations
    )
    return labelled.select("ref_id", "technology_type_int", "cluster")


def cluster_centres(
    spark: SparkSession,
    data_dir: str,
    *,
    cluster_count: int = CLUSTER_COUNT,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compute each site cluster's centre and size, to choose locations for weather requests."""
    labelled = clusters.with_clusters(
        _read_site_positions(spark, data_dir), cluster_count, max_iterations
    )
    return clusters.compute_cluster_centres(labelled)


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    cluster_counts: Sequence[int] = (10, 20, 40, 80),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Sweep over cluster counts to find where adding weather points gives diminishing returns."""
    return clusters.sweep_cluster_counts(
        _read_site_positions(spark, data_dir), cluster_counts, max_iterations
    )


def planned_site_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    cluster_count: int = CLUSTER_COUNT,
    max_iterations: int = MAX_ITERATIONS,
    model_folder: str | None = None,
) -> DataFrame:
    """Assign operational and planned wind sites to clusters fitted on operational sites only.

    The model is saved to ``model_folder`` and reloaded from there to assign the sites.
    """
    records = read_register(spark, data_dir)
    is_planned = (
        F.col("development_status").isin(*PLANNED_STATUSES) & register.is_located()
    )
    records = records.filter(register.is_wind_site() | is_planned).withColumn(
        "planned", is_planned
    )
    geolocated = with_lat_lon(register.fill_missing_capacity(records))
    sites = checkpoint(
        geolocated.select(*_POSITION_COLUMNS, "planned", "installed_capacity_mw")
    )

    model_folder = model_folder or new_work_dir(spark, "site-clusters")
    operational_sites = sites.filter(~F.col("planned"))
    SiteClusters.fit(
        operational_sites, cluster_count, max_iterations=max_iterations
    ).save(model_folder)
    labelled = SiteClusters.load(spark, model_folder).assign(sites)
    return labelled.select("ref_id", "planned", "installed_capacity_mw", "cluster")


def register_extract_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    old: date | None = None,
    new: date | None = None,
    report: RejectionReport | None = None,
) -> DataFrame:
    """Return records added, dropped or changed between two extracts (default: the latest two).

    Rejected workbooks from both extracts are reported, as are rows with a missing or conflicting id.
    """
    report = report or RejectionReport()
    files = workbooks.read_workbooks(spark, data_dir)
    old, new = extracts.resolve_extract_dates(files, old, new)
    decoded = workbooks.materialise_workbooks(
        files.filter(F.col("extract_date").isin(old, new)), report
    )
    records = workbooks.register_records(decoded)
    rejected = workbooks.refused_workbooks(decoded)
    changes = checkpoint(extracts.diff_extracts(records, rejected, new))
    report.set_aside("unmatchable_rows", extracts.unmatchable_rows(records, changes))
    return changes


def register_upsert(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert the monthly extracts into a stored register and return each record's latest version."""
    store = RegisterStore(spark, folder or new_work_dir(spark, "register"))
    store.start_from(read_register(spark, data_dir))
    store.merge(read_table(spark, data_dir, "register_changes"))
    return store.read()


def register_status_history(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, base_date: date
) -> DataFrame:
    """Build and store each record's status and capacity history across extracts.

    ``base_date`` is the extract date of the stored register.
    """
    store = StatusHistoryStore(
        spark, folder or new_work_dir(spark, "status-history"), base_date
    )
    base_register = None if store.periods.exists() else read_register(spark, data_dir)
    store.apply(read_table(spark, data_dir, "register_changes"), base_register)
    return store.read()


def register_status_transitions(
    spark: SparkSession, data_dir: str, *, base_date: date
) -> DataFrame:
    """Count planning status transitions per extract, such as projects approved, built or abandoned.

    ``base_date`` is the extract date of the stored register.
    """
    changes = read_table(spark, data_dir, "register_changes")
    versions = history.build_record_versions(
        changes, read_register(spark, data_dir), base_date
    )
    return history.count_status_transitions(versions)
