"""Tests that incremental jobs are idempotent across interruptions and reruns."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmix import catalog
from gridmix.plans.lake import Lake
from gridmix.sites.stores import RegisterStore, StatusHistoryStore
from gridmix.sources.jobs import register_workbook_scan
from gridmix.storage.table import Table
from gridmix.study import lake_refresh
from tests.builders import utc_datetime, create_dataframe, make_site
from tests.compare import rows

JOBS = catalog.get_study_jobs()
SQL_DEFINITIONS = catalog.get_sql_definitions()


def files_by_day(table: Table) -> dict[int, str]:
    day_files_df = table.read().select(F.day("settlement_date"), F.input_file_name())
    return dict(rows(day_files_df))


def make_register_extract(spark, month: int, status: str | None):
    record = make_site(1, development_status=status, extract_date=date(2025, month, 28))
    return create_dataframe(spark, "register_changes", [record])


def test_stores_handle_late_and_duplicate_extracts(spark, tmp_path):
    base_df = create_dataframe(
        spark, "site_register", [make_site(1, development_status="Planned")]
    )
    register = RegisterStore(spark, f"{tmp_path}/register")
    history = StatusHistoryStore(spark, f"{tmp_path}/history", date(2025, 1, 31))
    register.start_from(base_df)
    history.apply(make_register_extract(spark, 4, "Planned"), base_df)
    assert history.read().count() == 1
    for month, status in ((4, "Planned"), (3, None), (3, None)):
        register.merge(make_register_extract(spark, month, status))
        history.apply(make_register_extract(spark, month, status))

    latest_records = rows(register.read(), "development_status", "extract_date")
    assert latest_records == [("Planned", date(2025, 4, 28))]
    assert rows(history.read(), "valid_from", "valid_to", "development_status") == [
        (date(2025, 1, 31), date(2025, 3, 28), "Planned"),
        (date(2025, 3, 28), date(2025, 4, 28), None),
        (date(2025, 4, 28), None, "Planned"),
    ]


def test_small_extract_writes_only_affected_records(spark, tmp_path):
    base_df = create_dataframe(
        spark, "site_register", [make_site(n) for n in range(500)]
    )
    register = RegisterStore(spark, f"{tmp_path}/register")
    history = StatusHistoryStore(spark, f"{tmp_path}/history", date(2025, 1, 31))
    register.start_from(base_df)
    history.apply(make_register_extract(spark, 2, "Operational"), base_df)
    existing_files = set(tmp_path.rglob("*.parquet"))

    register.merge(make_register_extract(spark, 3, "Decommissioned"))
    history.apply(make_register_extract(spark, 3, "Decommissioned"))
    written_df = spark.read.parquet(
        *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
    )
    assert set(rows(written_df, "ref_id")) == {(1,)}
    assert (register.read().count(), history.read().count()) == (500, 501)


def versions(spark, lake_dir) -> dict[str, list[str]]:
    tables = vars(Lake(spark, str(lake_dir)))
    return {
        name: table.labels for name, table in tables.items() if isinstance(table, Table)
    }
