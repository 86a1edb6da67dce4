"""Record-level change detection between two extracts of the register workbooks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.operators.joins import join_summary, broadcast_if_small
from gridmix.sources.tables import REGISTER_COLUMNS

UNMATCHABLE = ("no_id", "conflict")

_VALUE_COLUMNS = [name for name in REGISTER_COLUMNS if name != "ref_id"]


def resolve_extract_dates(
    workbooks: DataFrame, old_date: date | None, new_date: date | None
) -> tuple[date | None, date | None]:
    """Default ``new_date`` to the latest extract and ``old_date`` to the one before ``new_date``."""
    extract_date = F.col("extract_date")
    new_date = new_date or workbooks.agg(F.max(extract_date)).first()[0]
    return (
        old_date
        or workbooks.filter(extract_date < new_date)
        .agg(F.max(extract_date))
        .first()[0],
        new_date,
    )


def _aggregate_by_id_and_extract(
    records: DataFrame, rejected: DataFrame, new_date: date | None
) -> DataFrame:
    """Return one row per id with the row count, values and conflict flag for each extract."""
    is_new = F.col("extract_date") == new_date
    office = F.substring_index("source_file", "/", -1)
    unread = rejected.select(
        office.alias("office"), (~is_new).alias("is_new")
    ).distinct()
    unread = broadcast_if_small(unread.withColumn("unread", F.lit(True)))
    tagged = records.withColumns({"office": office, "is_new": is_new})
    agg_exprs = [(F.count("unread") > 0).alias("counterpart_unread")]
    for side, in_extract in (("old", ~F.col("is_new")), ("new", F.col("is_new"))):
        values = F.when(in_extract, F.struct(*_VALUE_COLUMNS))
        agg_exprs += [
            F.count_if(in_extract).alias(f"{side}_row_count"),
            F.min(values).alias(side),
            (F.min(values) != F.max(values)).alias(f"{side}_conflict"),
        ]
    return (
        tagged.join(unread, ["office", "is_new"], "left")
        .groupBy("ref_id")
        .agg(*agg_exprs)
    )


def diff_extracts(
    records: DataFrame, rejected: DataFrame, new_date: date | None
) -> DataFrame:
    """Return one row per id that differs between the ``new_date`` extract and the other records.

    An id missing from one extract is marked ``unverified`` rather than added or dropped if that
    extract's workbook with the same file name is in ``rejected``.
    """
    old_missing = F.isnull("old")
    new_missing = F.isnull("new")
    change_type = (
        F.when(F.isnull("ref_id"), "no_id")
        .when(F.col("old_conflict") | F.col("new_conflict"), "conflict")
        .when((old_missing | new_missing) & F.col("counterpart_unread"), "unverified")
        .when(old_missing, "added")
        .when(new_missing, "dropped")
        .when(F.col("old") != F.col("new"), "changed")
    )
    diff_exprs = [
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in _VALUE_COLUMNS
    ]
    changed_columns = F.when(
        F.col("change_type") == "changed", F.concat_ws(",", *diff_exprs)
    )

    def select_old_and_new(column: str, suffix: str) -> list[Column]:
        is_matchable = ~F.col("change_type").isin(*UNMATCHABLE)
        return [
            F.when(is_matchable, F.col(side)[column]).alias(f"{side}_{suffix}")
            for side in ("old", "new")
        ]

    changes = _aggregate_by_id_and_extract(records, rejected, new_date).withColumn(
        "change_type", change_type
    )
    return changes.dropna(subset="change_type").select(
        "ref_id",
        "change_type",
        "old_row_count",
        "new_row_count",
        changed_columns.alias("changed_columns"),
        *select_old_and_new("development_status", "status"),
        *select_old_and_new("installed_capacity_mw", "capacity_mw"),
    )


def unmatchable_rows(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the workbook and sheet row of each record with a missing or conflicting id."""
    unmatchable_ids = changes.filter(F.col("change_type").isin(*UNMATCHABLE)).select(
        "ref_id", "change_type"
    )
    row_locations = records.select(
        "workbook_id", "source_file", "extract_date", "sheet_row", "ref_id"
    )
    return join_summary(row_locations, broadcast_if_small(unmatchable_ids), ["ref_id"])
