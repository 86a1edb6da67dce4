from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest

from gridmix.operators.ranking import latest
from gridmix.storage import table as tables
from gridmix.storage.files import read_files, write_files
from gridmix.storage.table import KeyedTable, Table, slice_by_day, day_slice
from gridmix.storage.workspace import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from tests.builders import create_dataframe
from tests.compare import physical_plan, rows, collect_task_metrics

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
highest = partial(latest, keys=["day"], order=["value"])


@pytest.fixture
def days(spark):
    return lambda *records: create_dataframe(
        spark, "day date, value int", list(records)
    )


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path), slice_by=slice_by_day("day"))


def test_merge_rewrites_only_affected_partitions(days, reopen):
    reopen().merge(days((MONDAY, 1), (TUESDAY, 5)), highest, "first")
    reopen().merge(days((TUESDAY, 2), (WEDNESDAY, 3)), highest, "second")
    table = reopen()
    assert rows(table.read()) == [(MONDAY, 1), (TUESDAY, 5), (WEDNESDAY, 3)]
    assert rows(table.read(label="first")) == [(MONDAY, 1)]
    assert rows(table.read([day_slice(TUESDAY)])) == [(TUESDAY, 5)]
    assert table.slices_from("second") == [day_slice(TUESDAY), day_slice(WEDNESDAY)]


def test_labelled_append_is_idempotent(days, reopen):
    for _ in range(2):
        reopen().append(days((MONDAY, 1)), "a/b: c-*")
        reopen().append(days((TUESDAY, 2)))
    assert rows(reopen().read()) == [(MONDAY, 1), (TUESDAY, 2), (TUESDAY, 2)]


def test_replace_with_empty_dataframe_clears_partition(days, reopen):
    reopen().append(days((MONDAY, 1)))
    reopen().replace([day_slice(MONDAY)], days())
    assert rows(reopen().read()) == [] and reopen().read([]).dtypes == days().dtypes


def test_uncommitted_writes_are_not_visible_and_old_files_are_retained(
    days, reopen, stop_at_write
):
    with stop_at_write(1):
        reopen().append(days((MONDAY, 0)))
    with pytest.raises(FileNotFoundError):
        reopen().read()

    reopen().overwrite(days((MONDAY, 1)))
    snapshot_df = reopen().read()
    with stop_at_write(1):
        reopen().merge(days((MONDAY, 2)), highest)
    assert rows(reopen().read()) == [(MONDAY, 1)]

    reopen().overwrite(days((TUESDAY, 3)))
    assert rows(snapshot_df) == [(MONDAY, 1)] and len(reopen().unused_folders()) == 3


def test_small_appends_are_compacted(days, reopen, monkeypatch):
    monkeypatch.setattr(tables, "LIVE_WRITES", 4)
    monkeypatch.setattr(tables, "REMEMBERED_LABELS", 3)
    reopen().append(days(*[(MONDAY, value) for value in range(20_000)]), "history")
    new_rows = [(date(2024, 2, day), day) for day in range(1, 12)]
    for row in new_rows:
        reopen().append(days(row), f"delivery-{row[1]}")
        assert (
            len({file.rpartition("/")[0] for file in reopen().read().inputFiles()}) <= 4
        )
    table = reopen()
    assert table.version == 12 and table.labels == [
        "delivery-9",
        "delivery-10",
        "delivery-11",
    ]
    assert rows(table.read())[20_000:] == new_rows
    assert table.read(label="history").count() == 20_000


def test_keyed_table_appends_changes_and_compacts_superseded_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "LIVE_WRITES", 3)
    table = KeyedTable(
        spark, str(tmp_path), "id", partial(latest, keys=["id"], order=["value"])
    )
    for value in (1, 5, 2, 3):
        table.append(
            create_dataframe(spark, "id bigint, value int", [(0, value), (value, 0)])
        )
    assert rows(table.current()) == [(0, 5), (1, 0), (2, 0), (3, 0), (5, 0)]
    assert rows(table.read().filter("id = 0")) == [(0, 3), (0, 5)]

    lookup_df = table.lookup(spark.range(2))
    assert rows(lookup_df) == [
        (0, 5),
        (1, 0),
    ] and "PushedFilters: [In(id" in physical_plan(lookup_df)
    monkeypatch.setattr(tables, "LISTED_KEYS", 1)
    assert rows(table.lookup(spark.range(2))) == rows(lookup_df)


def test_concurrent_writer_is_rejected(days, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(days((MONDAY, 1)), "first")
    with pytest.raises(FileExistsError, match="another writer"):
        second_writer.append(days((MONDAY, 2)), "second")


def test_write_files_does_not_overwrite_existing_files(spark, tmp_path):
    files_df = create_dataframe(
        spark, "name string, content string", [("a.gz", "é"), ("empty", "")]
    )
    output_dir = tmp_path / "new folder"
    assert write_files(files_df, str(output_dir)) == 2
    assert (output_dir / "a.gz").read_text() == "é" and (
        output_dir / "empty"
    ).read_text() == ""
    with pytest.raises(FileExistsError):
        write_files(files_df, str(output_dir))


def test_read_files_scans_directory_once(spark, tmp_path):
    for size in range(5):
        (tmp_path / f"{size}.json").write_text(size * "1")
    files_df = read_files(spark, str(tmp_path), "*.json")
    task_metrics = collect_task_metrics(spark, files_df.collect)
    assert sum(metrics.inputMetrics().recordsRead() for metrics in task_metrics) == 4
    assert rows(files_df, "content") == [(size * b"1",) for size in range(5)]


@pytest.mark.parametrize("nested", [False, True])
def test_empty_and_non_empty_files_use_same_filters_and_path_format(
    spark, tmp_path, nested
):
    input_dir = tmp_path / "100% in+box"
    (input_dir / "below").mkdir(parents=True)
    assert rows(read_files(spark, str(input_dir), "*.json", nested)) == []

    expected_names = ["a b%20c.json", "below/a.json"] if nested else ["a b%20c.json"]
    for content in (b"[]", b""):
        for name in (
            "a b%20c.json",
            "below/a.json",
            "_draft.json",
            ".hidden.json",
            "a.txt",
        ):
            (input_dir / name).write_bytes(content)
        files_df = read_files(spark, str(input_dir), "*.json", nested)
        assert rows(files_df) == [
            (f"file:{input_dir}/{name}", content) for name in expected_names
        ]


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = make_stub_session(
        "yarn", {CHECKPOINT_DIR_KEY: "hdfs:///work/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_stub_session("yarn", {}))


def test_local_mode_reuses_temporary_checkpoint_dir():
    session = make_stub_session("local[2]", {})
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)
