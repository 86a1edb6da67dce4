"""Versioned Parquet tables with partial updates and atomic commits.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table. Here every
write goes to a new folder and is committed only once a small version file lists it::

    data/write=3f9c.../part-....parquet
    versions/00000002.json

Files are never modified or deleted. A table supports one writer at a time. Small writes are
compacted periodically, so the number of writes that a version lists stays bounded.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmix.functions.times import parse_date
from gridmix.operators.joins import join_summary
from gridmix.storage.folder import Folder
from gridmix.storage.workspace import cached

LIVE_WRITES = 32
REMEMBERED_LABELS = 100
LISTED_KEYS = 1000

# Unparseable dates are hashed into this many slices, with IDs below those of all valid dates.
_UNDATED_SLICES, _FIRST_UNDATED = 256, -1_000_000

_SLICE_COLUMN = "_slice"
_WRITE = "write"


def slice_by_day(day: Column | str) -> Column:
    """Return the daily slice ID for a non-null date column."""
    return F.unix_date(day)


def day_slice(day: date) -> int:
    """Return the slice ID that ``slice_by_day`` assigns to a date."""
    return (day - date(1970, 1, 1)).days


def slice_by_date_string(col_name: str) -> Column:
    """Apply ``slice_by_day`` to a date string, hashing malformed values into reserved slices."""
    fallback_slice = _FIRST_UNDATED + F.pmod(
        F.xxhash64(col_name), _UNDATED_SLICES
    ).cast("int")
    return F.coalesce(slice_by_day(parse_date(F.col(col_name))), fallback_slice)


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _find_latest_version(versions_dir: Folder) -> int:
    """Find the latest version by exponential search, without listing the folder.

    This relies on versions being numbered from 1 without gaps.
    """

    def is_missing(version: int) -> bool:
        return not versions_dir.has(_version_file_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def _select_writes_to_compact(writes: list[dict]) -> list[dict]:
    """Select the smallest writes, up to the last one no larger than those before it combined.

    Compacting these at least doubles the size of the write that holds a row, which limits write
    amplification. At least two writes are selected.
    """
    by_size = sorted(writes, key=lambda write: write["bytes"])
    sizes = [write["bytes"] for write in by_size]
    cutoffs = [
        n for n, total in enumerate(accumulate(sizes), 1) if 2 * sizes[n - 1] <= total
    ]
    return by_size[: max([2, *cutoffs])]


def _prune_slices(writes: list[dict], predicate: Callable[[int], bool]) -> list[dict]:
    """Filter the slices of each write, clearing its ``whole`` flag if any are removed.

    Writes with no slices left are dropped.
    """
    pruned = []
    for write in writes:
        slices = list(filter(predicate, write["slices"]))
        if slices:
            is_whole = write["whole"] and slices == write["slices"]
            pruned.append(write | {"slices": slices, "whole": is_whole})
    return pruned


def _slice_predicate(slice_ids: Iterable[int]) -> str:
    return (
        f"{_SLICE_COLUMN} IN ({', '.join(map(str, sorted(set(slice_ids)))) or 'NULL'})"
    )


class Table:
    """A snapshot of a table as of when it was opened, plus the writes made through this instance.

    ``slice_by`` assigns rows to slices: logical partitions that are read and replaced as a unit, so
    the cost of an update is proportional to the slices it affects. Small slices share files and a
    large one spans many. ``partition_by`` additionally partitions the files on disk by those
    columns. This layout requires a shuffle. Set ``arranged`` to skip it when the input is already
    clustered: each slice in few Spark partitions, and each partition sorted by slice. The flag
    affects only performance, not correctness.

    A write may carry a label, such as a micro-batch name, that acts as an idempotency key.
    Repeating one of the last ``REMEMBERED_LABELS`` writes with the same label is a no-op, so an
    interrupted job can safely be rerun. ``version`` counts all committed writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slice_by: Column | None = None,
        partition_by: Sequence[str] = (),
        arranged: bool = False,
    ):
        self.path = path
        self._spark = spark
        self._slice_by = slice_by
        self._partition_by = list(partition_by)
        self._arranged = arranged
        self._versions = Folder(spark, f"{path}/versions")
        self.version = _find_latest_version(self._versions)
        text = (
            self._versions.read_text(_version_file_name(self.version))
            if self.version
            else "{}"
        )
        manifest = json.loads(text)
        self.labels = manifest.get("labels", [])
        self._schema = manifest.get("schema")
        self._writes = manifest.get("writes", [])

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def is_at(self, label: str) -> bool:
        """Return whether the latest write has this label."""
        return self.labels[-1:] == [label]

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted data folders, safe to delete once no longer in use."""
        referenced = {self._folder(write["id"]) for write in self._writes}
        names = Folder(self._spark, f"{self.path}/data").names("*")
        return sorted({f"{self.path}/data/{name}" for name in names} - referenced)

    def slices_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct slice IDs of ``df``. Slices are date-based, so the list is small."""
        return sorted(df.agg(F.collect_set(self._slice_by)).first()[0])

    def slices_from(self, label: str) -> list[int]:
        """Return the live slices of a labelled write. The list is empty once it is compacted."""
        return [
            n
            for write in self._writes
            if write["label"] == label
            for n in write["slices"]
        ]

    def read(
        self, slices: Collection[int] | None = None, label: str | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by slice or write label."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.path}")
        writes = [write for write in self._writes if label in (None, write["label"])]
        if slices is not None:
            writes = _prune_slices(writes, set(slices).__contains__)
        return self._scan([write for write in writes if write["slices"]])

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to the table."""
        if not self._has(label):
            self._write(df, label, self._writes)

    def append_new(
        self, df: DataFrame, keys: Sequence[str] | None = None, label: str = ""
    ) -> None:
        """Append the rows whose keys are not already in the table.

        ``keys`` defaults to all columns, and the comparison is null-safe.
        """
        if self._has(label):
            return
        if self.exists():
            keys = keys or df.columns
            existing_df = self.read(
                None if self._slice_by is None else self.slices_of(df)
            )
            df = join_summary(df, existing_df.select(*keys), keys, "anti")
        self.append(df, label)

    def overwrite(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the entire table with ``df``."""
        if not (label and self.is_at(label)):
            self._write(df, label, [])

    def replace(self, slices: Collection[int], df: DataFrame, label: str = "") -> None:
        """Overwrite only the given slices, using the rows of ``df`` that belong to them."""
        if not self._has(label):
            replaced = set(slices)
            retained = _prune_slices(
                self._writes, lambda slice_id: slice_id not in replaced
            )
            self._write(df, label, retained, sorted(replaced))

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Upsert by applying ``combine`` to the existing rows and updates of the affected slices.

        ``updates`` must already be combined, because the first write stores it unchanged.
        """
        if self._has(label):
            return
        if not self.exists():
            self.append(updates, label)
            return
        with cached(updates):
            slices = self.slices_of(updates)
            self.replace(slices, combine(self.read(slices).unionByName(updates)), label)

    def _has(self, label: str) -> bool:
        return bool(label) and label in self.labels

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/data/{_WRITE}={write_id}"

    def _scan(self, writes: list[dict]) -> DataFrame:
        schema = StructType.fromJson(self._schema)
        if not writes:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(0).select(*null_cols)
        read_schema = (
            StructType([*schema]).add(_SLICE_COLUMN, "integer").add(_WRITE, "string")
        )
        reader = self._spark.read.schema(read_schema).option(
            "basePath", f"{self.path}/data"
        )
        df = reader.parquet(*[self._folder(write["id"]) for write in writes])
        pruned_writes = [write for write in writes if not write["whole"]]
        if pruned_writes:
            # The first predicate is pushed down to skip row groups; the second is the exact filter.
            pushdown_filter = _slice_predicate(
                n for write in writes for n in write["slices"]
            )
            cases = [
                f"WHEN '{write['id']}' THEN {_slice_predicate(write['slices'])}"
                for write in pruned_writes
            ]
            df = df.filter(pushdown_filter).filter(
                f"CASE {_WRITE} {' '.join(cases)} ELSE true END"
            )
        return df.select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        label: str,
        retained: list[dict],
        slices: list[int] | None = None,
    ) -> None:
        retained = [write for write in retained if write["slices"]]
        if len(retained) >= LIVE_WRITES:
            to_compact = _select_writes_to_compact(retained)
            compacted = self._store(self._fold(self._scan(to_compact)), label="")
            retained = [
                *(write for write in retained if write not in to_compact),
                compacted,
            ]
        self._publish(
            df.schema, [*retained, self._store(df, label, slices, self._arranged)]
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction. By default, all rows are retained."""
        return df

    def _store(
        self,
        df: DataFrame,
        label: str,
        slices: list[int] | None = None,
        arranged: bool = False,
    ) -> dict:
        write = {"id": uuid.uuid4().hex, "label": label, "whole": True}
        folder = self._folder(write["id"])
        if self._slice_by is None:
            output_df = df.withColumn(_SLICE_COLUMN, F.lit(0))
            cluster_cols = self._partition_by
            slices = [0]
        else:
            output_df = df.withColumn(_SLICE_COLUMN, self._slice_by)
            cluster_cols = [*self._partition_by, _SLICE_COLUMN]
        if slices is not None:
            output_df = output_df.filter(_slice_predicate(slices))
        if cluster_cols and not arranged:
            # Unlike a repartition, a rebalance splits a skewed day across multiple tasks.
            output_df = output_df.hint("rebalance", *cluster_cols).sortWithinPartitions(
                *cluster_cols
            )
        output_df.write.partitionBy(*self._partition_by).parquet(folder)
        if slices is None:
            written_df = self._spark.read.schema(f"{_SLICE_COLUMN} int").parquet(folder)
            slices = sorted(written_df.agg(F.collect_set(_SLICE_COLUMN)).first()[0])
        return write | {"slices": slices, "bytes": Folder(self._spark, folder).size()}

    def _publish(self, schema: StructType, writes: list[dict]) -> None:
        file_name = _version_file_name(self.version + 1)
        if self._versions.has(file_name):
            raise FileExistsError(f"{self.path} has been changed by another writer")
        labels = [*self.labels, writes[-1]["label"]][-REMEMBERED_LABELS:]
        manifest = {"schema": schema.jsonValue(), "labels": labels, "writes": writes}
        self._versions.publish_text(file_name, json.dumps(manifest))
        self._schema, self._writes, self.labels = manifest["schema"], writes, labels
        self.version += 1


class KeyedTable(Table):
    """A merge-on-read table for updates too scattered across keys to benefit from slicing.

    Changes are append-only and sorted by the integer column ``key``. ``resolve`` reduces each key's
    rows to the current ones. It is applied on read, and its result is persisted on compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path)
        self._key = key
        self._resolve = resolve

    def current(self) -> DataFrame:
        """Return the resolved rows for all keys."""
        return self._resolve(self.read())

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the resolved rows for the keys in ``wanted``.

        Small key sets are pushed down as an ``IN`` filter so the reader can skip files.
        """
        keys_df = wanted.select(self._key).dropna().distinct()
        literals = [str(key) for (key,) in keys_df.take(LISTED_KEYS + 1)]
        if len(literals) > LISTED_KEYS:
            return self._resolve(self.read().join(keys_df, self._key, "semi"))
        return self._resolve(
            self.read().filter(f"{self._key} IN ({', '.join(literals) or 'NULL'})")
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return self._resolve(df)

    def _store(
        self,
        df: DataFrame,
        label: str,
        slices: list[int] | None = None,
        arranged: bool = False,
    ) -> dict:
        return super()._store(df.orderBy(self._key), label, slices, arranged)
