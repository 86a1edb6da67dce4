"""Validation and decoding of generation feed responses, which are JSON arrays of fuel readings."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.functions.strict_json import (
    is_json,
    is_string_or_missing,
    parse_json_strict,
)
from gridmix.functions.times import parse_date, parse_feed_time
from gridmix.operators.columns import computed_once
from gridmix.sources.verdicts import (
    OK,
    filter_accepted,
    null_if_rejected,
    refused,
    was_downloaded,
    clear_accepted_bodies,
)

# (JSON field name, column name, data type) for each field of a reading.
READING_FIELDS = (
    ("publishTime", "publish_time", "string"),
    ("startTime", "start_time", "string"),
    ("settlementDate", "settlement_date", "string"),
    ("settlementPeriod", "settlement_period", "int"),
    ("fuelType", "fuel_type", "string"),
    ("generation", "generation", "bigint"),
)
READING_COLUMNS = tuple(name for _, name, _ in READING_FIELDS)

# Number of leading fields that form the snapshot key.
_KEY_FIELD_COUNT = 4

# Parse text fields as variant, because a string field would silently coerce numbers and objects.
_TEXT_FIELDS = [
    field for field, _, data_type in READING_FIELDS if data_type == "string"
]
_BODY_SCHEMA = "array<struct<{}>>".format(
    ", ".join(
        f"{field}: {'variant' if field in _TEXT_FIELDS else data_type}"
        for field, _, data_type in READING_FIELDS
    )
)


def _is_reading(item: Column) -> Column:
    string_checks = [is_string_or_missing(item[field]) for field in _TEXT_FIELDS]
    return reduce(operator.and_, string_checks, item.isNotNull())


def validate_feed_responses(responses: DataFrame) -> DataFrame:
    """Add ``verdict``, ``reading_count`` and the parsed ``items`` to each response.

    The verdict is ``ok``, or the first of ``bad_status``, ``bad_json``, ``not_array`` and
    ``bad_type`` that applies. Valid bodies are parsed once; only invalid ones are reparsed to
    classify the error.
    """
    body = F.col("body")
    all_objects = F.forall(
        parse_json_strict(body, "array<struct<>>"), lambda item: item.isNotNull()
    )
    verdict = (
        F.when(~was_downloaded(), "bad_status")
        .when(F.forall("items", _is_reading), OK)
        .when(~is_json(body), "bad_json")
        .when(all_objects, "bad_type")
        .otherwise("not_array")
    )
    return (
        responses.transform(computed_once, items=parse_json_strict(body, _BODY_SCHEMA))
        .transform(computed_once, verdict=verdict)
        .withColumn("reading_count", null_if_rejected(F.size("items").cast("long")))
    )


def decode_feed(responses: DataFrame) -> DataFrame:
    """Return one row per raw reading, plus one row for each empty or rejected response.

    Split the result with ``select_feed_readings`` and ``refused_responses``.
    """
    response_columns = [*responses.columns, "verdict"]
    items = F.posexplode_outer(null_if_rejected(F.col("items"))).alias(
        "item_index", "item"
    )
    fields = [
        F.col("item")[field].cast(data_type).alias(name)
        for field, name, data_type in READING_FIELDS
    ]
    validated = clear_accepted_bodies(validate_feed_responses(responses))
    return validated.select(*response_columns, items).select(
        *response_columns, "item_index", *fields
    )


def decode_snapshots(responses: DataFrame) -> DataFrame:
    """Return one row per snapshot in a response, plus one row for each empty or rejected response.

    A snapshot has four key columns and a ``readings`` array of ``item_index``, ``fuel_type`` and
    ``generation``. Each body is sorted and sliced within its own row to avoid a shuffle.
    """

    def to_keyed_reading(item: Column, index: Column) -> Column:
        fields = [
            item[field].cast(data_type).alias(name)
            for field, name, data_type in READING_FIELDS
        ]
        reading = F.struct(index.alias("item_index"), *fields[_KEY_FIELD_COUNT:])
        return F.struct(
            F.struct(*fields[:_KEY_FIELD_COUNT]).alias("key"), reading.alias("reading")
        )

    def mark_snapshot_start(item: Column, index: Column) -> Column:
        return F.when(~item["key"].eqNullSafe(F.get("items", index - 1)["key"]), index)

    def build_snapshot(start: Column, snapshot_index: Column) -> Column:
        end = F.coalesce(F.get("starts", snapshot_index + 1), F.size("items"))
        readings = F.slice("items", start + 1, end - start)["reading"]
        return F.struct(
            F.get("items", start)["key"].alias("key"), readings.alias("readings")
        )

    response_columns = [*responses.columns, "verdict"]
    sorted_items = F.sort_array(
        F.transform(null_if_rejected(F.col("items")), to_keyed_reading)
    )
    return (
        clear_accepted_bodies(validate_feed_responses(responses))
        .transform(computed_once, items=sorted_items)
        .transform(
            computed_once,
            starts=F.array_compact(F.transform("items", mark_snapshot_start)),
        )
        .select(
            *response_columns, F.inline_outer(F.transform("starts", build_snapshot))
        )
        .select(*response_columns, "key.*", "readings")
    )


def select_feed_snapshots(decoded: DataFrame) -> DataFrame:
    """Select the snapshots of accepted responses from the output of ``decode_snapshots``."""
    return filter_accepted(decoded).select(
        "response_id", *READING_COLUMNS[:_KEY_FIELD_COUNT], "readings"
    )


def select_feed_readings(decoded: DataFrame) -> DataFrame:
    """Select the readings of accepted responses, each with its index in the response."""
    return decoded.dropna(subset="item_index").select(
        "response_id", "item_index", *READING_COLUMNS
    )


def refused_responses(decoded: DataFrame) -> DataFrame:
    """Return the rejected responses unchanged, with their ``verdict``."""
    return refused(decoded).drop("item_index", "readings", *READING_COLUMNS)


def with_typed_times(readings: DataFrame) -> DataFrame:
    """Parse the publish and start timestamps and the settlement date, using null if malformed."""
    return computed_once(
        readings,
        publish_time=parse_feed_time(F.col("publish_time")),
        start_time=parse_feed_time(F.col("start_time")),
        settlement_date=parse_date(F.col("settlement_date")),
    ).select(*readings.columns)
