"""Fetching a table of requests in parallel and storing each payload once, before any parsing."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gridmix.operators.joins import join_summary
from gridmix.operators.ranking import latest
from gridmix.sources.fetching import OUTCOME_SCHEMA, Service
from gridmix.sources.verdicts import was_downloaded
from gridmix.storage.report import RejectionReport
from gridmix.storage.table import Table
from gridmix.storage.workspace import checkpoint, stored

WAVE_SIZE = 100_000


def fetch(requests: DataFrame, service: Service) -> DataFrame:
    """Add ``attempt_count``, the last ``http_status`` and the ``body`` or ``service_message``.

    Every action on the result makes the calls again, so store it first, as ``ingest`` does.
    """
    connections = (
        service.connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    schema = StructType([*requests.schema, *from_arrow_schema(OUTCOME_SCHEMA)])
    return requests.repartition(connections).mapInArrow(service.fetch_batches, schema)


def ingest(
    requests: DataFrame,
    service: Service,
    folder: str,
    report: RejectionReport | None = None,
    wave_size: int = WAVE_SIZE,
) -> DataFrame:
    """Fetch the requests that have no stored payload yet, and return the outcome of every request.

    All of a request's columns together identify it. Calls are stored in the table at ``folder`` in
    waves of about ``wave_size``, so a stop loses one wave at most. Failures go to ``report``.
    """
    store = Table(requests.sparkSession, folder)
    keys = requests.columns
    wanted = pending = requests.distinct()
    if store.exists():
        pending = join_summary(
            wanted, store.read().where(was_downloaded()).select(*keys), keys, "anti"
        )
    pending = checkpoint(pending)
    waves = max(math.ceil(pending.count() / wave_size), 0 if store.exists() else 1)
    pending = pending.withColumn("_wave", F.pmod(F.xxhash64(*keys), max(waves, 1)))
    if waves > 1:
        pending = stored(
            pending.repartition("_wave"), "pending-calls", split_by=["_wave"]
        )
    for wave in range(waves):
        calls = fetch(pending.where(F.col("_wave") == wave).drop("_wave"), service)
        store.append(_with_response_metadata(calls, keys))
    outcomes = join_summary(store.read().drop("body"), wanted, keys, "semi")
    outcomes = outcomes.withColumn("succeeded", was_downloaded())
    outcomes = latest(outcomes, keys, ["succeeded", "fetched_at"])
    if report is not None:
        report_failures(outcomes, report)
    return outcomes


def report_failures(outcomes: DataFrame, report: RejectionReport) -> None:
    """Report the requests that have not succeeded, with their last status and message."""
    report.refuse("failed_requests", outcomes.where(~F.col("succeeded")))


def _with_response_metadata(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    return calls.withColumns(
        {
            "response_id": F.xxhash64(*keys, F.current_timestamp()),
            "fetched_at": F.current_timestamp(),
            "body_bytes": F.length("body").cast("long"),
            "body_sha256": F.sha2("body", 256),
        }
    )
