"""Tests for download planning and fetching, using offline stub sources and a fake API key."""

import hashlib
import io
import json
import urllib.error
import urllib.request
import uuid
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from gridmix.sources import fetching, jobs, planning
from gridmix.sources.download import ingest
from gridmix.sources.fetching import Service
from gridmix.sources.weather import parse_observed_hours
from gridmix.storage.report import RejectionReport
from gridmix.storage.table import Table
from tests.builders import create_dataframe
from tests.compare import rows

API_KEY = "made-up-key"
POINTS = [(1, 56.0021, -0.0005)]
REQUESTS = [
    (1, "generation", None, "2025-01-01T23:59:59Z", "2025-01-03T01:00:00+01:00", None),
    (2, "generation", None, "2025-01-02T00:00:00Z", "2025-01-01T00:00:00Z", None),
    (3, "generation", None, "2025-01-01T00:00:00", "2025-01-02T00:00:00Z", None),
    (4, "history", 1, "2025-01-28", "2025-01-30", None),
    (5, "history", 2, "2025-01-28", "2025-01-30", None),
    (6, "forecast", 1, "2025-01-28", "2025-01-30", None),
    (7, "horizon", 1, None, None, -3),
    (8, "horizon", 1, None, None, None),
]


def test_horizons_are_relative_to_current_time_by_default(spark):
    requests_df = create_dataframe(spark, "download_requests", REQUESTS)
    points_df = create_dataframe(spark, "weather_points", POINTS)
    call = planning.plan_horizon_requests(requests_df, points_df).calls.first()
    assert call.start_epoch == pytest.approx(
        datetime.now(UTC).timestamp() - 3 * 3600, abs=300
    )


def make_scripted_source(log_dir: Path):
    """Build a stub source that returns the statuses in a request's ``script`` and logs its calls."""
    log_dir.mkdir()

    def source(request: dict, attempt: int, credential: str | None):
        statuses = json.loads(request["script"] or "[200]")
        if attempt > len(statuses):
            return None
        (log_dir / uuid.uuid4().hex).write_text(str(request["script"]))
        return statuses[attempt - 1], "é".encode() * attempt

    return source


def calls(log_dir: Path) -> list[str]:
    return sorted(file.read_text() for file in log_dir.iterdir())


def test_requests_are_retried_stored_once_and_reported(spark, tmp_path):
    scripts = ["[null, 503, 200, 200]", "[206]", "[1, 2, 3, 4, 200]", None, None]
    requests_df = create_dataframe(
        spark, "script string", [(script,) for script in scripts]
    )
    store_path = f"{tmp_path}/store"
    columns = (
        "script",
        "attempt_count",
        "http_status",
        "succeeded",
        "body_bytes",
        "body_sha256",
    )
    expected = [
        ("[1, 2, 3, 4, 200]", 4, 4, False, None, None),
        ("[206]", 1, 206, False, None, None),
        (
            "[null, 503, 200, 200]",
            3,
            200,
            True,
            6,
            hashlib.sha256("ééé".encode()).hexdigest(),
        ),
        (None, 1, 200, True, 2, hashlib.sha256("é".encode()).hexdigest()),
    ]
    for run in ("first", "second"):
        report = RejectionReport()
        outcomes_df = ingest(
            requests_df,
            Service(make_scripted_source(tmp_path / run), API_KEY),
            store_path,
            report,
        )
        assert rows(outcomes_df, *columns) == expected
        assert rows(report["failed_requests"], "http_status") == [(4,), (206,)]
    assert len(calls(tmp_path / "first")) == 9
    assert set(calls(tmp_path / "second")) == set(scripts[1:3])
    stored_rows = rows(Table(spark, store_path).read().filter("body IS NOT NULL"))
    assert len(stored_rows) == 2 and API_KEY not in str(stored_rows)


def test_interrupted_download_resumes_after_committed_batches(
    spark, tmp_path, stop_at_write
):
    requests_df = create_dataframe(
        spark, "script string", [(f"[200, {n}]",) for n in range(30)]
    )
    store_path = f"{tmp_path}/store"
    with stop_at_write(2):
        ingest(
            requests_df,
            Service(make_scripted_source(tmp_path / "first")),
            store_path,
            wave_size=10,
        )
    committed_count = Table(spark, store_path).read().count()
    outcomes_df = ingest(
        requests_df,
        Service(make_scripted_source(tmp_path / "second")),
        store_path,
        wave_size=10,
    )
    assert (
        0 < committed_count < 30
        and len(calls(tmp_path / "second")) == 30 - committed_count
    )
    assert (
        outcomes_df.filter("succeeded").count()
        == Table(spark, store_path).read().count()
        == 30
    )


def test_large_responses_are_yielded_in_small_batches():
    service = Service(
        lambda request, attempt, credential: (200, bytes([request["n"]]) * 9 * 2**20)
    )
    batches = list(service.fetch_batches(iter([pa.record_batch({"n": range(5)})])))
    assert [len(batch) for batch in batches] == [2, 2, 1]
    assert all(
        row["body"][0] == row["n"] for batch in batches for row in batch.to_pylist()
    )


def test_source_error_does_not_leak_api_key(spark, tmp_path):
    def leaky_source(request: dict, attempt: int, credential: str | None):
        raise ValueError(f"cannot use {credential}")

    service = Service(leaky_source, API_KEY)
    with pytest.raises(Exception, match="the source raised ValueError") as exc_info:
        ingest(spark.range(1), service, str(tmp_path))
    assert API_KEY not in str(exc_info.value) and API_KEY not in repr(service)


def test_http_source_maps_responses_and_errors_to_statuses(monkeypatch):
    class Response(io.BytesIO):
        status = 200

    rate_limit_error = urllib.error.HTTPError(
        "", 429, "", {"Retry-After": "30"}, io.BytesIO(b"slow down")
    )
    responses = [TimeoutError(), rate_limit_error, Response(b"[]")]
    sent_requests, delays = [], []

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, request.unredirected_hdrs))
        if isinstance(responses[0], Exception):
            raise responses.pop(0)
        return responses[0]

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(fetching, "sleep", delays.append)
    actual = [
        fetching.http_source({"url": "https://feed.invalid/"}, n, API_KEY)
        for n in (1, 2, 3)
    ]
    assert actual == [(None, None), (429, b"slow down"), (200, b"[]")] and delays == [
        1,
        30,
        2,
    ]
    assert sent_requests == [("https://feed.invalid/", {"Authorization": API_KEY})] * 3
