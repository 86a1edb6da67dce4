"""HTTP fetching with retries, run inside Spark tasks."""

import http.client
import itertools
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from time import sleep

import pyarrow as pa

from gridmix.operators.shipping import register_pickle_by_value
from gridmix.sources.verdicts import HTTP_OK

register_pickle_by_value(__name__)

# (HTTP status, body). The status is None if no response was received.
Response = tuple[int | None, bytes | None]

# Called with the request row, the 1-based attempt number and the credential. Returns None to stop
# retrying.
ResponseSource = Callable[[dict, int, str | None], Response | None]

OUTCOME_SCHEMA = pa.schema(
    [
        ("attempt_count", pa.int64()),
        ("http_status", pa.int32()),
        ("body", pa.binary()),
        ("service_message", pa.string()),
    ]
)

# Permanent errors: retrying the same request would fail again.
NON_RETRYABLE_STATUSES = (400, 401, 403, 404, 410)

_TIMEOUT_SECONDS = 60
_MAX_RETRY_WAIT_SECONDS = 900
_BYTES_PER_BATCH = 16 * 2**20


def _parse_retry_after(header: str | None) -> float:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds."""
    if header and header.strip().isdecimal():
        return int(header)
    try:
        return max(
            (parsedate_to_datetime(header) - datetime.now(UTC)).total_seconds(), 0
        )
    except (TypeError, ValueError):
        return 0


def _http_get(http_request: urllib.request.Request) -> Response:
    try:
        with urllib.request.urlopen(http_request, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        if retry_after := _parse_retry_after(error.headers.get("Retry-After")):
            sleep(min(retry_after, _MAX_RETRY_WAIT_SECONDS))
        return error.code, error.read()


def http_source(request: dict, attempt: int, credential: str | None) -> Response:
    """GET the request's ``url``, with exponential backoff before each retry.

    If an error response sets ``Retry-After``, the task sleeps for that long, up to 15 minutes.
    """
    if attempt > 1:
        sleep(min(2 ** (attempt - 2), _TIMEOUT_SECONDS))
    http_request = urllib.request.Request(request["url"])
    if credential is not None:
        http_request.add_unredirected_header("Authorization", credential)
    try:
        return _http_get(http_request)
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Service:
    """A response source with its credential, retry policy and concurrency limit.

    ``max_attempts=None`` retries failures until the source returns None or one of the
    ``final_statuses``. ``connections`` is the number of concurrent calls, by default one per core.
    """

    source: ResponseSource = http_source
    credential: str | None = field(default=None, repr=False)
    max_attempts: int | None = 4
    connections: int | None = None
    final_statuses: tuple[int, ...] = NON_RETRYABLE_STATUSES

    def fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch each request and append the ``OUTCOME_SCHEMA`` columns.

        A failed call has a null body. Its response text is stored in ``service_message`` with the
        credential redacted.
        """
        for batch in batches:
            outcomes, buffered_size = [], 0
            for processed, request in enumerate(batch.to_pylist(), start=1):
                outcomes.append(self._fetch(request))
                buffered_size += len(
                    outcomes[-1].get("body")
                    or outcomes[-1].get("service_message")
                    or ""
                )
                if buffered_size >= _BYTES_PER_BATCH or processed == len(batch):
                    requests = batch.slice(processed - len(outcomes), len(outcomes))
                    yield pa.RecordBatch.from_arrays(
                        requests.columns
                        + pa.RecordBatch.from_pylist(outcomes, OUTCOME_SCHEMA).columns,
                        requests.schema.names + OUTCOME_SCHEMA.names,
                    )
                    outcomes, buffered_size = [], 0

    def _fetch(self, request: dict) -> dict:
        outcome = {"attempt_count": 0}
        for attempt in itertools.islice(itertools.count(1), self.max_attempts):
            response = self._ask(request, attempt)
            if response is None:
                break
            status, body = response
            outcome = {"attempt_count": attempt, "http_status": status}
            if status == HTTP_OK:
                return outcome | {"body": body}
            if body is not None:
                message = body.decode(errors="replace")
                outcome["service_message"] = message.replace(self.credential or "", "")
            if status in self.final_statuses:
                break
        return outcome

    def _ask(self, request: dict, attempt: int) -> Response | None:
        try:
            return self.source(request, attempt, self.credential)
        except Exception as error:
            if self.credential is None:
                raise
            # Suppress the original message, which could leak the credential into cluster logs.
            raise RuntimeError(
                f"the source raised {type(error).__name__} for {request}"
            ) from None
