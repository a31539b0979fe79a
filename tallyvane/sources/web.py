"""Per-row HTTP requests, sent from the executors under a shared rate limit."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes the request parameters and returns the response status and body.
Fetcher = Callable[[Mapping[str, Any]], tuple[int, str]]

# Retryable outcomes: no response, rate limiting, and a failing or overloaded server.
_TRANSIENT_STATUSES = (None, 429, 500, 502, 503, 504)

_RESPONSE_SCHEMA = "requested_at timestamp, http_status int, body string, error string"
_RESPONSE_ARROW_TYPES = (
    pa.timestamp("us", tz="UTC"),
    pa.int32(),
    pa.string(),
    pa.string(),
)


@dataclass(frozen=True)
class HttpFetcher:
    """Sends ``GET url?parameters``, adding fixed parameters such as an API key."""

    url: str
    fixed_parameters: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 10.0

    def __call__(self, parameters: Mapping[str, Any]) -> tuple[int, str]:
        query = urlencode({**parameters, **self.fixed_parameters})
        try:
            response = urlopen(f"{self.url}?{query}", timeout=self.timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")


def fetch_responses(
    requests: DataFrame,
    parameter_columns: Sequence[str],
    fetch: Fetcher,
    calls_per_second: float,
    workers: int,
    retries: int = 0,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Call ``fetch`` with the ``parameter_columns`` of each row.

    Adds ``requested_at``, ``http_status``, ``body`` and ``error``. If a call raises, ``error`` is
    the exception type; the message is dropped because it may contain an API key. Each of the
    ``workers`` tasks gets an equal share of the rate limit. Every action on the result resends
    the requests, so write it out before using it.

    Transient failures are retried up to ``retries`` times, and the last outcome is kept. The
    backoff starts at ``backoff_seconds`` and doubles each time. Retries count towards the rate
    limit.
    """
    request_interval = workers / calls_per_second

    def send_request(
        request: Mapping[str, Any],
    ) -> tuple[int, int | None, str | None, str | None]:
        requested_at = time.time_ns() // 1_000
        try:
            status, body = fetch(request)
        except Exception as exc:
            return requested_at, None, None, type(exc).__name__
        return requested_at, status, body, None

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed_at = time.monotonic()
        for batch in batches:
            responses = []
            for request in batch.select(list(parameter_columns)).to_pylist():
                for attempt in range(retries + 1):
                    if (wait := allowed_at - time.monotonic()) > 0:
                        time.sleep(wait)
                    allowed_at = time.monotonic() + request_interval
                    requested_at, status, body, error = send_request(request)
                    if status not in _TRANSIENT_STATUSES or attempt == retries:
                        break
                    allowed_at = max(
                        allowed_at, time.monotonic() + backoff_seconds * 2**attempt
                    )
                responses.append((requested_at, status, body, error))
            response_columns = [
                pa.array([response[index] for response in responses], arrow_type)
                for index, arrow_type in enumerate(_RESPONSE_ARROW_TYPES)
            ]
            yield pa.RecordBatch.from_arrays(
                batch.columns + response_columns, names=column_names
            )

    schema = StructType(
        requests.schema.fields + StructType.fromDDL(_RESPONSE_SCHEMA).fields
    )
    column_names = schema.names
    return requests.repartition(workers).mapInArrow(fetch_partition, schema)
