"""Feed sources: a live HTTP service or a replay of its logged responses."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from http.client import HTTPException
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, unix_date
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flyby.operators.dedupe import first_per_key, last_per_key
from flyby.operators.joins import split_by_candidate_keys
from flyby.sources.inputs import RESPONSE_SCHEMA
from flyby.sources.payloads import HTTP_OK, FEED_COUNTS_SCHEMA, with_feed

REQUEST_KEY = ("feed_id", "start_date", "end_date")

# Retryable HTTP statuses: request timeout, too many requests and server errors.
RETRY_STATUSES = frozenset({408, 429, *range(500, 600)})


class FeedSource(Protocol):
    """Interface that a source must implement for ingestion."""

    # Date ranges fetched per feed between commits, which bounds the work lost on interruption. None means all ranges.
    ranges_per_commit: int | None

    def feeds(self, spark: SparkSession) -> DataFrame:
        """Return one row per available ``feed_id``."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return at most one response per request: a valid one if any attempt succeeded, otherwise a failed one."""


@dataclass(frozen=True)
class LoggedFeed:
    """Replays logged responses, using each request's earliest valid attempt, or its latest if ``latest`` is set.

    If ``retries`` is disabled, the earliest or latest attempt is returned regardless of validity.
    """

    responses: DataFrame
    latest: bool = False
    ranges_per_commit: int | None = None
    retries: bool = True

    def feeds(self, spark: SparkSession) -> DataFrame:
        return self.responses.select("feed_id").distinct()

    def fetch(self, requests: DataFrame) -> DataFrame:
        # Prefilter by request key so that only the requested payloads are parsed and shuffled.
        attempts, _ = split_by_candidate_keys(self.responses, requests, REQUEST_KEY)
        order_by = ["fetched_at", "response_id"]
        if self.retries:
            attempts = (
                with_feed(attempts, FEED_COUNTS_SCHEMA)
                .withColumn("good", col("feed").isNotNull())
                .drop("feed")
            )
            order_by = [col("good") == self.latest, *order_by]
        deduped_responses = (last_per_key if self.latest else first_per_key)(
            attempts, REQUEST_KEY, order_by
        )
        # Run the exact semi join after deduplication so that a heavily retried date range contributes only one row.
        return deduped_responses.join(requests, list(REQUEST_KEY), "left_semi").select(
            *self.responses.columns
        )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and response body."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpFeed:
    """Calls live endpoints from the executors, using at most ``connections`` concurrent connections.

    Feed IDs start at 1 and follow the order of ``endpoints``. The API key never appears in a query plan. Network error
    messages can contain the URL, so they are never stored; such requests produce a response with a null status.
    """

    endpoints: Sequence[str]
    api_key: str = field(repr=False)
    connections: int = 4
    ranges_per_commit: int | None = 8
    timeout: float = 60.0
    attempts: int = 3
    backoff: float = 2.0
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __post_init__(self) -> None:
        if any(
            urlsplit(endpoint).scheme not in ("http", "https")
            for endpoint in self.endpoints
        ):
            raise ValueError("every endpoint must be an http or https URL")

    def feeds(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, len(self.endpoints) + 1, numPartitions=1).toDF("feed_id")

    def fetch(self, requests: DataFrame) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(RESPONSE_SCHEMA))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    response = self._ask(
                        request["feed_id"], request["start_date"], request["end_date"]
                    )
                    yield pa.RecordBatch.from_pylist([request | response], schema)

        # IDs are ordered by start date, then feed ID, so feed order does not depend on which request completes first.
        response_id = shiftleft(unix_date("start_date").cast("bigint"), 32) + col(
            "feed_id"
        )
        requests_with_id = requests.select(
            response_id.alias("response_id"), *REQUEST_KEY
        )
        return requests_with_id.repartition(self.connections, "response_id").mapInArrow(
            fetch_partition, RESPONSE_SCHEMA
        )

    def _ask(self, feed_id: int, start: date, end: date) -> dict[str, Any]:
        endpoint = self.endpoints[feed_id - 1]
        query = urlencode(
            {"start_date": start, "end_date": end, "api_key": self.api_key}
        )
        url = f"{endpoint}{'&' if '?' in endpoint else '?'}{query}"
        status = payload = None
        for attempt in range(self.attempts):
            time.sleep(self.backoff * (2**attempt - 1))
            try:
                status, payload = self.get(url, self.timeout)
            except (OSError, HTTPException):
                status = payload = None
            if not _is_retryable(status, payload):
                break
        return {
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
            "http_status": status,
            "payload": payload,
        }


def _is_retryable(status: int | None, payload: str | None) -> bool:
    if status != HTTP_OK:
        return status is None or status in RETRY_STATUSES
    try:
        return not isinstance(json.loads(payload), dict)
    except (ValueError, RecursionError):
        return True
