"""Ingestion tests. All endpoints and API keys are fake, and no network requests are made."""

import io
import json
from dataclasses import dataclass, field
from datetime import date
from itertools import product
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from flyby import DateWindow, Settings
from flyby.plans import ingest
from flyby.sources import feed
from flyby.sources.archive import read_archive, write_archive
from flyby.sources.feed import HttpFeed, LoggedFeed
from flyby.sources.payloads import with_feed
from tests.awkward import MALFORMED_PAYLOADS
from tests.builders import make_df, make_feed_object, make_payload, make_response
from tests.compare import collect_sorted_rows
from tests.faults import fail_at_commit

THREE_WEEKS = Settings(DateWindow(date(2024, 1, 1), date(2024, 1, 22)))
VALID_PAYLOAD = make_payload({"2024-01-01": [make_feed_object()]})


@dataclass
class SpyFeed:
    """A LoggedFeed wrapper that records the start day of each requested date range."""

    log: LoggedFeed
    asked: list[int] = field(default_factory=list)
    ranges_per_commit: int | None = None
    down_from_day: int = 32

    def feeds(self, spark):
        return self.log.feeds(spark)

    def fetch(self, requests):
        start_days = sorted(row.start_date.day for row in requests.collect())
        if any(day >= self.down_from_day for day in start_days):
            raise ConnectionError("the service is down")
        self.asked += start_days
        return self.log.fetch(requests)


@pytest.fixture
def raw(spark, tmp_path):
    return ingest.open_raw_table(spark, str(tmp_path / "raw"))


@pytest.fixture
def feed_of(spark):
    return lambda *responses: SpyFeed(
        LoggedFeed(make_df(spark, "feed_responses", responses))
    )


def collect_landed_ids(raw_table, settings=THREE_WEEKS) -> list[int]:
    return [
        response_id
        for (response_id,) in collect_sorted_rows(
            ingest.read_landed_responses(raw_table, settings), "response_id"
        )
    ]


def test_ingest_refetches_only_failed_and_missing_ranges(raw, feed_of):
    initial_source = feed_of(
        make_response(1, VALID_PAYLOAD), make_response(2, "busy", week=1, status=503)
    )
    assert ingest.ingest(initial_source, raw, THREE_WEEKS) == {
        "chunks": 1,
        "failed": 1,
        "missing": 1,
    }

    retry_source = feed_of(
        make_response(3, VALID_PAYLOAD),
        make_response(4, VALID_PAYLOAD, week=1),
        make_response(5, VALID_PAYLOAD, week=2),
    )
    for _ in range(2):
        assert ingest.ingest(retry_source, raw, THREE_WEEKS) == {
            "chunks": 3,
            "failed": 0,
            "missing": 0,
        }
    assert retry_source.asked == [8, 15]
    assert collect_landed_ids(raw) == [1, 4, 5]
    assert raw.read().count() == 3


def test_forced_fetch_replaces_response_only_on_success(raw, feed_of):
    ingest.ingest(
        feed_of(*(make_response(week, VALID_PAYLOAD, week=week) for week in range(3))),
        raw,
        THREE_WEEKS,
    )
    refetch_source = feed_of(
        make_response(10, VALID_PAYLOAD), make_response(11, VALID_PAYLOAD[:-1], week=1)
    )
    for _ in range(2):
        assert (
            ingest.ingest(refetch_source, raw, THREE_WEEKS, force=True)["chunks"]
            == raw.read().count()
            == 3
        )
        assert collect_landed_ids(raw) == [1, 2, 10]


def test_retry_after_failed_commit_does_not_duplicate_responses(raw, feed_of):
    ingest.ingest(feed_of(make_response(1, VALID_PAYLOAD)), raw, THREE_WEEKS)
    source = feed_of(make_response(2, VALID_PAYLOAD, week=1))
    with fail_at_commit(raw.path):
        ingest.ingest(source, raw, THREE_WEEKS)
    ingest.ingest(source, raw, THREE_WEEKS)
    assert collect_landed_ids(raw) == [1, 2]


def test_ranges_landed_before_failure_are_not_refetched(raw, feed_of):
    source = feed_of(
        make_response(1, "busy", status=503),
        make_response(2, VALID_PAYLOAD, week=1),
        make_response(3, VALID_PAYLOAD, week=2),
    )
    source.ranges_per_commit, source.down_from_day = 2, 15
    with pytest.raises(ConnectionError):
        ingest.ingest(source, raw, THREE_WEEKS)
    source.down_from_day = 32
    assert ingest.ingest(source, raw, THREE_WEEKS) == {
        "chunks": 2,
        "failed": 1,
        "missing": 0,
    }
    assert source.asked == [1, 8, 1, 15]


def test_responses_outside_window_are_retained_but_not_staged(raw, feed_of):
    source = feed_of(
        make_response(1, VALID_PAYLOAD), make_response(2, VALID_PAYLOAD, week=3)
    )
    fourth_week = Settings(DateWindow(date(2024, 1, 22), date(2024, 1, 29)))
    ingest.ingest(source, raw, THREE_WEEKS)
    ingest.ingest(source, raw, fourth_week, force=True)
    assert (collect_landed_ids(raw), collect_landed_ids(raw, fourth_week)) == ([1], [2])


def test_ingest_removes_links_and_redacts_api_keys(raw, feed_of):
    body = make_payload(
        {}, links={"self": "?api_key=made-up"}, note="see ?api_key=made-up&page=2"
    )
    ingest.ingest(
        feed_of(make_response(1, body), make_response(2, body, week=1, status=429)),
        raw,
        THREE_WEEKS,
    )
    [(_, landed_payload), (_, failed_payload)] = collect_sorted_rows(
        raw.read(), "response_id", "payload"
    )
    assert json.loads(landed_payload) == {
        "note": "see ?api_key=REDACTED&page=2",
        "near_earth_objects": {},
    }
    assert failed_payload is None


def test_http_feed_requests_each_range_and_retries_transient_errors(raw):
    attempts = {}

    def fake_get(url: str, _timeout: float) -> tuple[int, str]:
        attempt = attempts[url] = attempts.get(url, 0) + 1
        [start_date] = parse_qs(urlsplit(url).query)["start_date"]
        if "closed" in url:
            return (403, "denied") if attempt == 1 else (200, "{}")
        if start_date == "2024-01-15":
            raise TimeoutError(url)
        if start_date == "2024-01-08" and attempt < 3:
            return [(503, "busy"), (200, '{"cut')][attempt - 1]
        return 200, json.dumps({"url": url, "attempt": attempt})

    endpoints = ["https://open.example/feed?v=1", "https://closed.example/feed"]
    source = HttpFeed(endpoints, "made-up", backoff=0, get=fake_get)
    assert ingest.ingest(source, raw, THREE_WEEKS) == {
        "chunks": 2,
        "failed": 4,
        "missing": 0,
    }
    assert [
        json.loads(body)
        for _, body in collect_sorted_rows(
            ingest.read_landed_responses(raw), "response_id", "payload"
        )
    ] == [
        {
            "url": f"{endpoints[0]}&start_date=2024-01-01&end_date=2024-01-07&api_key=REDACTED",
            "attempt": 1,
        },
        {
            "url": f"{endpoints[0]}&start_date=2024-01-08&end_date=2024-01-14&api_key=REDACTED",
            "attempt": 3,
        },
    ]
    assert "made-up" not in f"{source} {raw.read().collect()}"


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def fake_urlopen(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", None, io.BytesIO(b"slow down"))

    monkeypatch.setattr(feed, "urlopen", fake_urlopen)
    assert feed.http_get("https://open.example/feed", 1.0) == (429, "slow down")


def test_http_feed_rejects_non_http_endpoints():
    with pytest.raises(ValueError, match="http"):
        HttpFeed(["file:///feed.json"], "made-up")


def test_audit_requires_payload_to_be_one_complete_json_object(spark):
    # Deliberately malformed payloads, including some that would close the JSON envelope used for parsing.
    bodies = [*MALFORMED_PAYLOADS, '{"a":NaN}', '{"a":1,}', '{"a":"\\q"}']
    bodies += ['{},{"_seal":"0"}]}', '{}],"x":[1', '{}],"items":[{},{}']
    bodies += [VALID_PAYLOAD[:length] for length in range(len(VALID_PAYLOAD))]
    audit_df = ingest.audit(
        make_df(
            spark,
            "feed_responses",
            (make_response(n, body) for n, body in enumerate(bodies)),
        )
    )
    assert [
        bodies[n]
        for n, state in collect_sorted_rows(audit_df, "response_id", "state")
        if state != "malformed"
    ] == []


def test_unparseable_day_lists_fail_instead_of_landing_as_empty(raw, feed_of):
    unparseable_payload = make_payload({"2024-01-01": [make_feed_object(), "junk"]})
    source = feed_of(
        make_response(1, unparseable_payload),
        make_response(2, make_payload(None), week=1),
    )
    assert ingest.ingest(source, raw, THREE_WEEKS) == {
        "chunks": 1,
        "failed": 1,
        "missing": 1,
    }
    assert collect_landed_ids(raw) == [2]


def test_payload_corruption_is_detected_at_any_position(spark):
    def is_json(text: str) -> bool:
        try:
            return json.loads(text) is not None
        except ValueError:
            return False

    # Corrupt the payload by inserting, replacing or deleting one character at a time.
    mutations = product(range(len(VALID_PAYLOAD)), ["", *'{}[]",:x'], (0, 1))
    mutated_bodies = (
        VALID_PAYLOAD[:pos] + char + VALID_PAYLOAD[pos + delete_count :]
        for pos, char, delete_count in mutations
    )
    bodies = [body for body in mutated_bodies if not is_json(body)]
    parsed_df = with_feed(
        make_df(
            spark,
            "feed_responses",
            (make_response(n, body) for n, body in enumerate(bodies)),
        )
    )
    assert collect_sorted_rows(parsed_df.filter("feed IS NOT NULL"), "payload") == []


def test_archive_has_one_json_array_per_file(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    responses_df = make_df(
        spark, "feed_responses", (make_response(n, VALID_PAYLOAD) for n in range(5))
    ).coalesce(1)
    write_archive(responses_df, str(tmp_path / "archive"))
    assert sorted(
        len(json.loads(path.read_text())) for path in tmp_path.glob("archive/part-*")
    ) == [1, 2, 2]


def test_reads_externally_written_archive(spark, tmp_path):
    (tmp_path / "raw.json").write_text(
        json.dumps([json.loads(VALID_PAYLOAD), {}, json.loads(VALID_PAYLOAD)], indent=2)
    )
    assert collect_sorted_rows(
        ingest.count_feed_contents_by_day(read_archive(spark, str(tmp_path)))
    ) == [("2024-01-01", 2, 2, 2)]
