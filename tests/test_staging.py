from datetime import date

from flyby import DateWindow, Settings
from flyby.plans import cleaning, staging
from flyby.schemas import APPROACH_COLUMNS, DAY, MISS_LUNAR, SIZE
from flyby.sources.archive import read_archived_responses
from flyby.sources.table import VersionedTable
from tests.builders import make_df, make_feed_object, make_payload, raw, make_response
from tests.compare import collect_sorted_rows


def make_typed_df(spark, *rows):
    return cleaning.parse_fields(make_df(spark, "raw_approaches", rows))


def test_only_null_or_empty_date_falls_back_to_day_key(spark):
    df = make_typed_df(
        spark,
        *(raw(n, day=text) for n, text in enumerate([None, "", " ", "2024-02-30"])),
    )
    assert collect_sorted_rows(df, "row_seq", DAY) == [
        (0, date(2024, 1, 2)),
        (1, date(2024, 1, 2)),
        (2, None),
        (3, None),
    ]


def test_clean_uses_configured_window_and_distance_cap(spark):
    df = make_typed_df(
        spark,
        raw(1, km="1", day="2024-02-01", lunar="5"),
        raw(2, km="2", day="2024-02-29", lunar="5.01"),
        raw(3, km="3", day="2024-03-01", lunar="1"),
        raw(4, km="4", day="2024-02-10", lunar=None),
    )
    settings = Settings(DateWindow.month(2024, 2), max_miss_distance_lunar=5)
    assert collect_sorted_rows(
        cleaning.clean(df, ["row_seq"], settings), "row_seq"
    ) == [(1,)]


def test_filter_valid_supports_unbounded_date_window(spark):
    df = make_typed_df(spark, raw(1, day="0001-01-01"), raw(2, day="9999-12-30"))
    assert (
        cleaning.filter_valid(df, Settings(DateWindow(date.min, date.max))).count() == 2
    )


def test_deduplication_keeps_first_valid_row(spark):
    df = make_typed_df(
        spark, raw(1, km="150", kmh="n/a"), raw(2, km="1.5e2"), raw(3, km=" 150.0")
    )
    cleaned_df = cleaning.clean(df, ["row_seq"])
    assert collect_sorted_rows(cleaned_df, "row_seq") == [(2,)]
    assert collect_sorted_rows(
        cleaning.clean(cleaned_df, ["row_seq"])
    ) == collect_sorted_rows(cleaned_df)


def test_staging_keeps_earliest_record_and_counts_removed_rows(spark, tmp_path):
    objects_by_day = {
        "2024-01-05": [
            make_feed_object("B", lunar="9999"),
            make_feed_object(name="first in the text"),
        ],
        "2024-01-01": [
            make_feed_object(name="first by day"),
            {"id": "C"},
            make_feed_object("D", day="2025-01-01"),
        ],
    }
    later_payload = make_payload(
        {"2024-01-01": [make_feed_object(name="later response")]}
    )
    responses_df = make_df(
        spark,
        "feed_responses",
        [
            make_response(9, later_payload),
            make_response(2, make_payload(objects_by_day)),
        ],
    )
    table = staging.open_staged_table(spark, str(tmp_path))
    for _ in range(2):
        assert staging.stage(responses_df, table) == {
            "rows_raw": 6,
            "rows_clean": 1,
            "rows_removed": 5,
            "incomplete": 1,
            "outside_window": 1,
            "beyond_cap": 1,
            "duplicates": 2,
        }
    view_df = spark.table(staging.STAGED_VIEW)
    assert (tuple(view_df.columns), collect_sorted_rows(view_df, "name")) == (
        APPROACH_COLUMNS,
        [("first in the text",)],
    )


def test_archive_is_staged_in_file_order(spark, tmp_path):
    def write_archive_file(name: str, *responses: list[dict]) -> None:
        payloads = (make_payload({"2024-01-01": objects}) for objects in responses)
        (tmp_path / "old archive" / name).write_text(f"[{','.join(payloads)}]")

    (tmp_path / "old archive").mkdir()
    write_archive_file(
        "1 small.json",
        [make_feed_object(name="first")],
        [make_feed_object(name="second")],
    )
    write_archive_file(
        "2 large.json",
        [make_feed_object(name="third"), make_feed_object("B", "only")],
        [make_feed_object()] * 9,
    )
    table = staging.open_staged_table(spark, str(tmp_path / "staged"))
    assert (
        staging.stage(
            read_archived_responses(spark, str(tmp_path / "old archive")), table
        )["rows_raw"]
        == 13
    )
    assert collect_sorted_rows(table.read(), "neo_id", "name") == [
        ("A", "first"),
        ("B", "only"),
    ]


def test_type_mismatch_nulls_only_affected_field(spark):
    objects = [
        make_feed_object("A") | {"estimated_diameter": "unknown"},
        make_feed_object("B") | {"close_approach_data": {}},
    ]
    responses_df = make_df(
        spark,
        "feed_responses",
        [
            make_response(
                1, make_payload({"2024-01-01": [*objects, make_feed_object("C")]})
            )
        ],
    )
    parsed_rows = collect_sorted_rows(
        staging.parse_responses(responses_df), "neo_id", SIZE, MISS_LUNAR
    )
    assert parsed_rows == [("A", None, 10.0), ("B", 100.0, None), ("C", 100.0, 10.0)]


def test_quarantine_preserves_raw_values_of_rejected_rows(spark, tmp_path):
    raw_df = make_df(
        spark,
        "raw_approaches",
        [raw(1, kmh="12 km"), raw(2), raw(3, hazard=None), raw(4, lunar="201")],
    )
    staged_table = staging.open_staged_table(spark, str(tmp_path / "kept"))
    quarantine_table = VersionedTable(spark, str(tmp_path / "rejects"))
    staging.stage_with_quarantine(raw_df, staged_table, quarantine_table)
    assert collect_sorted_rows(staged_table.read(), "source", "source_id") == [
        ("raw", 2)
    ]
    assert collect_sorted_rows(
        quarantine_table.read(), *raw_df.columns
    ) == collect_sorted_rows(raw_df.filter("row_seq != 2"))
    assert collect_sorted_rows(
        quarantine_table.read(), "row_seq", "reason", "duplicate_of"
    ) == [
        (1, "incomplete", None),
        (3, "duplicate", 2),
        (4, "beyond_cap", None),
    ]


def test_sweep_handles_more_profiles_than_fit_in_one_pass(spark):
    df = make_typed_df(spark, *(raw(n, km=str(n), lunar=str(n)) for n in range(1, 81)))
    result_df = cleaning.sweep_cleaning_profiles(
        df, {cap: Settings(max_miss_distance_lunar=cap) for cap in range(70)}
    )
    assert collect_sorted_rows(result_df) == [
        (cap, 80, cap, 80 - cap, min(cap, 1)) for cap in range(70)
    ]
