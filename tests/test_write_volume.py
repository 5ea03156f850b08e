"""Tests that loads and exports minimize the volume of data written and shuffled."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from flyby.plans import export
from flyby.plans.warehouse import Warehouse
from flyby.schemas import DAY
from flyby.sources import inputs
from flyby.sources.table import VersionedTable
from tests.builders import append_input_file, staged
from tests.compare import collect_sorted_rows

CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"


@pytest.mark.parametrize("chosen, used", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_and_exports_use_zstd_unless_codec_is_configured(
    spark, tmp_path, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set(CODEC_CONF_KEY, chosen)
    warehouse = Warehouse(session, f"{tmp_path}/warehouse")
    warehouse.replace("numbers", session.range(0, 9, numPartitions=1))
    export.export_tables(warehouse, f"{tmp_path}/export")
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    ]
    assert codecs == [used, used]


def test_load_shuffles_only_rows_not_clustered_by_day(spark, tmp_path, monkeypatch):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    days_by_start_id = {
        0: [first_day] * 1_500 + [second_day, None],
        2_000: [first_day] + [second_day] * 1_500 + [None] * 1_500,
    }
    for start_id, days in days_by_start_id.items():
        append_input_file(
            tmp_path,
            "staged_approaches",
            [staged(n, day=day) for n, day in enumerate(days, start_id)],
        )
    source_df = inputs.staged_approaches(spark, str(tmp_path))
    table = VersionedTable(spark, f"{tmp_path}/table", DAY)
    shuffled_dfs = []
    original_arranged = table.arranged
    monkeypatch.setattr(
        table, "arranged", lambda df: shuffled_dfs.append(df) or original_arranged(df)
    )
    table.replace(table.arranged_scan(source_df))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(source_df)
    assert [collect_sorted_rows(df, "record_id") for df in shuffled_dfs] == [
        [(1_500,), (1_501,), (2_000,)]
    ]
