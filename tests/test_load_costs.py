"""Tests for shuffle count and output compression during a load."""

import pyarrow.parquet as pq
import pytest

from tests.builders import TUESDAY, list_parquet_files, make_trade, make_trades_df
from tests.comparison import assert_same_rows
from tickloom.operators.versions import get_latest_versions
from tickloom.schema import TRADE_SCHEMA
from tickloom.session import preferring
from tickloom.sources.table import ParquetTable


@pytest.mark.usefixtures("either_way")
def test_deduplicates_and_partitions_by_session_in_one_shuffle(spark, capsys):
    versions = [
        make_trade(f"10:{minute:02}", price) for minute in range(30) for price in (1, 2)
    ]
    ticks_df = make_trades_df(
        *versions,
        make_trade("10:00", 3, TUESDAY),
        make_trade("10:00", 4, event_tm=None),
    )
    latest_df = get_latest_versions(ticks_df, by_session=True)
    latest_df.explain()
    assert capsys.readouterr().out.count("- Exchange ") == 1
    assert_same_rows(latest_df, get_latest_versions(ticks_df))


def test_compression_defaults_to_zstd_unless_set_in_session_config(spark, tmp_path):
    def write_and_get_codecs() -> set[str]:
        ParquetTable(spark, str(tmp_path / "trades"), TRADE_SCHEMA).overwrite(
            make_trades_df(make_trade("10:00", 1))
        )
        return {
            pq.read_metadata(file).row_group(0).column(0).compression
            for file in list_parquet_files(tmp_path)
        }

    assert write_and_get_codecs() == {"ZSTD"}
    with preferring(spark, "spark.sql.parquet.compression.codec", "snappy"):
        assert write_and_get_codecs() == {"SNAPPY"}
