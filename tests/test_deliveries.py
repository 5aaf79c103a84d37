"""Test that deduplication removes exact duplicates without shuffling unique lots."""

from leafleague import streaming
from leafleague.operators.deliveries import drop_exact_duplicates
from leafleague.sources.scratch import SMALL_INPUT_CONF_KEY
from leafleague.streaming.duckdb_sql import CLEAN_LOTS
from tests.support import (
    assert_matches_sql,
    write_input_files,
    lot,
    settings,
    count_shuffled_rows,
)


def test_deduplication_shuffles_only_duplicated_lots(spark):
    lots_df = spark.range(1010).selectExpr(
        "id % 1000 AS lot_id", "string(id % 1000) AS garden_mdm"
    )
    with settings(spark, {SMALL_INPUT_CONF_KEY: "0"}):
        deduplicated_df = drop_exact_duplicates(lots_df)
        assert sorted(deduplicated_df.collect()) == [(n, str(n)) for n in range(1000)]
    assert 0 < count_shuffled_rows(deduplicated_df) <= 20


def test_large_batch_keeps_distinct_versions_and_drops_duplicates_with_null_id(
    spark, tmp_path
):
    versions = [
        lot("A", weight, 1, lot_id=n) for n in (None, 0, 1) for weight in (None, 5)
    ]
    data_dir = write_input_files(
        tmp_path, sale_transactions=[*versions, *versions, lot("B", 1, 1)]
    )
    with settings(spark, {SMALL_INPUT_CONF_KEY: "0"}):
        assert (
            assert_matches_sql(
                streaming.stream_dedup_lots(spark, data_dir), CLEAN_LOTS, data_dir
            )
            == 7
        )
