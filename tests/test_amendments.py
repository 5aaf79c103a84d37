"""Test applying amendments when there are too many amended lot IDs to broadcast."""

import pytest

from leafleague.operators.amendments import apply_amendments
from leafleague.plans import reports, warehouse
from leafleague.plans.reports.duckdb_sql import WEEKLY_CLOSE
from leafleague.plans.warehouse.duckdb_sql import AMENDMENTS_MERGE
from leafleague.sources.tables import read_table
from tests.support import (
    make_amendment,
    assert_matches_sql,
    write_input_files,
    lot,
    count_shuffled_rows,
)

pytestmark = pytest.mark.usefixtures("too_many_ids")

REFERENCE_SQL = {
    warehouse.amendments_merge: AMENDMENTS_MERGE,
    reports.weekly_close: WEEKLY_CLOSE,
}


def test_most_unamended_lots_are_not_shuffled(spark, tmp_path):
    cancellations = [
        make_amendment(n, lot("A", 1, 1, lot_id=n), "cancel") for n in range(40)
    ]
    amendments_df = read_table(
        spark,
        write_input_files(tmp_path, lot_amendments=cancellations),
        "lot_amendments",
    )
    merged_df = apply_amendments(spark.range(5000).toDF("lot_id"), amendments_df)
    assert sorted(row.lot_id for row in merged_df.collect()) == list(range(40, 5000))
    assert 0 < count_shuffled_rows(merged_df) < 500


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_merge_matches_reference_sql_on_edge_cases(spark, odd_data, job):
    assert assert_matches_sql(job(spark, odd_data), REFERENCE_SQL[job], odd_data) > 0
