"""Test that lot-level tables are partitioned by season without a sort, so tasks buffer no rows."""

import pytest
from pyspark.errors import PySparkException

from leafleague.plans import reports, warehouse
from leafleague.sources.store import MAX_OPEN_FILES, OPEN_FILES_CONF_KEY, Store, Table
from tests.support import settings, collect_sorted

SALES_TABLE = Table(
    "sales",
    {"season": "bigint", "kg": "bigint"},
    partition_by=("season",),
    few_parts=True,
)
WRITERS = {
    "amended_transactions": warehouse.amendments_merge,
    "closed_lots": reports.weekly_close,
    "exported_lots": warehouse.export_ingest,
    "lot_history": warehouse.lot_history,
}


def find_write_plan(spark, folder):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    for index in reversed(range(executions.size())):
        plan = executions.apply(index).physicalPlanDescription()
        if f"Arguments: file:{folder}/" in plan:
            return plan
    raise AssertionError(f"Nothing was written to {folder}.")


@pytest.mark.parametrize("table", WRITERS)
def test_partitioned_write_does_not_sort_by_season(spark, odd_data, tmp_path, table):
    WRITERS[table](spark, odd_data, output=str(tmp_path))
    plan = find_write_plan(spark, tmp_path / "_drafts" / table)
    assert "Arguments: [season#" not in plan
    assert len(list(tmp_path.glob(f"{table}/write=*/season=*"))) > 1


def test_no_rows_are_lost_when_partitions_exceed_max_open_files(spark, output):
    num_partitions = MAX_OPEN_FILES + 3
    store = Store(spark, output)
    sales_df = spark.range(0, 200, 1, 1).selectExpr(
        f"nullif(id % {num_partitions}, 0) AS season", "id AS kg"
    )
    store.commit(store.write(SALES_TABLE, sales_df))
    assert collect_sorted(store.read(SALES_TABLE)) == collect_sorted(sales_df)
    assert len(store.files(SALES_TABLE).parts) == num_partitions


@pytest.mark.parametrize("own_limit", ["0", "3"])
def test_session_config_is_preserved_after_failed_write(spark, output, own_limit):
    failing_df = spark.range(1).selectExpr(
        "id AS season", "raise_error('disk lost') AS kg"
    )
    with settings(spark, {OPEN_FILES_CONF_KEY: own_limit}):
        with pytest.raises(PySparkException):
            Store(spark, output).write(SALES_TABLE, failing_df)
        assert spark.conf.get(OPEN_FILES_CONF_KEY) == own_limit
