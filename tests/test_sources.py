"""Test reading external tables and parsing the centres' export files."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from leafleague import STANDARD_SEGMENTS, Source
from leafleague.plans.reports import report_pack
from leafleague.plans.reports.duckdb_sql import REPORT_PACK
from leafleague.plans.warehouse import amendments_merge
from leafleague.segments import read_segments, create_segments_df
from leafleague.sources.exports import parse_export_lines
from leafleague.sources.schemas import SALE_COLUMNS
from leafleague.sources.store import CSV_OPTIONS
from leafleague.sources.tables import (
    SchemaError,
    read_validated_table,
    read_transactions,
)
from tests.support import (
    make_amendment,
    assert_matches_sql,
    crash_before_commit,
    write_input_files,
    create_df,
    lot,
    collect_sorted,
)


def as_warehouse_view(transactions_df):
    column_mapping = {
        name: name.title().replace("_", "").replace("Mdm", "MDM")
        for name in SALE_COLUMNS
    }
    return transactions_df.select(*SALE_COLUMNS).withColumnsRenamed(
        column_mapping | {"sale_value": "Value"}
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_each_file_format_is_read_with_declared_schema(spark, tmp_path, file_format):
    lots = [lot(' A, "B"\nC ', "1.005", "1234567.89"), lot(None, None, None, None)]
    expected_df = read_transactions(
        spark, write_input_files(tmp_path / "ours", sale_transactions=lots)
    )
    external_source = Source(str(tmp_path), file_format)
    writer = as_warehouse_view(expected_df).write.options(
        **(CSV_OPTIONS if file_format == "csv" else {})
    )
    writer.save(external_source.path("sale_transactions"), file_format)

    actual_df = read_transactions(spark, external_source)

    assert actual_df.dtypes == list(SALE_COLUMNS.items())
    assert collect_sorted(actual_df) == collect_sorted(expected_df, *SALE_COLUMNS)


def test_pack_requires_only_a_catalog_view_of_sales(spark, sample_data):
    as_warehouse_view(read_transactions(spark, sample_data)).createOrReplaceTempView(
        "sales_view"
    )
    catalog_source = Source(
        "default", "table", paths={"sale_transactions": "sales_view"}
    )
    assert_matches_sql(report_pack(spark, catalog_source), REPORT_PACK, sample_data)


def test_source_reads_latest_committed_output_of_upstream_job(spark, tmp_path, output):
    active_lot = lot("KEPT", 1, 1)
    cancelled_lot = lot("CANCELLED", 1, 1, None)
    input_dir = write_input_files(
        tmp_path, sale_transactions=[active_lot, cancelled_lot], lot_amendments=[]
    )
    merged_source = Source(
        input_dir, paths={"sale_transactions": f"{output}/amended_transactions"}
    )
    with crash_before_commit(number=1):
        amendments_merge(spark, input_dir, output=output)
    with pytest.raises(FileNotFoundError):
        read_transactions(spark, merged_source)
    amendments_merge(spark, input_dir, output=output)
    write_input_files(
        tmp_path, lot_amendments=[make_amendment(1, cancelled_lot, "cancel")]
    )
    amendments_merge(spark, input_dir, output=output)

    assert collect_sorted(
        read_transactions(spark, merged_source), "season", "garden_mdm"
    ) == [(2025, "KEPT")]


def test_missing_columns_raise_schema_error(spark, tmp_path, odd_data):
    incomplete_df = read_transactions(spark, odd_data).drop("centre", "loaded_at")
    incomplete_df.write.parquet(str(tmp_path / "sale_transactions.parquet"))
    with pytest.raises(SchemaError, match="centre, loaded_at"):
        read_validated_table(spark, str(tmp_path), "sale_transactions")


def test_standard_segments_match_configured_segments(spark, sample_data):
    configured_df = read_segments(spark, sample_data)
    assert collect_sorted(
        create_segments_df(spark, STANDARD_SEGMENTS)
    ) == collect_sorted(configured_df)


def test_mistyped_segments_path_raises_path_not_found(spark, tmp_path):
    mistyped_source = Source(
        str(tmp_path), paths={"report_segments": str(tmp_path / "segmants")}
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_segments(spark, mistyped_source)


def make_export_line(**fields):
    defaults = {
        "season": "2025",
        "fin_year": "2025-26",
        "sale_no": "14",
        "total_weight": "1",
    }
    return ",".join((defaults | fields).get(name, "") for name in SALE_COLUMNS)


def parse_and_collect(spark, lines):
    lines_df = create_df(
        spark, list(enumerate(lines)), "line_id bigint, raw_line string"
    )
    return sorted(parse_export_lines(lines_df).collect())


def test_lines_are_classified_by_first_matching_rule(spark):
    # All lines are synthetic, and the invalid ones are corrupted deliberately.
    cases = {
        None: "skipped",
        "": "skipped",
        "season,anything": "skipped",
        make_export_line(): "accepted",
        "," * 17: "accepted",
        make_export_line(season='""', sale_value='"-1,23,456.50"'): "accepted",
        make_export_line(total_weight="9" * 15 + ".999"): "accepted",
        " ": "malformed",
        make_export_line() + ",": "malformed",
        make_export_line()[:-1]: "malformed",
        make_export_line(garden_mdm='"OPEN'): "malformed",
        make_export_line(garden_mdm='A"B'): "malformed",
        make_export_line(garden_mdm='"A"B'): "malformed",
        make_export_line(season="x", garden_mdm=' "A"'): "malformed",
        make_export_line(season="-1", fin_year="FY"): "bad_integer",
        make_export_line(sale_no="1234567890"): "bad_integer",
        make_export_line(sale_no='"14\n"'): "bad_integer",
        make_export_line(sale_no="\u0967\u096a"): "bad_integer",
        make_export_line(fin_year="25-26", sale_value="x"): "bad_year",
        make_export_line(total_weight="9" * 16): "bad_amount",
        make_export_line(total_weight="1."): "bad_amount",
        make_export_line(total_weight='","'): "bad_amount",
        make_export_line(sale_value="1.234"): "bad_amount",
        make_export_line(sale_value=" 1"): "bad_amount",
    }
    assert {
        row.raw_line: row.reason or row.outcome
        for row in parse_and_collect(spark, cases)
    } == cases


def test_accepted_fields_are_unquoted_and_cast_but_not_trimmed(spark):
    long_name = 'x",' * 20_000
    quoted_name = '"' + long_name.replace('"', '""') + '"'
    line = make_export_line(
        garden_mdm=quoted_name, centre=" KOL ", area='""', sale_value='"1,23,456.5"'
    )
    (row,) = parse_and_collect(spark, [line])
    assert (row.garden_mdm, row.centre, row.area) == (long_name, " KOL ", None)
    assert (row.season, row.sale_value) == (2025, Decimal("123456.50"))
