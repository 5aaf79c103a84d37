"""Combine individually saved reports into one pack."""

from __future__ import annotations

import functools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leafleague.operators.layout import DUPLICATE_NAME_SUFFIX
from leafleague.plans.reports.publishing import (
    HEADER_LINES_TABLE,
    ROWS,
    next_run_metadata,
)
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike, as_source

_log = logging.getLogger(__name__)


def combine_reports(
    spark: SparkSession,
    data: SourceLike,
    *,
    folders: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """Publish the single reports saved in `folders` under `data` as one pack, in the given order.

    Folders with no report, such as those left by a failed run, are skipped. A report with a duplicate
    name is kept and given a suffix. If no report is found, raises `FileNotFoundError` without publishing.
    """
    saved_reports: list[tuple[Store, str]] = []
    seen_names: set[str] = set()
    for folder in folders:
        report_store = Store(spark, f"{as_source(data).location}/{folder}")
        first_row = report_store.read(ROWS).first()
        if first_row is None:
            _log.warning("Skipping %s, which holds no report.", report_store.root)
            continue
        name = first_row.segment
        saved_reports.append(
            (report_store, name + DUPLICATE_NAME_SUFFIX if name in seen_names else name)
        )
        seen_names.add(name)
    if not saved_reports:
        raise FileNotFoundError("None of the folders holds a report.")

    def union_reports(table: Table) -> DataFrame:
        report_dfs = (
            report_store.read(table).withColumns(
                {"segment_no": lit(segment_no), "segment": lit(name)}
            )
            for segment_no, (report_store, name) in enumerate(saved_reports, start=1)
        )
        return functools.reduce(DataFrame.unionByName, report_dfs)

    pack_store = Store(spark, output)
    metadata = next_run_metadata(pack_store)
    rows = union_reports(ROWS).withColumn("run_no", lit(metadata["run_no"]))
    pack_store.commit(
        *pack_store.write_all(
            {ROWS: rows, HEADER_LINES_TABLE: union_reports(HEADER_LINES_TABLE)}
        ),
        notes=metadata,
    )
    return pack_store.read_in_order(ROWS).drop("run_no")
