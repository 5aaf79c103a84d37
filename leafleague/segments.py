"""Market segments, which define a report's transaction filters and minimum quantity for ranking.

Jobs take segments as a small DataFrame. A *reports* DataFrame extends it with a reporting period
per segment, in the columns `cur_season`, `prev_season`, `from_week` and `to_week`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

from leafleague.functions.seasons import Period
from leafleague.sources.schemas import CODE_LIST_COLUMNS, SEGMENT_COLUMNS, to_ddl
from leafleague.sources.tables import SourceLike, as_source, read_table

STANDARD_CUTOFF = Decimal("10000")
ANY_QUANTITY_CUTOFF = Decimal("0.001")


@dataclass(frozen=True)
class Segment:
    """A market segment. A transaction belongs to it if all four code lists contain an exact match.

    Gardens need at least `cutoff` kilograms to be ranked; the header shows this as `cutoff_label`.
    """

    name: str
    areas: Sequence[str]
    centres: Sequence[str]
    categories: Sequence[str]
    est_blfs: Sequence[str]
    cutoff: Decimal = STANDARD_CUTOFF
    cutoff_label: str | None = None
    width_pad: int = 2


# The six standard reports, in the order they appear in the weekly pack.
AS_EST = Segment("AS EST", ["AS"], ["KOL", "GUW"], ["CTC"], ["EST"])
AS_BLF = Segment("AS BLF", ["AS"], ["KOL", "GUW"], ["CTC"], ["BLF"])
DO_EST = Segment("DO EST", ["DO", "TR"], ["KOL", "SIL"], ["CTC"], ["EST"], width_pad=4)
DO_BLF = Segment("DO BLF", ["DO", "TR"], ["KOL", "SIL"], ["CTC"], ["BLF"], width_pad=4)
CA_TP = Segment(
    "CA TP",
    ["CA", "TP"],
    ["KOL", "GUW"],
    ["CTC"],
    ["EST", "BLF"],
    ANY_QUANTITY_CUTOFF,
    "0",
    width_pad=7,
)
AS_ORTH = Segment("AS ORTH", ["AS"], ["KOL", "GUW"], ["ORTHODOX"], ["EST", "BLF"])
STANDARD_SEGMENTS = (AS_EST, AS_BLF, DO_EST, DO_BLF, CA_TP, AS_ORTH)

# Report names that downstream consumers expect; all other names just replace spaces with `_`.
_PUBLISHED_NAMES = {"DO EST": "DO_TR_EST", "DO BLF": "DO_TR_BLF", "CA TP": "CATP"}

REQUEST_COLUMN_RENAMES = {"segment_no": "request_id", "segment": "report_name"}


def published_name(segment_name: str) -> str:
    """Return the name under which a segment's report is published."""
    return _PUBLISHED_NAMES.get(segment_name, segment_name.replace(" ", "_"))


def create_segments_df(spark: SparkSession, segments: Sequence[Segment]) -> DataFrame:
    """Create a DataFrame from `Segment` objects, numbered from 1 in the given order."""
    rows = [
        {
            "segment_no": segment_no,
            "segment": segment.name,
            **{
                col_name: list(getattr(segment, col_name))
                for col_name in CODE_LIST_COLUMNS
            },
            "cutoff": Decimal(segment.cutoff),
            "cutoff_label": segment.cutoff_label or str(segment.cutoff),
            "width_pad": segment.width_pad,
        }
        for segment_no, segment in enumerate(segments, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), to_ddl(SEGMENT_COLUMNS))


def read_segments(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Read the weekly pack's segments from `report_segments`, falling back to the standard six."""
    if as_source(data).has(spark, "report_segments"):
        return read_table(spark, data, "report_segments")
    return create_segments_df(spark, STANDARD_SEGMENTS)


def with_period(segments_df: DataFrame, period: Period) -> DataFrame:
    """Add the same period columns to every segment, giving one report definition per segment."""
    return segments_df.withColumns(
        {name: lit(value) for name, value in asdict(period).items()}
    )


def read_standard_reports(
    spark: SparkSession, data: SourceLike, period: Period
) -> DataFrame:
    """Return the weekly pack's report definitions for the given period."""
    return with_period(read_segments(spark, data), period)


def read_standard_report(
    spark: SparkSession, data: SourceLike, name: str, period: Period
) -> DataFrame:
    """Return the named report definition from the weekly pack. Raises ValueError if not found."""
    report_df = read_standard_reports(spark, data, period).filter(
        col("segment") == name
    )
    if report_df.isEmpty():
        raise ValueError(f"There is no segment named {name!r}.")
    return report_df


def read_requested_reports(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return one report definition per row of `report_requests`, using the request's ID and name."""
    cutoff_text = regexp_replace(col("cutoff").cast("string"), r"\.?0+\z", "")
    cutoff_label = coalesce(
        when(col("cutoff") == ANY_QUANTITY_CUTOFF, "0"), cutoff_text, lit("")
    )
    return (
        read_table(spark, data, "report_requests")
        .withColumnsRenamed(
            {
                request_col: report_col
                for report_col, request_col in REQUEST_COLUMN_RENAMES.items()
            }
        )
        .withColumns(
            {"cutoff_label": cutoff_label, "width_pad": lit(Segment.width_pad)}
        )
    )
