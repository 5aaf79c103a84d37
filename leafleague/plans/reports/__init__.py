"""Weekly league table jobs: single reports, the report pack, user requests and formatted exports."""

from leafleague.plans.reports.closing import weekly_close
from leafleague.plans.reports.combine import combine_reports
from leafleague.plans.reports.handouts import (
    custom_sheet,
    publish_reports,
    published_reports,
    report_column_widths,
    report_csv_roundtrip,
    report_header,
    report_sheets,
    requested_sheets,
    standard_sheet,
)
from leafleague.plans.reports.pack import (
    cleaned_report_pack,
    pack_replace_segment,
    pack_restart,
    pack_weekly_refresh,
    publish_edition,
    report_pack,
    rerun_segment,
    resume_pack,
)
from leafleague.plans.reports.requests import (
    pack_skip_failed,
    requested_reports,
    segment_routing,
)
from leafleague.plans.reports.single import (
    custom_report,
    report_as_blf,
    report_as_est,
    report_as_orth,
    report_ca_tp,
    report_do_blf,
    report_do_est,
)

__all__ = [
    "cleaned_report_pack",
    "combine_reports",
    "custom_report",
    "custom_sheet",
    "pack_replace_segment",
    "pack_restart",
    "pack_skip_failed",
    "pack_weekly_refresh",
    "publish_edition",
    "publish_reports",
    "published_reports",
    "report_as_blf",
    "report_as_est",
    "report_as_orth",
    "report_ca_tp",
    "report_column_widths",
    "report_csv_roundtrip",
    "report_do_blf",
    "report_do_est",
    "report_header",
    "report_pack",
    "report_sheets",
    "requested_reports",
    "requested_sheets",
    "rerun_segment",
    "resume_pack",
    "segment_routing",
    "standard_sheet",
    "weekly_close",
]
