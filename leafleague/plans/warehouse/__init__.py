"""Jobs that load, amend and aggregate the transactions used by the reports."""

from leafleague.plans.warehouse.extracts import (
    amount_display,
    garden_year_summary,
    sale_summary,
)
from leafleague.plans.warehouse.garden_sales import (
    garden_sale_upsert,
    load_garden_sales,
)
from leafleague.plans.warehouse.history import lot_history, lots_as_of
from leafleague.plans.warehouse.ingest import (
    export_ingest,
    export_quarantine,
    ingest_export_files,
)
from leafleague.plans.warehouse.transactions import (
    amendments_merge,
    copy_transactions,
    reload_sale,
    transactions_store,
)

__all__ = [
    "amendments_merge",
    "amount_display",
    "copy_transactions",
    "export_ingest",
    "export_quarantine",
    "garden_sale_upsert",
    "garden_year_summary",
    "ingest_export_files",
    "load_garden_sales",
    "lot_history",
    "lots_as_of",
    "reload_sale",
    "sale_summary",
    "transactions_store",
]
