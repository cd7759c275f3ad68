"""Names, types and fixed parameters shared by the jobs."""

from __future__ import annotations

import datetime as _dt

# The nine columns of a sales line with their Spark types, in table order.
ORDER_LINE_COLUMNS: list[tuple[str, str]] = [
    ("line_id", "bigint"),
    ("date_order", "date"),
    ("date_invoice", "date"),
    ("product_id", "bigint"),
    ("client_id", "bigint"),
    ("sales_net", "decimal(18,4)"),
    ("quantity", "int"),
    ("order_channel", "string"),
    ("branch_id", "bigint"),
]
ORDER_LINE_NAMES = [name for name, _ in ORDER_LINE_COLUMNS]
# Columns that may be null; line_id is the export's row number and is always set.
NULLABLE_LINE_COLUMNS = ORDER_LINE_NAMES[1:]

# Date against which silence is measured unless a caller gives another one.
DEFAULT_AS_OF = _dt.date(2019, 10, 22)

# Channel code left out of the favourite-channel indicators ("other" in the
# usual five-channel vocabulary); the last code is left out when fewer exist.
OMITTED_CHANNEL_CODE = 3

# Profile features in vector order; the favourite-channel flags follow them.
PROFILE_FEATURES = [
    "nb_of_unique_product",
    "time_since_last_order",
    "total_revenue",
    "revenue_per_command",
    "quantity_per_command",
    "order_frequency",
    "nb_channel_used",
    "time_fav_channel_used",
]

# Order measures compared between recent orders and the client's lifetime.
TREND_MEASURES = ["delay", "quantity", "sales_net", "branch_id", "product_id"]
# Window lengths in orders, the current order included.
TREND_WINDOWS = [2, 3, 6, 11]
NONPOSITIVE_WINDOWS = [2, 3, 6]
# Lifetime baseline column for each trend measure.
BASELINE_OF = {
    "delay": "delay_mean",
    "quantity": "mean_quantity",
    "sales_net": "mean_sales_net",
    "branch_id": "mean_nb_of_branch",
    "product_id": "mean_nb_of_product",
}
TREND_COLUMNS = [f"{m}_trend_{n}" for m in TREND_MEASURES for n in TREND_WINDOWS]
FLAG_COLUMNS = [f"nonpos_{n}" for n in NONPOSITIVE_WINDOWS]
FEATURE_COLUMNS = TREND_COLUMNS + FLAG_COLUMNS
