"""Reference SQL (DuckDB dialect) for the relational jobs, used to test them.

Each constant states in plain SQL what the matching job returns, over views
named ``order_lines``, ``churn_thresholds`` and ``micro_centroids``.  Means
are written as an exact sum cast to double and divided by a count, the way
the jobs compute them, so both engines produce the same numbers.
"""

from __future__ import annotations

# Channel codes, clean lines, orders and per-client rhythm, shared by the queries.
BASE_CTES = """
vocab AS (
    SELECT order_channel,
           CAST(row_number() OVER (ORDER BY order_channel) - 1 AS INTEGER) AS channel_code,
           count(*) AS n_lines
    FROM order_lines WHERE order_channel IS NOT NULL GROUP BY order_channel
),
clean AS (
    SELECT l.line_id, l.date_order, l.product_id, l.client_id, l.sales_net, l.quantity,
           l.order_channel, v.channel_code, l.branch_id,
           CAST(datediff('day', l.date_order, l.date_invoice) AS INTEGER) AS delay
    FROM order_lines l JOIN vocab v ON l.order_channel = v.order_channel
    WHERE l.line_id IS NOT NULL AND l.date_order IS NOT NULL AND l.date_invoice IS NOT NULL
      AND l.product_id IS NOT NULL AND l.client_id IS NOT NULL AND l.sales_net IS NOT NULL
      AND l.quantity IS NOT NULL AND l.branch_id IS NOT NULL
),
rollup AS (
    SELECT client_id, date_order, count(*) AS n_lines,
           CAST(sum(delay) AS DOUBLE) / count(*) AS mean_delay,
           CAST(sum(sales_net) AS DOUBLE) / count(*) AS mean_sales_net,
           CAST(sum(quantity) AS DOUBLE) / count(*) AS mean_quantity,
           count(DISTINCT branch_id) AS n_branches,
           count(DISTINCT product_id) AS n_products,
           min(sales_net) AS min_sales_net
    FROM clean GROUP BY client_id, date_order
),
rhythm0 AS (
    SELECT client_id, count(DISTINCT date_order) AS n_orders,
           min(date_order) AS first_order, max(date_order) AS last_order
    FROM clean GROUP BY client_id
),
rhythm AS (
    SELECT client_id, n_orders, first_order, last_order,
           CAST(datediff('day', first_order, last_order) AS INTEGER) AS span_days,
           CASE WHEN datediff('day', first_order, last_order) = 0 THEN 0.0
                ELSE CAST(n_orders AS DOUBLE) / datediff('day', first_order, last_order) END AS order_rate,
           CASE WHEN n_orders > 1
                THEN CAST(datediff('day', first_order, last_order) AS DOUBLE) / (n_orders - 1) END AS mean_gap_days
    FROM rhythm0
),
factors AS (
    SELECT client_id, n_orders, mean_gap_days,
           CAST(datediff('day', last_order, DATE '2019-10-22') AS INTEGER) AS days_since_last_order,
           CAST(datediff('day', last_order, DATE '2019-10-22') AS DOUBLE) / mean_gap_days AS churn_factor
    FROM rhythm WHERE n_orders >= 2 AND mean_gap_days > 1
)"""

# Baselines, latest-order windows and trend inputs per client.
TREND_CTES = """
baselines AS (
    SELECT c.client_id,
           CAST(sum(c.delay) AS DOUBLE) / count(*) AS delay_mean,
           CAST(sum(c.quantity) AS DOUBLE) / count(*) AS mean_quantity,
           CAST(sum(c.sales_net) AS DOUBLE) / count(*) AS mean_sales_net,
           max(b.mean_nb_of_branch) AS mean_nb_of_branch,
           max(b.mean_nb_of_product) AS mean_nb_of_product,
           max(b.n_orders) AS n_orders,
           max(c.date_order) AS last_order_date
    FROM clean c JOIN (
        SELECT client_id, CAST(sum(n_branches) AS DOUBLE) / count(*) AS mean_nb_of_branch,
               CAST(sum(n_products) AS DOUBLE) / count(*) AS mean_nb_of_product, count(*) AS n_orders
        FROM rollup GROUP BY client_id) b ON c.client_id = b.client_id
    GROUP BY c.client_id
),
rolling AS (
    SELECT client_id, date_order, n_lines,
""" + ",\n".join(
    f"           avg({src}) OVER (PARTITION BY client_id ORDER BY date_order "
    f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS {m}_recent_{n}"
    for m, src in [
        ("delay", "mean_delay"),
        ("quantity", "mean_quantity"),
        ("sales_net", "mean_sales_net"),
        ("branch_id", "CAST(n_branches AS DOUBLE)"),
        ("product_id", "CAST(n_products AS DOUBLE)"),
    ]
    for n in (2, 3, 6, 11)
) + ",\n" + ",\n".join(
    f"           min(min_sales_net) OVER (PARTITION BY client_id ORDER BY date_order "
    f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS min_sales_{n}"
    for n in (2, 3, 6)
) + """
    FROM rollup
),
latest AS (
    SELECT * FROM rolling
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY date_order DESC) = 1
),
trends AS (
    SELECT b.client_id, b.delay_mean, b.mean_quantity, b.mean_sales_net, b.mean_nb_of_branch, b.mean_nb_of_product,
""" + ",\n".join(
    f"           CASE WHEN b.{base} <> 0 THEN (b.{base} - l.{m}_recent_{n}) / b.{base} END AS {m}_trend_{n}"
    for m, base in [
        ("delay", "delay_mean"),
        ("quantity", "mean_quantity"),
        ("sales_net", "mean_sales_net"),
        ("branch_id", "mean_nb_of_branch"),
        ("product_id", "mean_nb_of_product"),
    ]
    for n in (2, 3, 6, 11)
) + ",\n" + ",\n".join(
    f"           CASE WHEN l.min_sales_{n} <= 0 THEN 1 ELSE 0 END AS nonpos_{n}" for n in (2, 3, 6)
) + """
    FROM baselines b JOIN latest l ON b.client_id = l.client_id
)"""

TREND_NAMES = ", ".join(
    f"{m}_trend_{n}"
    for m in ("delay", "quantity", "sales_net", "branch_id", "product_id")
    for n in (2, 3, 6, 11)
)
RECENT_NAMES = ", ".join(
    f"{m}_recent_{n}"
    for m in ("delay", "quantity", "sales_net", "branch_id", "product_id")
    for n in (2, 3, 6, 11)
)


def with_ctes(body: str, *ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


CLEAN_SALES_LINES_SQL = with_ctes(
    "SELECT line_id, date_order, product_id, client_id, sales_net, quantity, order_channel, "
    "channel_code, branch_id, delay FROM clean",
    BASE_CTES,
)

INCOMPLETE_LINES_SQL = """
SELECT line_id, date_order, date_invoice, product_id, client_id, sales_net, quantity, order_channel, branch_id,
       list_filter([
           CASE WHEN date_order IS NULL THEN 'date_order' END,
           CASE WHEN date_invoice IS NULL THEN 'date_invoice' END,
           CASE WHEN product_id IS NULL THEN 'product_id' END,
           CASE WHEN client_id IS NULL THEN 'client_id' END,
           CASE WHEN sales_net IS NULL THEN 'sales_net' END,
           CASE WHEN quantity IS NULL THEN 'quantity' END,
           CASE WHEN order_channel IS NULL THEN 'order_channel' END,
           CASE WHEN branch_id IS NULL THEN 'branch_id' END], lambda x: x IS NOT NULL) AS null_columns
FROM order_lines
WHERE date_order IS NULL OR date_invoice IS NULL OR product_id IS NULL OR client_id IS NULL
   OR sales_net IS NULL OR quantity IS NULL OR order_channel IS NULL OR branch_id IS NULL
"""

CHANNEL_VOCABULARY_SQL = with_ctes("SELECT order_channel, channel_code, n_lines FROM vocab", BASE_CTES)

SALES_LINES_QUALITY_SQL = """
SELECT count(*) AS n_rows,
       count(DISTINCT line_id) AS n_line_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS n_repeat_rows,
       MAP(['date_order', 'date_invoice', 'product_id', 'client_id', 'sales_net', 'quantity', 'order_channel', 'branch_id'],
           [count(*) FILTER (WHERE date_order IS NULL), count(*) FILTER (WHERE date_invoice IS NULL),
            count(*) FILTER (WHERE product_id IS NULL), count(*) FILTER (WHERE client_id IS NULL),
            count(*) FILTER (WHERE sales_net IS NULL), count(*) FILTER (WHERE quantity IS NULL),
            count(*) FILTER (WHERE order_channel IS NULL), count(*) FILTER (WHERE branch_id IS NULL)]) AS null_counts,
       count(*) FILTER (WHERE date_order IS NOT NULL AND date_invoice IS NOT NULL AND product_id IS NOT NULL
                          AND client_id IS NOT NULL AND sales_net IS NOT NULL AND quantity IS NOT NULL
                          AND order_channel IS NOT NULL AND branch_id IS NOT NULL) AS n_complete,
       count(*) FILTER (WHERE sales_net <= 0) AS n_nonpositive_sales,
       count(*) FILTER (WHERE date_invoice < date_order) AS n_invoice_before_order,
       min(date_order) AS min_date_order,
       max(date_order) AS max_date_order,
       count(DISTINCT order_channel) AS n_channels
FROM order_lines
"""

PROFILE_CTES = """
orders AS (
    SELECT client_id, date_order, sum(sales_net) AS s, sum(quantity) AS q FROM clean GROUP BY client_id, date_order
),
per_client AS (
    SELECT client_id, count(*) AS n_orders, min(date_order) AS first_order, max(date_order) AS last_order,
           CAST(sum(s) AS DECIMAL(28, 4)) AS total_revenue, sum(q) AS total_quantity
    FROM orders GROUP BY client_id
),
usage AS (
    SELECT client_id, channel_code, count(DISTINCT date_order) AS n FROM clean GROUP BY client_id, channel_code
),
fav AS (
    SELECT client_id, count(*) AS nb_channel_used, max(n) AS time_fav_channel_used FROM usage GROUP BY client_id
),
fav_code AS (
    SELECT u.client_id, min(u.channel_code) AS fav_channel_code
    FROM usage u JOIN fav f ON u.client_id = f.client_id AND u.n = f.time_fav_channel_used
    GROUP BY u.client_id
),
profile AS (
    SELECT p.client_id,
           (SELECT count(DISTINCT product_id) FROM clean c WHERE c.client_id = p.client_id) AS nb_of_unique_product,
           CAST(datediff('day', p.last_order, (SELECT max(date_order) FROM clean)) AS INTEGER) AS time_since_last_order,
           p.total_revenue,
           CAST(p.total_revenue AS DOUBLE) / p.n_orders AS revenue_per_command,
           CAST(p.total_quantity AS DOUBLE) / p.n_orders AS quantity_per_command,
           CASE WHEN datediff('day', p.first_order, p.last_order) = 0 THEN 0.0
                ELSE CAST(p.n_orders AS DOUBLE) / datediff('day', p.first_order, p.last_order) END AS order_frequency,
           f.nb_channel_used, f.time_fav_channel_used, fc.fav_channel_code,
           CAST(list_transform(
               list_filter(range(0, k.k), lambda c: c <> CASE WHEN k.k > 3 THEN 3 ELSE k.k - 1 END),
               lambda c: CASE WHEN c = fc.fav_channel_code THEN 1 ELSE 0 END) AS INTEGER[]) AS fav_channel_flags
    FROM per_client p JOIN fav f ON p.client_id = f.client_id JOIN fav_code fc ON p.client_id = fc.client_id
         CROSS JOIN (SELECT count(*) AS k FROM vocab) k
)"""

CLIENT_PROFILE_SQL = with_ctes("SELECT * FROM profile", BASE_CTES, PROFILE_CTES)

CHANNEL_USAGE_SQL = with_ctes(
    """SELECT client_id, order_channel, channel_code, count(DISTINCT date_order) AS n_order_dates,
              count(*) AS n_lines
       FROM clean GROUP BY client_id, order_channel, channel_code""",
    BASE_CTES,
)

CLIENT_ORDER_RHYTHM_SQL = with_ctes(
    """SELECT client_id, n_orders, first_order, last_order, span_days, order_rate, mean_gap_days,
              n_orders >= 2 AND coalesce(mean_gap_days > 1, false) AS eligible
       FROM rhythm""",
    BASE_CTES,
)

OVERDUE_CLIENTS_SQL = with_ctes(
    """SELECT client_id, n_orders, mean_gap_days, days_since_last_order, churn_factor
       FROM factors ORDER BY churn_factor DESC, client_id""",
    BASE_CTES,
)

TOP_K_OVERDUE_CLIENTS_SQL = with_ctes(
    """SELECT * FROM (
           SELECT CAST(row_number() OVER (ORDER BY churn_factor DESC, client_id) AS INTEGER) AS rank,
                  client_id, churn_factor FROM factors) WHERE rank <= 100""",
    BASE_CTES,
)

ORDER_ROLLUP_SQL = with_ctes("SELECT * FROM rollup", BASE_CTES)

CLIENT_BASELINES_SQL = with_ctes("SELECT * FROM baselines", BASE_CTES, TREND_CTES)

ROLLING_ORDER_MEANS_SQL = with_ctes(f"SELECT client_id, date_order, {RECENT_NAMES} FROM rolling", BASE_CTES, TREND_CTES)

ROLLING_MIN_SALES_SQL = with_ctes(
    "SELECT client_id, date_order, min_sales_2, min_sales_3, min_sales_6 FROM rolling", BASE_CTES, TREND_CTES
)

LATEST_ORDER_WINDOW_SQL = with_ctes(
    f"""SELECT client_id, date_order AS last_order, n_lines, {RECENT_NAMES}, min_sales_2, min_sales_3, min_sales_6
        FROM latest""",
    BASE_CTES,
    TREND_CTES,
)

TREND_RATIOS_SQL = with_ctes(f"SELECT client_id, {TREND_NAMES} FROM trends", BASE_CTES, TREND_CTES)

NONPOSITIVE_FLAGS_SQL = with_ctes("SELECT client_id, nonpos_2, nonpos_3, nonpos_6 FROM trends", BASE_CTES, TREND_CTES)

COHORT_RETENTION_SQL = with_ctes(
    """SELECT CAST(s.cohort AS DATE) AS cohort, CAST(datediff('month', s.cohort, m.month) AS INTEGER) AS months_since, s.cohort_size,
              count(DISTINCT c.client_id) AS n_active, count(DISTINCT c.client_id) / s.cohort_size AS retention,
              coalesce(sum(c.sales_net), 0) AS revenue
       FROM (SELECT date_trunc('month', first_order) AS cohort, count(*) AS cohort_size FROM rhythm GROUP BY 1) s
       JOIN (SELECT unnest(range(date_trunc('month', min(date_order)), max(date_order) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE
                    AS month FROM clean) m ON m.month >= s.cohort
       LEFT JOIN (SELECT c.*, date_trunc('month', r.first_order) AS cohort FROM clean c JOIN rhythm r USING (client_id)) c
              ON c.cohort = s.cohort AND date_trunc('month', c.date_order) = m.month
       GROUP BY s.cohort, m.month, s.cohort_size""",
    BASE_CTES,
)

REFERENCE_SQL = {
    "clean_sales_lines": CLEAN_SALES_LINES_SQL,
    "incomplete_lines": INCOMPLETE_LINES_SQL,
    "channel_vocabulary": CHANNEL_VOCABULARY_SQL,
    "sales_lines_quality": SALES_LINES_QUALITY_SQL,
    "client_profile": CLIENT_PROFILE_SQL,
    "channel_usage": CHANNEL_USAGE_SQL,
    "client_order_rhythm": CLIENT_ORDER_RHYTHM_SQL,
    "overdue_clients": OVERDUE_CLIENTS_SQL,
    "top_k_overdue_clients": TOP_K_OVERDUE_CLIENTS_SQL,
    "order_rollup": ORDER_ROLLUP_SQL,
    "client_baselines": CLIENT_BASELINES_SQL,
    "rolling_order_means": ROLLING_ORDER_MEANS_SQL,
    "rolling_min_sales": ROLLING_MIN_SALES_SQL,
    "latest_order_window": LATEST_ORDER_WINDOW_SQL,
    "trend_ratios": TREND_RATIOS_SQL,
    "nonpositive_flags": NONPOSITIVE_FLAGS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
}
