"""DuckDB SQL equivalents of the sales queries."""

from tallymill.plans.feeds.sql import records

_KEY = "store_code, product_code, sales_date"
_HAS_KEY = (
    "(store_code IS NOT NULL AND product_code IS NOT NULL AND sales_date IS NOT NULL)"
)
_BY_DATE = "PARTITION BY store_code, product_code ORDER BY sales_date NULLS FIRST"
_BY_DATE_AND_LOAD_TIME = f"{_BY_DATE}, loaded_at, sales_qty NULLS FIRST"
_PREVIOUS_THREE = "ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING"
_ALL_PREVIOUS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_CSV_RECORDS = records(
    "sales_csv_lines",
    {
        "store_code": "VARCHAR",
        "product_code": "BIGINT",
        "sales_date": "DATE",
        "sales_qty": "INTEGER",
        "sales_rev": "DOUBLE",
        "price": "INTEGER",
    },
)

CURRENT_SALES = f"""(
    SELECT * FROM daily_sales WHERE {_HAS_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY {_KEY}
        ORDER BY loaded_at DESC, sales_qty DESC NULLS LAST, price DESC NULLS LAST,
            sales_rev DESC NULLS LAST
    ) = 1
)"""

SALES_WINDOW_REPORT = f"""
SELECT {_KEY}, sales_qty, price,
    sum(sales_qty) OVER ({_BY_DATE})::BIGINT AS total_sales,
    max(price) OVER ({_BY_DATE}) AS max_price,
    lag(sales_qty) OVER series AS prev_day_sales_lag,
    lead(sales_qty, -1) OVER series AS prev_day_sales_lead,
    avg(sales_qty) OVER (series {_PREVIOUS_THREE}) AS last_3_day_avg,
    avg(sales_qty) OVER (series {_ALL_PREVIOUS}) AS cumulative_mean
FROM {_CSV_RECORDS}
WINDOW series AS ({_BY_DATE}, sales_qty NULLS FIRST, price NULLS FIRST)
"""

RUNNING_TOTAL = f"""
SELECT {_KEY}, sales_qty, sum(sales_qty) OVER ({_BY_DATE})::BIGINT AS total_sales FROM daily_sales
"""

RUNNING_MAX = (
    f"SELECT {_KEY}, price, max(price) OVER ({_BY_DATE}) AS max_price FROM daily_sales"
)

LAG_VALUE = f"""
SELECT {_KEY}, sales_qty,
    lag(sales_qty) OVER series AS prev_qty, lag(sales_qty, 7) OVER series AS qty_7_rows_earlier
FROM daily_sales WINDOW series AS ({_BY_DATE_AND_LOAD_TIME})
"""

LEAD_VALUE = f"""
SELECT {_KEY}, sales_qty,
    lead(sales_qty) OVER series AS next_qty, lag(sales_qty) OVER series AS prev_qty
FROM daily_sales WINDOW series AS ({_BY_DATE_AND_LOAD_TIME})
"""

TRAILING_MEAN = f"""
SELECT {_KEY}, sales_qty, avg(sales_qty) OVER ({_BY_DATE_AND_LOAD_TIME} {_PREVIOUS_THREE}) AS last_3_day_avg
FROM daily_sales
"""

EXPANDING_MEAN = f"""
SELECT {_KEY}, sales_qty,
    avg(sales_qty) OVER (series {_ALL_PREVIOUS}) AS mean_before,
    avg(sales_qty) OVER (series ROWS UNBOUNDED PRECEDING) AS mean_through
FROM daily_sales WINDOW series AS ({_BY_DATE_AND_LOAD_TIME})
"""

STORE_RUNNING_TOTALS = f"""
SELECT {_KEY}, sales_qty, price,
    sum(sales_qty) OVER series::BIGINT AS total_sales, max(price) OVER series AS max_price
FROM daily_sales WHERE store_code = 'B1' WINDOW series AS ({_BY_DATE})
"""

SERIES_ROWS = (
    "SELECT * FROM daily_sales WHERE store_code = 'A1' AND product_code = 95955"
)

SERIES_DRILLDOWN = f"""
SELECT sales_date, sales_qty,
    lag(sales_qty) OVER series AS prev_day_sales_lag,
    avg(sales_qty) OVER (series {_PREVIOUS_THREE}) AS last_3_day_avg,
    avg(sales_qty) OVER (series {_ALL_PREVIOUS}) AS cumulative_mean
FROM ({SERIES_ROWS}) WINDOW series AS ({_BY_DATE_AND_LOAD_TIME})
"""

STORE_CUMULATIVE_SALES = f"""
SELECT {_KEY}, sales_qty,
    sum(sales_qty) OVER (PARTITION BY store_code ORDER BY sales_date NULLS FIRST)::BIGINT
        AS store_total,
    sum(sales_qty) OVER (ORDER BY sales_date NULLS FIRST)::BIGINT AS chain_total
FROM daily_sales
"""

SALES_REVENUE_RANK = f"""
SELECT {_KEY}, sales_rev,
    rank() OVER (ORDER BY if(isnan(sales_rev), NULL, sales_rev) DESC NULLS LAST) AS revenue_rank
FROM daily_sales
"""

CALENDAR_THREE_DAY_MEAN = f"""
SELECT {_KEY}, sales_qty,
    count(sales_qty) OVER recent::INTEGER AS days_used, avg(sales_qty) OVER recent AS mean_3_days
FROM {CURRENT_SALES}
WINDOW recent AS ({_BY_DATE} RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

SALES_CALENDAR_FILL = f"""
WITH sold AS {CURRENT_SALES}, spans AS (
    SELECT store_code, product_code, min(sales_date) AS first_day, max(sales_date) AS last_day
    FROM sold GROUP BY ALL
), calendar AS (
    SELECT store_code, product_code,
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS sales_date
    FROM spans
)
SELECT {_KEY}, if(loaded_at IS NULL, 0, sales_qty) AS sales_qty,
    last_value(price IGNORE NULLS) OVER ({_BY_DATE}) AS price, loaded_at IS NULL AS added
FROM calendar LEFT JOIN sold USING ({_KEY})
"""

SERIES_PEAK_PRICE = """
SELECT store_code, product_code, max_price,
    min(sales_date) FILTER (price = max_price) AS first_peak_date
FROM (
    SELECT *, max(price) OVER (PARTITION BY store_code, product_code) AS max_price FROM daily_sales
)
GROUP BY store_code, product_code, max_price
"""

SALES_SPIKES = f"""
SELECT {_KEY}, sales_qty, units / 3 AS last_3_day_avg
FROM (
    SELECT *,
        lag(sales_qty::BIGINT, 1) OVER series + lag(sales_qty, 2) OVER series
            + lag(sales_qty, 3) OVER series AS units
    FROM {CURRENT_SALES} WINDOW series AS ({_BY_DATE})
)
WHERE units > 0 AND sales_qty > units
"""

PRICE_CHANGES = f"""
SELECT {_KEY}, lag(price) OVER series AS old_price, price,
    lag(sales_qty) OVER series AS old_qty, sales_qty,
    price > max(price) OVER (series {_ALL_PREVIOUS}) AS new_high
FROM {CURRENT_SALES} WHERE price IS NOT NULL
WINDOW series AS ({_BY_DATE})
QUALIFY price <> old_price
"""

TOP_PRODUCTS_PER_STORE = f"""
SELECT store_code, product_code, sum(sales_qty)::BIGINT AS total_qty,
    rank() OVER (PARTITION BY store_code ORDER BY sum(sales_qty) DESC)::INTEGER AS product_rank
FROM {CURRENT_SALES} WHERE sales_qty IS NOT NULL
GROUP BY store_code, product_code
QUALIFY product_rank <= 5
"""

SALES_WINDOW_REFRESH = f"""
SELECT {_KEY}, sales_qty, price,
    sum(sales_qty) OVER series::BIGINT AS total_sales,
    max(price) OVER series AS max_price,
    lag(sales_qty) OVER series AS prev_qty,
    avg(sales_qty) OVER (series {_PREVIOUS_THREE}) AS last_3_day_avg,
    avg(sales_qty) OVER (series {_ALL_PREVIOUS}) AS cumulative_mean
FROM {CURRENT_SALES} WINDOW series AS ({_BY_DATE})
"""

SALES_FORECAST_BACKTEST = f"""
SELECT store_code, count(*) AS scored_rows,
    avg(abs(sales_qty::BIGINT - prev_qty)) AS lag_mae,
    avg(abs(sales_qty - last_3_day_avg)) AS trailing_mae,
    avg(abs(sales_qty - cumulative_mean)) AS cumulative_mae
FROM ({SALES_WINDOW_REFRESH}) WHERE sales_qty IS NOT NULL AND prev_qty IS NOT NULL
GROUP BY store_code
"""

SALES_CSV_UPSERT = f"""
WITH history AS {CURRENT_SALES}, delivered AS (
    SELECT * FROM {_CSV_RECORDS} WHERE {_HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY line_id DESC) = 1
)
SELECT * EXCLUDE loaded_at, 'kept' AS origin FROM history ANTI JOIN delivered USING ({_KEY})
UNION ALL
SELECT * EXCLUDE line_id, 'updated' FROM delivered SEMI JOIN history USING ({_KEY})
UNION ALL
SELECT * EXCLUDE line_id, 'inserted' FROM delivered ANTI JOIN history USING ({_KEY})
"""

SALES_REVENUE_CHECK = f"""
SELECT {_KEY}, sales_rev, sales_qty::BIGINT * price AS list_rev,
    CASE
        WHEN list_rev IS NULL OR isfinite(sales_rev) IS NOT TRUE THEN 'unknown'
        WHEN sales_qty < 0 THEN 'return'
        WHEN abs(sales_rev - list_rev) < 0.005 THEN 'at_list'
        WHEN sales_rev < list_rev THEN 'below_list'
        ELSE 'above_list'
    END AS verdict
FROM daily_sales
"""

SALES_FEED_QUALITY = f"""
SELECT store_code, count(*) AS row_count,
    count(*) FILTER (NOT {_HAS_KEY}) AS keyless_rows,
    count(*) - count(sales_qty) AS null_qty_rows,
    row_count - keyless_rows - count(DISTINCT (product_code, sales_date)) FILTER {_HAS_KEY}
        AS surplus_rows,
    count(*) FILTER (loaded_at::DATE > sales_date + 1) AS late_rows
FROM daily_sales GROUP BY store_code
"""

UNATTRIBUTED_SALES = (
    f"SELECT * FROM daily_sales WHERE sales_qty IS NOT NULL AND NOT {_HAS_KEY}"
)

NULL_COUNTS = "SELECT count(*) - count(COLUMNS(*)) FROM daily_sales"

MAP_VALUES = (
    "SELECT sales_qty, sales_qty::BIGINT + sales_qty AS doubled FROM daily_sales"
)

SALES_MONTHLY_REPORT = f"""
WITH dated AS (SELECT *, date_trunc('month', sales_date)::DATE AS month_start FROM {CURRENT_SALES}),
totals AS (
    SELECT ['store_month', 'store', 'month', 'chain'][1 + grouping(store_code, month_start)]
            AS level,
        store_code, month_start, sum(sales_qty)::BIGINT AS total_qty,
        sum(sales_rev) FILTER (isfinite(sales_rev)) AS total_rev,
        count(DISTINCT product_code) AS products
    FROM dated GROUP BY CUBE (store_code, month_start) HAVING count(*) > 0
)
SELECT this.*, this.total_qty - earlier.total_qty AS qty_change
FROM totals this LEFT JOIN totals earlier
    ON this.store_code IS NOT DISTINCT FROM earlier.store_code
    AND this.month_start = earlier.month_start + INTERVAL 1 MONTH
"""
