"""DuckDB reference queries for the final output of the streaming jobs."""

from tallymill.plans.profiles.sql import VALID_PROFILES
from tallymill.plans.sales.sql import CURRENT_SALES

_WORD = "unnest(string_split(value, ' ')) AS word"

STREAM_LINES = "SELECT * FROM text_lines"

STREAM_TOKENIZE = f"""
SELECT line_id, (generate_subscripts(string_split(value, ' '), 1) - 1)::INTEGER AS position, {_WORD}
FROM text_lines
"""

STREAM_WORD_COUNT = f"""
SELECT word, count(*) AS count FROM (SELECT {_WORD} FROM text_lines) GROUP BY word
"""

STREAM_WORD_COUNT_ONCE = f"""
SELECT word, count(*) AS count FROM (SELECT {_WORD} FROM (SELECT DISTINCT * FROM text_lines))
GROUP BY word
"""

STREAM_TOP_WORDS = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS position, *
FROM ({STREAM_WORD_COUNT}) QUALIFY position <= 20
"""

STREAM_HOURLY_WORD_COUNT = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, word, count(*) AS count
FROM (SELECT sent_at, {_WORD} FROM text_lines WHERE sent_at IS NOT NULL) GROUP BY ALL
"""

STREAM_SALES_TOTALS = f"""
SELECT store_code, product_code, count(*) AS days, max(sales_date) AS last_date,
    sum(sales_qty)::BIGINT AS total_sales, max(price) AS max_price
FROM {CURRENT_SALES} GROUP BY ALL
"""

STREAM_PROFILE_APPEND = f"SELECT doc_no, id, user_name, status FROM {VALID_PROFILES}"
