"""DuckDB SQL equivalents of the churn queries that do not need a fitted model."""

from tallymill.plans.churn.accounts import HEADER
from tallymill.plans.feeds.sql import lines_with_cells, records, cast_cell

_COLUMNS = {
    "customer_id": "VARCHAR",
    "tenure": "INTEGER",
    "phone_service": "VARCHAR",
    "contract": "VARCHAR",
    "paperless_billing": "VARCHAR",
    "payment_method": "VARCHAR",
    "monthly_charges": "DOUBLE",
    "total_charges": "DOUBLE",
    "churn": "VARCHAR",
    "churn_int": "INTEGER",
}


def valid_accounts_sql(relation: str) -> str:
    """Build a subquery that filters a table or subquery to the accounts valid for training."""
    return f"""(
        SELECT * FROM (SELECT * FROM {relation} WHERE COLUMNS(*) IS NOT NULL)
        WHERE isfinite(monthly_charges) AND isfinite(total_charges) AND churn_int IN (0, 1)
    )"""


def _cell_errors_sql(position: int, name: str, data_type: str) -> str:
    cell = f"cells[{position}]"
    value = cast_cell(cell, data_type)
    return f"""
        SELECT line_id, file_name, line_no, {position} AS position, '{name}' AS column_name,
            CASE
                WHEN len(cells) < {position} THEN 'missing'
                WHEN {cell} = '' THEN 'empty'
                WHEN {value} IS NULL THEN 'ill_typed'
                {f"WHEN NOT isfinite({value}) THEN 'not_finite'" if data_type == "DOUBLE" else ""}
                {f"WHEN {value} NOT IN (0, 1) THEN 'bad_label'" if name == "churn_int" else ""}
            END AS reason
        FROM lines"""


_ALL_CELL_ERRORS = " UNION ALL ".join(
    _cell_errors_sql(position, *column)
    for position, column in enumerate(_COLUMNS.items(), start=1)
)

CSV_SCAN_TYPED = f"SELECT * EXCLUDE line_id FROM {records('churn_csv_lines', _COLUMNS)}"

CSV_HEADER_CHECK = f"""
WITH files AS (
    SELECT file_name, coalesce(any_value(cells) FILTER (line_no = 1), []) AS found,
        count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_data AND len(cells) <> 10) AS ragged_lines
    FROM {lines_with_cells("churn_csv_lines")} GROUP BY file_name
), folded AS (
    SELECT *, {list(HEADER)} AS declared, {[name.lower() for name in HEADER]} AS low_declared,
        list_transform(found, lambda name: lower(name)) AS low_found
    FROM files
)
SELECT file_name,
    CASE
        WHEN found = declared THEN 'match'
        WHEN low_found = low_declared THEN 'case_only'
        WHEN list_sort(low_found) = list_sort(low_declared) THEN 'reordered'
        ELSE 'different'
    END AS verdict,
    list_min(list_filter(
        generate_series(1, 11), lambda i: low_found[i] IS DISTINCT FROM low_declared[i]
    ))::INTEGER AS first_mismatch,
    data_lines, ragged_lines
FROM folded
"""

CHURN_REJECT_REPORT = f"""
WITH lines AS (SELECT * FROM {lines_with_cells("churn_csv_lines")} WHERE is_data)
SELECT line_id, file_name, line_no,
    arg_min(column_name, position) AS column_name, arg_min(reason, position) AS reason
FROM ({_ALL_CELL_ERRORS}) WHERE reason IS NOT NULL GROUP BY ALL
"""

INLINE_LOOKUP_JOIN = """
SELECT customer_id, contract, tenure,
    CASE contract WHEN 'Rolling' THEN 1 WHEN '12 months' THEN 12 WHEN '24 months' THEN 24 END
        AS term_months
FROM churn_accounts WHERE term_months IS NOT NULL
"""

CHURN_RATE_BY_SEGMENT = f"""
SELECT contract, payment_method, count(*) AS accounts, sum(churn_int)::BIGINT AS churners,
    churners / accounts AS churn_rate, avg(tenure) AS mean_tenure,
    avg(monthly_charges) AS mean_monthly_charges
FROM {valid_accounts_sql("churn_accounts")} GROUP BY contract, payment_method
"""

INDEX_CATEGORIES = f"""
SELECT payment_method, count(*) AS frequency,
    (row_number() OVER (ORDER BY count(*) DESC, payment_method) - 1)::INTEGER
        AS payment_method_index
FROM {valid_accounts_sql("churn_accounts")} GROUP BY payment_method
"""

ASSEMBLE_FEATURES = f"""
SELECT customer_id,
    [tenure, monthly_charges, total_charges, payment_method_index]::DOUBLE[] AS features, churn_int
FROM {valid_accounts_sql("churn_accounts")} JOIN ({INDEX_CATEGORIES}) USING (payment_method)
"""

# Compute AUC via the Mann-Whitney U statistic, from the sum of the positive rows' mid-ranks.
ROC_AUC = " UNION ALL ".join(f"""
    SELECT '{score}' AS score_name, count(*) FILTER (churn_int = 1) AS positives,
        count(*) FILTER (churn_int = 0) AS negatives,
        (sum(mid_rank * churn_int) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT churn_int,
            (rank() OVER (ORDER BY {score}) + count(*) OVER (ORDER BY {score})) / 2 AS mid_rank
        FROM churn_accounts WHERE isfinite({score}::DOUBLE) AND churn_int IN (0, 1)
    )
    """ for score in ("tenure", "monthly_charges", "total_charges"))

NAMED_FORMAT_READ = (
    "SELECT unnest(['csv', 'parquet']) AS file_format, * FROM churn_accounts"
)
