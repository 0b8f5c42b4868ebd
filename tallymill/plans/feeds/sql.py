"""DuckDB SQL for CSV parsing and the feed checks."""

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def lines_with_cells(table: str) -> str:
    """Build a subquery that adds parsed ``cells`` and an ``is_data`` flag to a raw line table."""
    return f"""(
        SELECT *, line_no <> 1 AND trim(line, ' ') <> '' AS is_data,
            list_transform(
                regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"')
                    ELSE cell END
            ) AS cells
        FROM {table}
    )"""


def cast_cell(cell: str, data_type: str) -> str:
    """Build an expression that casts a cell to ``data_type``, or null if empty or malformed."""
    if data_type == "VARCHAR":
        return f"nullif({cell}, '')"
    pattern = {
        "INTEGER": INTEGER,
        "BIGINT": INTEGER,
        "DOUBLE": f" *{DECIMAL} *|NaN|Inf|-Inf",
        "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }[data_type]
    return f"if(regexp_full_match({cell}, '{pattern}'), try_cast({cell} AS {data_type}), NULL)"


def records(table: str, schema: dict[str, str]) -> str:
    """Build a subquery that parses a raw line table into typed records, keeping ``line_id``."""
    select_list = ", ".join(
        f"{cast_cell(f'cells[{position}]', data_type)} AS {name}"
        for position, (name, data_type) in enumerate(schema.items(), start=1)
    )
    return (
        f"(SELECT line_id, {select_list} FROM {lines_with_cells(table)} WHERE is_data)"
    )


CSV_INFER_TYPES = f"""
WITH lines AS (
    SELECT 'sales' AS feed, * FROM {lines_with_cells("sales_csv_lines")}
    UNION ALL
    SELECT 'churn' AS feed, * FROM {lines_with_cells("churn_csv_lines")}
), spread AS (
    SELECT feed, file_name, line_no, is_data,
        generate_subscripts(cells, 1)::INTEGER AS position, unnest(cells) AS cell
    FROM lines
), found AS (
    SELECT feed, file_name, position, count(*) AS value_count,
        CASE count(*)
            WHEN count({cast_cell("cell", "INTEGER")}) THEN 'int'
            WHEN count({cast_cell("cell", "BIGINT")}) THEN 'bigint'
            WHEN count_if(regexp_full_match(cell, '{DECIMAL}|NaN|Inf|-Inf')) THEN 'double'
            WHEN count({cast_cell("cell", "DATE")}) THEN 'date'
            WHEN count_if(lower(cell) IN ('true', 'false')) THEN 'boolean'
        END AS inferred_type
    FROM spread WHERE is_data AND cell <> '' GROUP BY ALL
)
SELECT feed, file_name, position, cell AS column_name,
    coalesce(value_count, 0) AS value_count, coalesce(inferred_type, 'string') AS inferred_type
FROM spread LEFT JOIN found USING (feed, file_name, position)
WHERE line_no = 1
"""
