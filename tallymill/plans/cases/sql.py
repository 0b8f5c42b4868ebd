"""DuckDB SQL equivalents of the case report queries."""

from tallymill.plans.feeds.sql import DECIMAL

_DATE_PATTERN = "(?s)^ *([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)? *$"

_DATED_REPORTS = f"""(
    SELECT *, try(make_date(
        nullif(try_cast(parts.y AS INTEGER), 0),
        coalesce(nullif(parts.m, ''), '1')::INTEGER,
        coalesce(nullif(parts.d, ''), '1')::INTEGER
    )) AS report_day
    FROM (
        SELECT *, regexp_extract(report_date, '{_DATE_PATTERN}', ['y', 'm', 'd']) AS parts
        FROM case_reports
    )
)"""


def mean_and_stddev(expr: str) -> str:
    """Build the mean and standard deviation aggregates for a DOUBLE expression.

    DuckDB's ``stddev_samp`` raises on NaN, so non-finite values are handled explicitly.
    """
    return f"""
        avg({expr}) AS mean,
        if(
            count({expr}) > 1 AND NOT bool_and(isfinite({expr})),
            'NaN'::DOUBLE,
            stddev_samp({expr}) FILTER (isfinite({expr}))
        ) AS stddev"""


def _describe_text(name: str) -> str:
    expr = f"if(regexp_full_match({name}, ' *{DECIMAL} *'), try_cast({name} AS DOUBLE), NULL)"
    return f"""
        SELECT '{name}' AS column_name, count({name}) AS value_count, {mean_and_stddev(expr)},
            NULL::DOUBLE AS min_number, NULL::DOUBLE AS max_number,
            min({name}) AS min_text, max({name}) AS max_text
        FROM case_reports"""


def _describe_number(name: str) -> str:
    return f"""
        SELECT '{name}', count({name}), {mean_and_stddev(f"{name}::DOUBLE")},
            min({name}), max({name}), NULL, NULL
        FROM case_reports"""


DESCRIBE_COLUMNS = " UNION ALL ".join(
    [
        *map(
            _describe_text,
            ["location", "district", "continent", "report_date", "tests_units"],
        ),
        *map(
            _describe_number, ["new_cases", "new_deaths", "new_tests", "positive_rate"]
        ),
    ]
)

CASE_EXPLORATION_REPORT = """
SELECT location, count(*) AS row_count, sum(new_cases)::BIGINT AS total_new_cases
FROM case_reports GROUP BY ALL
"""

REPORTS_PER_LOCATION = f"SELECT location, row_count FROM ({CASE_EXPLORATION_REPORT})"

LOCATION_REPORTS = "SELECT * FROM case_reports WHERE location = 'United States'"

FILL_NULLS_SCALAR = """
SELECT * REPLACE (
    coalesce(new_cases, 0) AS new_cases,
    coalesce(new_deaths, 0) AS new_deaths,
    coalesce(new_tests, 0) AS new_tests,
    if(NOT isnan(positive_rate), positive_rate, 0) AS positive_rate
)
FROM case_reports
"""

PARSE_DATE = f"""
SELECT location, district, report_date, report_day,
    report_date IS NOT NULL AND report_day IS NULL AS malformed
FROM {_DATED_REPORTS}
"""

LATEST_ROWS_PER_LOCATION = f"""
SELECT location,
    row_number() OVER (
        PARTITION BY location
        ORDER BY report_day DESC NULLS LAST, district NULLS LAST, new_cases DESC NULLS LAST
    )::INTEGER AS position,
    district, report_day, new_cases
FROM {_DATED_REPORTS} QUALIFY position <= 5
"""

LATEST_ROWS = f"""
SELECT position, * EXCLUDE position FROM ({LATEST_ROWS_PER_LOCATION})
WHERE location = 'United States'
"""

TOP_GROUPS = f"""
SELECT row_number() OVER (
        ORDER BY total_new_cases DESC NULLS LAST, location NULLS LAST
    )::INTEGER AS position,
    location, total_new_cases
FROM ({CASE_EXPLORATION_REPORT}) QUALIFY position <= 20
"""

CASE_TREND = f"""
SELECT *, sum(day_cases) OVER curve::BIGINT AS total_cases, max(day_cases) OVER curve AS peak_cases,
    avg(day_cases) OVER (curve ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS last_3_avg
FROM (
    SELECT location, report_day, sum(new_cases)::BIGINT AS day_cases
    FROM {_DATED_REPORTS} WHERE report_day IS NOT NULL GROUP BY ALL
)
WINDOW curve AS (PARTITION BY location ORDER BY report_day)
"""
