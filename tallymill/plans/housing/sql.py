"""DuckDB SQL equivalents of the housing queries."""

from itertools import combinations

from tallymill.plans.cases.sql import mean_and_stddev

_COLUMNS = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
    "median_house_value",
)

HOUSING_PROFILE_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER (number IS NULL) AS null_count, count(number) AS value_count,
        {mean_and_stddev("number")}, min(number) AS min_value, max(number) AS max_value
    FROM (SELECT {name}::DOUBLE AS number FROM housing_blocks)
    """ for name in _COLUMNS)

ROW_COUNT = "SELECT count(*) AS row_count FROM housing_blocks"

DISTINCT_VALUES = "SELECT DISTINCT total_rooms FROM housing_blocks"

GROUP_SUM = """
SELECT total_rooms, sum(housing_median_age)::BIGINT AS age_sum FROM housing_blocks GROUP BY ALL
"""

DROP_NULLS_ANY = "SELECT * FROM housing_blocks WHERE NOT isnan(COLUMNS(*)::DOUBLE)"

HOUSING_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM housing_blocks WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)
    """ for a, b in combinations(sorted(_COLUMNS), 2))
