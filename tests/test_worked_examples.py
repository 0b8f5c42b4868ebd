"""Tests for rule-heavy queries, using small synthetic inputs and hand-computed expected results."""

import json
import math
from datetime import date, datetime

import pytest

from tallymill.plans.churn.accounts import HEADER
from tallymill.registry import all_queries
from tests.support.compare import assert_same_rows
from tests.support.tables import make_line_rows, write_tables


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def jan(day):
    return day and date(2024, 1, day)


def make_sale(day, qty=1, price=10, revenue=0.0, store="A", product=1, loaded=20):
    """Build a sales row. `day` and `loaded` are the sale and load days in January 2024."""
    return (
        store,
        product,
        jan(day),
        qty,
        revenue,
        price,
        datetime(2024, 1, loaded, 23, 59),
    )


def make_sales_series(product, *quantities):
    return [
        make_sale(2 * index + 1, qty, product=product)
        for index, qty in enumerate(quantities)
    ]


def make_profile(doc_no, batch_no, profile_id, document):
    return doc_no, batch_no, profile_id, json.dumps(document)


def test_spike_must_exceed_three_times_positive_mean_of_three_non_null_rows(query):
    sales = [
        *make_sales_series(1, 1, 1, 2, 4),
        *make_sales_series(2, 1, 1, 2, 5),
        *make_sales_series(3, 1, None, 1, 50),
        *make_sales_series(4, -1, 0, 1, 50),
        *make_sales_series(5, 1, 1, 50),
        *make_sales_series(6, 1, 1, 1, 50),
        make_sale(7, 3, product=6, loaded=21),
    ]
    assert_same_rows(
        query("sales_spikes", daily_sales=sales), [("A", 2, jan(7), 5, 4 / 3)]
    )


def test_price_changes_skip_null_prices(query):
    prices_and_units = [
        (10, 1),
        (None, 2),
        (12, None),
        (None, 4),
        (12, 5),
        (9, 6),
        (12, 7),
    ]
    sales = [
        make_sale(day, qty, price)
        for day, (price, qty) in enumerate(prices_and_units, start=1)
    ]
    expected = [
        ("A", 1, jan(3), 10, 12, 1, None, True),
        ("A", 1, jan(6), 12, 9, 5, 6, False),
        ("A", 1, jan(7), 9, 12, 6, 7, False),
    ]
    assert_same_rows(query("price_changes", daily_sales=sales), expected)


def test_calendar_fill_adds_days_with_zero_quantity_and_forward_filled_price(query):
    sales = [
        make_sale(1, 5, None),
        make_sale(3, None, 7),
        make_sale(5, 2, None),
        make_sale(None),
        make_sale(9, store=None),
    ]
    filled_df = query("sales_calendar_fill", daily_sales=sales).drop(
        "store_code", "product_code"
    )
    expected = [
        (5, None, False),
        (0, None, True),
        (None, 7, False),
        (0, 7, True),
        (2, 7, False),
    ]
    assert_same_rows(
        filled_df, [(jan(day), *row) for day, row in enumerate(expected, start=1)]
    )


def test_calendar_mean_excludes_missing_days_and_nulls(query):
    sales = [
        make_sale(1, 3),
        make_sale(2, None),
        make_sale(3, 6),
        make_sale(4, 9),
        make_sale(7, 1),
        make_sale(11, 1),
    ]
    means_df = query("calendar_three_day_mean", daily_sales=sales).drop(
        "store_code", "product_code"
    )
    expected = [(0, None), (1, 3.0), (1, 3.0), (2, 4.5), (1, 9.0), (0, None)]
    assert_same_rows(
        means_df, [(*row[2:4], *mean) for row, mean in zip(sales, expected)]
    )


def test_backtest_scores_only_rows_with_non_null_current_and_previous_quantity(query):
    # Only the rows with quantity 4 (forecasts 2, 2, 2) and 0 (forecasts 12, 8, 6) are scored.
    sales = [*make_sales_series(1, 2, 4, None, 12, 0), make_sale(1, store="B")]
    errors_df = query("sales_forecast_backtest", daily_sales=sales)
    assert_same_rows(errors_df, [("A", 2, 7.0, 5.0, 4.0)])


def test_feed_quality_counts_issues_per_case_sensitive_store_code(query):
    sales = [
        make_sale(1, loaded=2),
        make_sale(1, None, loaded=3),
        *[make_sale(1, product=None, loaded=9)] * 2,
        make_sale(None),
        make_sale(1, store=None, loaded=1),
        make_sale(1, store="a", loaded=2),
    ]
    expected = [("A", 5, 3, 1, 1, 3), (None, 1, 1, 0, 0, 0), ("a", 1, 0, 0, 0, 0)]
    assert_same_rows(query("sales_feed_quality", daily_sales=sales), expected)


def test_revenue_check_classifies_rows(query):
    cases = [
        (2, 10, 20.004, 20, "at_list"),
        (2, 10, 20.006, 20, "above_list"),
        (2, 10, 19.99, 20, "below_list"),
        (2_000_000_000, 10, 2e10, 20_000_000_000, "at_list"),
        (-1, 10, -10.0, -10, "return"),
        (-1, 10, math.nan, -10, "unknown"),
        (1, 10, math.inf, 10, "unknown"),
        (1, 10, None, 10, "unknown"),
        (1, None, 5.0, None, "unknown"),
    ]
    result_df = query(
        "sales_revenue_check", daily_sales=[make_sale(1, *case[:3]) for case in cases]
    )
    assert_same_rows(result_df, [("A", 1, jan(1), *case[2:]) for case in cases])


def test_peak_price_includes_superseded_and_null_date_rows(query):
    sales = [
        *[
            make_sale(4, price=30),
            make_sale(2, price=30),
            make_sale(2, price=5, loaded=21),
            make_sale(None, price=30),
        ],
        *[make_sale(None, price=8, product=None), make_sale(1, price=7, product=None)],
        make_sale(1, price=None, store=None),
    ]
    expected = [("A", 1, 30, jan(2)), ("A", None, 8, None), (None, 1, None, None)]
    assert_same_rows(query("series_peak_price", daily_sales=sales), expected)


def test_month_over_month_change_requires_previous_month(query):
    january, february, april = (date(2024, month, 1) for month in (1, 2, 4))
    rows = [
        ("A", 1, jan(5), 3, 30.0),
        ("A", 2, jan(6), -1, math.nan),
        ("A", 1, february, 7, None),
        ("A", 1, april, 1, 2.5),
        ("B", 1, february, None, 1.0),
    ]
    sales = [(*row, 1, datetime(2024, 5, 1)) for row in rows] + [
        make_sale(5, 99, revenue=99.0)
    ]
    expected = [
        ("store_month", "A", january, 2, 30.0, 2, None),
        ("store_month", "A", february, 7, None, 1, 5),
        ("store_month", "A", april, 1, 2.5, 1, None),
        ("store_month", "B", february, None, 1.0, 1, None),
        ("store", "A", None, 10, 32.5, 2, None),
        ("store", "B", None, None, 1.0, 1, None),
        ("month", None, january, 2, 30.0, 2, None),
        ("month", None, february, 7, 1.0, 1, 5),
        ("month", None, april, 1, 2.5, 1, None),
        ("chain", None, None, 10, 33.5, 2, None),
    ]
    assert_same_rows(query("sales_monthly_report", daily_sales=sales), expected)


def test_monthly_report_counts_distinct_products(query):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    valid_keys = [
        ("A", 1, jan(5)),
        ("A", 1, jan(6)),
        ("A", 1, february),
        ("A", 2, february),
    ]
    incomplete_keys = [(None, 3, jan(5)), ("A", None, jan(5)), ("A", 4, None)]
    keys = [*valid_keys, *valid_keys, ("a", 1, february), *incomplete_keys]
    sales = [(*key, None, math.inf, None, datetime(2024, 5, 1)) for key in keys]
    product_counts = {
        ("store_month", "A", january): 1,
        ("store_month", "A", february): 2,
        ("store_month", "a", february): 1,
        ("store", "A", None): 2,
        ("store", "a", None): 1,
        ("month", None, january): 1,
        ("month", None, february): 2,
        ("chain", None, None): 2,
    }
    expected = [
        (*group, None, None, count, None) for group, count in product_counts.items()
    ]
    assert_same_rows(query("sales_monthly_report", daily_sales=sales), expected)


def test_correlations_use_pairwise_complete_rows(query):
    # Longitude, latitude, age and rooms; the other columns are null.
    blocks = [(1e9 + 1, 1.0, 5, 2), (1e9 + 2, 3.0, 5, None), (1e9 + 3, 2.0, 5, 1)]
    blocks = [
        (*block, *[None] * 5) for block in [*blocks, (math.nan, math.inf, 6, None)]
    ]
    correlations_df = query("housing_correlations", housing_blocks=blocks)
    assert correlations_df.where("pair_count = 0 AND correlation IS NULL").count() == 30
    expected = [
        ("latitude", "longitude", 3, 0.5),
        ("latitude", "total_rooms", 2, -1.0),
        ("longitude", "total_rooms", 2, -1.0),
        ("housing_median_age", "latitude", 3, None),
        ("housing_median_age", "longitude", 3, None),
        ("housing_median_age", "total_rooms", 2, None),
    ]
    assert_same_rows(correlations_df.where("pair_count > 0"), expected)


def test_case_trend_aggregates_by_parsed_date(query):
    cases_by_date = {
        "2023": None,
        " 2023-1-2 ": 5,
        "2023-01-02T08:00": 4,
        "2023-1-9 noon": -3,
        "2023-2": 1,
    }
    cases_by_date |= {
        "2023-02-30": 100,
        "2/1/2023": 100,
        "2023-03-01": 0,
        "2023-03-02": None,
    }
    reports = [
        (None, date_str, None, date_str, cases, *[None] * 4)
        for date_str, cases in cases_by_date.items()
    ]
    expected = [
        (date(2023, 1, 1), None, None, None, None),
        (date(2023, 1, 2), 9, 9, 9, None),
        (date(2023, 1, 9), -3, 6, 9, 9.0),
        (date(2023, 2, 1), 1, 7, 9, 3.0),
        (date(2023, 3, 1), 0, 7, 9, 7 / 3),
        (date(2023, 3, 2), None, 7, 9, -2 / 3),
    ]
    assert_same_rows(
        query("case_trend", case_reports=reports), [(None, *row) for row in expected]
    )


PEOPLE = [("Ann", 30), ("Ann", 40), ("Bo", 999), ("Cy", None), ("Di", 1), (None, 5)]
JOBS = [
    ("Ann", "Cook"),
    ("Ann", None),
    ("Bo", "Pilot"),
    ("Cy", "Clerk"),
    ("di", "X"),
    (None, "X"),
]


def test_join_match_audit_reports_each_outcome(query):
    expected = [
        ("Ann", 2, 2, 4, "multiplied"),
        ("Bo", 1, 1, 1, "one_to_one"),
        ("Cy", 1, 1, 1, "one_to_one"),
        ("Di", 1, 0, 0, "no_job"),
        ("di", 0, 1, 0, "no_person"),
        (None, 1, 1, 0, "null_name"),
    ]
    assert_same_rows(
        query("join_match_audit", people=PEOPLE, person_jobs=JOBS), expected
    )


def test_jobs_with_equal_holder_counts_share_rank(query):
    expected = [
        ("Cook", 2, 1, 35.0, 1),
        (None, 2, 1, 35.0, 1),
        ("Pilot", 1, 1, 999.0, 3),
    ]
    assert_same_rows(
        query("job_age_summary", people=PEOPLE, person_jobs=JOBS), expected
    )


def test_status_changes_follow_batch_order_and_skip_invalid_documents(query):
    deliveries = [
        make_profile(9, 1, 7, {"status": "new"}),
        make_profile(2, 2, 7, {"status": "new"}),
        (3, 2, 7, '{"status": "cut o'),
        make_profile(4, 2, 7, {"status": None}),
        make_profile(5, 2, 7, {"Status": "new"}),
        make_profile(1, 3, 7, {"status": {"b": 1, "a": 2}}),
        make_profile(6, 1, None, {"status": "a"}),
        make_profile(7, 2, None, {"status": "b"}),
    ]
    expected = [(4, 7, 2, "new", None), (1, 7, 3, None, '{"a":2,"b":1}')]
    assert_same_rows(query("profile_status_changes", profile_docs=deliveries), expected)


def test_list_counts_include_only_string_elements_of_latest_profiles(query):
    deliveries = [
        make_profile(5, 1, 1, {"tags": ["superseded"]}),
        make_profile(
            1, 2, 1, {"tags": ["a", "A", "a", 1, None, ["a"]], "user": {"hobbies": "a"}}
        ),
        make_profile(2, 1, 2, {"tags": ["a"], "user": {"hobbies": ["a", "1"]}}),
        make_profile(3, 1, None, {"tags": ["a"]}),
    ]
    expected = [
        ("tags", "a", 3, 2),
        ("tags", "A", 1, 1),
        *(("hobbies", e, 1, 1) for e in "a1"),
    ]
    assert_same_rows(query("profile_list_counts", profile_docs=deliveries), expected)


def test_csv_header_check_reports_each_outcome(query):
    expected_header = ",".join(HEADER)
    ten_field_line = 'a,"b,c"' + "," * 8
    reordered_header = ",".join([HEADER[0], HEADER[2].upper(), HEADER[1], *HEADER[3:]])
    files = [
        [
            f'"{HEADER[0]}",' + ",".join(HEADER[1:]),
            ten_field_line,
            ten_field_line,
            " ",
            "",
            ten_field_line + ",",
        ],
        [expected_header.lower(), "short"],
        [reordered_header],
        [expected_header + ",extra"],
        [",".join(HEADER[:8])],
        [" " + expected_header],
    ]
    lines = [*make_line_rows(*files), (99, "headless.csv", 2, ten_field_line)]
    expected = [
        ("0.csv", "match", None, 3, 1),
        ("1.csv", "case_only", None, 1, 1),
        ("2.csv", "reordered", 2, 0, 0),
        ("3.csv", "different", 11, 0, 0),
        ("4.csv", "different", 9, 0, 0),
        ("5.csv", "different", 1, 0, 0),
        ("headless.csv", "different", 1, 1, 0),
    ]
    assert_same_rows(query("csv_header_check", churn_csv_lines=lines), expected)


def test_reject_report_covers_each_rejection_reason(query):
    errors_by_line = {
        'C,+07,Y,R,N,"Card, old", 1e2 ,.5,No,0,extra': None,
        "C,1,Y,R,N,Card,1,2,No": ("churn_int", "missing"),
        'C,1,"",R': ("phone_service", "empty"),
        "C,1,Y,R,N,Card,NaN,x,No,0": ("monthly_charges", "not_finite"),
        "C,1,Y,R,N,Card,1,-Inf,No,0": ("total_charges", "not_finite"),
        "C,1,Y,R,N,Card,1e999,2,No,0": ("monthly_charges", "not_finite"),
        "C,1,Y,R,N,Card,1,-1e999,No,0": ("total_charges", "not_finite"),
        "C,2147483648,,R,N,Card,1,2,No,0": ("tenure", "ill_typed"),
        "C, 1,Y,R,N,Card,1,2,No,0": ("tenure", "ill_typed"),
        "C,1,Y,R,N,Card, ,2,No,0": ("monthly_charges", "ill_typed"),
        "C,1,Y,R,N,Card,1,2,No,-1": ("churn_int", "bad_label"),
        "  ": None,
    }
    report_df = query(
        "churn_reject_report",
        churn_csv_lines=make_line_rows(["header", *errors_by_line]),
    )
    numbered_errors = enumerate(errors_by_line.values(), start=2)
    assert_same_rows(
        report_df, [(n, "0.csv", n, *error) for n, error in numbered_errors if error]
    )
