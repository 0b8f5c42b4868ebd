"""Input tables for the jobs, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "daily_sales": (
        "store_code string, product_code bigint, sales_date date, sales_qty int, "
        "sales_rev double, price int, loaded_at timestamp_ntz"
    ),
    "sales_csv_lines": "line_id bigint, file_name string, line_no int, line string",
    "churn_csv_lines": "line_id bigint, file_name string, line_no int, line string",
    "case_reports": (
        "location string, district string, continent string, report_date string, "
        "new_cases bigint, new_deaths bigint, new_tests bigint, positive_rate double, "
        "tests_units string"
    ),
    "housing_blocks": (
        "longitude double, latitude double, housing_median_age int, total_rooms int, "
        "total_bedrooms int, population int, households int, median_income double, "
        "median_house_value double"
    ),
    "people": "name string, age bigint",
    "person_jobs": "name string, job string",
    "profile_docs": "doc_no bigint, batch_no int, id bigint, json_str string",
    "text_lines": "line_id bigint, sent_at timestamp_ntz, value string",
    "churn_accounts": (
        "customer_id string, tenure int, phone_service string, contract string, "
        "paperless_billing string, payment_method string, monthly_charges double, "
        "total_charges double, churn string, churn_int int"
    ),
    "labelled_points": "point_id bigint, label bigint, feature1 double, feature2 double",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which is either a single Parquet file or a directory of them."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
