"""Parsing and field extraction for profile deliveries.

A delivery is an input record with a ``doc_no``, its ingestion ``batch_no``, the profile ``id`` and
raw JSON in ``json_str``. Parsing adds the document as the VARIANT column ``properties``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.variant import extract_integer, extract_text
from tallymill.operators.documents import VALID, parse_documents
from tallymill.operators.layout import ensure_parallelism
from tallymill.operators.ordering import latest_per_key

DELIVERY_ORDER = ("batch_no", "doc_no")

NAME_PATH = "$.user.name"
AGE_PATH = "$.user.age"
EMAIL_PATH = "$.user.email"

# Placeholder shown in reports when the email is missing.
DEFAULT_EMAIL = "No email provided"


def profile_fields(*names: str) -> list[Column]:
    """Extract the named fields from ``properties`` as typed columns."""
    fields = {
        "user_name": extract_text("properties", NAME_PATH),
        "user_age": extract_integer("properties", AGE_PATH),
        "city": extract_text("properties", "$.user.address.city"),
        "status": extract_text("properties", "$.status"),
        "first_hobby": extract_text("properties", "$.user.hobbies[0]"),
        "second_tag": extract_text("properties", "$.tags[1]"),
        "email": extract_text("properties", EMAIL_PATH),
        "email_status": extract_text("properties", EMAIL_PATH, default=DEFAULT_EMAIL),
    }
    return [fields[name].alias(name) for name in names]


def parse_deliveries(deliveries: DataFrame, strict: bool = False) -> DataFrame:
    """Parse batch or streaming deliveries, adding ``properties`` and ``verdict`` columns."""
    return parse_documents(
        ensure_parallelism(deliveries), "json_str", "properties", strict
    )


def is_valid() -> Column:
    """Return a predicate that matches parsed deliveries with a valid document."""
    return F.col("verdict") == VALID


def nullify_parsed_text(parsed: DataFrame) -> DataFrame:
    """Null out ``json_str`` on valid rows. The variant has the same data, so this halves storage."""
    return parsed.withColumn("json_str", F.when(~is_valid(), F.col("json_str")))


def filter_valid_deliveries(parsed: DataFrame) -> DataFrame:
    """Return valid deliveries, keeping the variant and dropping the raw JSON and verdict."""
    return parsed.where(is_valid()).drop("json_str", "verdict")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return invalid deliveries with their verdict and original raw JSON."""
    return parsed.where(~is_valid()).drop("properties")


def get_latest_batch_no(df: DataFrame) -> int | None:
    """Return the maximum ``batch_no``, or None if the DataFrame is empty."""
    return df.agg(F.max("batch_no")).first()[0]


def parse_valid_documents(deliveries: DataFrame) -> DataFrame:
    """Parse the deliveries and keep the valid ones."""
    return filter_valid_deliveries(parse_deliveries(deliveries))


def get_current_profiles(deliveries: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` from the latest valid document for each non-null id.

    Columns are extracted before deduplication to avoid shuffling whole documents.
    """
    documents = parse_valid_documents(deliveries.where(F.isnotnull("id")))
    extracted = documents.select("id", *DELIVERY_ORDER, *columns)
    return latest_per_key(extracted, ["id"], DELIVERY_ORDER).drop(*DELIVERY_ORDER)
