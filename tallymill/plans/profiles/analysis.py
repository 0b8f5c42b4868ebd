"""Analyses of profile deliveries. All of them exclude invalid documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize
from tallymill.functions.variant import extract_strings
from tallymill.operators.document_schema import find_paths, flatten_documents
from tallymill.operators.joins import salted_join
from tallymill.operators.measures import lag
from tallymill.operators.series import Series
from tallymill.plans.profiles.documents import (
    DELIVERY_ORDER,
    get_current_profiles,
    profile_fields,
    parse_valid_documents,
)

_ARRAY_PATHS = {"tags": "$.tags", "hobbies": "$.user.hobbies"}


def discover_paths(deliveries: DataFrame) -> DataFrame:
    """List every JSON path in the documents with its observed value types; see `find_paths`."""
    return find_paths(parse_valid_documents(deliveries), "properties", "batch_no")


def flatten_profiles(deliveries: DataFrame) -> DataFrame:
    """Flatten valid documents into rows with one typed column per path found in any document."""
    documents = materialize(parse_valid_documents(deliveries))
    paths = find_paths(documents, "properties")
    return flatten_documents(
        documents, "properties", paths, keep=["doc_no", "batch_no", "id"]
    )


def count_list_entries(deliveries: DataFrame) -> DataFrame:
    """Count occurrences and distinct profiles for each tag and hobby in the current profiles."""
    sorted_arrays = [
        F.sort_array(extract_strings("properties", path)).alias(name)
        for name, path in _ARRAY_PATHS.items()
    ]
    entries = (
        get_current_profiles(deliveries, *sorted_arrays)
        .unpivot([], list(_ARRAY_PATHS), "list_name", "entries")
        .select("*", F.posexplode("entries").alias("index", "entry"))
    )
    # Duplicates are adjacent in a sorted array, which avoids the shuffle of a distinct count.
    is_duplicate = F.get("entries", F.col("index") - 1).eqNullSafe(F.col("entry"))
    return entries.groupBy("list_name", "entry").agg(
        F.count("*").alias("occurrences"), F.count_if(~is_duplicate).alias("profiles")
    )


def summarise_cities(deliveries: DataFrame) -> DataFrame:
    """Aggregate current profiles by city and status: profile count, email count and mean age."""
    profiles = get_current_profiles(
        deliveries, *profile_fields("city", "status", "email", "user_age")
    )
    return profiles.groupBy("city", "status").agg(
        F.count("*").alias("profiles"),
        F.count("email").alias("with_email"),
        F.avg("user_age").alias("mean_age"),
    )


def find_status_changes(deliveries: DataFrame) -> DataFrame:
    """Return documents whose status changed since the previous document for the same profile."""
    statuses = materialize(
        parse_valid_documents(deliveries.where(F.isnotnull("id"))).select(
            "doc_no", "id", "batch_no", *profile_fields("status")
        )
    )
    with_previous = Series(["id"], DELIVERY_ORDER).measure(
        statuses, previous_doc=lag("doc_no"), old_status=lag("status")
    )
    changed = F.col("previous_doc").isNotNull() & ~F.col("status").eqNullSafe(
        F.col("old_status")
    )
    return with_previous.where(changed).select(
        "doc_no", "id", "batch_no", "old_status", F.col("status").alias("new_status")
    )


def join_jobs(deliveries: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join current profiles to jobs on the user name extracted from each document."""
    joined = salted_join(
        materialize(
            get_current_profiles(deliveries, *profile_fields("user_name", "city"))
        ),
        jobs.withColumnRenamed("name", "user_name"),
        ["user_name"],
    )
    return joined.select("id", "user_name", "city", "job")
