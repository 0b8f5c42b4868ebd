"""Infer the schema of JSON documents and use it to flatten them."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymill.functions.variant import extract_array, extract_map

_PLAIN_KEY = re.compile(r"[A-Za-z0-9_]+")

_PENDING_NODES_TYPE = (
    "array<struct<path: string, steps: array<string>, value: variant>>"
)
_VISITED_NODE_TYPE = (
    "struct<path: string, kind: string, steps: array<string>, fits_bigint: boolean>"
)


def find_paths(
    df: DataFrame, document_col: str, batch_col: str | None = None
) -> DataFrame:
    """Profile a variant column, returning one row per JSON path and value type at any depth.

    Reports the number of ``occurrences``, the number of ``documents`` with at least one, and their
    minimum ``batch_col`` as ``first_batch``. ``steps`` lists the path's keys, with null for
    ``[*]``. ``fits_bigint`` is false if any number at the path is fractional or exceeds 64 bits.
    """

    def flag_duplicates(nodes: Column) -> Column:
        def flag_node(node: Column, index: Column) -> Column:
            previous = F.get(nodes, index - 1)
            is_duplicate = (previous["path"] == node["path"]) & (
                previous["kind"] == node["kind"]
            )
            return node.withField("is_repeat", is_duplicate.eqNullSafe(True))

        return F.transform(nodes, flag_node)

    # Sorting makes a document's duplicates adjacent, which avoids the shuffle of a distinct count.
    nodes_df = df.where(F.isnotnull(document_col)).select(
        (F.col(batch_col) if batch_col else F.lit(0)).alias("batch"),
        F.inline(
            _bind_once(
                F.sort_array(_traverse_document(F.col(document_col))), flag_duplicates
            )
        ),
    )
    # Use steps as a grouping key in the first, large aggregation to keep its buffer fixed-width.
    counts_df = nodes_df.groupBy("path", "kind", "steps", "fits_bigint").agg(
        F.count("*").alias("occurrences"),
        F.count_if(~F.col("is_repeat")).alias("documents"),
        F.min("batch").alias("first_batch"),
    )
    return counts_df.groupBy("path", "kind").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("documents").alias("documents"),
        F.min("first_batch").alias("first_batch"),
        F.min("steps").alias("steps"),
        F.every("fits_bigint").alias("fits_bigint"),
    )


def _traverse_document(document: Column) -> Column:
    """Return all nodes of a document, using a breadth-first traversal within its row."""

    def make_state(pending: Column, visited: Column) -> Column:
        pending = pending.cast(_PENDING_NODES_TYPE)
        visited = visited.cast(f"array<{_VISITED_NODE_TYPE}>")
        return F.struct(pending.alias("waiting"), visited.alias("visited"))

    def visit_level(state: Column, _: Column) -> Column:
        def update_state(expanded: Column) -> Column:
            return make_state(
                F.flatten(expanded["children"]),
                F.concat(state["visited"], expanded["visit"]),
            )

        next_state = _bind_once(
            F.transform(state["waiting"], _expand_node), update_state
        )
        return F.when(F.size(state["waiting"]) > 0, next_state).otherwise(state)

    # Each nesting level needs an opening bracket, so the bracket count is an upper bound on depth.
    levels = F.sequence(F.lit(0), F.regexp_count(F.to_json(document), F.lit(r"[\[{]")))
    root = F.array(_make_node(F.lit("$"), F.array(), document))
    return F.aggregate(levels, make_state(root, F.array()), visit_level)["visited"]


def _expand_node(node: Column) -> Column:
    """Expand a pending node into its metadata (``visit``) and its direct ``children``."""
    path = node["path"]
    steps = node["steps"]
    value = node["value"]

    def make_result(
        kind: Column | str, children: Column, fits_bigint: Column | bool = True
    ) -> Column:
        metadata = F.struct(path, F.lit(kind), steps, F.lit(fits_bigint)).cast(
            _VISITED_NODE_TYPE
        )
        return F.struct(
            metadata.alias("visit"),
            children.cast(_PENDING_NODES_TYPE).alias("children"),
        )

    def make_field_node(entry: Column) -> Column:
        key = entry["key"]
        is_plain = key.rlike(rf"\A{_PLAIN_KEY.pattern}\z")
        quoted_path = F.concat(path, F.lit("['"), key, F.lit("']"))
        child_path = F.when(is_plain, F.concat(path, F.lit("."), key)).otherwise(
            quoted_path
        )
        return _make_node(child_path, F.array_append(steps, key), entry["value"])

    def make_element_node(child: Column) -> Column:
        return _make_node(
            F.concat(path, F.lit("[*]")), F.array_append(steps, None), child
        )

    def expand_container(kind: str, children: Column) -> Column:
        return _bind_once(
            children, lambda nodes: F.when(nodes.isNotNull(), make_result(kind, nodes))
        )

    def expand_scalar(sql_type: Column) -> Column:
        is_number = ~sql_type.isin("STRING", "BOOLEAN", "VOID")
        kind = F.when(is_number, "number").when(sql_type == "VOID", "null")
        fits_bigint = ~is_number | (sql_type == "BIGINT")
        return make_result(kind.otherwise(F.lower(sql_type)), F.array(), fits_bigint)

    return F.coalesce(
        expand_container(
            "object", F.transform(F.map_entries(extract_map(value)), make_field_node)
        ),
        expand_container("array", F.transform(extract_array(value), make_element_node)),
        _bind_once(F.schema_of_variant(value), expand_scalar),
    )


def _make_node(path: Column, steps: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), steps.alias("steps"), value.alias("value"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def flatten_documents(
    df: DataFrame, document_col: str, paths_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns, then one typed column per scalar path in ``paths_df``.

    A column is bigint, double or boolean if all its scalars are, and string otherwise. Paths inside
    an array yield an array of all matching values. No path is dropped, so documents with dynamic
    keys can produce a schema that is too wide for Spark; check with `find_paths` first.
    """
    used_names = {name.lower() for name in keep}
    columns = {}
    for leaf in sorted(
        _scalar_paths(paths_df).collect(), key=lambda row: (-row.documents, row.path)
    ):
        name = _unique_column_name(leaf.steps, used_names)
        used_names.add(name)
        columns[name] = _extract_path_values(F.col(document_col), leaf.steps, leaf)
    return df.select(*keep, *(columns[name].alias(name) for name in sorted(columns)))


def _scalar_paths(paths_df: DataFrame) -> DataFrame:
    """Return the paths that need a column, with their inferred ``data_type``.

    ``also_nests`` is true if the path also holds objects or arrays.
    """
    is_container = F.col("kind").isin("object", "array")
    summary_df = paths_df.groupBy("path").agg(
        F.min("steps").alias("steps"),
        F.collect_set(
            F.when(~is_container & (F.col("kind") != "null"), F.col("kind"))
        ).alias("kinds"),
        F.some(is_container).alias("also_nests"),
        F.every("fits_bigint").alias("fits_bigint"),
        F.sum(F.when(~is_container, F.col("documents"))).alias("documents"),
    )
    kinds = F.col("kinds")
    data_type = (
        F.when((kinds == F.lit(["number"])) & F.col("fits_bigint"), "bigint")
        .when(kinds == F.lit(["number"]), "double")
        .when(kinds == F.lit(["boolean"]), "boolean")
        .otherwise("string")
    )
    # A null object or array needs no column, since it already shows as null in its child columns.
    needs_column = (F.size(kinds) > 0) | ~F.col("also_nests")
    return summary_df.where(needs_column).withColumn("data_type", data_type)


def _unique_column_name(steps: Sequence[str | None], used_names: set[str]) -> str:
    """Build a lowercase column name for a path, adding a numeric suffix on collision.

    More frequent paths are named first, so they get the unsuffixed name.
    """
    keys = [key for key in steps if key is not None]
    if not steps or steps[0] is None:
        keys.insert(0, "root")
    name = base_name = re.sub(r"\W", "_", "_".join(keys)).lower() or "_"
    suffix = 1
    while name in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name


def _extract_path_values(
    value: Column, steps: Sequence[str | None], leaf: Row
) -> Column:
    """Extract a leaf's values from a variant by following the remaining steps of its path."""
    path = "$"
    for index, key in enumerate(steps):
        remaining_steps = steps[index + 1 :]
        if key is None:
            return _extract_element_values(
                extract_array(value, path), remaining_steps, leaf
            )
        if not _PLAIN_KEY.fullmatch(key):
            # Variant paths cannot escape quotes, so use a map lookup, which accepts any key.
            return _extract_path_values(
                extract_map(value, path)[key], remaining_steps, leaf
            )
        path = f"{path}.{key}"
    scalar = F.try_variant_get(value, path, leaf.data_type)
    if not leaf.also_nests:
        return scalar
    return F.when(
        extract_map(value, path).isNull() & extract_array(value, path).isNull(), scalar
    )


def _extract_element_values(
    elements: Column, steps: Sequence[str | None], leaf: Row
) -> Column:
    values = F.transform(
        elements, lambda element: _extract_path_values(element, steps, leaf)
    )
    return F.flatten(F.array_compact(values)) if None in steps else values
