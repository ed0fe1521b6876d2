"""Profile the fields present in raw records to detect schema drift in the source API."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    parse_json,
    replace,
    schema_of_variant,
    size,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from offerscope.functions.evaluation import evaluate_once
from offerscope.session import temporary_settings
from offerscope.sources import schemas
from offerscope.sources.pages import OK, VARIANT_SETTINGS
from offerscope.workspace import materialize, store

# Most records are nested no deeper than this. Deeper records require additional passes.
_LEVELS_PER_PASS = 4

_RECORD_COLUMN = "record"

# Builds a child path from (parent path, key, index). Array elements have an index instead of a key.
PathBuilder = Callable[[Column, Column | None, Column | None], Column]


def with_all_fields(raw_records: DataFrame) -> DataFrame:
    """Expand ``record`` into one column per declared field and an ``other_fields`` map of the rest.

    Unlike parsing with the declared schema, this exposes any number of new fields immediately.
    Values are strings, with objects and arrays as JSON, because types can vary between records.
    """
    declared_names = StructType.fromDDL(schemas.OFFER_RECORD_SCHEMA).names
    fields = col("record")
    parsed = raw_records.withColumn(
        "record", evaluate_once(from_json("record", "map<string, string>"))
    )
    return parsed.select(
        *parsed.drop("record").columns,
        *(fields[name].alias(name) for name in declared_names),
        map_filter(fields, lambda key, _: ~key.isin(declared_names)).alias(
            "other_fields"
        ),
    )


def profile_fields(parsed_pages: DataFrame) -> DataFrame:
    """Return the record count and share per ``field_path`` and ``json_type``, at any depth.

    Paths use dot notation and mark array elements with ``[]``, as in ``langues[].libelle``.
    """

    def build_dotted_path(
        parent: Column, key: Column | None, _: Column | None
    ) -> Column:
        return (
            concat(parent, lit("[]")) if key is None else concat(parent, lit("."), key)
        )

    def describe_field(node: Column) -> Column:
        path = substr(node["path"], lit(2))
        return struct(
            path.alias("field_path"), _infer_json_type(node["value"]).alias("json_type")
        )

    elements = try_variant_get(parse_json("body"), "$.resultats", "array<variant>")
    objects = F.filter(elements, lambda element: _as_variant_map(element).isNotNull())
    valid_pages = parsed_pages.filter(col("outcome") == OK)
    with temporary_settings(parsed_pages.sparkSession, VARIANT_SETTINGS):
        records = _traverse_records(
            valid_pages.select(explode(objects).alias("record")),
            build_dotted_path,
            describe_field,
        )
    total_marker = struct(
        lit("").alias("field_path"), lit(_RECORD_COLUMN).alias("json_type")
    )
    counts = materialize(
        records.select(inline(array_append(array_distinct("found"), total_marker)))
        .groupBy("field_path", "json_type")
        .agg(count("*").alias("records"))
    )
    is_total = col("json_type") == _RECORD_COLUMN
    total_records = counts.filter(is_total).select("records").scalar()
    return counts.filter(~is_total).withColumn(
        "record_share", col("records") / total_records
    )


def extract_undeclared_values(snapshot: DataFrame) -> DataFrame:
    """Extract the strings, numbers and booleans in a raw snapshot that are not declared fields.

    ``field_path`` is a JSON Pointer, such as ``/langues/0/libelle``. Each value keeps its own
    ``json_type`` and is returned in ``text_value``, ``number_value`` or ``boolean_value``.
    """

    def build_json_pointer(
        parent: Column, key: Column | None, index: Column | None
    ) -> Column:
        if key is None:
            return concat_ws("/", parent, index)
        escaped = replace(replace(key, lit("~"), lit("~0")), lit("/"), lit("~1"))
        return concat_ws("/", parent, escaped)

    declared_paths = list(
        _iter_json_pointers(StructType.fromDDL(schemas.OFFER_RECORD_SCHEMA))
    )

    def extract_scalar(node: Column) -> Column:
        path = node["path"]
        json_type = _infer_json_type(node["value"])
        text = try_variant_get(node["value"], "$", "string")
        value = struct(
            path.alias("field_path"), json_type.alias("json_type"), text.alias("text")
        )
        return when(
            ~path.isin(declared_paths) & json_type.isin("string", "number", "boolean"),
            value,
        )

    def cast_if_type(json_type: str, data_type: str) -> Column:
        return when(col("json_type") == json_type, col("text").cast(data_type))

    lineage_columns = ("id", "page_id", "pos")
    with temporary_settings(snapshot.sparkSession, VARIANT_SETTINGS):
        values = _traverse_records(
            snapshot.select(*lineage_columns, "record"),
            build_json_pointer,
            extract_scalar,
        )
    return values.select(*lineage_columns, inline("found")).select(
        *lineage_columns,
        "field_path",
        "json_type",
        cast_if_type("string", "string").alias("text_value"),
        cast_if_type("number", "double").alias("number_value"),
        cast_if_type("boolean", "boolean").alias("boolean_value"),
    )


def _traverse_records(
    records: DataFrame, build_path: PathBuilder, visit: Callable[[Column], Column]
) -> DataFrame:
    """Replace the variant ``record`` with ``found``, the non-null results of ``visit`` per node.

    A node is a struct of ``path`` and ``value``. Traversal is breadth-first: each row's nodes are
    replaced by their children until none remain, so no shuffle or depth limit is needed.
    """

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        object_children = transform(
            map_entries(_as_variant_map(value)),
            lambda entry: make_node(
                build_path(path, entry["key"], None), entry["value"]
            ),
        )
        array_children = transform(
            _as_variant_array(value),
            lambda item, index: make_node(build_path(path, None, index), item),
        )
        return coalesce(object_children, array_children, array())

    root = array(make_node(lit(""), col("record")))
    pending = records.withColumns({"nodes": root, "found": array()}).drop("record")
    completed = []
    while not completed or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = pending.withColumn(
                "nodes", evaluate_once(flatten(transform("nodes", get_children)))
            )
            level_results = array_compact(transform("nodes", visit))
            pending = pending.withColumn("found", concat("found", level_results))
        pending = store(pending, "record-fields")
        completed.append(pending.filter(size("nodes") == 0).drop("nodes"))
        pending = pending.filter(size("nodes") > 0)
    return reduce(DataFrame.union, completed)


def _as_variant_map(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _as_variant_array(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")


def _infer_json_type(value: Column) -> Column:
    type_names = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
    }
    type_map = map_from_arrays(
        lit([*type_names, "VOID"]), lit([*type_names.values(), "null"])
    )
    outer_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    return coalesce(try_element_at(type_map, outer_type), lit("number"))


def _iter_json_pointers(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_json_pointers(field.dataType, f"{prefix}/{field.name}")
        else:
            yield f"{prefix}/{field.name}"
