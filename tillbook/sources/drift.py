"""Profile every field in saved API responses to detect schema drift: added fields, dropped fields and type changes.

Loads parse response bodies with declared schemas, so they would silently ignore such a field or fill in a default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    inline,
    least,
    lit,
    map_entries,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tillbook.functions.documents import (
    evaluate_once,
    extract,
    is_complete,
    parse_document,
)
from tillbook.functions.text import first_match, map_lookup, default_if_null
from tillbook.operators.skew import (
    join_dimension,
    sum_aggregate,
    with_running_aggregates,
)
from tillbook.session import materialize

_SCALAR_TYPES = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean"}
# Spark's JSON parser rejects documents nested deeper than this.
_MAX_DEPTH = 1000

_PATH_FIELDS = "parent string, path string"
_TRAVERSAL_SCHEMA = f"struct<found array<struct<{_PATH_FIELDS}, json_type string>>, level array<struct<{_PATH_FIELDS}, value variant>>>"
_OBJECT = ["endpoint", "parent"]
_MEMBER = ["endpoint", "parent", "path"]


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return value counts, response counts and first/last seen times per endpoint, path and JSON type.

    Paths start with ``$``, followed by ``.key`` for an object field and ``[]`` for any array element. Dots, opening
    brackets and backslashes in keys are backslash-escaped. A key that is absent from one object but present in another
    at the same path is reported with type ``missing``. Duplicate deliveries count once, and invalid JSON is ignored.
    """
    value_counts = materialize(_count_values_per_response(responses))
    present_fields = value_counts.groupBy("endpoint", "path", "json_type").agg(
        F.sum("count").alias("value_count"),
        count("*").alias("response_count"),
        *_first_and_last_seen(),
    )
    type_count = count_if(~col("json_type").isin("null", "missing")).over(
        Window.partitionBy("endpoint", "path")
    )
    return present_fields.unionByName(_profile_missing_fields(value_counts)).withColumn(
        "mixed_types", type_count > 1
    )


def _first_and_last_seen() -> tuple[Column, Column]:
    return F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias(
        "last_seen"
    )


def _count_values_per_response(responses: DataFrame) -> DataFrame:
    """Count each response's values by ``path`` and ``json_type``. For object fields, ``parent`` is the object's path."""
    valid_df = responses.withColumn(
        "parsed", evaluate_once(parse_document("body"))
    ).filter(is_complete("parsed"))
    max_depth = least(regexp_count("body", lit(r"[\[{]")), lit(_MAX_DEPTH))
    indexed_df = valid_df.withColumn("delivery", monotonically_increasing_id())
    body = extract("parsed", "", "variant")
    values_df = indexed_df.select(
        "delivery",
        "endpoint",
        "fetch_seq",
        "fetched_at",
        inline(_flatten_json(body, max_depth)),
    )
    return values_df.groupBy(values_df.columns).count().drop("delivery").distinct()


def _flatten_json(body: Column, max_depth: Column) -> Column:
    """Traverse a JSON body breadth-first and return the path and type of every value."""

    def get_entries(value: Column) -> Column:
        return map_entries(value.try_cast("map<string, variant>"))

    def get_elements(value: Column) -> Column:
        return value.try_cast("array<variant>")

    def describe_node(node: Column) -> Column:
        container_cases = [
            (get_entries(node.value).isNotNull(), "object"),
            (get_elements(node.value).isNotNull(), "array"),
        ]
        scalar_type = default_if_null(
            map_lookup(schema_of_variant(node.value), _SCALAR_TYPES), "number"
        )
        return struct(
            node.parent,
            node.path,
            first_match(container_cases, scalar_type).alias("json_type"),
        )

    def get_children(node: Column) -> Column:
        def make_field_node(entry: Column) -> Column:
            escaped_key = regexp_replace(entry.key, r"[.\[\\]", r"\\$0")
            return _node(
                node.path, concat(node.path, lit("."), escaped_key), entry.value
            )

        def make_element_node(value: Column) -> Column:
            return _node(None, concat(node.path, lit("[]")), value)

        child_arrays = transform(get_entries(node.value), make_field_node), transform(
            get_elements(node.value), make_element_node
        )
        return coalesce(*child_arrays, array())

    def visit_level(acc: Column, _: Column) -> Column:
        visited = concat(acc.found, transform(acc.level, describe_node))
        next_state = struct(visited, flatten(transform(acc.level, get_children))).cast(
            _TRAVERSAL_SCHEMA
        )
        return when(size(acc.level) == 0, acc).otherwise(next_state)

    initial_state = struct(array(), array(_node(None, lit("$"), body))).cast(
        _TRAVERSAL_SCHEMA
    )
    return aggregate(sequence(lit(0), max_depth), initial_state, visit_level).found


def _node(parent: Column | None, path: Column, value: Column) -> Column:
    return struct(
        lit(parent).cast("string").alias("parent"),
        path.alias("path"),
        value.alias("value"),
    )


def _profile_missing_fields(value_counts: DataFrame) -> DataFrame:
    """Build the profile rows of type ``missing`` without cross joining responses with all known keys.

    Counts are derived by subtraction. For first/last seen times, the responses with an object at a path are ranked by
    fetch time. The first and last responses missing a key must be at either end of the ranking, or adjacent to a
    response in which every object at that path has the key.
    """
    objects = value_counts.filter("json_type = 'object'").selectExpr(
        "endpoint", "path AS parent", "fetch_seq", "fetched_at", "count AS objects"
    )
    objects = materialize(
        with_running_aggregates(
            objects, _OBJECT, ["fetched_at", "fetch_seq"], rank=sum_aggregate(lit(1))
        )
    )
    object_totals = objects.groupBy(_OBJECT).agg(
        F.sum("objects").alias("objects"), count("*").alias("responses")
    )
    fields = value_counts.groupBy(*_MEMBER, "fetch_seq").agg(
        F.sum("count").alias("count")
    )
    fields = materialize(
        fields.join(objects, [*_OBJECT, "fetch_seq"]).selectExpr(
            "*", "count = objects AS in_all"
        )
    )
    field_totals = fields.groupBy(_MEMBER).agg(
        F.sum("count").alias("count"), count_if("in_all").alias("in_all")
    )
    missing_fields = join_dimension(field_totals, object_totals, _OBJECT).filter(
        "count < objects"
    )

    end_ranks = missing_fields.selectExpr(
        *_MEMBER, "explode(array(1, responses))", "false"
    )
    adjacent_ranks = fields.filter("in_all").selectExpr(
        *_MEMBER, "explode(map(rank - 1, false, rank, true, rank + 1, false))"
    )
    gap_boundaries = (
        adjacent_ranks.union(end_ranks)
        .groupBy(*_MEMBER, col("key").alias("rank"))
        .agg(bool_or("value").alias("in_all"))
        .filter("NOT in_all")
    )
    seen_times = (
        join_dimension(gap_boundaries, objects, [*_OBJECT, "rank"], "inner")
        .groupBy(_MEMBER)
        .agg(*_first_and_last_seen())
    )
    profile_exprs = (
        "'missing' AS json_type",
        "objects - count AS value_count",
        "responses - in_all AS response_count",
    )
    return (
        missing_fields.selectExpr(*_MEMBER, *profile_exprs)
        .join(seen_times, _MEMBER)
        .drop("parent")
    )
