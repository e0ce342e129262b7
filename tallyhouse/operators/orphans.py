"""Reconcile the catalog with the node registry to find orphaned and missing relations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    format_string,
    inline,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.nodes import OWNER_FILTER_PREFIX, is_built, relation_name
from tallyhouse.operators.skew import lookup_join

# Maps each droppable (catalog listing, relation type) to the object kind in its DROP statement.
DROP_KINDS = {
    ("TABLES", "BASE TABLE"): "TABLE",
    ("TABLES", "VIEW"): "VIEW",
    ("TABLES", "EXTERNAL"): "EXTERNAL TABLE",
    ("ROUTINES", "TABLE FUNCTION"): "TABLE FUNCTION",
}

# The post hook that creates a node's owner-filter function.
OWNER_FILTER_HOOK = "create_table_function"

_SCHEMA_KEY = ["catalog_name", "schema_name"]
RELATION_KEY = [*_SCHEMA_KEY, "relation_name"]


def get_managed_relations(nodes: DataFrame) -> DataFrame:
    """Return the catalog, schema and relation name of every model, seed and snapshot."""
    return nodes.filter(is_built()).select(
        *_SCHEMA_KEY, relation_name().alias("relation_name")
    )


def drop_kind(drop_external: bool) -> Column:
    """Return the object kind for a catalog entry's DROP statement, or null if it is not droppable."""
    kinds = [
        when(
            (col("listed_in") == listing) & (col("relation_type") == relation_type),
            kind,
        )
        for (listing, relation_type), kind in DROP_KINDS.items()
        if drop_external or relation_type != "EXTERNAL"
    ]
    return coalesce(*kinds)


def classify_catalog_entries(
    entries: DataFrame, managed: DataFrame, drop_external: bool, match_case: bool
) -> DataFrame:
    """Add each catalog entry's object ``kind`` and cleanup action (``fate``).

    The action is ``unmanaged_schema`` in schemas with no managed relations, ``kept`` for managed relations
    and their owner-filter functions, ``drop`` for other entries of a droppable kind, and ``spared`` otherwise.
    """
    join_keys = {
        f"_{key}": col(key) if match_case else lower(key) for key in RELATION_KEY
    }
    *schema_keys, name_key = join_keys
    keyed_relations = managed.withColumns(join_keys)
    protected = (
        keyed_relations.select(
            *schema_keys,
            posexplode(array(name_key, _owner_filter_name(col(name_key)))).alias(
                "_form", name_key
            ),
        )
        .groupBy(*join_keys)
        .agg((F.min("_form") == 0).alias("_is_managed"))
    )
    schemas = keyed_relations.select(
        *schema_keys, lit(True).alias("_examined")
    ).distinct()
    is_owner_filter = col("_is_managed").isNotNull() & (col("listed_in") == "ROUTINES")
    action = (
        when(col("_examined").isNull(), "unmanaged_schema")
        .when(col("_is_managed") | is_owner_filter, "kept")
        .when(col("kind").isNotNull(), "drop")
        .otherwise("spared")
    )
    return (
        lookup_join(
            lookup_join(entries.withColumns(join_keys), protected, list(join_keys)),
            schemas,
            schema_keys,
        )
        .withColumn("kind", drop_kind(drop_external))
        .select(*entries.columns, "kind", action.alias("fate"))
    )


def find_orphans(
    entries: DataFrame, managed: DataFrame, drop_external: bool, match_case: bool
) -> DataFrame:
    """Return the entries classified as ``drop``, each with its DROP statement in ``command``."""
    command = format_string("DROP %s `%s.%s.%s`;", "kind", *RELATION_KEY)
    orphans = classify_catalog_entries(
        entries, managed, drop_external, match_case
    ).filter(col("fate") == "drop")
    return orphans.select(*RELATION_KEY, "kind", command.alias("command"))


def preview_cleanup(
    entries: DataFrame, managed: DataFrame, drop_external: bool, match_case: bool
) -> DataFrame:
    """Return the entry count and total known size per schema and cleanup action."""
    return (
        classify_catalog_entries(entries, managed, drop_external, match_case)
        .groupBy(*_SCHEMA_KEY, "fate")
        .agg(
            count("*").alias("entries"),
            coalesce(F.sum("num_bytes"), lit(0)).alias("num_bytes"),
        )
    )


def validate_expected_relations(nodes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the relations expected by the registry that are ``missing`` or have the ``wrong_type``."""

    def build_relation_struct(name: Column, expected_type: Column) -> Column:
        return struct(name.alias("relation_name"), expected_type.alias("expected_type"))

    materialized = col("materialized")
    function_type = lit("TABLE FUNCTION")
    relation_type = when(materialized == "view", "VIEW").when(
        materialized == "table_function", function_type
    )
    node_relation = build_relation_struct(
        relation_name(), relation_type.otherwise("BASE TABLE")
    )
    owner_filter = build_relation_struct(
        _owner_filter_name(relation_name()), function_type
    )
    with_owner_filter = when(
        array_contains("post_hooks", OWNER_FILTER_HOOK),
        array(node_relation, owner_filter),
    )
    expected = (
        nodes.filter(is_built() & ~materialized.eqNullSafe("ephemeral"))
        .select(
            "unique_id",
            *_SCHEMA_KEY,
            inline(with_owner_filter.otherwise(array(node_relation))),
        )
        .withColumn(
            "listed_in",
            when(col("expected_type") == function_type, "ROUTINES").otherwise("TABLES"),
        )
    )
    actual = entries.select(
        *RELATION_KEY,
        "listed_in",
        col("relation_type").alias("found_type"),
        lit(True).alias("_found"),
    )
    problem = when(col("_found"), "wrong_type").otherwise("missing")
    return (
        lookup_join(expected, actual, [*RELATION_KEY, "listed_in"])
        .filter(~col("found_type").eqNullSafe(col("expected_type")))
        .select(
            "unique_id",
            "relation_name",
            "expected_type",
            "found_type",
            problem.alias("problem"),
        )
    )


def _owner_filter_name(name: Column) -> Column:
    return concat(lit(OWNER_FILTER_PREFIX), name)
