"""Weekly maintenance: drop orphaned relations (not owned by any node) from managed schemas."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions.times import instant, format_run_key
from tallyhouse.operators.orphans import RELATION_KEY, drop_kind, find_orphans
from tallyhouse.sources.catalog import drop_relation, list_relations
from tallyhouse.sources.stored import StoredTable

logger = logging.getLogger(__name__)


def run_cleanup(
    relations_df: DataFrame,
    managed_df: DataFrame,
    log_table: StoredTable,
    run_at: datetime,
    dry_run: bool = True,
    drop_external: bool = False,
    match_case: bool = False,
) -> DataFrame:
    """Write a DROP command for each orphan to ``log_table`` and, unless this is a dry run, drop the orphans.

    Use ``match_case`` for case-sensitive catalogs, where ``Orders`` and ``orders`` are distinct relations.
    Spark's catalog is case-insensitive by default, so dropping one name there could remove the managed
    relation with the other. Returns the orphans.
    """
    spark = relations_df.sparkSession
    if (
        match_case
        and not dry_run
        and spark.conf.get("spark.sql.caseSensitive").lower() != "true"
    ):
        raise ValueError(
            "This session ignores case, so it could drop a managed relation in place of an orphan."
        )
    orphans_df = _log_orphans(
        find_orphans(relations_df, managed_df, drop_external, match_case),
        log_table,
        run_at,
        dry_run,
    )
    if not dry_run:
        # DDL cannot run on executors, so fetch the orphans to the driver one partition at a time.
        for orphan in orphans_df.toLocalIterator():
            logger.info("%s", orphan.command)
            drop_relation(
                spark,
                orphan.kind,
                orphan.catalog_name,
                orphan.schema_name,
                orphan.relation_name,
            )
    return orphans_df


def clean_schemas(
    schemas: Sequence[str],
    managed_df: DataFrame,
    log_table: StoredTable,
    run_at: datetime,
    dry_run: bool = True,
    drop_external: bool = False,
) -> DataFrame:
    """Run orphan cleanup on only the given ``schemas`` in the session catalog.

    Returns the relations that existed before cleanup, with their ``kind``, the ``command`` for orphans,
    and a ``dropped`` flag determined by listing the schemas again.
    """
    before_df = list_relations(managed_df.sparkSession, schemas)
    orphans_df = run_cleanup(
        before_df, managed_df, log_table, run_at, dry_run, drop_external
    )
    after_df = list_relations(managed_df.sparkSession, schemas).drop("relation_type")
    return (
        before_df.withColumn("kind", drop_kind(drop_external=True))
        .join(orphans_df, [*RELATION_KEY, "kind"], "left")
        .join(after_df.withColumn("dropped", lit(False)), after_df.columns, "left")
        .fillna({"dropped": True})
    )


def _log_orphans(
    orphans_df: DataFrame, log_table: StoredTable, run_at: datetime, dry_run: bool
) -> DataFrame:
    """Write the ``find_orphans`` commands to this run's partition of ``log_table`` and return the persisted rows."""
    run_key = format_run_key(run_at) + (" dry" if dry_run else "")
    log_table.write(
        orphans_df.withColumns({"run_at": instant(run_at), "dry_run": lit(dry_run)}),
        run_key,
        replacing=[run_key],
    )
    logged_df = log_table.read([run_key]).select(*orphans_df.columns)
    if orphan_count := logged_df.count():
        logger.info(
            "%s %d relations.",
            "A real run would drop" if dry_run else "Dropping",
            orphan_count,
        )
    else:
        logger.info("There is nothing to clean up.")
    return logged_df
