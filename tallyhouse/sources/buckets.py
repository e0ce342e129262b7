"""Hash partitioning for stored tables, so that updating a few keys rewrites only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, pmod, xxhash64

from tallyhouse.functions.times import format_date
from tallyhouse.sources.files import Folder

# The bucket count for new jobs. Use hundreds for a large warehouse.
NUM_BUCKETS_KEY = "spark.tallyhouse.buckets"
DEFAULT_BUCKETS = 8

_BUCKET_COUNT_FILE = "buckets"


class BucketSpec:
    """Hash bucketing by ``key`` for the tables in a job's ``folder``. The first run fixes the bucket count."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        job_dir = Folder(spark, folder)
        if _BUCKET_COUNT_FILE not in job_dir.names_in("."):
            job_dir.create_text(
                _BUCKET_COUNT_FILE,
                spark.conf.get(NUM_BUCKETS_KEY, str(DEFAULT_BUCKETS)),
            )
        self._count = int(job_dir.read_text(_BUCKET_COUNT_FILE))
        self._key = key

    def part(self, timestamp: Column | None = None) -> Column:
        """Return a row's partition name: its bucket, prefixed with the date of ``timestamp`` if given.

        The name is null for rows with a null timestamp.
        """
        bucket = concat(lit("bucket-"), pmod(xxhash64(*self._key), lit(self._count)))
        return (
            bucket
            if timestamp is None
            else concat(format_date(timestamp), lit(" "), bucket)
        )


def collect_partition_names(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the distinct, non-null partition names for the rows in ``df``, sorted."""
    return sorted(
        name
        for (name,) in df.select(partition_expr.alias("part"))
        .dropna()
        .distinct()
        .collect()
    )
