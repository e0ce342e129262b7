"""Parquet tables with atomic commits.

Plain Parquet has no transactions, and an overwrite deletes the old data before the new data is
durable. Each write therefore goes to a new folder under ``data/``, followed by a small manifest under
``commits/`` listing the table's folders. A job that fails before committing leaves the table
unchanged. This module never deletes data: ``unused_folders`` lists what can be cleaned up.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder

_PARTITION_COLUMN = "stored_part"
_DEFAULT_PARTITION = "all"

# A partition with more folders than this is compacted into a single folder.
MAX_FOLDERS_PER_PARTITION = 16


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    part_of_folder: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


class StoredTable:
    """A table of named partitions (dates, runs, ...) that can be read and overwritten independently.

    An instance sees the latest commit at the time it was opened, plus its own writes. Writing on
    top of a stale commit raises ``FileExistsError`` instead of losing a concurrent writer's rows.

    In the write methods, ``partition`` is either a single name for all rows or a non-null string column.
    ``notes`` is metadata committed atomically with the rows; jobs use it to track their progress.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._commit = _Commit()
        if commit_files := self._folder.names_in("commits"):
            self._commit = _Commit(
                **json.loads(self._folder.read_text(f"commits/{commit_files[-1]}"))
            )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even if it has no rows."""
        return self._commit.number > 0

    @property
    def parts(self) -> list[str]:
        """The sorted partition names."""
        return sorted(set(self._commit.part_of_folder.values()))

    @property
    def notes(self) -> Mapping[str, str]:
        """The commit metadata, with the latest value for each key."""
        return self._commit.notes

    @property
    def schema(self) -> StructType:
        """The table schema, with all fields nullable."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been stored in {self._folder.path}.")
        return StructType.fromJson(self._commit.schema).toNullable()

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the table's Parquet folders, optionally limited to ``partitions``."""
        entries = self._commit.part_of_folder.items()
        return [
            f"{self._folder.path}/{name}"
            for name, partition in entries
            if partitions is None or partition in partitions
        ]

    def location(self) -> str:
        """Return a single path or glob pattern that matches exactly the table's folders."""
        names = [
            re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)
            for name in self._commit.part_of_folder
        ] or ["data/none"]
        return f"{self._folder.path}/" + (
            names[0] if len(names) == 1 else f"{{{','.join(names)}}}"
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by incomplete writes or overwrites; safe to delete while no job uses the table."""
        referenced = set(self._commit.part_of_folder)
        referenced_parents = {name.rpartition("/")[0] for name in referenced}
        candidates = []
        for write_dir in (f"data/{name}" for name in self._folder.names_in("data")):
            candidates += (
                [f"{write_dir}/{child}" for child in self._folder.names_in(write_dir)]
                if write_dir in referenced_parents
                else [write_dir]
            )
        return [
            f"{self._folder.path}/{name}"
            for name in candidates
            if name not in referenced
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``partitions``. Later writes do not affect the result."""
        schema = self.schema
        folders = self.folders(partitions)
        if not folders:
            return self._spark.createDataFrame([], schema).filter("false")
        return self._spark.read.schema(schema).parquet(*folders)

    def read_or_empty(
        self, template_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with ``template_df``'s schema if the table does not exist."""
        return self.read(partitions) if self.exists else template_df.filter("false")

    def write(
        self,
        df: DataFrame,
        partition: Column | str,
        replacing: Collection[str] = (),
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically drop the partitions in ``replacing`` and append ``df`` to its target partitions."""
        retained_folders = {
            name: partition_name
            for name, partition_name in self._commit.part_of_folder.items()
            if partition_name not in replacing
        }
        schema = (
            _merge_schemas(df.schema, StructType.fromJson(self._commit.schema))
            if retained_folders
            else df.schema
        )
        self._publish(
            schema=schema.jsonValue(),
            part_of_folder=retained_folders | self._write_folders(df, partition),
            notes={**self.notes, **(notes or {})},
        )
        for name, n_folders in Counter(self._commit.part_of_folder.values()).items():
            if n_folders > MAX_FOLDERS_PER_PARTITION:
                self.write(self.read([name]), name, replacing=[name])

    def overwrite(
        self,
        df: DataFrame,
        partition: Column | str = _DEFAULT_PARTITION,
        notes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the entire table and return the stored rows."""
        self.write(df, partition, replacing=self.parts, notes=notes)
        return self.read()

    def append_once(self, df: DataFrame, partition: str) -> DataFrame:
        """Write ``df`` as a new partition unless it already exists, and return the partition's stored rows."""
        if partition not in self.parts:
            self.write(df, partition)
        return self.read([partition])

    def expire(self, before: date) -> None:
        """Drop partitions whose names start with a date or timestamp earlier than ``before``, preserving ``notes``."""
        folder_to_partition = self._commit.part_of_folder
        retained_folders = {
            name: partition
            for name, partition in folder_to_partition.items()
            if _parse_partition_date(partition) >= before
        }
        if retained_folders != folder_to_partition:
            self._publish(part_of_folder=retained_folders)

    def _publish(self, **changes: dict) -> None:
        commit = replace(self._commit, number=self._commit.number + 1, **changes)
        self._folder.create_text(
            f"commits/{commit.number:012d}.json", json.dumps(asdict(commit))
        )
        self._commit = commit

    def _write_folders(self, df: DataFrame, partition: Column | str) -> dict[str, str]:
        write_dir = f"data/{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{write_dir}"
        if isinstance(partition, str):
            df.write.parquet(path)
            return {write_dir: partition}
        df.withColumn(_PARTITION_COLUMN, partition).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        partition_dirs = self._folder.names_in(write_dir)
        return {
            f"{write_dir}/{name}": unquote(name.partition("=")[2])
            for name in partition_dirs
        }


def _merge_schemas(new_schema: StructType, existing_schema: StructType) -> StructType:
    """Merge schemas, allowing added or missing columns. Reject type changes, which make existing files unreadable."""
    new_types = {column.name: column.dataType.simpleString() for column in new_schema}
    for column in existing_schema:
        stored_type = column.dataType.simpleString()
        if new_types.get(column.name, stored_type) != stored_type:
            raise ValueError(
                f"The column {column.name} is stored as {stored_type}, not {new_types[column.name]}."
            )
    return StructType(
        [
            *new_schema,
            *(column for column in existing_schema if column.name not in new_types),
        ]
    )


def _parse_partition_date(partition_name: str) -> date:
    """Parse a partition name's leading date. Return ``date.max`` if it has none, so that it never expires."""
    try:
        return datetime.fromisoformat(partition_name.partition(" ")[0]).date()
    except ValueError:
        return date.max
