"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder. The change is then committed by adding a small JSON
manifest that lists the folders in the new table version::

    <root>/orders/write_id=3f9c.../part-*.parquet
    <root>/orders/_versions/0000000002.json

Readers use the latest manifest, so they never see partial writes from a failed job.
Files are never overwritten or deleted. Each table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from cartwright.sources.files import HadoopFileSystem
from cartwright.sources.parquet import write_parquet
from cartwright.sources.scratch import new_scratch_path


class WriteStep(NamedTuple):
    """An idempotency key for a writer's n-th change. A table commits each step only once."""

    writer: str
    number: int


@dataclass(frozen=True)
class Version:
    """The manifest of a table version, or of an uncommitted draft if ``number`` is 0.

    If only some files in a folder are still in use, ``folders`` lists those files instead.
    """

    schema: dict[str, Any] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)
    number: int = 0

    def only(self, partitions: Collection[str]) -> "Version":
        """Return a copy of this version pruned to the given partitions."""
        matching_folders = [
            folder for folder in self.folders if partition_of(folder) in partitions
        ]
        return replace(self, folders=matching_folders)


class Warehouse:
    """The versioned tables under ``root``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "store")).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)

    def is_at(self, location: str) -> bool:
        location_uri = HadoopFileSystem(self.spark, str(location)).qualified(
            str(location)
        )
        return self._files.qualified(self.root) == location_uri

    def uri(self, name: str, folder: str) -> str:
        """Return the fully qualified URI of a table folder."""
        return self._files.qualified(f"{self.root}/{name}/{folder}")

    def version(self, name: str) -> Version:
        """Return a table's current version, or an empty version if it was never published."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(name, number))

        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return Version()
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return Version(
            **json.loads(self._files.read_text(self._version_file(name, latest)))
        )

    def names(self) -> list[str]:
        return (
            self._files.subfolders(self.root) if self._files.exists(self.root) else []
        )

    def exists(self, name: str) -> bool:
        return self.version(name).number > 0

    def has_taken(self, name: str, step: WriteStep | None) -> bool:
        return (
            step is not None
            and self.version(name).steps.get(step.writer, -1) >= step.number
        )

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the table, isolated from later writes."""
        version = version or self.version(name)
        if not version.schema:
            raise FileNotFoundError(
                f"no table {name!r} has been published in {self.root}"
            )
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            nulls = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(nulls)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        paths = [f"{self.root}/{name}/{folder}" for folder in version.folders]
        return reader.parquet(*paths).select(schema.names)

    def draft(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        seekable: bool = False,
    ) -> Version:
        """Write rows to a new table folder, which is invisible to readers until published."""
        folder = new_write_folder()
        path = f"{self.root}/{name}/{folder}"
        write_parquet(df, path, partition_by, seekable)
        if partition_by is None:
            return Version(df.schema.jsonValue(), [folder])
        partitions = [
            f"{folder}/{partition}" for partition in self._files.subfolders(path)
        ]
        return Version(df.schema.jsonValue(), partitions)

    def publish(
        self,
        name: str,
        draft: Version,
        *,
        keep: Collection[str] = (),
        step: WriteStep | None = None,
        properties: Mapping[str, Any] | None = None,
        after: Version | None = None,
    ) -> None:
        """Commit a new version consisting of ``draft`` and the existing folders in ``keep``.

        Raises:
            FileExistsError: Another writer has changed the table since ``after`` was read.
        """
        current = after or self.version(name)
        version = Version(
            schema=draft.schema,
            folders=[*keep, *draft.folders],
            properties=dict(properties or {}),
            steps=current.steps | ({step.writer: step.number} if step else {}),
            number=current.number + 1,
        )
        manifest_json = json.dumps(asdict(version))
        self._files.create_text(self._version_file(name, version.number), manifest_json)

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(name):
            self.truncate(name, schema)

    def truncate(self, name: str, schema: StructType) -> None:
        """Truncate the table, creating it if necessary."""
        self.publish(name, Version(schema.jsonValue()))

    def replace(
        self,
        name: str,
        df: DataFrame,
        step: WriteStep | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Replace the table's rows unless ``step`` is already committed, then read it back."""
        if not self.has_taken(name, step):
            self.publish(name, self.draft(name, df), step=step, properties=properties)
        return self.read(name)

    def append(self, name: str, df: DataFrame, step: WriteStep | None = None) -> None:
        """Append rows without rewriting existing files, unless ``step`` is already committed."""
        if not self.has_taken(name, step):
            self.extend(name, self.draft(name, df), step)

    def extend(self, name: str, draft: Version, step: WriteStep | None = None) -> None:
        """Commit a draft as an append. Table properties are dropped, as they would be stale."""
        current = self.version(name)
        self.publish(name, draft, keep=current.folders, step=step, after=current)

    def refresh(
        self, name: str, fingerprint: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read a derived table, rebuilding it first if its input ``fingerprint`` has changed."""
        if self.version(name).properties.get("made_from") == fingerprint:
            return self.read(name)
        return self.replace(name, build(), properties={"made_from": fingerprint})

    def file_sizes(self, name: str, entries: Iterable[str]) -> dict[str, int]:
        """Return data file sizes for the given manifest entries, keyed by table-relative path."""
        return {
            entry if entry.endswith(file) else f"{entry}/{file}": size
            for entry in entries
            for file, size in self._files.data_files(
                f"{self.root}/{name}/{entry}"
            ).items()
        }

    def all_but(self, name: str, version: Version, files: Collection[str]) -> list[str]:
        """Return the manifest entries to ``keep`` when the given files are rewritten."""
        rewritten = set(files)
        affected = {file.rpartition("/")[0] for file in files}
        unexpanded = [entry for entry in version.folders if entry not in affected]
        expanded = self.file_sizes(
            name, (entry for entry in version.folders if entry in affected)
        )
        return [entry for entry in (*unexpanded, *expanded) if entry not in rewritten]

    def unused_folders(self, name: str) -> list[str]:
        """List folders not referenced by the current version, for a retention policy to expire."""
        used = {folder.partition("/")[0] for folder in self.version(name).folders} | {
            "_versions"
        }
        path = f"{self.root}/{name}"
        return [
            f"{path}/{folder}"
            for folder in self._files.subfolders(path)
            if folder not in used
        ]

    def _version_file(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/_versions/{number:010d}.json"


def new_write_folder() -> str:
    """Return a unique folder name, in ``key=value`` form so Spark can read several as one table."""
    return f"write_id={uuid4()}"


def partition_of(entry: str) -> str:
    """Return a manifest entry's partition value, or an empty string for an unpartitioned table."""
    return entry.partition("/")[2].partition("/")[0].partition("=")[2]


def stored_file_entry() -> Column:
    """Return each row's source file path relative to the table, as used in manifest entries."""
    return regexp_extract("_metadata.file_path", ".*/(write_id=.*)", 1)
