"""Versioned storage for groups of Parquet datasets that are published atomically.

Each publish writes its datasets to a new folder, then commits a small manifest that references them. Readers only
follow manifests, so they never see a partial version, and failed writes affect neither readers nor retries. Only the
single manifest file is renamed, so object stores are supported too. Nothing is overwritten or deleted.
The manifest also records each dataset's size, so a dataset with missing files is rejected instead of partially read.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from edgeloom.runtime.storage import (
    list_child_names,
    resolve_hadoop_path,
    qualify_path,
    scratch_path,
)

MANIFEST_NAME_PATTERN = re.compile(r"version-(\d+)\.json")
DATA_PREFIX = "data-"


class BucketSpec(NamedTuple):
    """Hash bucketing by ``column`` into ``count`` sorted files, so joins and aggregations on it avoid a shuffle."""

    column: str
    count: int


class VersionedStore:
    """A versioned store for one ``kind`` of artifact. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, location: str, kind: str):
        self._spark = spark
        self._location = location
        self._kind = kind

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        matches = map(
            MANIFEST_NAME_PATTERN.fullmatch,
            list_child_names(self._spark, self._location),
        )
        return sorted(int(match[1]) for match in matches if match)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        buckets: Mapping[str, BucketSpec] | None = None,
    ) -> int:
        """Write ``tables`` as the next version and return its number. Versions start at 1."""
        version, buckets = max(self.versions(), default=0) + 1, buckets or {}
        if version > 1:
            # Reading the previous manifest raises if the location holds a different kind of artifact.
            self._manifest(version - 1)
        folder = f"{DATA_PREFIX}{uuid.uuid4().hex}"
        sizes = {}
        for name, df in tables.items():
            path = f"{self._location}/{folder}/{name}"
            _write(df, path, buckets.get(name))
            sizes[name] = _scan_size_bytes(_read(self._spark, path, df.schema, None))
        table_specs = {
            name: [df.schema.jsonValue(), buckets.get(name)]
            for name, df in tables.items()
        }
        self._commit(
            {
                "kind": self._kind,
                "folder": folder,
                "tables": table_specs,
                "bytes": sizes,
            },
            version,
        )
        return version

    def load(self, version: int | None = None) -> dict[str, DataFrame]:
        """Load the tables of a version (default: latest), keyed by name. Raise ``OSError`` on a size mismatch."""
        manifest = self._manifest(
            max(self.versions(), default=1) if version is None else version
        )
        tables = {}
        for name, (schema, buckets) in manifest["tables"].items():
            path = f"{self._location}/{manifest['folder']}/{name}"
            tables[name] = _read(
                self._spark,
                path,
                StructType.fromJson(schema),
                buckets and BucketSpec(*buckets),
            )
            actual_size = _scan_size_bytes(tables[name])
            expected_size = manifest.get("bytes", {}).get(name)
            if expected_size not in (None, actual_size):
                raise OSError(
                    f"{path} is damaged: it has {actual_size} bytes, but {expected_size} were published"
                )
        return tables

    def abandoned_paths(self) -> list[str]:
        """Return orphaned data folders. A retention job may delete them, but only while no writer is active."""
        referenced = {self._manifest(version)["folder"] for version in self.versions()}
        names = list_child_names(self._spark, self._location)
        return [
            f"{self._location}/{name}"
            for name in names
            if name.startswith(DATA_PREFIX) and name not in referenced
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self._location}/version-{version:06d}.json"

    def _manifest(self, version: int) -> dict:
        file_system, path = resolve_hadoop_path(
            self._spark, self._manifest_path(version)
        )
        if not file_system.exists(path):
            raise FileNotFoundError(
                f"{self._location} holds no complete version {version} of a {self._kind}"
            )
        with closing(file_system.open(path)) as stream:
            manifest = json.loads(bytes(stream.readAllBytes()))
        if manifest["kind"] != self._kind:
            raise ValueError(
                f"{self._location} holds a {manifest['kind']}, not a {self._kind}"
            )
        return manifest

    def _commit(self, manifest: dict, version: int) -> None:
        file_system, staged = resolve_hadoop_path(
            self._spark, scratch_path(self._spark, "_manifest", self._location)
        )
        with closing(file_system.create(staged, False)) as stream:
            stream.write(json.dumps(manifest).encode())
        _, target = resolve_hadoop_path(self._spark, self._manifest_path(version))
        if file_system.exists(target) or not file_system.rename(staged, target):
            raise FileExistsError(
                f"Another job has published version {version} of {self._location} meanwhile"
            )


@dataclass(frozen=True)
class StoredIndex:
    """Base class for indexes whose fields are all DataFrames. Each save to a location creates a new version."""

    KIND: ClassVar[str]

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Self:
        """Load the index from ``location``, defaulting to the latest version."""
        return cls(**VersionedStore(spark, location, cls.KIND).load(version))

    def save(self, location: str) -> Self:
        """Publish the tables and return the index reloaded from storage."""
        spark = next(iter(vars(self).values())).sparkSession
        return self.load(
            spark,
            location,
            VersionedStore(spark, location, self.KIND).publish(vars(self)),
        )


def _write(rows: DataFrame, path: str, buckets: BucketSpec | None) -> None:
    if not buckets:
        rows.write.parquet(path)
        return
    writer = rows.repartition(buckets.count, buckets.column).write.bucketBy(
        buckets.count, buckets.column
    )
    with _temporary_external_table(rows.sparkSession) as name:
        writer.sortBy(buckets.column).saveAsTable(
            name, "parquet", path=qualify_path(rows.sparkSession, path)
        )


def _read(
    spark: SparkSession, path: str, schema: StructType, buckets: BucketSpec | None
) -> DataFrame:
    if not buckets:
        return spark.read.schema(schema).parquet(path)
    bucketing = f"CLUSTERED BY (`{buckets.column}`) SORTED BY (`{buckets.column}`) INTO {buckets.count} BUCKETS"
    escaped = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_external_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {bucketing} LOCATION '{escaped}'"
        )
        return spark.table(name)


def _scan_size_bytes(df: DataFrame) -> int:
    """Return the total size of only the files a scan will read, using Spark's existing file index."""
    return (
        df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .location()
        .sizeInBytes()
    )


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files in place.

    Spark only supports bucketing through catalog tables.
    """
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
