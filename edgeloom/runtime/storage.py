"""Path utilities for storage shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
import warnings
from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which ``checkpoint()`` also uses.

    A single-machine session without the setting gets a temporary folder that lasts until
    Python exits. A cluster must name one, because a local disk is lost with its machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        qualified_dir = qualify_path(spark, configured_dir)
        if qualified_dir.startswith("file:") and not sc.master.startswith("local"):
            warnings.warn(
                f"{CHECKPOINT_SETTING} is the local path {configured_dir}; every executor must mount it",
                stacklevel=1,
            )
        if current_dir is None or not current_dir.startswith(qualified_dir + "/"):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="edgeloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Return a unique path under ``parent_dir``, which defaults to the shared checkpoint directory."""
    return f"{parent_dir or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent. Raises ``ValueError`` if the scheme is unsupported."""
    scheme, _, rest = hadoop_uri.partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"Python workers cannot open {scheme}: paths by themselves; pass a PyArrow file system"
        )
    return f"{ARROW_SCHEMES[scheme]}:{rest}"


class WorkerFolder:
    """A directory on shared storage that Python workers access directly.

    The URI scheme is validated on the driver, before any task starts. For other storage, or to override
    the workers' credentials, pass a PyArrow ``file_system``; it receives paths without the scheme.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_system: FileSystem | None = None
    ):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(
            path if urlsplit(path).scheme else qualify_path(spark, path)
        )
        uri = hadoop_path.toUri().toASCIIString()
        self._uri = uri if file_system else to_arrow_uri(uri)
        self._file_system = file_system

    def open(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and the directory's path within it."""
        if self._file_system is None:
            return FileSystem.from_uri(self._uri)
        parsed_uri = urlsplit(self._uri)
        return self._file_system, unquote(parsed_uri.netloc + parsed_uri.path)


def make_new_folder(spark: SparkSession, path: str) -> None:
    """Create a directory. Raises ``FileExistsError`` if the path already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
