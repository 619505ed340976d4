"""Shared storage, accessible to all executors, for intermediate tables and atomically published outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from formloom.errors import RegistryError

EARLIER, STAGING = "_earlier", "_staging"


@dataclass(frozen=True)
class Folder:
    """A folder on any file system that Spark can write to."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system().makeQualified(self._hadoop_path()).toUri().toString()

    @property
    def local_path(self) -> str | None:
        """The absolute local path, or None if this is not on the local file system."""
        uri = self._file_system().makeQualified(self._hadoop_path()).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    @property
    def size(self) -> int:
        """The size in bytes of the file at this path."""
        return self._file_system().getFileStatus(self._hadoop_path()).getLen()

    @property
    def modified(self) -> int:
        """The last modification time, in milliseconds since the Unix epoch."""
        return (
            self._file_system().getFileStatus(self._hadoop_path()).getModificationTime()
        )

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def children(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system().listStatus(self._hadoop_path())
        )

    def files(self) -> Iterator[str]:
        """Recursively yield the paths of all files under this folder, or nothing if it does not exist."""
        if self.exists():
            listing = self._file_system().listFiles(self._hadoop_path(), True)
            while listing.hasNext():
                yield listing.next().getPath().toString()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file at this path, failing if one already exists."""
        with closing(self._file_system().create(self._hadoop_path(), False)) as file:
            file.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_bytes(self, limit: int) -> bytes:
        with closing(self._file_system().open(self._hadoop_path())) as file:
            return bytes(file.readNBytes(limit))

    def read_text(self) -> str:
        with closing(self._file_system().open(self._hadoop_path())) as file:
            return bytes(file.readAllBytes()).decode()

    @contextmanager
    def publish(self, name: str, *, replace: bool = True) -> Iterator[Folder]:
        """Yield a staging folder and commit it as the child ``name`` when the block succeeds.

        Readers never see partial output, and a failed run changes nothing. An existing child
        with that name is archived under ``_earlier``, or raises an error if ``replace`` is false.
        """
        staging = self / STAGING / f"{name}-{uuid.uuid4().hex}"
        yield staging
        self.move_in(staging, name, replace=replace)

    def move_in(self, staging: Folder, name: str, *, replace: bool = True) -> None:
        """Commit a fully written ``staging`` folder as the child ``name``. This is the last step of ``publish``."""
        target = self / name
        backup = self / EARLIER / f"{name}-{uuid.uuid4().hex}"
        if replace and target.exists():
            target._rename(backup)
        try:
            staging._claim(target)
        except BaseException:
            if backup.exists() and not target.exists():
                backup._rename(target)
            raise

    def gather(self, table: Folder, file_name_fn: Callable[[str], str]) -> int:
        """Move the single data file of each ``table`` partition into this folder and return the number moved.

        ``file_name_fn`` maps a partition folder name to the target file name. There can be many partitions,
        so the file system is resolved once and each move takes only a few JVM calls.
        """
        file_system = self._file_system()
        target_dir = self._hadoop_path()
        data_file_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            "part-*"
        )
        n_moved = 0
        for partition in (
            status.getPath() for status in file_system.listStatus(table._hadoop_path())
        ):
            if "=" not in (name := partition.getName()):
                continue
            files = file_system.listStatus(partition, data_file_filter)
            target = target_dir.suffix(f"/{file_name_fn(name)}")
            if (
                len(files) != 1
                or file_system.exists(target)
                or not file_system.rename(files[0].getPath(), target)
            ):
                raise RegistryError(
                    f"could not move the file of {(table / name).path} to {self.path}"
                )
            n_moved += 1
        return n_moved

    def discard(self) -> None:
        """Recursively delete this folder. Only folders created by the current run should ever be deleted."""
        self._file_system().delete(self._hadoop_path(), True)

    def discard_at_exit(self) -> None:
        """Schedule this folder for deletion when the application exits."""
        self._file_system().deleteOnExit(self._hadoop_path())

    def _claim(self, target: Folder) -> None:
        """Rename this folder to ``target``, raising an error if another run has already created it."""
        if not target.exists():
            self._rename(target)
            # If a concurrent run has just created the target, the rename silently nests this folder inside it.
            nested = target / self.name
            if not nested.exists():
                return
            nested._rename(self)
        raise RegistryError(f"{target.path} was written by another run in the meantime")

    def _rename(self, target: Folder) -> None:
        file_system = self._file_system()
        destination = target._hadoop_path()
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(self._hadoop_path(), destination):
            raise RegistryError(f"could not move {self.path} to {target.path}")

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if sc.master.partition("[")[0] != "local":
        raise RegistryError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formloom-"))
    return Folder(spark, sc.getCheckpointDir())


def allocate_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path under the shared folder."""
    return get_shared_folder(spark) / "formloom" / f"{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, path: str | None, label: str) -> Folder:
    """Return a job's output folder: ``path`` if given, otherwise a unique path under the shared folder."""
    return Folder(spark, path) if path else allocate_folder(spark, label)


def list_file_paths(files: DataFrame) -> list[str]:
    """Return the ``path`` of every file in a binary file scan, including zero-byte files, which produce no row."""
    return [unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()]


_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created inside the block, so that they don't accumulate."""
    temp_folders: list[Folder] = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            folder.discard()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, it allows
    downstream column pruning and gives Spark accurate size statistics for choosing a join strategy. The
    folder is deleted when the enclosing ``scratch_scope`` exits, or otherwise when the application exits.
    """
    spark = df.sparkSession
    folder = allocate_folder(spark, label)
    df.write.parquet(folder.path)
    if (temp_folders := _scoped_folders.get()) is not None:
        temp_folders.append(folder)
    else:
        folder.discard_at_exit()
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of the aggregate ``metric``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")), label)
    return materialized_df, observation.get["value"]
