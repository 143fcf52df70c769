"""Shared storage for checkpoints, job state and outputs without an explicit path."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Marks an input as a table or view name rather than a path.
TABLE_PREFIX = "table:"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. If unset, only local mode falls back to a temp dir."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder on storage that all executors share"
            )
        root = tempfile.mkdtemp(prefix="panelcast-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def generate_run_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_shared_root(spark)}/panelcast/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it can be reused and survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block. Unlike `materialize`, this leaves no files, so it suits streaming."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Folder:
    """A path on any Hadoop-compatible file system, with empty marker files to track progress."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._location)

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if it is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def holds(self, other: "Folder") -> bool:
        """Return whether `other` is this path or one of its descendants."""
        base_path, other_path = (
            folder._files.makeQualified(folder._location).toString()
            for folder in (self, other)
        )
        return f"{other_path}/".startswith(f"{base_path}/")

    def subfolders(self) -> list["Folder"]:
        """Return the immediate subfolders, sorted by name."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return [
            self / name
            for name in sorted(
                entry.getPath().getName() for entry in entries if entry.isDirectory()
            )
        ]

    def first_data_file(self) -> str | None:
        """Return the name of the first file found at or under this path that Spark would read, if any."""
        entries = self._files.listFiles(self._location, True) if self.exists() else None
        while entries is not None and entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def mark(self, marker: str) -> None:
        """Create an empty marker file to record this folder's state."""
        self._files.create((self / f"_{marker}")._location, True).close()

    def is_marked(self, marker: str) -> bool:
        """Return whether the marker file exists."""
        return (self / f"_{marker}").exists()


class ScratchFolder(Folder):
    """A uniquely named temporary folder under `parent`. This is the only kind of folder the package deletes."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._files.delete(self._location, True)


def require_disjoint_paths(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str | None]
) -> None:
    """Raise ValueError if overwriting one of a job's outputs would also delete an input or another output."""
    inputs = [path for path in inputs if not str(path).startswith(TABLE_PREFIX)]
    outputs = [output for output in outputs if output is not None]
    for index, output in enumerate(outputs):
        for kind, other_paths in (
            ("input", inputs),
            ("output", outputs[:index] + outputs[index + 1 :]),
        ):
            for other_path in other_paths:
                if Folder(spark, output).holds(Folder(spark, other_path)):
                    raise ValueError(
                        f"Writing to {output} would replace the {kind} {other_path}"
                    )
