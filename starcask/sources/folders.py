"""Folder operations on Hadoop-compatible file systems, and scratch space shared by the cluster."""

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.errors import LoadError

# Writer options for large tables. Parquet v2 delta-encodes integers that are not
# dictionary-encoded, which suits surrogate keys and invoice numbers.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#billing_id": "false",
    "parquet.enable.dictionary#invoice_id": "false",
}


class Folder:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers don't offer."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(location)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def location(self) -> str:
        """The folder's fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> bool:
        """Create a small text file atomically. Return False if the name already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.holds(name) and self._files.rename(temp_path, self._child(name))

    def add_temporary_folder(self) -> str:
        """Create a subfolder that is deleted on application exit, and return its path."""
        folder = self._child(f"starcask-{uuid.uuid4().hex}")
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)
        return folder.toString()

    def _child(self, name: str):
        return self._to_path(self._path, name)


def hash_file_listing(spark: SparkSession, folder: str, names: Iterable[str]) -> int:
    """Hash the path, size and modification time of every file under the named folder entries."""
    existing_paths = [
        f"{folder}/{name}" for name in names if Folder(spark, folder).holds(name)
    ]
    if not existing_paths:
        return 0
    files = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    return (
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
        or 0
    )


def new_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise LoadError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="starcask-"))
        checkpoint_dir = context.getCheckpointDir()
    return Folder(spark, checkpoint_dir).add_temporary_folder()


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once.

    The copy survives executor loss, truncates the lineage and gives the optimizer accurate size
    statistics. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    location = f"{new_scratch_folder(spark)}/rows"
    df.write.options(**options).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
