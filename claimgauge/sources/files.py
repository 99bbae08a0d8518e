"""Small-file operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

DATA_FILE_GLOB = "part-*.parquet"


@dataclass(frozen=True)
class HadoopPath:
    """A path resolved with the session's Hadoop configuration, the same way Spark's readers resolve it."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def folders_with(self, file_name: str) -> list[str]:
        """Return the names of the subdirectories that contain ``file_name``."""
        fs, glob_path = (self / "*" / file_name)._resolve()
        return sorted(
            status.getPath().getParent().getName()
            for status in fs.globStatus(glob_path) or ()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        fs, glob_path = (self / pattern)._resolve()
        matches = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(glob_path)
        )
        if not matches:
            return []
        # Fetch all paths as a single string to avoid Py4J round trips for each array element.
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(matches)
            .mkString("\0")
        )
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :])
            for path in listing.split("\0")
        )

    def summary(self) -> tuple[int, int, int]:
        """Return the path's recursive file count, total bytes and modification time, or zeros if it is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return 0, 0, 0
        content_summary = fs.getContentSummary(path)
        return (
            content_summary.getFileCount(),
            content_summary.getLength(),
            fs.getFileStatus(path).getModificationTime(),
        )

    def state(self) -> str:
        """Return a fingerprint of the names, sizes and modification times of all files at or below the path.

        A directory's modification time does not reflect overwritten files, so Spark lists them all recursively.
        """
        fs, path = self._resolve()
        if not fs.exists(path):
            return "missing"
        status = fs.getFileStatus(path)
        if status.isFile():
            return (
                f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
            )
        files_df = self.spark.read.load(
            self.location, "binaryFile", recursiveFileLookup=True
        )
        count, digest = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{count} files {digest}"

    def move_data_files(self, target_dir: HadoopPath) -> None:
        """Move this directory's Parquet files to ``target_dir``, keeping their names. A retry moves any that remain."""
        for name in self.matching(DATA_FILE_GLOB):
            (fs, source_path), (_, target_path) = (self / name)._resolve(), (
                target_dir / name
            )._resolve()
            if not fs.rename(source_path, target_path):
                raise OSError(f"{self / name} could not be moved to {target_dir}")

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create(self) -> None:
        """Create this directory if it does not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def create_for_session(self) -> Callable[[], object]:
        """Create this directory, which must not exist, and mark it for deletion when the Spark application exits.

        Returns a cleanup callback that deletes it early.
        """
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.location)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return lambda: fs.delete(path, True) and fs.cancelDeleteOnExit(path)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
