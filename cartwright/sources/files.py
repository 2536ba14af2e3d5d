"""Basic file operations for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def subfolders(self, folder: str) -> list[str]:
        statuses = self._system.listStatus(self._path(folder))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def is_file(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isFile()

    def data_files(self, folder: str) -> dict[str, int]:
        """Return file sizes by name, excluding the hidden and metadata files that Spark skips."""
        statuses = self._system.listStatus(self._path(folder))
        sizes = {status.getPath().getName(): status.getLen() for status in statuses}
        return {
            name: size for name, size in sorted(sizes.items()) if name[0] not in "._"
        }

    def digest(self, path: str, cutoff_ms: int | None = None) -> tuple[str, int]:
        """Return a metadata fingerprint of a file or folder and its latest modification time.

        Times are in milliseconds. For a folder, files modified after ``cutoff_ms`` are excluded.
        """
        status = self._system.getFileStatus(self._path(path))
        if status.isFile():
            mtime = status.getModificationTime()
            return (
                f"{self.qualified(path)} bytes={status.getLen()} modified={mtime}",
                mtime,
            )
        # The binaryFile source only lists files unless the content column is selected.
        files_df = self._spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        files_df = files_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS time"
        )
        if cutoff_ms is not None:
            files_df = files_df.filter(f"time <= {cutoff_ms}")
        digest, latest_mtime = files_df.selectExpr(
            "bit_xor(xxhash64(*))", "max(time)"
        ).first()
        return f"{self.qualified(path)} digest={digest}", latest_mtime or 0

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file by writing to a temporary path and renaming it, to avoid partial reads."""
        temp_path = self._path(f"{path}.{uuid4().hex}.tmp")
        final_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"another writer has already created {path}")
