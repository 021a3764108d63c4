"""Small-file operations on any file system accessible to Spark."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for `root`. Methods take full paths on that file system."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def modified(self, folder: str) -> dict[str, float]:
        """Return the modification time of each entry in `folder`, in epoch seconds on the file system's clock."""
        statuses = self._fs.listStatus(self._path(folder))
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def size(self, path: str) -> int:
        """Return the size of a file, or the recursive size of a folder, in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, data: bytes) -> None:
        _write(self._fs.create(self._path(path)), data)

    def replace_text(self, path: str, text: str) -> None:
        """Atomically replace a file's contents by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        target_path = self._path(path)
        # Bypass local checksums: they are stored in a sidecar file that cannot be renamed atomically with the data.
        fs = (
            self._fs.getRawFileSystem()
            if self._fs.getUri().getScheme() == "file"
            else self._fs
        )
        _write(fs.create(temp_path), text.encode())
        if not fs.rename(temp_path, target_path):
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            gateway = self._spark.sparkContext._gateway
            options = gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, target_path, options
            )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, destination: str) -> None:
        """Rename `source` to `destination`, raising `FileExistsError` if the destination exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not rename {source} to {destination}")

    def remove_file(self, path: str) -> None:
        self._fs.delete(self._path(path), False)

    def remove_folder(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder


def _write(stream: JavaObject, data: bytes) -> None:
    try:
        stream.write(data)
    finally:
        stream.close()
