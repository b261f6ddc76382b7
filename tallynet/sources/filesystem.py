"""File utilities for any filesystem Spark is configured to use: local, HDFS or an object store."""

import hashlib
import uuid

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem API. Paths are plain strings, as passed to ``spark.read``."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI. A catalog would resolve a relative path against its warehouse directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def require(self, path: str) -> str:
        """Return ``path``, raising ``FileNotFoundError`` if it does not exist."""
        if not self.exists(path):
            raise FileNotFoundError(f"the input {path} does not exist")
        return path

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def stamp(self, path: str) -> str | None:
        """Return a fingerprint that changes when a file or folder entry is written, or ``None`` for a missing path."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        entries = (
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
            for status in fs.listStatus(hadoop_path)
        )
        return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def delete(self, path: str) -> None:
        """Recursively delete a folder. Only intended for folders this application created for internal use."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        fs, hadoop_path = self._resolve(destination)
        if fs.exists(hadoop_path):
            raise FileExistsError(destination)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {destination}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def head(self, path: str, length: int) -> bytes:
        """Read up to ``length`` bytes from the start of a file, decompressing it as Spark would."""
        fs, hadoop_path = self._resolve(path)
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )
        stream = fs.open(hadoop_path)
        try:
            if codec := codec_factory.getCodec(hadoop_path):
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
