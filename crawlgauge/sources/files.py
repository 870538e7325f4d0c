"""Path operations and small text file I/O on Spark's configured file system. Does not handle table data."""

import posixpath
import re
from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Hadoop does not allow colons in file names, so they are percent-encoded in published files.
ENCODED_COLON = "%3A"

_MAX_INDIVIDUAL_LOOKUPS = 32


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._java = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(self._settings)
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and host, as non-Hadoop libraries expect it."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def children(self, folder: str, pattern: str) -> list[str]:
        """List the paths in a folder that match a glob pattern."""
        return [
            status.getPath().toString() for status in self._glob(folder, pattern) or ()
        ]

    def present(self, folder: str, names: Sequence[str]) -> list[str]:
        """Return the names that exist in a folder. Large lookups use a single directory listing."""
        if len(names) <= _MAX_INDIVIDUAL_LOOKUPS:
            return [name for name in names if self.exists(f"{folder}/{name}")]
        if not self.exists(folder):
            return []
        existing_names = self._names_in(folder)
        return [name for name in names if name in existing_names]

    def _names_in(self, folder: str) -> set[str]:
        """List the names in a folder, fetched as one string to avoid a Py4J call per array element."""
        java = self._java.java
        hadoop = self._java.org.apache.hadoop
        paths = hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path(folder))
        )
        object_array = self._gateway.new_array(java.lang.Object, len(paths))
        java.lang.System.arraycopy(paths, 0, object_array, 0, len(paths))
        listing = hadoop.util.StringUtils.join(
            "\0", java.util.Arrays.asList(object_array)
        )
        return set(map(posixpath.basename, listing.split("\0")))

    def first_child(self, folder: str, pattern: str) -> str | None:
        """Return the first path in a folder that matches a glob pattern, or None."""
        matches = self._glob(folder, pattern)
        return matches[0].getPath().toString() if matches else None

    def has_rows(self, folder: str) -> bool:
        """Return whether any Parquet file in the folder has rows.

        Reads only footers and stops at the first non-empty file.
        """
        parquet = self._java.org.apache.parquet.hadoop
        # Skip hidden files, in-progress copies and zero-byte files, as Spark does.
        for status in self._glob(folder, "[!._]*") or ():
            if (
                status.isFile()
                and status.getLen()
                and not status.getPath().getName().endswith("._COPYING_")
            ):
                input_file = parquet.util.HadoopInputFile.fromStatus(
                    status, self._settings
                )
                with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                    if reader.getRecordCount():
                        return True
        return False

    def _glob(self, folder: str, pattern: str) -> Sequence | None:
        escaped_folder = re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", folder)
        return self._system.globStatus(self._path(f"{escaped_folder}/{pattern}"))

    def move(self, source: str, target: str) -> None:
        """Move a file to ``target`` with a single rename, overwriting any existing file."""
        source_path = self._path(source)
        target_path = self._path(target)
        folder = posixpath.dirname(target)
        if folder not in self._made:
            self._system.mkdirs(self._path(folder))
            self._made.add(folder)
        if not self._system.rename(source_path, target_path):
            self._rename_over(source_path, target_path)

    def _rename_over(self, source_path: object, target_path: object) -> None:
        """Rename via ``FileContext``, which HDFS and object stores require to overwrite the target."""
        hadoop = self._java.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(self._system.getUri(), self._settings).rename(
            source_path, target_path, options
        )

    def read_note(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.exists(path):
            return None
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, path: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_path = posixpath.join(posixpath.dirname(path), f".{uuid4().hex}")
        with closing(self._system.create(self._path(temp_path))) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_path, path)

    def remove_tree(self, path: str) -> None:
        """Delete a folder recursively. Use only on folders created by the current run."""
        self._system.delete(self._path(path), True)
