"""Distributed listing, reading and writing of directory trees with many small files.

Spark's built-in readers and writers track every file on the driver and commit files one at a time.
Functions that run in tasks are nested so that they are pickled by value: executors only need ``pyarrow``.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from crawlgauge.operators.frames import create_small_df, union_all
from crawlgauge.sources.files import FileSystem
from crawlgauge.sources.scratch import Scratch

# Up to this many files, Spark's built-in I/O finishes faster than Python workers can start.
FILE_COUNT_THRESHOLD = 200

FILES_PER_TASK = 5_000
BYTES_PER_BATCH = 4 << 20

# File names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(
    r"(?!_metadata|_common_metadata)(\..*|_[^=]*|.*\._COPYING_)", re.DOTALL
)

# On a local disk, Hadoop writes a hidden sidecar for each file, with one CRC-32 per chunk of this size.
_BYTES_PER_CHECKSUM = 512

Batches = Iterator[pa.RecordBatch]


class FileTree:
    """A directory that executors can access directly. A file's ``name`` is its path relative to the root."""

    def __init__(self, spark: SparkSession, filesystem: fs.FileSystem, root: str):
        self._spark = spark
        self._system = filesystem
        self._root = root.rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> FileTree | None:
        """Return the tree for an existing directory, or None if PyArrow cannot access it."""
        try:
            filesystem, root = fs.FileSystem.from_uri(
                FileSystem(spark, folder).uri(folder)
            )
            is_directory = filesystem.get_file_info(root).type == fs.FileType.Directory
        except (OSError, pa.ArrowException):
            return None
        return cls(spark, filesystem, root) if is_directory else None

    def is_large(self) -> bool:
        """Return whether the file count exceeds ``FILE_COUNT_THRESHOLD``. Listing stops as soon as it does."""

        def walk(folder: str) -> Iterator[fs.FileInfo]:
            for child in self._system.get_file_info(fs.FileSelector(folder)):
                if not _HIDDEN_FILE_PATTERN.fullmatch(child.base_name):
                    yield from (
                        walk(child.path)
                        if child.type == fs.FileType.Directory
                        else [child]
                    )

        return (
            next(islice(walk(self._root), FILE_COUNT_THRESHOLD, None), None) is not None
        )

    def names(self) -> DataFrame:
        """Return the ``name`` of every non-hidden file. Directories at each depth are listed in parallel."""
        filesystem, root = self._system, self._root

        def list_children(batches: Batches) -> Batches:
            for folder in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                children = filesystem.get_file_info(
                    fs.FileSelector(posixpath.join(root, folder))
                )
                if visible := [
                    child
                    for child in children
                    if not _HIDDEN_FILE_PATTERN.fullmatch(child.base_name)
                ]:
                    names = [
                        posixpath.join(folder, child.base_name) for child in visible
                    ]
                    folder_flags = [
                        child.type == fs.FileType.Directory for child in visible
                    ]
                    yield pa.record_batch({"name": names, "is_folder": folder_flags})

        scratch, level_dfs = Scratch(self._spark), []
        folders_df = create_small_df(self._spark, [("",)], "name string").coalesce(1)
        while True:
            level_dfs.append(
                scratch.keep(
                    folders_df.mapInArrow(
                        list_children, "name string, is_folder boolean"
                    ),
                    "listing",
                )
            )
            folders_df = level_dfs[-1].where("is_folder")
            if folders_df.isEmpty():
                return union_all(level_dfs).where("NOT is_folder").select("name")
            folders_df = folders_df.repartition(
                self._spark.sparkContext.defaultParallelism
            )

    def read(self, tolerate_damage: bool = False) -> DataFrame:
        """Read each file as ``name`` and ``content``. With ``tolerate_damage``, unreadable files have empty content."""
        filesystem, root = self._system, self._root

        def read_file(name: str) -> bytes:
            try:
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    return file.read()
            except OSError:
                if tolerate_damage:
                    return b""
                raise

        def read_files(batches: Batches) -> Batches:
            records, batch_bytes = [], 0
            for name in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                records.append({"name": name, "content": read_file(name)})
                batch_bytes += len(records[-1]["content"])
                if batch_bytes >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records)
                    records, batch_bytes = [], 0
            if records:
                yield pa.RecordBatch.from_pylist(records)

        names_df = self.names()
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            names_df.count() // FILES_PER_TASK,
        )
        files_df = names_df.repartition(num_partitions).mapInArrow(
            read_files, "name string, content binary"
        )
        return files_df.selectExpr("name", "string(content) AS content")

    def write(self, lines_df: DataFrame, staging_dir: str) -> DataFrame:
        """Write each row's ``text`` as a line of the file ``name``. Each file's rows must be contiguous and ordered.

        Files are written to ``staging_dir`` inside this tree and renamed when complete, so tasks are safe to
        retry. Nothing is written until the result is evaluated. It lists the ``draft`` and ``name`` paths of files
        that still need renaming, because the file system did not let a task rename over an existing file.
        """
        filesystem, root = self._system, self._root

        def update_checksum(temp_path: str, target_path: str) -> None:
            """Rewrite any existing local checksum file, since Spark refuses to read a file with a stale checksum."""
            checksum_path = "{}/.{}.crc".format(*posixpath.split(target_path))
            if (
                isinstance(filesystem, fs.LocalFileSystem)
                and filesystem.get_file_info(checksum_path).is_file
            ):
                with filesystem.open_input_file(
                    target_path
                ) as file, filesystem.open_output_stream(
                    f"{temp_path}.crc"
                ) as crc_file:
                    crc_file.write(b"crc\0" + _BYTES_PER_CHECKSUM.to_bytes(4))
                    while chunk := file.read(_BYTES_PER_CHECKSUM):
                        crc_file.write(crc32(chunk).to_bytes(4))
                filesystem.move(f"{temp_path}.crc", checksum_path)

        def try_commit(temp_path: str, target_path: str) -> bool:
            try:
                filesystem.move(temp_path, target_path)
            except OSError:
                return False
            update_checksum(temp_path, target_path)
            return True

        def write_files(batches: Batches) -> Batches:
            task_dir = f"{staging_dir}/{uuid4().hex}"
            created_dirs = set()
            rows = (
                row
                for batch in batches
                for row in zip(batch["name"].to_pylist(), batch["text"].to_pylist())
            )
            for file_index, (name, file_rows) in enumerate(
                groupby(rows, itemgetter(0))
            ):
                for folder in {task_dir, posixpath.dirname(name)} - created_dirs:
                    filesystem.create_dir(f"{root}/{folder}")
                    created_dirs.add(folder)
                temp_name = f"{task_dir}/{file_index}"
                with filesystem.open_output_stream(
                    f"{root}/{temp_name}", compression=None, buffer_size=1 << 16
                ) as file:
                    file.writelines(map(itemgetter(1), file_rows))
                if not try_commit(f"{root}/{temp_name}", f"{root}/{name}"):
                    yield pa.record_batch({"draft": [temp_name], "name": [name]})

        encoded_df = lines_df.selectExpr(
            "name", r"CAST(text || '\n' AS binary) AS text"
        )
        return encoded_df.mapInArrow(write_files, "draft string, name string")
