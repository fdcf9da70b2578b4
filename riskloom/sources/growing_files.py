"""A streaming source of lines from text files that grow and are rotated.

Spark's file stream takes each file once. This source remembers how many bytes
of each file it has delivered and reads only what was appended since. A file
is known by its number in the file system, so it goes on under a new name when
a log is rotated by renaming. The folder must be mounted at the same path on
the driver and all executors, as log folders of hosts are.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass
from typing import BinaryIO, Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

_STEP = 1 << 16


@dataclass
class Appended(InputPartition):
    """The lines of a file that end from byte ``start`` up to before ``end``."""

    file: str
    path: str
    start: int
    end: int


def files_below(folder: str) -> dict[str, os.DirEntry]:
    """The files under ``folder`` by their numbers in the file system."""
    found, folders = {}, [folder]
    while folders:
        with os.scandir(folders.pop()) as entries:
            for entry in entries:
                if entry.is_dir():
                    folders.append(entry.path)
                elif entry.is_file():
                    found[_number(entry.stat())] = entry
    return found


def _number(stat: os.stat_result) -> str:
    return f"{stat.st_dev}-{stat.st_ino}"


def line_start(file: BinaryIO, position: int) -> int:
    """Where the line begins that byte ``position`` belongs to."""
    while position > 0:
        first = max(0, position - _STEP)
        file.seek(first)
        at = file.read(position - first).rfind(b"\n")
        if at >= 0:
            return first + at + 1
        position = first
    return 0


def lines_ending(file: BinaryIO, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Each line whose line feed is one of the bytes start..end-1, with its first byte."""
    position = line_start(file, start)
    file.seek(position)
    while position < end:
        line = file.readline()
        if not line.endswith(b"\n") or position + len(line) > end:
            return
        yield position, line[:-1]
        position += len(line)


class GrowingFilesReader(DataSourceStreamReader):
    """Offsets are the size of each file. A line counts to the batch in which its line
    feed was written, so one that is still being written waits."""

    def __init__(self, folder: str, block_bytes: int):
        self.folder, self.block_bytes = folder, block_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {number: entry.stat().st_size for number, entry in files_below(self.folder).items()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        entries, out = files_below(self.folder), []
        for number, size in end.items():
            done = start.get(number, 0)
            done = 0 if done > size else done       # another file that was given the number of a deleted one
            if number in entries:
                out += [Appended(number, entries[number].path, at, min(size, at + self.block_bytes))
                        for at in range(done, size, self.block_bytes)]
        return out

    def read(self, partition: Appended) -> Iterator[tuple]:
        path = partition.path
        if not os.path.exists(path) or _number(os.stat(path)) != partition.file:        # renamed since
            entry = files_below(self.folder).get(partition.file)
            if entry is None:
                return
            path = entry.path
        with open(path, "rb") as file:
            # File numbers are used again, first lines with their times hardly ever.
            name = f"{partition.file}-{zlib.crc32(file.readline(_STEP)):08x}"
            for position, line in lines_ending(file, partition.start, partition.end):
                yield name, partition.path, position, line.decode("utf-8", "replace")


class GrowingFiles(DataSource):
    """``spark.readStream.format("growing_files").option("path", folder)``: every finished line of the files
    below ``path`` once. ``file`` stays the same when a file is renamed, ``path`` is its name when the line was
    read, ``position`` the line's first byte. ``blockBytes`` bounds what one task reads of a file.

    Files may only grow; a deleted file's unread lines are lost.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "file string, path string, position long, value string"

    def streamReader(self, schema) -> GrowingFilesReader:
        return GrowingFilesReader(self.options["path"], int(self.options.get("blockBytes", 64 << 20)))
