"""Tailing growing log files as a stream (a Python streaming data source).

Spark's file source reads each file once and ignores appends, so this source
tracks a byte position per file. An offset is ``{path: position}``; each
micro-batch reads, per file, the bytes from the saved position up to the last
complete line, in ranges that tasks share; a task reads many small ones. A partial last line stays in the
file until its newline arrives, or until a run asks to flush it at the end of
input. A file that shrank below its saved position is read again from 0.

The folder is a path or URI on storage that every executor can read. Listing
and the search for the last newline run on the Spark driver and touch only
names, sizes and the final bytes of files that grew.
"""

from __future__ import annotations

import json
import re

import pyarrow.fs as pafs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sluice.sources import ranges
from sluice.sources.ranges import OPEN_BYTES, RANGE_BYTES, file_system, range_lines

TAIL_SCHEMA = "source_path string, byte_offset bigint, line binary, line_bytes bigint"
_SCAN = 64 * 1024


def _last_line_end(fs: pafs.FileSystem, path: str, size: int) -> int:
    """Position just after the last '\\n' in the file, or 0."""
    with fs.open_input_file(path) as f:
        end = size
        while end > 0:
            start = max(0, end - _SCAN)
            i = f.read_at(end - start, start).rfind(b"\n")
            if i >= 0:
                return start + i + 1
            end = start
    return 0


class FileRange(InputPartition):
    """Lines that begin in ``[start, end)``, of a file read from ``first`` to ``stop``.

    ``others`` are further ranges that the same task reads after this one.
    """

    def __init__(self, path: str, name: str, start: int, end: int, first: int, stop: int):
        self.path, self.name, self.start, self.end, self.first, self.stop = path, name, start, end, first, stop
        self.others: list[FileRange] = []


class TailReader(DataSourceStreamReader):
    """Options: ``path``, ``nameRegex``, ``flushPartial``, ``relativePaths``, ``rangeBytes``, ``positionsFile``.

    A flush passes on a last line without its end, so the next run may find a
    smaller offset than the one saved. ``positionsFile`` keeps how far the
    latest batch really got, so that no later run passes on these bytes again.
    """

    def __init__(self, options: dict):
        self.root = options["path"]
        self.name_regex = re.compile(options.get("nameRegex", ".*"))
        self.flush = options.get("flushPartial", "false").lower() == "true"
        self.relative = options.get("relativePaths", "false").lower() == "true"
        self.range_bytes = int(options.get("rangeBytes", RANGE_BYTES))
        self.positions_file = options.get("positionsFile")
        self.latest: dict = {}
        self.line_ends: dict[str, tuple[int, int]] = {}

    def _name(self, full: str) -> str:
        if not self.relative:
            return full
        return "/" + full[len(file_system(self.root)[1].rstrip("/")) :].lstrip("/")

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        fs, root = file_system(self.root)
        out = {}
        for info in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
            if not info.is_file or not self.name_regex.search(info.base_name):
                continue
            size, end = self.line_ends.get(info.path, (-1, 0))
            if size != info.size:
                end = info.size if self.flush else _last_line_end(fs, info.path, info.size)
                self.line_ends[info.path] = (info.size, end)
            out[info.path] = end
        return out

    def _latest_batch(self) -> dict:
        """Offsets and true positions of the latest planned batch, empty if unknown."""
        if self.positions_file and not self.latest:
            fs, path = file_system(self.positions_file)
            if fs.get_file_info(path).is_file:
                with fs.open_input_stream(path) as f:
                    try:
                        self.latest = json.loads(f.read())
                    except ValueError:  # cut short by a crash; the batch it described is planned again
                        pass
        return self.latest

    def _save_batch(self, latest: dict) -> None:
        self.latest = latest
        if self.positions_file:
            fs, path = file_system(self.positions_file)
            with fs.open_output_stream(path) as f:
                f.write(json.dumps(latest).encode())

    def partitions(self, start: dict, end: dict):
        latest = self._latest_batch()
        if latest.get("end") == end:  # the same batch again
            begins = latest["from"]
        else:
            begins = latest["to"] if latest.get("end") == start else start
        fs, _ = file_system(self.root)
        parts, work, origin, reached = [], 0, {}, {}
        for full, stop in sorted(end.items()):
            begin = begins.get(full, 0)
            if stop < begin and fs.get_file_info(full).size < begin:
                begin = 0  # the file shrank below the saved position
            origin[full], reached[full] = begin, max(begin, stop)
            for at in range(begin, stop, self.range_bytes):
                part = FileRange(full, self._name(full), at, min(at + self.range_bytes, stop), begin, stop)
                cost = part.end - part.start + OPEN_BYTES
                if parts and work + cost <= self.range_bytes:
                    parts[-1].others.append(part)
                    work += cost
                else:
                    parts.append(part)
                    work = cost
        self._save_batch({"end": end, "from": origin, "to": reached})
        return parts

    def read(self, partition: FileRange):
        fs, _ = file_system(self.root)
        for part in (partition, *partition.others):
            with fs.open_input_file(part.path) as f:
                for at, piece in range_lines(f, part.start, part.end, part.first, part.stop):
                    line = piece[:-2] if piece.endswith(b"\r\n") else piece.removesuffix(b"\n")
                    yield (part.name, at, line, len(piece))

    def commit(self, end: dict) -> None:
        pass


class TailSource(DataSource):
    """``spark.readStream.format("tail_lines").option("path", folder)``."""

    @classmethod
    def name(cls) -> str:
        return "tail_lines"

    def schema(self) -> str:
        return TAIL_SCHEMA

    def streamReader(self, schema):
        return TailReader(self.options)


def register(spark) -> None:
    """Register the source; its classes travel by value, since the process that
    plans Python streaming sources does not see packages added with addPyFile."""
    import sys

    from pyspark import cloudpickle

    for module in (sys.modules[__name__], ranges):
        cloudpickle.register_pickle_by_value(module)
    spark.dataSource.register(TailSource)
