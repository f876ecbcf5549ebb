"""Records of large CSV files, read in parts by many tasks.

A line break inside a quoted field doesn't end a record, so a part of a file
can only be read once it is known whether it begins inside such a field. Each
part is therefore first asked how it would end in both cases; from these
answers follows how each part really begins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART_BYTES = 64 * 1024 ** 2

# Complete fields, then one whose closing quote is missing. Quotes inside an
# unquoted field are plain text, as they are to Spark's CSV parser.
_LEFT_OPEN = re.compile(r'(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]|"")*+')


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at ``path``; no content is read."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def ends_inside(line: str, inside: bool) -> bool:
    """True if a quoted field is open at the end of ``line``, given whether one is at its start."""
    if '"' not in line:
        return inside
    return _LEFT_OPEN.fullmatch('"' + line if inside else line) is not None


def _lines(spark: SparkSession, path: str, part_bytes: int) -> RDD:
    """(offset in its file, line); each partition is one part of one file, in the order of the files."""
    size, folder = str(part_bytes), path.replace("\\", "\\\\").replace(",", "\\,")
    return spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text", conf={
            "mapreduce.input.fileinputformat.inputdir": folder,
            "mapreduce.input.fileinputformat.input.dir.recursive": "true",
            "mapreduce.input.fileinputformat.split.minsize": size,
            "mapreduce.input.fileinputformat.split.maxsize": size,
            "textinputformat.record.delimiter": "\n"})


def _ends(part: int, lines: Iterable[tuple[int, str]]) -> Iterator[tuple]:
    """The header's line end if the part begins a file, how it ends in both cases, and if an open field closes in it."""
    header, outside, inside, closes = None, False, True, False
    for offset, line in lines:
        if offset == 0:
            header = "mixed" if "\r" in line[:-1] else "\r" if line.endswith("\r") else ""
        if '"' in line:
            outside, inside = ends_inside(line, outside), ends_inside(line, inside)
            closes = closes or not inside
    yield part, header, outside, inside, closes


def split_records(spark: SparkSession, path: str, part_bytes: int = PART_BYTES) -> RDD | None:
    """Every record of the CSV files at ``path`` but their headers, each as one string.

    Where lines end in a carriage return and a line feed, only the line feed is
    kept inside fields, as Spark's CSV reader does.
    None if the files can't be read in parts: their lines end in different ways
    or in a lone carriage return, or a field is longer than a part.
    """
    lines = _lines(spark, path, part_bytes)
    inside, begin_inside, line_ends = False, set(), set()
    for part, header, if_outside, if_inside, closes in sorted(lines.mapPartitionsWithIndex(_ends).collect(), key=lambda p: p[0]):
        if header is not None:
            inside = False
            line_ends.add(header)
        if inside:
            begin_inside.add(part)
            if not closes:
                return None
        inside = if_inside if inside else if_outside
    if len(line_ends) > 1 or "mixed" in line_ends:
        return None
    line_end = "".join(line_ends)

    def rest(part: int, lines: Iterable[tuple[int, str]]) -> Iterator[tuple[int, str]]:
        """The end of the record that the part before began."""
        if part in begin_inside:
            found = []
            for _, line in lines:
                found.append(line.removesuffix(line_end))
                if not ends_inside(line, True):
                    break
            yield part, "\n".join(found)

    # At most the end of one record a part.
    rests = dict(lines.mapPartitionsWithIndex(rest).collect()) if begin_inside else {}

    def records(part: int, lines: Iterable[tuple[int, str]]) -> Iterator[str]:
        inside = skipped = part in rests
        record, header = [], False
        for offset, line in lines:
            inside = ends_inside(line, inside)
            if skipped:
                skipped = inside
                continue
            record.append(line.removesuffix(line_end))
            header = header or offset == 0
            if not inside:
                if not header:
                    yield "\n".join(record)
                record, header = [], False
        if record and not header:
            yield "\n".join([*record, *([rests[part + 1]] if part + 1 in rests else [])])

    return lines.mapPartitionsWithIndex(records)
