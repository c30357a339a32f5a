"""CSV files with quoted line feeds, each read by many tasks.

Spark splits a text file into ranges of lines, but a line may begin inside a
quoted field.  Whether it does follows from the number of quotes before it:
in this dialect inner quotes are doubled, so a field is open exactly where
that number is odd.

1. One pass counts the quotes of every range.  Their running sum tells which
   ranges begin inside a record; that table has a row for each such range.
2. Each range then joins its lines to records on its own.
3. A record that crosses from one range to the next arrives in pieces, at most
   two from each range, and those are put together by a small shuffle.

Where no record crosses a border, the third step is left out, and where no
line has an odd number of quotes, each line is a record.  Blank lines are
skipped, and a carriage return before a record's line feed is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.session import checkpointed

QUOTE = '"'
PIECES = "file string, range long, starts boolean, record binary"


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """file, range (its first byte) and line: the lines of each range in order."""
    lines = spark.read.option("lineSep", "\n").text(path)
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range")]
    return lines.select(*place, F.col("value").alias("line"))


def quote_count(line: str) -> Column:
    """Counted in bytes, since the text need not be UTF-8."""
    return F.octet_length(line) - F.octet_length(F.replace(F.col(line), F.lit(QUOTE), F.lit("")))


def range_quotes(lines: DataFrame) -> DataFrame:
    """file, range, whether it begins and whether it ends inside a record, and
    whether all of its lines are records (plain); one row for each range."""
    counted = lines.select("file", "range", quote_count("line").alias("quotes"))
    counts = counted.groupBy("file", "range").agg(
        F.sum("quotes").alias("quotes"), F.bool_and(F.col("quotes") % 2 == 0).alias("plain")
    )
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("range"))
    inside, unfinished = (so_far - F.col("quotes")) % 2 == 1, so_far % 2 == 1
    return counts.select("file", "range", inside.alias("inside"), unfinished.alias("unfinished"), "plain")


class RangeReader:
    """Joins the lines of one range, given in order, to records."""

    def __init__(self, inside: bool, has_header: bool):
        self.inside = inside  # still in the record of an earlier range
        self.skip = int(has_header)
        self.open = inside
        self.held: list[bytes] = []

    def add(self, lines: pa.Array) -> tuple[list[bytes], pa.Array]:
        """The piece that ends an earlier range's record, if it ends here, and
        all records that begin and end here."""
        odd = pc.count_substring(lines, QUOTE).to_numpy(zero_copy_only=False)
        is_open = (np.cumsum(odd) + self.open) % 2 == 1
        cuts = np.flatnonzero(~is_open) + 1
        self.open = bool(is_open[-1])
        if not len(cuts):
            self.held += lines.to_pylist()
            return [], lines[:0]
        first = b"\n".join([*self.held, *lines[: cuts[0]].to_pylist()])
        self.held = lines[cuts[-1] :].to_pylist()
        groups = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), lines)
        found = pc.binary_join(groups, pa.scalar(b"\n", lines.type))
        if self.inside:
            self.inside = False
            return [first], found
        found = pa.concat_arrays([pa.array([first], lines.type), found])[self.skip :]
        self.skip = 0
        return [], found


def join_lines(header: bool, pieces: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function of batches of file, range, inside and line that gives either
    the whole records or only the pieces of those that cross a border."""
    fields = pa.schema([("file", pa.string()), ("range", pa.int64()), ("starts", pa.bool_()), ("record", pa.binary())])

    def piece(place: tuple[str, int], starts: bool, text: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(fields.names, (*place, starts, text)))], fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, reader = None, None
        for batch in batches:
            ranges = batch.column("range").to_numpy()
            files = batch.column("file").dictionary_encode().indices.to_numpy()
            borders = np.flatnonzero((np.diff(ranges) != 0) | (np.diff(files) != 0)) + 1
            for start, stop in zip([0, *borders], [*borders, len(ranges)]):
                if start == stop:
                    continue
                row = batch.slice(start, 1).to_pylist()[0]
                if place != (row["file"], row["range"]):
                    if pieces and reader and reader.held:
                        yield piece(place, not reader.inside, b"\n".join(reader.held))
                    place = row["file"], row["range"]
                    reader = RangeReader(row["inside"], header and row["range"] == 0)
                ended, records = reader.add(batch.column("line").slice(start, stop - start))
                if pieces and ended:
                    yield piece(place, False, ended[0])
                elif not pieces and len(records):
                    yield pa.RecordBatch.from_arrays([records], ["record"])
        if pieces and reader and reader.held:
            yield piece(place, not reader.inside, b"\n".join(reader.held))

    return run


def crossing_records(lines: DataFrame, header: bool) -> DataFrame:
    """record: those that begin in one range and end in a later one, or never."""
    pieces = lines.mapInArrow(join_lines(header, True), PIECES)
    # The piece that ends a record comes before the one that starts the next.
    in_order = Window.partitionBy("file").orderBy("range", "starts")
    pieces = pieces.withColumn("number", F.sum(F.col("starts").cast("int")).over(in_order))
    parts = F.sort_array(F.collect_list(F.struct("range", F.hex("record").alias("part"))))
    # Joined as hex digits, as the bytes need not be text; 0A is the line feed.
    return pieces.groupBy("file", "number").agg(F.unhex(F.array_join(parts["part"], "0A")).alias("record")).select("record")


def read_records(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """record: every record of the CSV files under ``path`` as bytes, without
    the first one of each file if that is a ``header``.

    The quotes are counted when this is called, the rest runs with the result.
    """
    lines = file_lines(spark, path)
    quotes = checkpointed(range_quotes(lines))
    found = quotes.agg(F.bool_or("unfinished").alias("crossing"), F.bool_and("plain").alias("plain")).first()
    if found.plain and not header:
        records = lines.select(F.col("line").cast("binary").alias("record"))
    else:
        inside = F.broadcast(quotes.where("inside").select("file", "range", "inside"))
        lines = lines.join(inside, ["file", "range"], "left").select(
            "file", "range", F.coalesce("inside", F.lit(False)).alias("inside"), F.col("line").cast("binary").alias("line")
        )
        records = lines.mapInArrow(join_lines(header, False), "record binary")
        if found.crossing:
            records = records.unionByName(crossing_records(lines, header))
    ended = F.expr("IF(endswith(record, X'0D'), substring(record, 1, length(record) - 1), record)")
    return records.select(ended.alias("record")).where(F.length("record") > 0)
