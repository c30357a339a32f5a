"""A stored table with one row for each key, changed by merging rows into it.

Rows are dealt to hash buckets by their key.  A merge rewrites only the
buckets that its keys fall into; a small text file for each version names the
folder of every bucket, so unchanged buckets are shared between versions and a
reader always sees a complete one.

Version files are created, never replaced.  Of two merges into the same
version one wins, and the other is repeated on top of it, so no update is
lost.  Streams pass their name and batch number, which are kept in the version
file: a batch that is replayed after a restart is recognised and changes
nothing, whatever else was merged in the meantime.

The last KEPT versions stay readable.  Buckets of older ones are removed when
the same object wrote them; :meth:`KeyedTable.unused_folders` lists what
earlier runs left behind.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.session import checkpointed

BUCKETS = 32
KEPT = 2


class KeyedTable:
    """The table under the folder ``root``, with ``keys`` as its key columns.

    ``buckets`` is set when the table is first written: the fewer rows merges
    bring, the more buckets are worth having, as long as each fills a file.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], buckets: int = BUCKETS
    ):
        self.spark, self.root, self.schema, self.keys, self.buckets = spark, root, schema, list(keys), buckets
        self._made: set[str] = set()

    # -------------------------------------------------------- versions

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, *parts))

    def _fs(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, *folder: str) -> list[str]:
        fs, path = self._fs(), self._path(*folder)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def _load(self, name: str) -> dict | None:
        stream = self._fs().open(self._path("versions", name))
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text) if text.endswith("\n") else None  # else its writer was lost

    def versions(self) -> dict[int, dict]:
        """The newest KEPT complete versions, by number."""
        found: dict[int, dict] = {}
        for name in sorted(self._names("versions"), reverse=True):
            if len(found) < KEPT and (content := self._load(name)):
                found[int(name)] = content
        return found

    def latest(self) -> int | None:
        """The number of the newest version; None before the first merge."""
        return max(self.versions(), default=None)

    def _commit(self, content: dict) -> bool:
        """Add a version after the one that ``content`` builds on, unless another
        merge already did."""
        taken = [int(n) for n in self._names("versions")]
        if content["after"] != self.latest():
            return False
        try:
            stream = self._fs().create(self._path("versions", f"{max(taken, default=-1) + 1:012d}"), False)
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        stream.write(bytearray((json.dumps(content) + "\n").encode()))
        stream.close()
        return True

    # -------------------------------------------------------- reading

    def bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def read(self, version: int | None = None) -> DataFrame:
        """The whole table; empty before the first merge."""
        found = self.versions()
        return self._read(found.get(max(found, default=None) if version is None else version))

    def read_for(self, rows: DataFrame) -> DataFrame:
        """The part of the table that can hold the keys of ``rows``: all rows of
        their buckets, and no other files."""
        found = self.versions()
        content = found.get(max(found, default=None))
        return self._read(content, self._touched(rows, content["buckets"]) if content else ())

    def _touched(self, rows: DataFrame, buckets: int) -> list[int]:
        return [r.bucket for r in rows.select(self.bucket(buckets).alias("bucket")).distinct().collect()]

    def _read(self, content: dict | None, buckets: Iterable[int] | None = None) -> DataFrame:
        folders = content["folders"] if content else {}
        chosen = folders if buckets is None else [str(b) for b in buckets if str(b) in folders]
        paths = [os.path.join(self.root, "data", folders[b], f"bucket={b}") for b in chosen]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    # -------------------------------------------------------- merging

    def has_merged(self, stream: str, batch: int) -> bool:
        """Whether this batch of the stream, or a later one, is in the table."""
        found = self.versions()
        return bool(found) and batch <= found[max(found)]["batches"].get(stream, -1)

    def merge(
        self, rows: DataFrame, stream: str | None = None, batch: int | None = None, add: bool = False
    ) -> int | None:
        """Put ``rows`` in place of those with the same keys, and return the
        number of the version that holds them.  Of several given rows with one
        key, any one is taken.  To ``add`` rows means that all columns but the
        keys are summed instead.  ``stream`` and ``batch`` say which batch this is."""
        rows = rows.select(*self.schema.names)
        rows = checkpointed(self._summed(rows) if add else rows.dropDuplicates(self.keys))
        while True:
            found = self.versions()
            last = max(found, default=None)
            old = found.get(last, {"buckets": self.buckets, "folders": {}, "batches": {}})
            if stream is not None and self.has_merged(stream, batch):
                return last
            batches = old["batches"] | ({stream: batch} if stream is not None else {})
            folder = uuid.uuid4().hex
            touched = self._touched(rows, old["buckets"])
            stored = self._read(old, touched)
            merged = self._summed(stored.unionByName(rows)) if add else self._replaced(stored, rows)
            self._write(merged, old["buckets"], folder)
            written = [n.split("=")[1] for n in self._names("data", folder) if n.startswith("bucket=")]
            folders = old["folders"] | {b: folder for b in written}
            if self._commit({"after": last, "buckets": old["buckets"], "folders": folders, "batches": batches}):
                self._expire()
                return self.latest()

    def _summed(self, rows: DataFrame) -> DataFrame:
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in self.schema if f.name not in self.keys]
        return rows.groupBy(*self.keys).agg(*sums)

    def _replaced(self, old: DataFrame, rows: DataFrame) -> DataFrame:
        same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
        kept = old.alias("old").join(rows.select(*self.keys).alias("new"), same, "left_anti")
        return kept.unionByName(rows)

    def _write(self, rows: DataFrame, buckets: int, folder: str) -> None:
        self._made.add(folder)
        dealt = rows.withColumn("bucket", self.bucket(buckets)).repartition("bucket")
        dealt.write.partitionBy("bucket").parquet(os.path.join(self.root, "data", folder))

    # -------------------------------------------------------- old versions

    def _needed(self) -> set[tuple[str, str]]:
        return {(f, b) for content in self.versions().values() for b, f in content["folders"].items()}

    def unused_folders(self) -> list[str]:
        """Folders that no kept version reads, from this or other runs, merges
        still going on included."""
        used = {folder for folder, _ in self._needed()}
        return [os.path.join(self.root, "data", n) for n in self._names("data") if n not in used]

    def _expire(self) -> None:
        """Remove buckets that this object wrote and no kept version reads."""
        needed, fs = self._needed(), self._fs()
        for folder in list(self._made):
            present = [n for n in self._names("data", folder) if n.startswith("bucket=")]
            gone = [n for n in present if (folder, n.split("=")[1]) not in needed]
            if len(gone) == len(present):
                fs.delete(self._path("data", folder), True)
                self._made.discard(folder)
            else:
                for name in gone:
                    fs.delete(self._path("data", folder, name), True)
