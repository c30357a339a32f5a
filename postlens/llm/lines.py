"""Repeated lines across documents, with small differences allowed.

A line repeats an earlier one (by document id, then line number) if it is
equal to it or within ``EDITS`` character edits of it.  The first of such lines
stays where it is; the others leave their documents.

Edited lines are found by pieces: a line is cut into EDITS + 1 pieces whose
size depends on its length class, and of two lines within EDITS edits, one has
a piece of the other unchanged, shifted by no more than the edits allow.  The
first piece is counted from the start of the line and the last from its end, so
only those between them can be shifted.  First only hashes of pieces are
compared.  The texts of lines that have a piece in common with another line
then meet in blocks of bounded size, and are verified there with a bit-parallel
edit distance: after the common ends are cut off, one bit for each diagonal
within reach tells where an alignment with 0, 1, ... EDITS edits can stand.
A block returns its lines with what is near them, not a row for each pair.

Everything runs as DataFrame expressions.

Defined cases: lines under MIN_CHARS characters always stay; a null text has
no lines and stays null; a document that loses all lines with words goes; rows
that share a doc_id are told apart by nothing, so their equal lines stay.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpointed

MIN_CHARS = 16
EDITS = 2
BLOCK = 128  # lines that are compared with each other at once
UNIT = 8192  # characters of a line that count as one more line there
LETTERS = "etaoinsr"  # counted to rule out candidates early


def length_class(length: Column) -> Column:
    """The least length of the lines that are cut into pieces of the same size."""
    return length - length % F.when(length < 64, 8).otherwise(32)


def shifts(piece: int, edits: int) -> list[int]:
    """How far an unchanged piece can have moved in the longer of two lines.

    Some unchanged piece has as many edits before it as pieces, and the others
    behind it.  Of two lines of one length, either may be taken as the longer,
    so a move to the front needs no look.  (Four edits can move pieces both ways.)
    """
    if piece == edits:
        return [0]  # counted from the end
    found = {0}
    for longer in range(edits + 1):
        behind = edits - piece
        least = 0 if not longer and edits < 4 else max(-piece, longer - behind)
        found |= set(range(least, min(piece, longer + behind) + 1))
    return sorted(found)


def piece_keys(line: Column, least: Column, edits: int, moved: bool) -> list[Column]:
    """Hashes of the pieces in their own places, or in those where they may have moved."""
    size = F.floor(least / (edits + 1)).cast("int")
    keys = []
    for i in range(edits + 1):
        start = F.length(line) - size if i == edits else i * size
        for shift in shifts(i, edits):
            if bool(shift) == moved:
                keys.append(F.xxhash64(least, F.lit(i), F.substring(line, start + shift + 1, size)))
    return keys


def index_keys(line: Column, edits: int) -> Column:
    return F.array(*piece_keys(line, length_class(F.length(line)), edits, moved=False))


def probe_keys(line: Column, edits: int) -> Column:
    """Further keys under which lines of the same or a smaller length may be found."""
    own, lower = length_class(F.length(line)), length_class(F.greatest(F.length(line) - edits, F.lit(0)))
    moved = piece_keys(line, own, edits, moved=True)
    below = [key for m in (False, True) for key in piece_keys(line, lower, edits, moved=m)]
    return F.when(own != lower, F.array(*moved, *below)).otherwise(F.array(*moved).cast("array<bigint>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def common_prefix(a: Column, b: Column) -> Column:
    """Number of leading characters that two strings share."""

    def longest(x: Column) -> Column:
        def longer(n: Column, step: Column) -> Column:
            fits = n + step <= x["shortest"]
            return F.when(fits & (F.substr(x["a"], n + 1, step) == F.substr(x["b"], n + 1, step)), n + step).otherwise(n)

        return F.aggregate(F.array(*[F.lit(1 << i) for i in range(30, -1, -1)]), F.lit(0), longer)

    return let(F.struct(a.alias("a"), b.alias("b"), F.least(F.length(a), F.length(b)).alias("shortest")), longest)


def edit_distance(a: Column, b: Column, edits: int) -> Column:
    """Edit distance of two arrays of characters, or null beyond ``edits``.

    Bit d of the state's i-th number is set if the characters of ``b`` read so
    far and d - edits more of ``a`` can be aligned with i edits.
    """
    width = 2 * edits + 1
    full = F.lit((1 << width) - 1)
    start = F.array(*[F.lit(((1 << (i + 1)) - 1) << edits) for i in range(edits + 1)])

    def read(state: Column, at: Column) -> Column:
        def step(equal: Column) -> Column:
            new = [state[0].bitwiseAND(equal)]
            for i in range(1, edits + 1):
                edited = state[i - 1].bitwiseOR(F.shiftright(state[i - 1], 1)).bitwiseOR(F.shiftleft(new[i - 1], 1))
                new.append(state[i].bitwiseAND(equal).bitwiseOR(edited).bitwiseAND(full))
            return F.array(*new)

        bits = [
            F.when((at + d >= edits) & (F.get(a, at + d - edits) == F.get(b, at)), F.lit(1 << d)).otherwise(F.lit(0))
            for d in range(width)
        ]
        return let(reduce(Column.bitwiseOR, bits), step)

    steps = F.when(F.size(b) > 0, F.sequence(F.lit(0), F.size(b) - 1)).otherwise(F.array().cast("array<int>"))
    end = F.size(a) - F.size(b) + edits

    def fewest(state: Column) -> Column:
        hit = F.pow(2, end).cast("int")
        return F.coalesce(*[F.when(state[i].bitwiseAND(hit) != 0, F.lit(i)) for i in range(edits + 1)])

    return F.when((end >= 0) & (end < width), let(F.aggregate(steps, start, read), fewest))


def line_distance(a: Column, b: Column, edits: int) -> Column:
    """Edit distance of two strings, or null beyond ``edits``."""

    def characters(x: Column, tail: Column) -> Column:
        kept = F.substr(x, F.lit(1), F.length(x) - tail)
        return F.when(kept == "", F.array().cast("array<string>")).otherwise(F.split(kept, ""))

    def without_tail(x: Column) -> Column:
        tail = common_prefix(F.reverse(x["a"]), F.reverse(x["b"]))
        return let(tail, lambda n: F.struct(characters(x["a"], n).alias("a"), characters(x["b"], n).alias("b")))

    head = common_prefix(a, b)
    rest = let(head, lambda n: F.struct(F.substr(a, n + 1).alias("a"), F.substr(b, n + 1).alias("b")))
    return let(let(rest, without_tail), lambda x: edit_distance(x["a"], x["b"], edits))


def long_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no, line and its identity (h1, h2) of 64 and 32 bits for lines that count."""
    return (
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.length("line") >= MIN_CHARS)
        .select("doc_id", "line_no", "line", F.xxhash64("line").alias("h1"), F.shiftright(F.xxhash64(F.lit(2), "line"), 32).alias("h2"))
    )


def letter_counts(line: Column) -> Column:
    """How often each of LETTERS occurs, modulo 16, four bits a letter."""
    size = F.octet_length(line)
    counts = [(size - F.octet_length(F.replace(line, F.lit(letter)))) % 16 for letter in LETTERS]
    return reduce(Column.bitwiseOR, [F.shiftleft(n.cast("long"), 4 * i) for i, n in enumerate(counts)])


def letters_apart(a: Column, b: Column) -> Column:
    """A lower bound of the changes between two letter counts; an edit makes two at most."""
    gaps = [
        F.abs(F.shiftright(a, 4 * i).bitwiseAND(F.lit(15)) - F.shiftright(b, 4 * i).bitwiseAND(F.lit(15)))
        for i in range(len(LETTERS))
    ]
    return reduce(Column.__add__, [F.least(gap, 16 - gap) for gap in gaps])


def sharing_keys(lines: DataFrame, edits: int) -> DataFrame:
    """key, h1, h2, place (the first) and line of each distinct line for each of
    its keys that another line has too, and a few keys that none has.

    Hashes alone tell which keys are shared.  These are marked in bitmaps,
    about one bit in 32 or fewer, so that the texts of other lines never move.
    """
    keys = F.explode(F.concat(index_keys(F.col("line"), edits), probe_keys(F.col("line"), edits))).alias("key")
    owners = lines.select(keys, "h1").groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high"))
    shared = checkpointed(owners.where("low < high").select("key"))
    bits = 1 << min(30, max(15, (32 * shared.count()).bit_length()))
    spot = F.pmod("key", F.lit(bits))
    page, at = F.shiftright(spot, 15), spot.bitwiseAND(F.lit((1 << 15) - 1))
    pages = shared.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(at).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.pmod(F.floor(byte / F.pow(F.lit(2), at % 8)), F.lit(2)) == 1
    marked = lines.select(keys, "h1", "h2", "place", "line").withColumn("page", page).join(F.broadcast(pages), "page").where(is_marked)
    return marked.groupBy("key", "h1", "h2").agg(F.min("place").alias("place"), F.first("line").alias("line"))


def neighbours(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """h1, h2 and ``near`` (h1, h2 and place of other lines at most ``edits``
    edits apart) of the distinct ``lines`` (h1, h2, place, line).

    A line may have several rows, but each of its neighbours is in one of them:
    two lines are compared under the smallest key that they share.  The lines of
    a key are dealt into parts of about BLOCK, and every two parts meet.
    """
    line = F.col("line")
    group = Window.partitionBy("key")
    entries = sharing_keys(lines, edits).withColumns(
        {"n": F.count("*").over(group), "parts": F.ceil(F.sum(1 + F.floor(F.length(line) / UNIT)).over(group) / BLOCK)}
    )
    own = F.pmod(F.xxhash64("h1", "h2"), F.col("parts"))
    met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: F.struct(F.least(x, own).alias("x"), F.greatest(x, own).alias("y")))
    keys = F.concat(index_keys(line, edits), probe_keys(line, edits))
    member = F.struct("h1", "h2", "place", "line", "part", letter_counts(line).alias("letters"), keys.alias("keys"), F.length(line).alias("n"))
    blocks = (
        entries.where("n > 1")
        .select("key", "h1", "h2", "place", "line", "parts", own.alias("part"), F.explode(met).alias("block"))
        .groupBy("key", "block")
        .agg(F.collect_list(member).alias("members"))
    )

    def is_near(a: Column, b: Column) -> Column:
        apart = (F.col("block.x") == F.col("block.y")) | (a["part"] != b["part"])
        alike = (F.abs(a["n"] - b["n"]) <= edits) & ((a["h1"] != b["h1"]) | (a["h2"] != b["h2"]))
        close = letters_apart(a["letters"], b["letters"]) <= 2 * edits
        here = F.array_min(F.array_intersect(a["keys"], b["keys"])) == F.col("key")
        return apart & alike & close & here & line_distance(a["line"], b["line"], edits).isNotNull()

    def with_near(a: Column) -> Column:
        near = F.filter("members", lambda b: is_near(a, b))
        return F.struct(a["h1"].alias("h1"), a["h2"].alias("h2"), F.transform(near, lambda b: F.struct(b["h1"].alias("h1"), b["h2"].alias("h2"), b["place"].alias("place"))).alias("near"))

    return blocks.select(F.inline(F.transform("members", with_near))).where(F.size("near") > 0)


def near_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs (a1, a2), (b1, b2) of the distinct ``lines`` (h1, h2, line) that
    are at most ``edits`` edits apart but not equal, in both orders."""
    found = neighbours(lines.withColumn("place", F.lit(0)), edits)
    return found.select("h1", "h2", F.inline("near")).toDF("a1", "a2", "b1", "b2", "place").drop("place")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and ``repeats`` of each document with repeated lines: line
    number, the document and number of the first such line, and how many other
    distinct lines are within the edits allowed."""
    place = F.struct("doc_id", "line_no")
    found = long_lines(docs)
    classes = found.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    near = neighbours(found.select("h1", "h2", place.alias("place"), "line"))
    earliest = checkpointed(
        near.select("h1", "h2", F.array_min("near.place").alias("linked"), F.size("near").cast("long").alias("n_links"))
        .groupBy("h1", "h2")
        .agg(F.min("linked").alias("linked"), F.sum("n_links").alias("n_links"))
    )
    repeated = classes.join(earliest, ["h1", "h2"], "left").where((F.col("n") > 1) | (F.col("linked") < F.col("first")))
    repeated = repeated.select("h1", "h2", F.least("first", "linked").alias("first"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return (
        found.select("doc_id", "line_no", "h1", "h2")
        .join(repeated, ["h1", "h2"])
        .where(place != F.col("first"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "line_no",
                        F.col("first.doc_id").alias("first_doc_id"),
                        F.col("first.line_no").alias("first_line_no"),
                        "n_links",
                    )
                )
            ).alias("repeats")
        )
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``row`` (the columns of ``docs``), ``text`` without the repeated lines,
    and ``repeats`` for every document."""
    repeats = repeated_lines(docs).select(F.col("doc_id").alias("_id"), "repeats")
    gone = F.transform("repeats", lambda r: r["line_no"])
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains(gone, i))
    text = F.when(F.col("repeats").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"))
    return rows.join(repeats, "_id", "left").select("row", text.alias("text"), "repeats")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with shorter texts and n_chars, without the documents that
    have no words left."""
    cut = without_repeats(docs).where(F.col("repeats").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("repeats").isNull(), F.col("row.n_chars")).otherwise(F.length("text").cast("long"))}
    return cut.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])
