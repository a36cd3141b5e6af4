"""Removes passages that occur more than once in a corpus, byte by byte.

Texts are UTF-8 bytes.  Every string of LENGTH bytes that starts at two or more places, in one text or in several, is repeated, and
each byte that a repeated string covers is removed.

Two places hold the same string when their suffixes agree in LENGTH bytes, so sorting all suffixes would bring equal ones together.
But a corpus has as many suffixes as bytes.  So the work is narrowed in steps that lose no repeated string:

1. Every string has an anchor, the ANCHOR bytes in it with the smallest hash.  Equal strings have equal anchors at equal distances.
   Neighbouring strings mostly share their anchor; together they are a stretch, about one for each 80 bytes.
2. Stretches are sorted by the hashes of their anchor and of all their bytes.  Beside an equal stretch everything is repeated.  An
   anchor of its own means that nothing is.  Only stretches that share their anchor, but not all bytes, are left.
3. The suffixes of these are sorted, those of an anchor in one task.  Prefix sums of a polynomial give the hash of any part of the
   bytes, so a binary search finds how far two suffixes agree, and a merge sort needs few such comparisons.  Neighbours
   that agree in LENGTH bytes by their hashes are compared byte by byte.
4. An anchor with more than MOST_STRETCHES different stretches would be too much for one task.  These are cut into pieces of
   PIECES strings and sorted as in step 2, under the hashes of the bytes that all strings of a piece share and of all its bytes.
   Pieces that are still open are cut into smaller ones.  At last each string stands alone, under two independent hashes, so
   equal ones are side by side in however many tasks.

Defined results: a null or empty text has no bytes, and texts shorter than LENGTH stay whole.  Repeated rows are texts of their
own, so they remove each other.  Rows of the same doc_id, or without one, are told apart by their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored

LENGTH = 200
ANCHOR = 40
MOST_STRETCHES = 1000
PIECES = (32, 6, 1)  # strings in a piece of a stretch, from step to step
BLOCK = 1 << 20  # strings of a long text that are looked at together
PLACE_BITS = 21  # enough for a place in a block
BASES = (0x5DEECE66D1A2B3C5, 0xD1342543DE82EF95)  # odd, so that they have an inverse modulo 2^64
SPREAD = np.uint64(0x9E3779B97F4A7C15)
SUFFIXES_AT_ONCE = 200_000
ROWS_AT_ONCE = 2000
KEY = ("doc_id", "text_hash")


@cache
def _powers(which: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse, modulo 2^64."""
    rows = []
    for factor in (BASES[which], pow(BASES[which], -1, 1 << 64)):
        factors = np.full(2 * BLOCK, factor, np.uint64)
        factors[0] = 1
        rows.append(np.multiply.accumulate(factors))
    return rows[0], rows[1]


class Hashes:
    """Hashes of all parts of some bytes, from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray, which: int = 0):
        powers, self.inverse = _powers(which)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[begins]) * self.inverse[begins]


def _spread(hashes: np.ndarray) -> np.ndarray:
    """The hashes with all bits depending on each other; different ones stay different."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * SPREAD
    return hashes ^ (hashes >> np.uint64(29))


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """(begin, strings, lead, anchor, whole) of the stretches of a block: its first string's place, its number of strings, the
    anchor's distance from begin, and the hashes of the anchor and of all bytes."""
    count = len(data) - LENGTH + 1
    places = np.arange(len(data) - ANCHOR + 1)
    anchors = _spread(Hashes(data).of(places, places + ANCHOR))
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (anchors & ~low) | places.astype(np.uint64)
    # Minimum over the places of each string: over powers of two first, then over two overlapping ones.
    width, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:count], least[width - size:width - size + count])
    at = (least & low).astype(np.int64)
    begins = np.flatnonzero(np.diff(at, prepend=-1))
    ends = np.append(begins[1:], count)
    whole = _spread(Hashes(data, 1).of(begins, ends + LENGTH - 1))
    return begins, ends - begins, at[begins] - begins, anchors[at[begins]].view(np.int64), whole.view(np.int64)


def _all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_hash", "begin", "strings", "lead", "anchor", "whole"]

    def rows(found: list) -> pa.RecordBatch:
        ids, hashes, *columns = zip(*found)
        sizes = [len(c) for c in columns[0]]
        keys = [pa.array(values, kind).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                for values, kind in ((ids, pa.int64()), (hashes, pa.int32()))]
        columns = [np.concatenate(c) for c in columns]
        return pa.RecordBatch.from_arrays(keys + [pa.array(c, pa.int32() if i in (1, 2) else pa.int64())
                                                  for i, c in enumerate(columns)], names=names)

    for batch in batches:
        found, size = [], 0
        for doc_id, text_hash, text in zip(*(batch.column(i) for i in range(3))):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8)
            for at in range(0, len(data) - LENGTH + 1, BLOCK):
                begins, *rest = stretches(data[at:at + BLOCK + LENGTH - 1])
                found.append((doc_id.as_py(), text_hash.as_py(), begins + at, *rest))
                size += len(begins)
            if size > 50_000:
                yield rows(found)
                found, size = [], 0
        if found:
            yield rows(found)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor and whole, marked: repeated beside an equal one, open beside one that only shares the anchor.

    What stands before the first and after the last row of a task isn't known here, so these are open too.
    """
    last = None

    def marked(rows: pa.RecordBatch, ends: bool) -> pa.RecordBatch:
        """All rows but the last one, which waits for its neighbour, unless ends."""
        nonlocal begun
        anchor, whole = (rows.column(rows.schema.get_field_index(name)).to_numpy() for name in ("anchor", "whole"))
        near = anchor[1:] == anchor[:-1]
        same = near & (whole[1:] == whole[:-1])
        near &= ~same
        repeated, still_open = (np.append(False, pair) | np.append(pair, False) for pair in (same, near))
        repeated[0] |= begun[0]
        still_open[0] |= begun[1]
        if ends:
            still_open[-1] = True
        begun = (bool(same[-1]), bool(near[-1])) if len(same) else begun
        shown = len(anchor) - (not ends)
        out = rows.append_column("repeated", pa.array(repeated)).append_column("open", pa.array(still_open)).slice(0, shown)
        return out.filter(pa.array((repeated | still_open)[:shown]))

    begun = (False, True)
    for batch in batches:
        if batch.num_rows:
            joined = batch if last is None else pa.concat_batches([last, batch])
            yield marked(joined, False)
            last = joined.slice(joined.num_rows - 1)
    if last is not None:
        yield marked(last, True)


def _agreement(hashes: Hashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bytes the suffixes at a and b agree, LENGTH at most, by binary search."""
    agree = np.zeros(len(a), np.int64)
    step = 1 << (LENGTH.bit_length() - 1)
    while step:
        longer = np.minimum(agree + step, LENGTH)
        agree = np.where(hashes.of(a + agree, a + longer) == hashes.of(b + agree, b + longer), longer, agree)
        step //= 2
    return agree


def suffix_sort(data: np.ndarray, hashes: Hashes, places: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """The places ordered by the LENGTH bytes after them, within each set; sets must be ascending.

    A merge sort that merges all pairs of runs at once: every suffix finds its rank in the other run by binary search.
    """
    begins = np.flatnonzero(np.diff(sets, prepend=-1))
    sizes = np.diff(np.append(begins, len(sets)))
    begin, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
    own = np.arange(len(places)) - begin
    run = 1
    while run < (sizes.max() if len(sizes) else 0):
        index = own // run
        low = np.minimum((index ^ 1) * run, size)
        first, high = low, np.minimum(low + run, size)
        while (low < high).any():
            todo = np.flatnonzero(low < high)
            middle = (low[todo] + high[todo]) // 2
            a, b = places[todo], places[begin[todo] + middle]
            agree = _agreement(hashes, a, b)
            inside = np.minimum(agree, LENGTH - 1)
            x, y = data[a + inside], data[b + inside]
            # Of equal suffixes that of the earlier run comes first.
            after = np.where(agree == LENGTH, index[todo] % 2 == 1, y < x)
            low[todo] = np.where(after, middle + 1, low[todo])
            high[todo] = np.where(after, high[todo], middle)
        rank = low - np.minimum((index ^ 1) * run, size)
        target = begin + index // 2 * 2 * run + own % run + rank
        moved = np.empty_like(places)
        moved[target] = places
        places, run = moved, 2 * run
    return places


def repeated_strings(texts: list[bytes], leads: np.ndarray, groups: np.ndarray) -> list[np.ndarray]:
    """For the bytes of each stretch, which of its strings occur again in a stretch of the same group."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = lengths - LENGTH + 1
    firsts = np.cumsum(counts) - counts
    inside = np.arange(counts.sum()) - np.repeat(firsts, counts)
    places = np.repeat(np.cumsum(lengths) - lengths, counts) + inside
    # Equal strings have their anchor at the same distance.
    sets = np.repeat(groups, counts) * LENGTH + np.repeat(leads, counts) - inside
    order = np.argsort(sets, kind="stable")
    sets = sets[order]
    number = np.zeros(len(data), np.int64)
    number[places] = np.arange(len(places))
    ordered = suffix_sort(data, Hashes(data), places[order], sets)
    a, b = ordered[:-1], ordered[1:]
    pairs = np.flatnonzero((sets[1:] == sets[:-1]))
    pairs = pairs[_agreement(Hashes(data), a[pairs], b[pairs]) == LENGTH]
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    equal = np.zeros(len(places), bool)
    for at in range(0, len(pairs), 10_000):
        some = pairs[at:at + 10_000]
        some = some[(strings[a[some]] == strings[b[some]]).all(axis=1)]
        equal[number[a[some]]] = equal[number[b[some]]] = True
    return np.split(equal, firsts[1:])


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places (doc_id, text_hash, begin, end) whose bytes are repeated, from stretches that come sorted by anchor."""
    def result(rows: list[tuple]) -> pa.RecordBatch:
        groups = np.cumsum([i == 0 or row[0] != rows[i - 1][0] for i, row in enumerate(rows)]) - 1
        found = repeated_strings([row[5] for row in rows], np.array([row[4] for row in rows]), groups)
        spans = [(row[1], row[2], row[3] + b, row[3] + e) for row, strings in zip(rows, found) for b, e in covered(strings)]
        columns = zip(*spans) if spans else ((), (), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                          names=["doc_id", "text_hash", "begin", "end"])

    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    waiting, suffixes, size = [], 0, 0
    for _, group in groupby(rows, lambda row: row[0]):
        group = list(group)
        if len(group) > 1:
            waiting += group
            suffixes += sum(len(row[5]) - LENGTH + 1 for row in group)
            size += sum(len(row[5]) for row in group)
        # Short stretches have many bytes for each suffix.
        if suffixes > SUFFIXES_AT_ONCE or size > BLOCK:
            yield result(waiting)
            waiting, suffixes, size = [], 0, 0
    if waiting:
        yield result(waiting)


def covered(strings: np.ndarray) -> list[tuple[int, int]]:
    """(begin, end) of the bytes under the marked strings; strings that follow each other give one span."""
    edges = np.diff(strings.astype(np.int8), prepend=0, append=0)
    return list(zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) + LENGTH - 1).tolist()))


def _bytes_of_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the open stretches of each text, which come as an array beside it."""
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.bool_())
    for batch in batches:
        rows = []
        for doc_id, text_hash, found, text in zip(*(batch.column(i) for i in range(4))):
            data = memoryview(text.as_buffer())
            rows += [(s["anchor"], doc_id.as_py(), text_hash.as_py(), s["begin"], s["lead"],
                      data[s["begin"]:s["begin"] + s["strings"] + LENGTH - 1].tobytes(), s["crowded"]) for s in found.as_py()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             names=["anchor", "doc_id", "text_hash", "begin", "lead", "data", "crowded"])


def pieces(stretch: pa.RecordBatch, most: int) -> pa.RecordBatch:
    """Stretches (doc_id, text_hash, begin, lead, data) cut into pieces of at most so many strings, which are stretches themselves.

    They are cut at fixed distances from the anchor, so equal strings come to pieces that share the bytes under anchor.
    """
    texts = stretch.column(4).to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = lengths - LENGTH + 1
    row = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (np.cumsum(lengths) - lengths)[row] + inside
    lead = stretch.column(3).to_numpy()[row] - inside
    part = lead // most
    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    strings = np.diff(np.append(first, len(row)))
    begins, ends = place[first], place[first] + strings + LENGTH - 1
    shared = begins + lead[first] - part[first] * most
    anchor = _spread(Hashes(data).of(shared, shared + LENGTH - most + 1))
    whole = _spread(Hashes(data, 1).of(begins, ends))
    row = row[first]
    keys = [stretch.column(i).take(pa.array(row)) for i in (0, 1)]
    kept = [data[b:e].tobytes() for b, e in zip(begins.tolist(), ends.tolist())] if most > 1 else [None] * len(row)
    return pa.RecordBatch.from_arrays(
        [*keys, pa.array(stretch.column(2).to_numpy()[row] + inside[first]), pa.array(strings, pa.int32()), pa.array(lead[first], pa.int32()),
         pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(kept, pa.binary())],
        names=["doc_id", "text_hash", "begin", "strings", "lead", "anchor", "whole", "data"])


def _cut_to(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield pieces(batch.slice(at, ROWS_AT_ONCE), most)

    return cut


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))


def _same_text(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


def _marked(found: DataFrame) -> DataFrame:
    """The stretches that are repeated or open.  Equal ones may be dealt to several tasks, however many they are."""
    order = ["anchor", "whole", "doc_id", "begin"]
    schema = ", ".join(f"{name} {kind}" for name, kind in found.dtypes)
    return found.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compared, f"{schema}, repeated boolean, open boolean")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, begin, end): bytes of docs (doc_id, text) under repeated strings; spans of a text may overlap."""
    texts = _texts(docs)
    long_enough = texts.where(F.octet_length("text") >= LENGTH)
    kind = "doc_id long, text_hash int, begin long, strings int, lead int, anchor long, whole long"
    marks = stored(_marked(stored(long_enough.mapInArrow(_all_stretches, kind), "stretches")), "marks")
    end = (F.col("begin") + F.col("strings") + LENGTH - 1).alias("end")
    spans = marks.where("repeated").select(*KEY, "begin", end)

    opened = marks.where("open")
    crowded = opened.groupBy("anchor").count().where(F.col("count") > MOST_STRETCHES).select("anchor", F.lit(True).alias("crowded"))
    opened = opened.join(crowded.hint("merge"), "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    each = opened.groupBy(*KEY).agg(F.collect_set(F.struct("anchor", "begin", "strings", "lead", "crowded")).alias("open"))
    wanted = long_enough.join(each.hint("merge"), _same_text(long_enough, each)).select(each["doc_id"], each["text_hash"], "open", "text")
    parts = stored(wanted.mapInArrow(_bytes_of_open, "anchor long, doc_id long, text_hash int, begin long, lead int, data binary, "
                                                     "crowded boolean"), "open")

    place = "doc_id long, text_hash int, begin long"
    few = parts.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    spans = spans.unionByName(few.mapInArrow(_sorted_groups, f"{place}, end long"))
    opened = parts.where("crowded")
    for most in PIECES:
        cut = opened.select(*KEY, "begin", "lead", "data").mapInArrow(_cut_to(most), f"{kind}, data binary")
        marks = stored(_marked(stored(cut, "pieces")), "marks")
        spans, opened = spans.unionByName(marks.where("repeated").select(*KEY, "begin", end)), marks.where("open")
    # The first and the last row of each task are open; their equals in the tasks beside are open too.
    equal = F.count("*").over(Window.partitionBy("anchor", "whole"))
    ends = opened.withColumn("equal", equal).where("equal > 1")
    return spans.unionByName(ends.select(*KEY, "begin", end))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, removed, kept) from texts and the spans beside them."""
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data, at, parts, merged = memoryview(text.as_buffer() or b""), 0, [], []
            for s in sorted(spans.as_py() or [], key=lambda s: s["begin"]):
                if merged and s["begin"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                else:
                    merged.append(s)
            for s in merged:
                parts.append(data[at:s["begin"]])
                at = s["end"]
            removed.append(merged)
            kept.append(b"".join([*parts, data[at:]]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                                         names=["doc_id", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, removed, kept) for every row of docs, which needs doc_id and text.

    removed has the maximal spans (begin, end) of removed bytes, kept the bytes that are left, which may cut a character in two.
    """
    texts = _texts(docs)
    spans = repeated_spans(docs).groupBy(*KEY).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return texts.join(spans.hint("merge"), _same_text(texts, spans), "left").select(texts["doc_id"], "text", "spans").mapInArrow(
        _cut, "doc_id long, removed array<struct<begin:long,end:long>>, kept binary")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the sizes and the digest of what remains once passages of 200 bytes that occur again are removed."""
    found = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return found.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
