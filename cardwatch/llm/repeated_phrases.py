"""Text that repeats itself back to back, found as periodic runs of words, and the text without the repetitions.

A run is a stretch of words with a smallest period q, as long as it can be with that period.  It counts when it has at least
LEAST_WORDS words and repeats its first q words at least LEAST_REPEATS times in all.

A run is made of repeated Lyndon words: words smaller than all their proper suffixes, under the order of the ids that words get
or under the reverse order.  So the longest Lyndon word at every place has to be known under both orders.  Baier's grouping, the
first phase of his suffix sorter, gives exactly these lengths: places start in groups by their word, and the groups are taken from
the highest to the lowest.  Each place of a group extends the nearest earlier place of a lower group, which moves to a new group
just above its old one.  A root that follows itself twice is then extended in both directions as far as the words agree.

In a run that counts, every three words in a row occur at least three times in the text.  Grouping is only done for
stretches of such words, so that texts without repetition cost little more than being read.  This leaves out no run.

Defined results: words are runs of anything but ASCII white space, compared as they are.  A null or empty text has no words, no
runs and the collapsed text "".  Rows are treated one by one, so repeated rows and any doc_id are kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4
RUN = "struct<start:long,length:long,period:long>"


def lyndon_lengths(word: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of word, by Baier's grouping."""
    n = len(word)
    letters = defaultdict(list)
    for i, letter in enumerate(word):
        letters[letter].append(i)
    # Groups are numbered in the order in which they were made; above and below link them by rank.
    members = [letters[letter] for letter in sorted(letters)]
    sizes = [len(who) for who in members]
    lengths = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = [0] * n
    for g, who in enumerate(members):
        for i in who:
            group[i] = g
    earlier = list(range(-1, n - 1))
    result = [0] * n  # stays 0 until the place's group has had its turn
    now = len(members) - 1
    while now >= 0:
        length = lengths[now]
        own = members[now]
        if len(own) > 1:
            own = sorted(i for i in own if group[i] == now)
        elif own and group[own[0]] != now:
            own = []
        for i in own:
            result[i] = length
        followers: dict[int, int] = {}
        for i in own:
            at = earlier[i]
            while at >= 0 and result[at]:
                # Whoever is passed is skipped next time.
                at = earlier[i] = earlier[at]
            if at >= 0:
                followers[at] = followers.get(at, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in followers.items():
            if sizes[group[i]] == 1:
                lengths[group[i]] += times * length  # alone in its group, which can stay where it is
            else:
                moved.setdefault((-times, group[i]), []).append(i)
        for (times, old), who in sorted(moved.items()) if len(moved) > 1 else moved.items():
            new = len(members)
            members.append(who)
            sizes.append(len(who))
            sizes[old] -= len(who)
            lengths.append(lengths[old] - times * length)
            upper = above[old]
            below.append(old)
            above.append(upper)
            below[upper] = above[old] = new
            for i in who:
                group[i] = new
        now = below[now]
    return result


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of a and b are equal; looks at little more than these."""
    at, size, most = 0, 16, min(len(a), len(b))
    while at < most:
        same = a[at:at + size][:most - at] == b[at:at + size][:most - at]
        if not same.all():
            return at + int(same.argmin())
        at, size = at + size, 2 * size
    return most


def _stretches(ids: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (begin, end) in which all three words in a row occur at least three times in ids."""
    if len(ids) < LEAST_WORDS:
        return []
    count = int(ids.max()) + 1
    pairs = np.unique(ids[:-1] * count + ids[1:], return_inverse=True)[1]
    _, place, times = np.unique(pairs[:-1] * count + ids[2:], return_inverse=True, return_counts=True)
    often = np.concatenate(([False], times[place] >= 3, [False]))
    begins, ends = np.flatnonzero(~often[:-1] & often[1:]), np.flatnonzero(often[:-1] & ~often[1:]) + 2
    return [(b, e) for b, e in zip(begins.tolist(), ends.tolist()) if e - b >= LEAST_WORDS]


def runs_of(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word ids, by start, then period."""
    found = set()
    for begin, end in _stretches(ids):
        part = ids[begin:end]
        for word in (part, -part):
            lengths = np.array(lyndon_lengths(word.tolist()))
            # A run that repeats at least four times holds its root three times in a row, whole and at the same distance.
            places = np.arange(len(part))
            second, third = places + lengths, places + 2 * lengths
            roots = places[third < len(part)]
            roots = roots[(lengths[second[roots]] == lengths[roots]) & (lengths[third[roots]] == lengths[roots])]
            last_end: dict[int, int] = {}
            for i in roots.tolist():
                period = int(lengths[i])
                if i + 2 * period <= last_end.get(period, 0):
                    continue
                right = _agreeing(part[i:], part[i + period:])
                left = _agreeing(part[:i][::-1], part[:i + period][::-1])
                length = left + period + right
                if length >= 2 * period:
                    last_end[period] = i + period + right
                if length >= max(LEAST_WORDS, LEAST_REPEATS * period):
                    found.add((begin + i - left, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words, joined by spaces, without those that only repeat a run's beginning."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    ids: dict[bytes, int] = {}
    runs = runs_of(np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words)))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_repetition(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of docs, which needs doc_id and text."""
    places = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [collapsed(text.as_py()) for text in batch.column(1)]
            runs = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, places), pa.array([text for _, text in found], pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, f"doc_id long, runs array<{RUN}>, collapsed string")


def most_repeated(runs: Column | str = "runs") -> Column:
    """The run that repeats most often, fractions of a repetition included; of equal ones the first, then the shortest period."""
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
