"""Packing of tokenised documents into training sequences, in document order, by dynamic programming.

The documents of a partition are laid end to end, each followed by id 0, and the stream is cut into windows of at most
capacity tokens.  Cuts are wanted at the end of a document; one at the end of a sentence costs SENTENCE_CUT padding tokens
and one elsewhere, offered every FILL_STEP tokens within long sentences, WORD_CUT.  The cheapest cuts minimise padding plus
these costs.  The best way to reach a place depends on the smallest value among the places at most capacity tokens before
it, which a monotone queue keeps at hand, so the time is linear.

A partition's last window is seldom full.  It is laid out in lengths that are powers of two, which need no padding.

Defined results: a null or empty text is one token, the closing 0.  Repeated rows are packed as often as they occur.  No
rows give no sequences.  sequence_id tells the partition and the place in it, so it is unique but not gapless.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

CAPACITY = 1024
SENTENCE_CUT = 1
WORD_CUT = 2
FILL_STEP = 8
BLOCK_TOKENS = 1 << 20
REMEMBERED_WORDS = 600_000
LONGEST_REMEMBERED = 20  # characters, so that all remembered words take at most about 400 MB
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class WordIds:
    """Ids of texts as little-endian 32-bit numbers; those of short words after a space are remembered.

    vocabulary is a file of base64 tokens and their ids.  No token spans the place between a character and a space, so a
    text can be cut there.  That doesn't hold after white space, so a text with a space after white space is encoded as a
    whole.
    """

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.begins_word, self.ends_sentence = np.zeros((2, max(ranks.values()) + 1), bool)
        self.begins_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self.ends_sentence[[rank for token, rank in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        new = list(set(words).difference(self.known))
        if first == "" or first[-1].isspace() or any(w == "" or w[-1].isspace() for w in new):
            return self.whole(text)
        ids = self.whole(" ".join(["", *new])) if new else b""
        starts = (4 * np.flatnonzero(self.begins_word[np.frombuffer(ids, np.uint32)])).tolist()
        self.known |= zip(new, map(ids.__getitem__, map(slice, starts, [*starts[1:], len(ids)])))
        encoded = self.whole(first) + b"".join(map(self.known.__getitem__, words))
        full = len(self.known) > REMEMBERED_WORDS
        for word in new:
            if full or len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return encoded


@lru_cache(maxsize=1)
def word_ids(vocabulary: bytes) -> WordIds:
    """One for each process, so what it remembers serves all its tasks."""
    return WordIds(vocabulary)


def read_vocabulary(folder: str) -> bytes:
    """The byte-level vocabulary of 50,257 ids."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places after which the stream may be cut, and what a cut there costs."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    sentences = np.flatnonzero(ends[ids]) + 1
    marks = np.union1d(sentences, doc_ends)
    marks = np.concatenate(([0], marks, [len(ids)]))
    for a in np.flatnonzero(np.diff(marks) > FILL_STEP):
        cost[marks[a] + FILL_STEP:marks[a + 1]:FILL_STEP] = WORD_CUT
    cost[sentences] = SENTENCE_CUT
    cost[doc_ends] = 0
    cost[[0, len(ids)]] = 0
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def best_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> list[int]:
    """The cheapest way from the first place to the last in steps of at most capacity."""
    spots, extra = places.tolist(), costs.tolist()
    came = [0] * len(spots)
    # Each entry: (cost of reaching the place + the place itself, place, index), the smallest first.
    queue = deque([(spots[0], spots[0], 0)])
    for i in range(1, len(spots)):
        at = spots[i]
        while queue[0][1] < at - capacity:
            queue.popleft()
        value, _, came[i] = queue[0]
        value += capacity + extra[i]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, at, i))
    cuts, i = [spots[-1]], len(spots) - 1
    while i:
        i = came[i]
        cuts.append(spots[i])
    return cuts[::-1]


def powers_of_two(start: int, end: int) -> list[int]:
    """Cuts from start to end, both included, that leave only lengths that are powers of two, the longest first."""
    cuts = [start]
    while cuts[-1] < end:
        cuts.append(cuts[-1] + (1 << ((end - cuts[-1]).bit_length() - 1)))
    return cuts


def pack(documents: Iterator[tuple[int | None, bytes]], ends: np.ndarray, capacity: int, first_sequence: int) -> Iterator[list]:
    """Rows of PIECES for the documents' ids, a list for each block of the stream."""
    names, chunks, lengths, begun, held = [], [], [], 0, 0
    rest = np.zeros(0, np.uint32)
    sequence = first_sequence
    documents = iter(documents)
    more = True
    while more:
        document = next(documents, None)
        more = document is not None
        if more:
            chunks.append(np.frombuffer(document[1], np.uint32))
            names.append(document[0])
            lengths.append(len(chunks[-1]))
            held += lengths[-1]
            if held < BLOCK_TOKENS:
                continue
        if not names:
            return
        # begun: where the first document begins; it is negative when an earlier block has packed a part of it.
        ids = np.concatenate([rest, *chunks])
        doc_ends = begun + np.cumsum(lengths)
        starts = doc_ends - lengths
        cuts = best_cuts(*cut_places(ids, doc_ends[doc_ends > 0], ends), capacity)
        if more:
            cuts = cuts[:-2]  # what follows may fill the last windows better
        else:
            cuts = cuts[:-1] + powers_of_two(cuts[-2], cuts[-1])[1:]
        edges = np.union1d(cuts, starts[(starts > 0) & (starts < cuts[-1])])
        owner = np.searchsorted(doc_ends, edges[:-1], "right")
        window = np.searchsorted(cuts, edges[:-1], "right") - 1
        yield [(names[d], a - int(starts[d]), b - a, zlib.crc32(ids[a:b].tobytes()), lengths[d], sequence + w, a - cuts[w])
               for a, b, d, w in zip(edges[:-1].tolist(), edges[1:].tolist(), owner.tolist(), window.tolist())]
        sequence += len(cuts) - 1
        done = int(np.searchsorted(doc_ends, cuts[-1], "right"))
        rest = ids[cuts[-1]:]
        begun = int(starts[done]) - cuts[-1] if done < len(names) else 0
        names, lengths, chunks, held = names[done:], lengths[done:], [], len(rest)


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of a document (doc_id, text) in a sequence, columns as in PIECES.

    Each partition is packed on its own, so nothing is shuffled; tokenizer_dir must be readable where the session starts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(shared.value)
        documents = ((doc_id, words.encode(text or "") + bytes(4)) for batch in batches
                     for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        first = TaskContext.get().partitionId() << 32
        for rows in pack(documents, words.ends_sentence, capacity, first):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    columns = ", ".join(f"{name} long" for name in PIECES.names)
    return docs.select("doc_id", "text").mapInArrow(pack_partition, columns)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, packed with the tokenizer in the folder that TOKENIZER_DIR names."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])


def pack_kept_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus pipeline's last stage."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])
