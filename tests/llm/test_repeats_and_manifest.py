"""Manifest, repeated phrases and repeated passages against plain Python versions.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import dataset_manifest, repeated_passages, repeated_phrases, simhash

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, begin long, path string"
PASSAGE = "".join(f"part {i} of a passage that many texts share, " for i in range(12))
TEXTS = [None, "", "one", "a b " * 30, PASSAGE, "Before it. " + PASSAGE + "After it.", "é" + PASSAGE[:250], PASSAGE[300:] + PASSAGE[300:]]


def rows() -> list[tuple]:
    """Null and repeated ids and sources, a source of one row, one of many, and columns named like those used inside."""
    made = [(i if i % 9 else None, ["b", "é", None, "a"][i % 4], None if i % 5 else "en", i, TEXTS[i % len(TEXTS)]) for i in range(40)]
    made += [(100 + i, "large", "en", i, f"text {i}") for i in range(300)] + [(7, "alone", "en", 1, "Text")] + made[3:6]
    return [(*row, "x", 1, "y") for row in made]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple, text: str | None) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def climbed(leaves: list[str]) -> str:
    while len(leaves) > 1:
        leaves = [digest(*leaves[i:i + 16]) for i in range(0, len(leaves), 16)]
    return leaves[0]


def test_manifest_proves_each_row_and_notices_changes(docs):
    received = F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    proofs = dataset_manifest.inclusion_proofs(docs.withColumn("received", received))
    found = proofs.withColumn("folded", dataset_manifest.folded("received_leaf")).collect()

    by_source: dict = {}
    for row in rows():
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row, row[4])))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: climbed([leaf for *_, leaf in sorted(by_source[s])]) for s in sources}
    root = climbed([subroots[s] for s in sources])
    assert {(r["source"], r["subroot"], r["root"]) for r in found} == {(s, subroots[s], root) for s in sources}
    assert Counter(r["leaf"] for r in found) == Counter(leaf_of(row, row[4]) for row in rows())
    assert all((r["folded"] == root) == (r["leaf"] == r["received_leaf"]) for r in found)
    assert 0 < sum(r["folded"] != root for r in found) < len(found)
    assert dataset_manifest.inclusion_proofs(docs.limit(0)).count() == 0


def runs_by_trying_all_periods(word: list[int]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(word) // 4 + 1):
        start = 0
        for i in range(len(word) - period + 1):
            if i + period == len(word) or word[i] != word[i + period]:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_and_lyndon_lengths_of_random_words():
    dice = random.Random(5)
    for _ in range(3000):
        word = [dice.randrange(dice.choice([1, 2, 3, 5])) for _ in range(dice.randrange(40))]
        if word and dice.random() < 0.5:
            begin, period = dice.randrange(len(word)), dice.randint(1, 6)
            word = word[:begin] + (word[begin:begin + period] * 40)[:len(word) - begin]
        lengths = [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i for i in range(len(word))]
        assert repeated_phrases.lyndon_lengths(word) == lengths
        assert repeated_phrases.runs_of(np.array(word, np.int64)) == runs_by_trying_all_periods(word)


def test_repetition_collapses_in_every_row(docs):
    found = repeated_phrases.collapse_repetition(docs).collect()
    assert len(found) == len(rows())
    assert {r["collapsed"] for r in found if r["runs"]} == {"a b"}
    assert {tuple(r["runs"][0]) for r in found if r["runs"]} == {(0, 60, 2)}
    assert repeated_phrases.collapse_repetition(docs.limit(0)).count() == 0
    long_text = " ".join(f"w{i}" for i in range(3000))
    assert repeated_phrases.collapsed(" ".join([long_text] * 5)) == ([(0, 15000, 3000)], long_text)


def without_repeats(texts: list[bytes], length: int = 200) -> list[tuple[int, bytes]]:
    times = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    results = []
    for text in texts:
        gone = {j for i in range(len(text) - length + 1) if times[text[i:i + length]] > 1 for j in range(i, i + length)}
        results.append((len(gone), bytes(b for i, b in enumerate(text) if i not in gone)))
    return results


@pytest.mark.parametrize("most", [1, 1000])
def test_repeated_passages_are_removed_byte_by_byte(docs, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "MOST_STRETCHES", most)
    found = repeated_passages.remove_repeated_passages(docs).collect()
    expected = without_repeats([(row[4] or "").encode() for row in rows()])
    assert Counter((sum(s["end"] - s["begin"] for s in r["removed"]), bytes(r["kept"])) for r in found) == Counter(expected)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_texts_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK", 1000)
    dice = random.Random(8)
    shared = "".join(dice.choice("abcdef ") for _ in range(2500))
    texts = ["x" + shared + "".join(dice.choice("abcdef ") for _ in range(900)), shared[100:] + "end"]
    batch = pa.RecordBatch.from_pydict({"doc_id": [0, 1], "text_hash": pa.array([0, 1], pa.int32()), "text": texts})
    batches = repeated_passages._all_stretches(iter([batch]))
    strings = Counter()
    for batch in batches:
        for row in batch.to_pylist():
            strings.update((row["doc_id"], row["begin"] + i) for i in range(row["strings"]))
    assert strings == Counter((i, at) for i, t in enumerate(texts) for at in range(len(t) - repeated_passages.LENGTH + 1))


@pytest.mark.parametrize("bits", [3, 4])
def test_groups_of_fingerprints_equal_those_of_all_pairs(spark, bits):
    dice = random.Random(bits)
    prints = {dice.getrandbits(64) for _ in range(200)}
    for _ in range(4):  # families whose members lie up to six bits from their centre
        centre = dice.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in dice.sample(range(64), dice.randrange(7))) for _ in range(150)}
    prints, group = sorted(prints), {}
    for a in prints:
        near = {a} | {b for b in group if (a ^ b).bit_count() <= bits}
        joined = set().union({a}, *[group[b] for b in near if b in group])
        group.update({b: joined for b in joined})
    signed = [(p - (p >> 63 << 64),) for p in prints]
    found: dict = {}
    for row in simhash.linked_fingerprints(spark.createDataFrame(signed, "fp long"), bits).collect():
        found.setdefault(row["root"], set()).add(row["fp"] % (1 << 64))
    assert {frozenset(g) for g in found.values()} == {frozenset(g) for g in group.values() if len(g) > 1}


def test_many_short_stretches_are_sorted_in_parts():
    repeated_passages._powers.cache_clear()
    rng = random.Random(5)
    # Made-up bytes: pairs of stretches of a single string, of which every other pair is equal.
    texts = [rng.randbytes(repeated_passages.LENGTH) for _ in range(12_000)]
    rows = [(i // 2, i, 0, 0, 0, texts[i - i % 2] if i % 4 < 2 else texts[i]) for i in range(len(texts))]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
    batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                       names=["anchor", "doc_id", "text_hash", "begin", "lead", "data"])
    found = [i for part in repeated_passages._sorted_groups(iter([batch])) for i in part.column(0).to_pylist()]
    assert sorted(found) == [i for i in range(len(texts)) if i % 4 < 2]


def test_groups_are_found_without_a_broadcast(spark):
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:-1] + ["other"]), "something else entirely, in a few words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        groups = simhash.near_duplicate_groups(docs)
        found = {r["doc_id"]: r["component_id"] for r in groups.collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert (found[0], found[1], found[3]) == (0, 0, 3)
