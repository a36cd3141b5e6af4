"""The per-text helpers against brute force, exact round trips and their own laws.  All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import xxhash
from tokenizers import Tokenizer

from cardwatch.llm import language_id, main_text, packing, pseudonyms, simhash, spot_signatures

KEY = b"k" * 32


def random_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(" \n\tab1.,'sé_　X") for _ in range(rng.randrange(40))) for _ in range(n)]


def test_fingerprint_is_the_majority_of_the_shingles_bits():
    for text in ["", "One", "a b c d e", "A a A a A a A", *random_texts(50)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want


def test_ids_equal_those_of_the_tokenizer_and_pieces_cover_each_document_once():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    words = packing.word_ids(packing.read_vocabulary(folder))
    texts = ["", "<|endoftext|> a", "  two  spaces ", "word " * 3000, "x" * 5000, "long " + "\u4f60" * 3000 + " word", *random_texts(500)]
    ids = [words.encode(t) for t in texts]
    for text, found in zip(texts, ids):
        assert np.frombuffer(found, np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert words.known and max(map(len, words.known)) <= packing.LONGEST_REMEMBERED
    documents = [(i, found + bytes(4)) for i, found in enumerate(ids)]
    rows = [r for block in packing.pack(iter(documents), words.ends_sentence, 64, 0) for r in block]
    filled: dict[int, int] = {}
    for i, found in documents:
        end = 0
        for _, start, length, crc, tokens, sequence, offset in (r for r in rows if r[0] == i):
            assert start == end and crc == zlib.crc32(found[4 * start:4 * (start + length)]) and tokens == len(found) // 4
            assert filled.get(sequence, 0) == offset
            filled[sequence] = offset + length
            end += length
        assert end == len(found) // 4
    assert max(filled.values()) <= 64
    assert not list(packing.pack(iter([]), words.ends_sentence, 64, 0))


def test_cuts_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(100):
        places = np.array(sorted({0, *(rng.randrange(1, 40) for _ in range(12)), 40}))
        places = np.union1d(places, np.arange(0, 41, 8))
        costs = np.array([rng.randrange(4) for _ in places])

        def price(cuts, costs=dict(zip(places.tolist(), costs.tolist()))):
            return sum(10 - (b - a) + costs[b] for a, b in zip(cuts, cuts[1:]))

        best = {0: 0}
        for i, b in enumerate(places[1:].tolist(), 1):
            best[b] = min(best[a] + 10 - (b - a) + int(costs[i]) for a in best if b - a <= 10)
        assert price(packing.best_cuts(places, costs, 10)) == best[40]


def test_pseudonyms_keep_format_and_links():
    text = "card 4111 1111 1111 1111, +1 (171) 555-2028, ann.24@mail.example.com, 64.147.79.24 on 2024-02-29."
    new, replaced = pseudonyms.pseudonymised(text, KEY)
    assert replaced == 5 and re.sub("[a-z]", "a", re.sub(r"\d+", "9", new)) == re.sub("[a-z]", "a", re.sub(r"\d+", "9", text))
    card = re.search(r"card ([\d ]+)", new).group(1)
    assert card in pseudonyms.pseudonymised("again 4111 1111 1111 1111", KEY)[0]
    assert pseudonyms.check_digit(card.replace(" ", "")[:-1]) == card[-1]
    for clean in (None, "", "no numbers", "4111111111111112", "999-45-6789", "300.1.1.1"):
        assert pseudonyms.pseudonymised(clean, KEY) == (clean, 0)
    assert sorted(pseudonyms.permuted(v, 1000, KEY) for v in range(1000)) == list(range(1000))


def test_numbers_are_replaced_whatever_stands_beside_them():
    card, iban = "4111 1111 1111 1111", "ES9121000418450200051332"
    new_card, new_iban = (pseudonyms.pseudonymised(value, KEY)[0] for value in (card, iban))
    assert new_card != card and new_iban != iban
    for text in ("{} 12/25", "{} 123", "7 {}", "{} 12 {}"):
        assert pseudonyms.pseudonymised(text.format(card, card), KEY)[0] == text.format(new_card, new_card)
    for text in ("{} BIC", "{} CAIXESBB", "AB12 {} BIC", "{} 1234 {}"):
        assert pseudonyms.pseudonymised(text.format(iban, iban), KEY)[0] == text.format(new_iban, new_iban)
    phone = pseudonyms.pseudonymised("555-123-4567", KEY)[0]
    assert pseudonyms.pseudonymised("555-123-4567 4112", KEY)[0] == f"{phone} 4112"


def test_main_text_drops_what_is_not_the_article():
    html = ("<nav>menu</nav><div class='side-bar ad'>buy</div><article><h1>T&amp;T</h1><p>a&nbsp; b<b>c</b><p>d<br>e"
            "<div class=comments>no</div></article><footer>f</footer>")
    assert main_text.main_text(html, frozenset()) == "T&T a bc d e"
    assert main_text.main_text(None, frozenset()) == main_text.main_text("<p", frozenset()) == ""


def test_signatures_of_equal_and_edited_texts():
    text = " ".join(f"the word{i} thing{i}" for i in range(100))
    same, edited = spot_signatures.signatures(text), spot_signatures.signatures(text[:len(text) * 3 // 4])
    assert spot_signatures.likeness(same, same) == 1 and 0.6 < spot_signatures.likeness(same, edited) < 0.9
    empty = spot_signatures.signatures(None)
    assert spot_signatures.encoded(empty) == "" and spot_signatures.likeness(empty, empty) == 1
    assert spot_signatures.likeness(empty, same) == 0


def test_likeness_changes_little_with_each_word():
    words = [f"{common} content{i}" for i, common in enumerate(["the", "a", "of", "to"] * 10)]
    for n in range(4, 40):
        whole, shorter = (spot_signatures.signatures(" ".join(words[:size])) for size in (n, n - 1))
        assert 0.3 <= spot_signatures.likeness(whole, shorter) < 1
    short, other = spot_signatures.signatures("to be or not"), spot_signatures.signatures("so it is")
    assert short and other and spot_signatures.likeness(short, other) == 0
    assert spot_signatures.likeness(frozenset(range(100)), frozenset([1])) == 0.01
    assert spot_signatures.likeness(frozenset(range(100)), frozenset([1]), least=0.1) == 0


def test_texts_without_letters_have_no_language():
    model = language_id.fit([])
    assert language_id.subword_counts("12 !? ½") is None
    assert model.predict("some text") == (language_id.UNKNOWN, 0.0)
