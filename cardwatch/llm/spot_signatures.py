"""Document fingerprints made of spot signatures, and how alike two of them are.

A spot is a common word: one of up to three letters, as function words are in most languages, or one of COMMON_WORDS.  Its
signature is the chain of the next CHAIN content words.  These chains carry what a text says and little of the menus,
lists and tables around it.  The text's first and last CHAIN words, of whatever kind, are signatures too, so short texts have
some.  A fingerprint is the set of its signatures' 32-bit hashes, so it grows with the text.  Two fingerprints are compared by
the Jaccard similarity of their sets.  A caller that looks for a least likeness saves the comparison of sets whose lengths
already rule it out.

Defined results: an empty or null text, or one of white space, has the empty fingerprint, which is like another empty one only.
"""

from __future__ import annotations

import base64
import re
from zlib import crc32

import numpy as np

WORD = re.compile(r"\w+")
CHAIN = 2
# Frequent function words of more than three letters in English, French, German and Spanish.
COMMON_WORDS = frozenset("""
    from have that their there they this were what when which will with would
    avec cette dans elle leur mais nous plus pour sont tout vous
    aber auch eine einen einer nicht oder sich sind wenn werden wird
    como donde ella esta este para pero porque sobre también todo
""".split())


def signatures(text: str | None) -> frozenset[int]:
    """Hashes of the text's spot signatures."""
    content: list[str] = []
    spots: set[int] = set()
    for word in WORD.findall((text or "").lower()):
        if len(word) <= 3 or word in COMMON_WORDS:
            spots.add(len(content))
        else:
            content.append(word)
    found = {" ".join(content[at:at + CHAIN]) for at in spots if at + CHAIN <= len(content)}
    if ends := (text or "").lower().split():
        found.update((" ".join(["^", *ends[:CHAIN]]), " ".join([*ends[-CHAIN:], "$"])))
    return frozenset(crc32(s.encode("utf-8", "surrogatepass")) for s in found)


def encoded(found: frozenset[int]) -> str:
    """The fingerprint as text: its hashes in ascending order, four bytes each, in base64."""
    return base64.b64encode(np.sort(np.fromiter(found, np.uint32, len(found))).tobytes()).decode()


def likeness(a: frozenset[int], b: frozenset[int], least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; 0 where their lengths alone keep it below least."""
    if not a or not b:
        return float(a == b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(a & b)
    return shared / (len(a) + len(b) - shared)
