"""Fast exact use of a byte-level BPE tokenizer by remembering words.

The split pattern of these tokenizers never joins a non-space character with a
space that follows it, and never looks back.  Cutting a text before any space
that follows a non-space character therefore leaves its tokens unchanged, and
the pieces between such cuts, mostly single words, recur.  Each worker encodes
a piece once, in batches, and looks it up afterwards.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Generic, TypeVar

from tokenizers import Encoding, Tokenizer

V = TypeVar("V")

#: Unicode white space, which is what the split pattern's \s stands for.
SPACES = "\t\n\x0b\x0c\r \x85\xa0                　"
SAFE_CUT = re.compile(f"(?<=[^{SPACES}]) ")
#: Where a long text can be cut: also between a letter or digit and a mark, for texts without spaces.
SEGMENT_CUT = re.compile(f"{SAFE_CUT.pattern}|(?<=[^\\W_])(?=[^\\w\\s])")
UNSAFE_PAIRS = tuple(f"{space} " for space in SPACES)
#: Longer pieces seldom recur, so they aren't remembered.
LONGEST_REMEMBERED = 40
#: Marks that are tokens of their own after a letter.
STOPS = (".", ",")
SEGMENT_CHARS = 100_000


def pieces_of(text: str) -> list[str]:
    """Pieces of ``text``; all but the first stand for a space and the piece."""
    if any(pair in text for pair in UNSAFE_PAIRS):
        return SAFE_CUT.split(text)
    return text.split(" ")


def segments_of(text: str, limit: int = SEGMENT_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``limit`` characters, cut where tokens aren't affected."""
    start = 0
    while len(text) - start > limit and (cut := SEGMENT_CUT.search(text, start + limit)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class WordCache(Generic[V]):
    """``encode_batch`` gives one value for each string; the value of a text is the sum of those of its parts.

    Once ``capacity`` pieces are known, no more are remembered: frequent ones
    turn up early.
    """

    def __init__(self, encode_batch: Callable[[list[str]], list[V]], capacity: int = 1_000_000):
        self.encode_batch = encode_batch
        self.capacity = capacity
        self.known: dict[str, V] = {}
        self.stops = dict(zip(STOPS, encode_batch(list(STOPS))))

    def _encoded(self, pieces: Iterable[str]) -> dict[str, V]:
        """Values of new pieces; one that ends in a stop shares the work on its word."""
        stem = {p: p[:-1] if p[-1:] in self.stops and "a" <= p[-2:-1].lower() <= "z" else p for p in pieces}
        new = [w for w in set(stem.values()) if w not in self.known]
        fresh = dict(zip(new, self.encode_batch([f" {w}" for w in new])))
        for p, w in stem.items():
            if p is not w:
                fresh[p] = (fresh[w] if w in fresh else self.known[w]) + self.stops[p[-1]]
        return fresh

    def values(self, texts: list[str]) -> list[list[V]]:
        """For each text, the values of its pieces in order."""
        pieces = [pieces_of(text) for text in texts]
        firsts = self.encode_batch([p[0] for p in pieces])
        full = len(self.known) >= self.capacity
        fresh = self._encoded(set(chain.from_iterable(pieces)).difference(self.known))
        self.known.update(fresh)
        found = [list(map(self.known.__getitem__, p)) for p in pieces]
        for w in fresh:
            if full or len(w) > LONGEST_REMEMBERED:
                del self.known[w]
        for values, first in zip(found, firsts):
            values[0] = first
        return found


def batches_by_size(texts: Iterable[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters.

    Texts without spaces aren't looked up word by word but encoded as they are,
    which takes far more memory, so their characters count eight times.
    """
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text) if " " in text else 8 * len(text)
        if size >= chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def byte_characters() -> list[str]:
    """The character by which these tokenizers write each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[Encoding]]:
    """Encodes a batch of texts without special tokens, taking a short cut for single words.

    A space and Latin letters are one match of the split pattern, so such a
    text, written byte by byte, can go to the merge model directly.
    """
    single_word = re.compile(" [A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch
    model_only = Tokenizer(tokenizer.model)
    written = byte_characters()
    spelling = {i: "".join(written[b] for b in chr(i).encode()) for i in (0x20, *range(0xC0, 0x100))}

    def encode(texts: list[str]) -> list[Encoding]:
        encodings: list[Encoding] = [None] * len(texts)
        places: tuple[list[int], list[int]] = [], []
        for i, text in enumerate(texts):
            places[single_word(text) is None].append(i)
        words = [texts[i].translate(spelling) for i in places[0]]
        for i, encoding in zip(places[0], model_only.encode_batch_fast(words, add_special_tokens=False)):
            encodings[i] = encoding
        others = [texts[i] for i in places[1]]
        for i, encoding in zip(places[1], tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            encodings[i] = encoding
        return encodings

    return encode


def packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


def id_cache(tokenizer: Tokenizer) -> WordCache[bytes]:
    """A cache of token ids, packed as little-endian unsigned 32-bit integers; no special tokens are added."""
    encode = word_encoder(tokenizer)
    return WordCache(lambda texts: [packed(e.ids) for e in encode(texts)])


def packed_ids(cache: WordCache[bytes], texts: Iterable[str | None]) -> Iterator[bytes]:
    """Packed ids of each whole text, encoded in batches of bounded size; null is empty."""
    parts = [list(segments_of(text or "")) for text in texts]
    packed = (b"".join(values) for batch in batches_by_size(s for p in parts for s in p) for values in cache.values(batch))
    for p in parts:
        yield b"".join(next(packed) for _ in p)
