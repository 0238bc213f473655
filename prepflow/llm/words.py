"""Word hashing over whole Arrow batches.

Operators that compare documents by their words work on 64-bit word hashes.  The functions
here compute them for all texts of a batch at once with numpy, in pieces of bounded size, so
neither long texts nor large batches need a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a single longer text is still handled whole.
PIECE_BYTES = 2 << 20

_SPACES = [0x20, *range(0x09, 0x0E)]
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte; white space counts nothing, A-Z equal a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False
_PUNCTUATION = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least ``n`` of each."""
    if n > len(_powers.get("up", ())):
        size = max(n, PIECE_BYTES)
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        for name, base in (("up", _MULTIPLIER), ("down", inverse)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, end, bytes, offsets)`` for runs of texts of about ``piece_bytes``.

    ``bytes`` are the UTF-8 bytes of texts ``first .. end - 1`` (NULL as an empty text) and
    ``offsets`` their borders in it.  A text longer than ``piece_bytes`` forms its own piece.
    """
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    _, borders, data = texts.buffers()
    borders = np.frombuffer(borders, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(borders, borders[first] + piece_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[borders[first] : borders[end]], borders[first : end + 1] - borders[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all words, and for each text the index of its first word.

    Words are maximal runs of bytes other than space and the controls 09 to 0D; they never
    cross texts.  The second array has one more entry than there are texts.
    """
    word = _IS_WORD[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[inner] = word[inner]
    starts = np.flatnonzero(starts)
    return starts, np.searchsorted(starts, offsets)


def without_punctuation(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII punctuation turned into spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[_PUNCTUATION] = 0x20
    return table[data]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z taken as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = power_tables(len(data))
    values = _VALUES[data]
    values *= up[: len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts])


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and the text each belongs to.

    A text with fewer words (but at least one) has one shingle: its whole word sequence.
    """
    counts = np.diff(firsts)
    text_of_word = np.repeat(np.arange(len(counts)), counts)
    if not len(words):
        return np.zeros(0, np.uint64), text_of_word
    factor = [np.uint64(x) for x in mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)]
    full = max(0, len(words) - size + 1)
    total = np.zeros(full, np.uint64)
    for k in range(size):
        total += words[k : k + full] * factor[k]
    inside = text_of_word[:full] == text_of_word[size - 1 :][:full]
    hashes, owners = mix(total[inside]), text_of_word[:full][inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            extra[has] += words[firsts[short[has]] + k] * factor[k]
        extra = mix(extra ^ (counts[short].astype(np.uint64) << np.uint64(56)))
        hashes, owners = np.concatenate([hashes, extra]), np.concatenate([owners, short])
    return hashes, owners


def joined_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one range after the other."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def distinct_by_text(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text, ordered by text and then by hash."""
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[keep], owners[keep]
