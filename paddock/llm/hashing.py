"""Word and shingle hashes of many texts at once, as numpy arrays.

Words are runs of letters and digits in lower case; every character beyond ASCII
counts as a letter. Runs of other marks count as words only if asked for. A shingle is a run of ``SHINGLE`` words, or all words of a text
that has fewer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE = 5
#: Texts are hashed in groups of about so many bytes; a longer text is a group of its own.
GROUP_BYTES = 2_000_000
GROUP_TEXTS = 2_000

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64
#: What a byte belongs to: 0 space, 1 word, 2 other mark.
_KIND = np.array([0 if b <= 32 else 1 if chr(b).isalnum() or b >= 128 else 2 for b in range(256)], np.uint8)
#: Powers of the base and of its inverse modulo 2**64, grown as texts need them.
_powers = [np.ones(1, _U), np.ones(1, _U)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number; one to one."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, GROUP_BYTES * 2)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, _U)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))


def groups(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased texts in UTF-8, in groups of bounded size, with the place of each group's first."""
    first, held, group = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").lower().encode("utf-8", "surrogatepass")
        if group and (held + len(raw) > GROUP_BYTES or len(group) >= GROUP_TEXTS):
            yield first, group
            first, held, group = i, 0, []
        group.append(raw)
        held += len(raw)
    if group:
        yield first, group


def words(group: list[bytes], marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a group, and the place in the group of each word's text."""
    data = np.frombuffer(b"\n" + b"\n".join(group) + b"\n", np.uint8)
    up, down = _powers_to(len(data) + 1)
    kind = _KIND[data]
    if not marks:
        kind &= 1
    edges = np.append(np.flatnonzero(kind[1:] != kind[:-1]) + 1, len(data))
    word = kind[edges[:-1]] > 0
    start, end = edges[:-1][word], edges[1:][word]
    sums = np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=_U)
    hashes = mix((sums[end - 1] - sums[start - 1]) * down[start])
    text_ends = np.cumsum([len(t) + 1 for t in group])
    return hashes, np.searchsorted(text_ends, start, side="left")


def shingles(hashes: np.ndarray, text: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and the text of each."""
    n = len(hashes)
    if not n:
        return hashes, text
    padded, owner = np.append(hashes, np.zeros(size, _U)), np.append(text, np.full(size, -1))
    total = np.zeros(n, _U)
    for k in range(size):
        total = total * _U(_BASE) + np.where(owner[k : n + k] == text, padded[k : n + k], _U(0))
    first = np.append(True, text[1:] != text[:-1])
    whole = owner[size - 1 : n + size - 1] == text
    chosen = whole | first
    return mix(total[chosen]), text[chosen]


def counted(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text in order of text: text, 52 bits of the hash, and how often it occurs."""
    packed = np.sort((text.astype(_U) << _U(52)) | (hashes >> _U(12)))
    at = np.flatnonzero(np.append(True, packed[1:] != packed[:-1])[: len(packed)])
    found = packed[at]
    return (found >> _U(52)).astype(np.int64), found & _U((1 << 52) - 1), np.diff(np.append(at, len(packed)))


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes are their own letters; the others follow in order from U+0100.
    """
    letters = [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else "" for b in range(256)]
    others = iter(range(256, 512))
    return [letter or chr(next(others)) for letter in letters]
