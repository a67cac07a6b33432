"""Vectorised word splitting and hashing over Arrow text columns.

Tasks hold a few megabytes of text at a time. Hashes are 64-bit and the same in
every process; spans of equal content have equal hashes wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 22
WORD_SPACE = np.zeros(256, bool)
WORD_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_FIELDS = ((2**31 - 1, 1103515245), (2**31 - 19, 1812433253))  # primes and a base for each
_powers: dict[tuple[int, int], np.ndarray] = {}


def _power(base: int, prime: int, n: int) -> np.ndarray:
    """The first n powers of a base modulo a prime."""
    p = _powers.get((base, prime), np.ones(1, np.uint64))
    while len(p) < n:
        p = np.concatenate((p, p * np.uint64(pow(base, len(p), prime)) % np.uint64(prime)))
    _powers[base, prime] = p
    return p[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes of any spans of a sequence of 64-bit codes, each in constant time.

    Spans are polynomials modulo two primes. Modulo a power of two, some repetitive texts would have equal
    hashes whatever the base.
    """

    def __init__(self, codes: np.ndarray):
        self._sums = []
        for prime, base in _FIELDS:
            p, sums = np.uint64(prime), np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes % p * _power(base, prime, len(codes)) % p, out=sums[1:])
            self._sums.append(sums)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = (end - start).astype(np.uint64)
        for (prime, base), sums in zip(_FIELDS, self._sums):
            p, back = np.uint64(prime), _power(pow(base, -1, prime), prime, len(sums))
            out = mix((out << np.uint64(31)) ^ ((sums[end] - sums[start]) % p * back[start] % p))
        return out


def byte_codes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    return (_LOWER_CODES if lower else _CODES)[data]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most `limit` bytes of text, or one row, and at most `rows` rows."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, min(at + rows, int(np.searchsorted(ends, before + limit, side="right"))))
            yield batch.slice(at, to - at)
            at = to


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each row's offsets in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def words_of(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = WORD_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word (one more entry than rows)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~space[data]
    edge = np.zeros(len(data) + 1, bool)  # True where a row begins
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start+1, ... of every (start, length), one after the other."""
    shift = starts - np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(starts) else starts
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every `width` neighbours; width - 1 entries fewer than values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def as_long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64))
