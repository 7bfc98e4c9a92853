"""Word shingles of many texts at once, and their HyperMinHash registers, in NumPy."""

from __future__ import annotations

import numpy as np

from aptfeed.llm.mph import mix64

BUCKETS = 128
MANTISSA = 10  # bits kept after a bucket's leading zeros
CHUNK_BYTES = 1 << 21

_LOWER = bytes(range(256)).lower()
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_RNG = np.random.default_rng(11)
_BYTE = _RNG.integers(1, 2**63, 256).astype(np.uint64) * ~_SPACE
_PLACE = _RNG.integers(1, 2**63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
# For each bucket all buckets, itself first and the others shuffled: where an empty one looks for a value.
_LOOK_IN = np.array([[j, *_RNG.permutation([i for i in range(BUCKETS) if i != j])] for j in range(BUCKETS)])


def chunks(texts: list[str | None]) -> list[tuple[int, int]]:
    """Ranges of texts of about ``CHUNK_BYTES`` together."""
    out, first, size = [], 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= CHUNK_BYTES:
            out.append((first, i + 1))
            first, size = i + 1, 0
    return [*out, (first, len(texts))] if first < len(texts) else out


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """For each text the sorted different 64-bit hashes of its runs of ``width`` words.

    Words lie between ASCII white space, A-Z counts as a-z. A text of fewer words
    has one shingle, all of its words; one without words has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").translate(_LOWER) for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    space = _SPACE[data]
    first = np.flatnonzero(~space & np.append(True, space[:-1]))
    ends = np.cumsum([len(r) + 1 for r in raw])
    upto = np.searchsorted(first, ends)  # words before each text's end
    if not len(first):
        return [np.zeros(0, np.uint64)] * len(texts)
    with np.errstate(over="ignore"):
        at = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data)))) if first[0] == 0 else None
        if at is None:
            at = np.arange(len(data)) - np.repeat(np.append(0, first), np.diff(np.concatenate(([0], first, [len(data)]))))
        # A letter's weight follows from its place in the word; beyond 64 letters also from which 64 they are.
        weight = _PLACE[at & 63] + (at >> 6).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C16)
        word = mix64(np.add.reduceat(_BYTE[data] * weight, first), 1)
        run = np.zeros(len(word), np.uint64)
        for k in range(width):
            run[: len(word) - k] += word[k:] * _PLACE[k]
        run = mix64(run, 2)
        out, start = [], 0
        for end in upto.tolist():
            n = end - start
            if n >= width:
                out.append(np.unique(run[start : end - width + 1]))
            elif n:
                short = (word[start:end] * _PLACE[:n]).sum(dtype=np.uint64) + np.uint64(n)
                out.append(mix64(np.array([short]), 3))
            else:
                out.append(np.zeros(0, np.uint64))
            start = end
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers, a row of ``BUCKETS`` for each set.

    A shingle's low bits choose the bucket. Of the least value there, the number
    of leading zeros and the next ``MANTISSA`` bits are kept. An empty bucket takes
    the value of another, in an order of its own, so that small sets compare as
    well as large ones.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    if not sizes.sum():
        return np.zeros((len(sets), BUCKETS), np.uint16)
    values = np.concatenate(sets)
    least = np.full(len(sets) * BUCKETS, 2**64 - 1, np.uint64)
    at = np.repeat(np.arange(len(sets)) * BUCKETS, sizes) + (values % np.uint64(BUCKETS)).astype(np.int64)
    np.minimum.at(least, at, values >> np.uint64(7))
    part, power = np.frexp(least.astype(float))
    found = ((57 - np.minimum(power, 57)) << MANTISSA) + ((part * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    found = found.reshape(-1, BUCKETS).astype(np.uint16)
    full = (least != 2**64 - 1).reshape(-1, BUCKETS)
    gaps = np.flatnonzero(~full.all(1) & (sizes > 0))
    for some in np.array_split(gaps, len(gaps) // 256 + 1):
        source = full[some][:, _LOOK_IN].argmax(2)
        found[some] = np.take_along_axis(found[some], _LOOK_IN[np.arange(BUCKETS), source], 1)
    return found


def band_keys(found: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` registers, different in each band."""
    bands = found.reshape(len(found), -1, rows).astype(np.uint64)
    with np.errstate(over="ignore"):
        total = (bands * _PLACE[:rows]).sum(2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64) * _PLACE[60]
    return mix64(total, 4).view(np.int64)


def estimated_jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets by their registers, less what different values agree on by chance."""
    chance = 1 / 3 / (1 << MANTISSA)  # equal leading zeros in one of three cases, and an equal mantissa
    return np.maximum(0, ((a == b).mean(1) - chance) / (1 - chance))
