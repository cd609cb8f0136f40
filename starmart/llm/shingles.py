"""Word hashes and word shingles of whole texts, computed for a batch at once.

A word is a run of characters other than ASCII white space; ASCII letters
count as lower case.  Word hashes are differences of one running sum over the
batch's bytes, so no text is ever split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words per shingle.
WIDTH = 5

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLACE = _SEED.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Texts are hashed in runs of about this many bytes, which bounds the working memory.
_RUN_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in ``data``, the UTF-8 bytes of a text."""
    gap = np.concatenate(([True], _SPACE[data], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_STEP, len(data)), out=total[1:])
    back = _powers(_STEP_INVERSE, len(data) + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64)), starts


def _parts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut long texts at white space; a longer word stays whole."""
    start = 0
    while len(data) - start > 2 * _RUN_BYTES:
        gaps = np.flatnonzero(_SPACE[data[start:start + _RUN_BYTES]])
        end = start + int(gaps[-1]) + 1 if len(gaps) else len(data)
        if not len(gaps):
            for at in range(start + _RUN_BYTES, len(data), _RUN_BYTES):
                gaps = np.flatnonzero(_SPACE[data[at:at + _RUN_BYTES]])
                if len(gaps):
                    end = at + int(gaps[0]) + 1
                    break
        yield start, end
        start = end
    yield start, len(data)


def _runs(texts: list[bytes]) -> Iterator[list[bytes]]:
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text) + 1
        if size >= _RUN_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def text_words(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    for run in _runs(texts):
        data = np.frombuffer(b" ".join(run), dtype=np.uint8)
        found = [(words, starts + start) for start, end in _parts(data) for words, starts in [word_hashes(data[start:end])]]
        words, starts = (np.concatenate(x) for x in zip(*found, strict=True))
        ends = np.cumsum([len(x) + 1 for x in run])
        yield from np.split(words, np.searchsorted(starts, ends)[:-1])


def shingle_hashes(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``width`` words.

    A shorter text has one shingle, its whole sequence of words; a text
    without words has none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total += words[i:i + n] * _PLACE[i]
    return np.unique(mix(total))


def shingle_sets(texts: list[str | None], width: int = WIDTH) -> Iterator[np.ndarray]:
    """The shingle set of each text as sorted 64-bit hashes; a null text has none."""
    for words in text_words([(t or "").encode("utf-8", "surrogatepass") for t in texts]):
        yield shingle_hashes(words, width)
