"""Text columns as byte arrays, and n-gram hashes over them, for numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: True for the characters that separate words: space and U+0009 to U+000D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps the bytes of A-Z to a-z and leaves the rest.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes that one step of vectorised work looks at, whatever the length of a text.
WINDOW = 1 << 20


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and where each row starts (one more entry than rows).

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def row_sums(values: np.ndarray, begin: int, offsets: np.ndarray, totals: np.ndarray) -> None:
    """Add ``values``, one for each byte from ``begin`` on, to the totals of the rows they lie in."""
    end = begin + len(values)
    first = np.searchsorted(offsets, begin, "right") - 1
    last = np.searchsorted(offsets, end, "left")
    rows = np.arange(first, last)
    rows = rows[offsets[rows + 1] > offsets[rows]]
    cuts = np.maximum(offsets[rows], begin) - begin
    totals[rows] += np.add.reduceat(values, cuts, dtype=np.float64)


def gram_windows(
    data: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...], bits: int
) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Hash the byte n-grams inside words, window by window.

    Yields the window's first byte and, for each length, the bucket of the
    n-gram starting at each byte and whether there is one: n-grams do not
    reach over white space or into the next text. One that begins a word
    hashes differently from the same bytes further on. A-Z count as a-z.
    """
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    for begin in range(0, len(data), WINDOW):
        end = min(begin + WINDOW, len(data))
        stop = min(end + max(lengths) - 1, len(data))
        text = LOWER[data[begin:stop]]
        word = ~IS_SPACE[text]
        inner = word & ~starts[begin:stop]
        pad = np.zeros(max(lengths), bool)
        inner = np.concatenate([inner, pad])
        codes = np.concatenate([text, pad]).astype(np.uint32)
        n = end - begin
        before = np.empty(n, bool)
        before[1:] = inner[1:n] & word[: n - 1]
        before[0] = begin > 0 and inner[0] and not IS_SPACE[data[begin - 1]]
        ok, key = word[:n], codes[:n] + np.uint32(256) * ~before
        found = []
        for k in range(1, max(lengths) + 1):
            if k > 1:
                ok = ok & inner[k - 1 : k - 1 + n]
                key = key * np.uint32(0x01000193) + codes[k - 1 : k - 1 + n]
            if k in lengths:
                mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * k)
                found.append((mixed >> np.uint32(32 - bits), ok))
        yield begin, found


def count_words(column: pa.Array) -> np.ndarray:
    """The number of runs of characters other than white space in each text."""
    data, offsets = text_buffer(column)
    counts = np.zeros(len(offsets) - 1)
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    for begin in range(0, len(data), WINDOW):
        space = IS_SPACE[data[max(0, begin - 1) : begin + WINDOW]]
        before = space[:-1] if begin else np.concatenate([[True], space[:-1]])
        here = space[1:] if begin else space
        row_sums(~here & (before | starts[begin : begin + len(here)]), begin, offsets, counts)
    return counts.astype(np.int64)


def slices(rows: int, offsets: np.ndarray, most: int = 4 * WINDOW) -> Iterator[tuple[int, int]]:
    """Ranges of rows with up to ``most`` bytes of text together, or a single longer row."""
    begin = 0
    while begin < rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1)
        yield begin, min(end, rows)
        begin = end


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of some text and the byte at which each starts. A-Z count as a-z.

    Texts that lie end to end must be separated by white space.
    """
    hashes, places, begin = [], [], 0
    while begin < len(data):
        end = min(begin + WINDOW, len(data))
        if end < len(data):
            gaps = np.flatnonzero(IS_SPACE[data[begin:end]])
            while not len(gaps) and end < len(data):
                more = min(end + WINDOW, len(data))
                gaps, end = np.flatnonzero(IS_SPACE[data[end:more]]) + end - begin, more
            end = begin + int(gaps[-1]) + 1 if len(gaps) else end
        part = LOWER[data[begin:end]]
        inside = ~IS_SPACE[part]
        starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]))
        if len(starts):
            lengths = np.diff(np.append(starts, len(part)))
            place = np.arange(starts[0], len(part)) - np.repeat(starts, lengths)
            powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
            value = (part[starts[0] :].astype(np.uint64) + np.uint64(1)) * inside[starts[0] :] * powers[place]
            hashes.append(mix(np.add.reduceat(value, starts - starts[0])))
            places.append(starts + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches the top bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
