"""Adaptive context-mixing range coder for token ids.

Each id is coded in one step from a mix of three predictions: the id that last
followed the two ids before (order 2), the one that last followed the id before
(order 1), and how often each id has come so far (order 0). How much each counts
follows from how often it has been right so far. The ids of a frame are cut into
lanes that are coded side by side in numpy, in blocks of one id from each lane.
All lanes share what they learn, every few blocks. Every frame starts from scratch and carries a
checksum, so frames can be read and checked on their own. All arithmetic is on
whole numbers and gives the same on any machine.
"""

from __future__ import annotations

import zlib

import numpy as np

#: The most ids in a block, which are coded side by side, and in a frame.
BLOCK = 4096
FRAME = BLOCK * 512
#: The fewest blocks in a frame of several lanes.
FEWEST = 256
#: After how many blocks the model learns, at first and at most.
LEARN_FIRST, LEARN = 1, 32
#: Predictions of order 2 share this many places by a hash of their context.
SLOT_BITS = 18
#: The shares of the three orders add up to 1 << ORDER_BITS, those of all ids in order 0 to 1 << ID_BITS.
ORDER_BITS, ID_BITS = 12, 20
IDS = 1 << 16

ZERO = np.uint32(0)
PAIR = np.array([0x9E3779B1, 0x85EBCA77], np.uint32)
SLOT_SHIFT = np.uint32(32 - SLOT_BITS)
TOTAL_BITS = np.uint64(ORDER_BITS + ID_BITS)
WORD = np.uint64(32)
NARROW = np.uint64(1 << 32)


class _Model:
    """What a frame has shown so far, and the mix that follows from it."""

    def __init__(self) -> None:
        self.counts = np.zeros(IDS, np.int64)
        # A remembered id is stored with how sure it is: 0 for none, up to 3.
        self.pairs, self.singles = np.zeros(1 << SLOT_BITS, np.uint32), np.zeros(IDS, np.uint32)
        # How often order 2, order 1 and neither were right, by how sure both were and whether they agreed.
        self.right = np.tile([1, 1, 8], (32, 1))
        self.settle()

    def settle(self) -> None:
        """Set the shares of the orders and ids from what was counted."""
        share = 1 + self.counts * ((1 << ID_BITS) - IDS) // max(self.counts.sum(), 1)
        share[self.counts.argmax()] += (1 << ID_BITS) - share.sum()
        self.share, self.begin = share.astype(np.uint32), (np.cumsum(share) - share).astype(np.uint32)
        orders = 1 + self.right[:, :2] * ((1 << ORDER_BITS) - 3) // self.right.sum(1, keepdims=True)
        self.second, self.both = (orders[:, 0] << ID_BITS).astype(np.uint32), (orders.sum(1) << ID_BITS).astype(np.uint32)
        self.rest = ((1 << ORDER_BITS) - orders.sum(1)).astype(np.uint32)

    def expect(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """For ids after two others: their place in order 2, what orders 2 and 1 remember, and how these compare."""
        slot = (before * PAIR[0] + last * PAIR[1]) >> SLOT_SHIFT
        second, first = self.pairs.take(slot), self.singles.take(last)
        kind = (second & 3) << 2 | first & 3 | (second >> 2 == first >> 2) << np.uint32(4)
        return slot, second, first, kind

    def place(self, ids: np.ndarray, second: np.ndarray, first: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the mix puts some ids, and the share it gives them."""
        rest, middle, both = self.rest.take(kind), self.second.take(kind), self.both.take(kind)
        begin, share = both + self.begin.take(ids) * rest, self.share.take(ids) * rest
        for hit, low, high in ((first >> 2 == ids, middle, both), (second >> 2 == ids, ZERO, middle)):
            np.copyto(begin, low, where=hit)
            np.copyto(share, high - low, where=hit)
        return begin, share

    def find(self, target: np.ndarray, by_place: np.ndarray, second: np.ndarray, first: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids whose places in the mix hold ``target``, with their places and shares; ``by_place`` has those of order 0."""
        rest, middle, both = self.rest.take(kind), self.second.take(kind), self.both.take(kind)
        ids = by_place.take((np.maximum(target, both) - both) // rest).astype(np.uint32)
        begin, share = both + self.begin.take(ids) * rest, self.share.take(ids) * rest
        for expected, low, high in ((first, middle, both), (second, ZERO, middle)):
            hit = target < high
            np.copyto(ids, expected >> 2, where=hit)
            np.copyto(begin, low, where=hit)
            np.copyto(share, high - low, where=hit)
        return ids, begin, share

    def learn(self, last: np.ndarray, ids: np.ndarray, slot: np.ndarray, second: np.ndarray, first: np.ndarray, kind: np.ndarray) -> None:
        """Learn some ids from the ids before them and from what was expected."""
        again, after = second >> 2 == ids, first >> 2 == ids
        order = (np.uint32(2) - after) * ~again
        self.right += np.bincount((kind * np.uint32(3) + order).ravel(), minlength=96).reshape(32, 3)
        new = ids << 2 | 1
        for memory, at, entry, hit in ((self.pairs, slot, second, again), (self.singles, last, first, after)):
            sure = entry & 3
            kept = np.where(sure > 1, entry - np.uint32(1), new)
            np.copyto(kept, entry + (sure < 3), where=hit)
            memory[at.astype(np.int64)] = kept
        self.counts += np.bincount(ids.ravel(), minlength=IDS)
        self.settle()


def _rounds(length: int) -> list[tuple[int, int]]:
    """Where the model learns in lanes of some length: from each begin to its end."""
    found, at, step = [], 0, LEARN_FIRST
    while at < length:
        found.append((at, min(at + step, length)))
        at, step = at + step, min(2 * step, LEARN)
    return found


def _encode_lanes(rows: np.ndarray) -> list[bytes]:
    """Code each column of ids as a lane. The first two rows stand for what lies before."""
    length, lanes = len(rows) - 2, rows.shape[1]
    model, low, width = _Model(), np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    # An id takes at most one word, and one more ends the lane.
    words, size = np.zeros((lanes, length + 1), np.uint32), np.zeros(lanes, np.int64)

    def carry(lane: np.ndarray) -> None:
        """Add one to what some lanes have written."""
        at = size[lane] - 1
        while len(lane):
            words[lane, at] += 1
            over = words[lane, at] == 0
            lane, at = lane[over], at[over] - 1

    for start, end in _rounds(length):
        own = rows[start : end + 2].astype(np.uint32)
        slot, *expected = model.expect(own[:-2], own[1:-1])
        for begin, share in zip(*model.place(own[2:], *expected), strict=True):
            unit = width >> TOTAL_BITS
            begin = unit * begin
            low += begin
            carry(np.flatnonzero(low < begin))
            width = unit * share
            lane = np.flatnonzero(width < NARROW)
            settled, at = low[lane], size[lane]
            words[lane, at] = settled >> WORD
            size[lane] = at + 1
            low[lane] = settled << WORD
            width[lane] = width[lane] << WORD
        model.learn(own[1:-1], own[2:], slot, *expected)
    # One more word is enough to end inside the interval; zeros follow it.
    last = low + (NARROW - np.uint64(1))
    carry(np.flatnonzero(last < low))
    words[np.arange(lanes), size] = last >> WORD
    return [row[: end + 1].astype("<u4").tobytes() for row, end in zip(words, size, strict=True)]


def _decode_lanes(coded: list[bytes], length: int) -> np.ndarray:
    """The ids of the lanes of one frame, as columns below two rows of zeros."""
    lanes = len(coded)
    words = np.zeros((lanes, max(map(len, coded)) // 4 + 3), np.uint32)
    for row, own in zip(words, coded, strict=True):
        row[: len(own) // 4] = np.frombuffer(own, "<u4")
    # Where the next word of each lane lies; damaged lanes go on reading the zeros at the end.
    starts = np.arange(lanes) * words.shape[1]
    at, ends, words = starts + 2, starts + words.shape[1] - 1, words.ravel()
    model, width = _Model(), np.full(lanes, ~np.uint64(0))
    code = words[starts].astype(np.uint64) << WORD | words[starts + 1]
    rows = np.zeros((length + 2, lanes), np.uint16)
    for start, end in _rounds(length):
        by_place = np.repeat(np.arange(IDS, dtype=np.uint16), model.share)
        own, seen = np.zeros((end - start + 2, lanes), np.uint32), np.zeros((4, end - start, lanes), np.uint32)
        own[:2] = rows[start : start + 2]
        for step in range(end - start):
            seen[:, step] = _, second, first, kind = model.expect(own[step], own[step + 1])
            unit = width >> TOTAL_BITS
            target = np.minimum(code // unit, np.uint64((1 << 32) - 1)).astype(np.uint32)
            own[step + 2], begin, share = model.find(target, by_place, second, first, kind)
            code -= unit * begin
            width = unit * share
            lane = np.flatnonzero(width < NARROW)
            following = at[lane]
            code[lane] = code[lane] << WORD | words[following]
            at[lane] = np.minimum(following + 1, ends[lane])
            width[lane] = width[lane] << WORD
        rows[start + 2 : end + 2] = own[2:]
        model.learn(own[1:-1], own[2:], *seen)
    return rows


def encode_ids(ids: np.ndarray) -> bytes:
    """Ids below 65,536 as coded frames, each behind its number of ids, checksum, length of lanes and their sizes."""
    out = []
    for begin in range(0, len(ids), FRAME):
        part = ids[begin : begin + FRAME].astype("<u2")
        length = min(len(part), max(FEWEST, -(-len(part) // BLOCK)))
        lanes = -(-len(part) // length)
        # The last lane is filled up with its last id, which costs next to nothing.
        rows = np.zeros((length + 2, lanes), np.uint16)
        rows[2:] = np.pad(part, (0, lanes * length - len(part)), "edge").reshape(lanes, length).T
        coded = _encode_lanes(rows)
        out.append(np.array([len(part), zlib.crc32(part.tobytes()), length, *map(len, coded)], "<u4").tobytes())
        out += coded
    return b"".join(out)


def decode_ids(coded: bytes) -> np.ndarray:
    """The ids of some coded frames. A frame whose checksum is wrong raises ValueError."""
    out, at = [], 0
    while at < len(coded):
        number, check, length = np.frombuffer(coded, "<u4", 3, at).tolist()
        sizes = np.frombuffer(coded, "<u4", -(-number // length), at + 12)
        ends = at + 12 + 4 * len(sizes) + np.cumsum(sizes, dtype=np.int64)
        own = _decode_lanes([coded[end - size : end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)], length)
        own = own[2:].T.ravel()[:number].astype("<u2")
        if zlib.crc32(own.tobytes()) != check:
            raise ValueError("a frame of token ids is damaged")
        out.append(own)
        at = int(ends[-1])
    return np.concatenate(out) if out else np.zeros(0, "<u2")
