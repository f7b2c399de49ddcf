"""The merge loop of byte-level BPE, as it runs inside a task.

Symbols form a doubly linked list, and each mergeable pair waits in the bucket of its rank. Find-first-set on
a hierarchical bitmap gives the lowest occupied bucket. Entries are never removed when a neighbour changes;
they are recognised as stale when their turn comes. No step rescans a pre-token, so one of a million bytes
costs no more per byte than a short one. Pre-tokens do not affect each other, which lets many share one queue
and a whole bucket merge in a few array operations.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cohortwatch.llm.arrays import lengths_to_offsets, find_run_offsets

NO_RANK = np.iinfo(np.int32).max


class MergeTable(NamedTuple):
    """The id of each byte, and the rank of every pair of tokens that spells another token."""

    size: int
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "MergeTable":
        """The table of a vocabulary in which a token's id is its rank."""
        size = max(ranks.values()) + 1
        merges = sorted(
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        pairs, merged = np.array([*merges, (np.iinfo(np.int64).max, NO_RANK)]).T
        byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        return cls(size, byte_ids, pairs.copy(), merged.astype(np.int32))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or ``NO_RANK``."""
        wanted = left.astype(np.int64) << 32 | right
        found = self.pairs.searchsorted(wanted)
        return np.where(self.pairs[found] == wanted, self.ranks[found], NO_RANK)


class RankQueue:
    """Buckets of list positions by rank, under levels of 64-bit words that mark the occupied ones."""

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = (size + 63) // 64
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Put each position that has a rank into that rank's bucket."""
        mergeable = np.flatnonzero(ranks != NO_RANK)
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        ranks, positions = ranks[order], positions[order]
        bounds = find_run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self._buckets:
                self._buckets[rank], index = [], rank
                for level in self._levels:
                    index, bit = divmod(index, 64)
                    level[index] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Empty the lowest occupied bucket, and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            rank = rank * 64 + (level[rank] & -level[rank]).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


def merge_pretokens(
    pieces: Sequence[bytes], table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all pre-tokens, end to end, and how many each of them has.

    Within a pre-token the pair of lowest rank merges first, and of equal pairs the leftmost.
    """
    symbols = _LinkedSymbols(pieces, table)
    while symbols.queue:
        rank, positions = symbols.queue.pop()
        current = positions[symbols.ranks[positions] == rank]
        if len(current):
            current.sort()
            symbols.merge(current, rank)
    ids = symbols.ids[symbols.ids >= 0]
    fences = ids == table.size
    return ids[~fences], np.diff(np.flatnonzero(fences)) - 1


class _LinkedSymbols:
    """The linked symbols of many pre-tokens, fenced by an id that merges with nothing."""

    def __init__(self, pieces: Sequence[bytes], table: MergeTable):
        self.table = table
        self.fences = lengths_to_offsets([len(piece) + 1 for piece in pieces])
        self.ids = table.byte_ids[
            np.frombuffer(b"\0".join([b"", *pieces, b""]), np.uint8)
        ]
        self.ids[self.fences] = table.size
        positions = np.arange(len(self.ids), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        self.ranks = table.rank_of(self.ids, np.roll(self.ids, -1))
        self.queue = RankQueue(table.size)
        self.queue.push(self.ranks, positions)

    def merge(self, waiting: np.ndarray, rank: int) -> None:
        """Merge the pairs of one rank that start at the ascending positions ``waiting``."""
        left = waiting if len(waiting) == 1 else self._ready(waiting, rank)
        right = self.next[left]
        after = self.next[right]
        self.ids[left], self.ids[right], self.ranks[right] = rank, -1, NO_RANK
        self.next[left], self.previous[after] = after, left

        before = self.previous[left]
        changed = np.concatenate(
            [left, before[:1], before[1:][before[1:] != left[:-1]]]
        )
        self.ranks[changed] = ranks = self.table.rank_of(
            self.ids[changed], self.ids[self.next[changed]]
        )
        self.queue.push(ranks, changed)

    def _ready(self, waiting: np.ndarray, rank: int) -> np.ndarray:
        """The pairs that would merge one after another, from the left, before any other rank has its turn."""
        piece = self.fences.searchsorted(waiting)
        if (piece[1:] != piece[:-1]).all():
            return waiting
        # In a run of overlapping pairs, as in "aaaa", every second one merges.
        order = np.arange(len(waiting))
        overlaps = np.append(False, self.next[waiting[:-1]] == waiting[1:])
        disjoint = (
            order - np.maximum.accumulate(np.where(overlaps, 0, order))
        ) % 2 == 0
        left, piece = waiting[disjoint], piece[disjoint]

        # A merge may form a pair of lower rank. The later pairs of its pre-token must then wait for that one.
        followed = np.flatnonzero(piece[:-1] == piece[1:])
        first = left[followed]
        after = self.next[self.next[left]]
        merged = np.full(len(first), rank, np.int32)
        adjoins = np.append(False, after[:-1] == left[1:])[followed]
        lower = (
            self.table.rank_of(
                np.where(adjoins, merged, self.ids[self.previous[first]]), merged
            )
            < rank
        )
        lower |= self.table.rank_of(merged, self.ids[after[followed]]) < rank
        if not lower.any():
            return left
        halted = np.zeros(len(left), np.int64)
        halted[followed[lower] + 1] = piece[followed[lower]]
        deferred = np.maximum.accumulate(halted) == piece
        again = np.setdiff1d(waiting, left[~deferred], assume_unique=True)
        self.queue.push(self.ranks[again], again)
        return left[~deferred]
