"""A compressed full-text index over sequences of words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class _Bits:
    """Bits in 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FMIndex:
    """Index of texts for patterns of up to ``length`` words.

    ``texts`` are 64-bit words, one text after the other, and ``sizes`` their
    lengths.  The last words of all texts' suffixes in sorted order are kept
    in a wavelet tree: a row of bits for each binary digit of a word's number.
    """

    def __init__(self, texts: np.ndarray, sizes: np.ndarray, length: int):
        self.length = length
        self.alphabet, codes = np.unique(texts, return_inverse=True)
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        symbols = np.zeros(len(texts) + len(sizes), np.int64)
        symbols[np.arange(len(texts)) + owner] = codes + 1
        closing = ends + np.arange(len(sizes))
        self.owner = np.repeat(np.arange(len(sizes)), sizes + 1)

        # each text closes with a mark of its own, so that no match runs on into the next
        rank = symbols + len(sizes)
        rank[closing] = np.arange(len(sizes))
        ranks, reach = [rank], 1
        while True:
            ahead = np.zeros(len(rank), np.int64)
            ahead[:-reach or None] = rank[reach:] + 1 if reach < len(rank) else 0
            keys = rank * (len(rank) + len(self.alphabet) + len(sizes) + 2) + ahead
            order = np.argsort(keys, kind="stable")
            steps = np.diff(keys[order]) != 0
            rank = np.empty(len(keys), np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(steps)])
            ranks.append(rank)
            reach *= 2
            if steps.all():
                break
        self.order = order
        self.wide = self._groups(ranks, length)
        self.narrow = self._groups(ranks, length - 1)

        last = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=len(self.alphabet) + 1))])
        self.levels = []
        for digit in range(len(self.alphabet).bit_length() - 1, -1, -1):
            bits = (last >> digit) & 1 == 1
            self.levels.append((digit, _Bits(bits)))
            last = np.concatenate([last[~bits], last[bits]])
        self.begin = np.zeros(len(self.alphabet) + 2, np.int64)
        changes = np.flatnonzero(np.diff(last, prepend=-1))
        self.begin[last[changes]] = changes

    def _groups(self, ranks: list[np.ndarray], length: int) -> np.ndarray:
        """Where each run of suffixes with the same first ``length`` words begins, and the end."""
        same, done = np.ones(len(self.order) - 1, bool), 0
        for level in range(length.bit_length() - 1, -1, -1):
            if length >> level & 1:
                rank = ranks[min(level, len(ranks) - 1)]
                places = np.minimum(self.order + done, len(rank) - 1)
                same &= rank[places[1:]] == rank[places[:-1]]
                done += 1 << level
        return np.concatenate([[0], np.flatnonzero(~same) + 1, [len(self.order)]])

    def _step(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Suffixes that begin with the symbol and go on with a suffix before ``place``."""
        for digit, bits in self.levels:
            ones = bits.ones(place)
            place = np.where((symbols >> digit) & 1 == 1, bits.zeros + ones, place - ones)
        return self.first[symbols] + place - self.begin[symbols]

    def windows(self, texts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every window of ``length`` words of the given texts that occurs in the index.

        Returns the place of the window's first word in ``texts`` and its group
        in ``wide``.  All texts are searched backwards in step: a full match
        drops its last word and takes the one before its first; a failed one
        starts over one word before its end.
        """
        codes = np.searchsorted(self.alphabet, texts)
        known = codes < len(self.alphabet)
        known[known] = self.alphabet[codes[known]] == texts[known]
        codes = np.where(known, codes + 1, 0)
        ends = np.cumsum(sizes)
        floor, at = ends - sizes, ends - 1
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.order))
        matched = np.zeros(len(sizes), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while True:
            live = at + 1 - floor + matched >= self.length
            live &= at >= floor
            if not live.all():
                floor, at, low, high, matched = (x[live] for x in (floor, at, low, high, matched))
            if not len(at):
                break
            full = matched == self.length
            group = np.searchsorted(self.narrow, low[full], "right")
            low[full], high[full] = self.narrow[group - 1], self.narrow[group]
            matched[full] -= 1
            symbols = codes[at]
            low, high = self._step(symbols, low), self._step(symbols, high)
            failed = (low >= high) | (symbols == 0)
            at = np.where(failed, at + matched - 1, at - 1)
            matched = np.where(failed, 0, matched + 1)
            low[failed], high[failed] = 0, len(self.order)
            full = matched == self.length
            found.append((at[full] + 1, np.searchsorted(self.wide, low[full], "right") - 1))
        places, groups = (np.concatenate([x[k] for x in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
        return places, groups
