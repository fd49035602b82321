"""Compression of token ids by a grammar of frequent pairs.

A pair of neighbouring ids that occurs often becomes a symbol of its own, with
a rule that names the two, and so on with the symbols made that way, until no
pair is worth a rule.  The length that each symbol expands to is kept, so any
stretch of the ids can be read without expanding what comes before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: A rule costs three numbers, so a pair must occur at least so often.
MIN_USES = 4
#: Rounds end when so many in a row each shorten the sequence by less than this share.
IDLE_ROUNDS, IDLE_SHARE = 6, 0.002
#: Frequent pairs are looked up in a table of so many places.
TABLE_BITS = 18


def equal_pairs(symbols: np.ndarray) -> np.ndarray:
    """Starts of pairs of equal symbols; those of a run do not overlap."""
    same = symbols[1:] == symbols[:-1]
    at = np.flatnonzero(same)
    if not len(at):
        return at
    first = np.append(True, np.diff(at) > 1)
    run_start = at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
    return at[(at - run_start) % 2 == 0]


def unequal_pairs(symbols: np.ndarray, count: int, turn: int) -> np.ndarray:
    """Starts of pairs whose first symbol is of one kind and whose second is of the other.

    Every turn deals the symbols anew.  No two such pairs overlap, so all
    frequent ones can be replaced at once.
    """
    mixed = (np.arange(count, dtype=np.uint64) + np.uint64(turn * 0x9E3779B9)) * np.uint64(0xD6E8FEB86659FD93)
    second = ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(63)).astype(bool)
    kind = second[symbols]
    return np.flatnonzero(~kind[:-1] & kind[1:])


def frequent(keys: np.ndarray, most: int) -> np.ndarray:
    """Pairs that occur often enough, the most frequent first."""
    ordered = np.sort(keys)
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    uses = np.diff(np.append(starts, len(ordered)))
    worth = np.flatnonzero(uses >= MIN_USES)
    worth = worth[np.argsort(-uses[worth], kind="stable")][:most]
    return ordered[starts[worth]]


def compress(ids: np.ndarray, most_symbols: int = 1 << 32) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of plain symbols, the rules (two symbols each) and the sequence left.

    Rule n stands for symbol ``plain + n`` and uses only earlier symbols.
    ``most_symbols`` bounds plain symbols and rules together.
    """
    symbols = ids.astype(np.int64)
    plain = count = int(symbols.max(initial=-1)) + 1
    rules, turn, idle = [], 0, 0
    while idle < IDLE_ROUNDS and count < most_symbols and len(symbols) > 1:
        at = equal_pairs(symbols) if turn % 4 == 0 else unequal_pairs(symbols, count, turn)
        turn += 1
        keys = symbols[at] * count + symbols[at + 1]
        chosen = frequent(keys, most_symbols - count) if len(keys) else keys
        place = (chosen.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        _, kept = np.unique(place, return_index=True)  # of pairs in one place the most frequent; others wait
        chosen, place = chosen[np.sort(kept)], place[np.sort(kept)]
        table = np.full(1 << TABLE_BITS, -1, np.int64)
        table[place] = np.arange(len(chosen))
        number = table[(keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        hit = np.flatnonzero(number >= 0)
        hit = hit[chosen[number[hit]] == keys[hit]]
        idle = idle + 1 if len(hit) <= IDLE_SHARE * len(symbols) else 0
        if len(hit):
            rules.append(np.stack(np.divmod(chosen, count), 1))
            symbols[at[hit]] = count + number[hit]
            stays = np.ones(len(symbols), bool)
            stays[at[hit] + 1] = False
            symbols, count = symbols[stays], count + len(chosen)
    return plain, np.concatenate(rules) if rules else np.zeros((0, 2), np.int64), symbols


def layers(plain: int, rules: np.ndarray) -> Iterator[slice]:
    """Cuts the rules into stretches that use only symbols made before each stretch."""
    needs, start = rules.max(1, initial=-1) - plain, 0
    while start < len(rules):
        own = needs[start:] >= start
        stop = start + int(own.argmax()) if own.any() else len(rules)
        yield slice(start, stop)
        start = stop


def lengths_of(plain: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule's symbol expands to."""
    sizes = np.ones(plain + len(rules), np.int64)
    for layer in layers(plain, rules):
        sizes[plain + layer.start:plain + layer.stop] = sizes[rules[layer]].sum(1)
    return sizes[plain:]


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several stretches one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Expander:
    """Expands a compressed sequence to ids, whole or any stretch of it."""

    def __init__(self, plain: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray):
        self.symbols, self.sizes = symbols, np.append(np.ones(plain, np.int64), lengths)
        self.ends = np.cumsum(self.sizes[symbols])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids = np.arange(self.sizes.sum(), dtype=np.uint32)  # of every symbol, one after another
        for layer in layers(plain, rules):
            parts = rules[layer].ravel()
            first = self.starts[plain + layer.start]
            found = self.ids[stretches(self.starts[parts], self.sizes[parts])]
            self.ids[first:first + len(found)] = found

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, stop - 1], "right")
        symbols = self.symbols[first:last + 1]
        skipped = start - (self.ends[first] - self.sizes[symbols[0]])
        return self.ids[stretches(self.starts[symbols], self.sizes[symbols])[skipped:skipped + stop - start]]
