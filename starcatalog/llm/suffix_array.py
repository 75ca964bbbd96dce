"""Suffix arrays by induced sorting, with whole buckets handled at once in numpy."""

from __future__ import annotations

import numpy as np

# Up to this many distinct symbols a reduced string is sorted by induction as well.
MOST_BUCKETS = 1_000


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexical order; a suffix sorts before its extensions.

    A suffix is of type S if it is less than the next one and L if it is greater. S suffixes that
    follow an L suffix are leftmost; the pieces between them are sorted and named, and the string
    of the names is sorted by recursion. The order of all others follows from that of these.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.append(symbols.astype(np.int64) + 1, 0)
    rising = np.diff(text)
    place = np.where(rising != 0, np.arange(n), n)
    following = np.minimum.accumulate(place[::-1])[::-1]
    is_s = np.append(rising[following] > 0, True)
    left = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    pieces = _induce(text, is_s, left)
    pieces = pieces[np.isin(pieces, left, assume_unique=True)]
    names = _names(text, left, pieces)
    if names[-1] < len(left) - 1:
        by_place = np.empty(n + 1, np.int64)
        by_place[pieces] = names
        reduced = by_place[left]
        pieces = left[suffix_array(reduced) if names[-1] < MOST_BUCKETS else _by_doubling(reduced)]
    return _induce(text, is_s, pieces)[1:]


def _induce(text: np.ndarray, is_s: np.ndarray, left: np.ndarray) -> np.ndarray:
    """All suffixes, ordered by the given order of the leftmost S suffixes."""
    n_symbols = int(text.max()) + 1
    seeds = _split(text, left, n_symbols)
    upper: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]
    lower: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]

    def spread(found: np.ndarray, into: list[list[np.ndarray]], kind: bool) -> None:
        before = found[found > 0] - 1
        before = before[is_s[before] == kind]
        if len(before):
            keys = text[before]
            order = np.argsort(keys.astype(np.int16 if n_symbols < 30_000 else np.int64), kind="stable")
            keys, before = keys[order], before[order]
            edges = np.flatnonzero(np.diff(keys, prepend=-1))
            for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(keys)], strict=True):
                into[keys[a]].append(before[a:b])

    for symbol in range(n_symbols):
        done = 0
        while done < len(upper[symbol]):  # suffixes can put others into their own bucket
            wave, done = np.concatenate(upper[symbol][done:]), len(upper[symbol])
            spread(wave, upper, False)
        if len(seeds[symbol]):
            spread(seeds[symbol], upper, False)
    for symbol in range(n_symbols - 1, -1, -1):
        done = 0
        while done < len(lower[symbol]):
            wave, done = np.concatenate(lower[symbol][done:]), len(lower[symbol])
            spread(wave, lower, True)
        if upper[symbol]:
            spread(np.concatenate(upper[symbol])[::-1], lower, True)
    lower[0] = [np.array([len(text) - 1])]
    return np.concatenate([x for up, low in zip(upper, lower, strict=True) for x in (*up, *(y[::-1] for y in reversed(low)))])


def _split(text: np.ndarray, places: np.ndarray, n_symbols: int) -> list[np.ndarray]:
    order = places[np.argsort(text[places], kind="stable")]
    return np.split(order, np.cumsum(np.bincount(text[places], minlength=n_symbols))[:-1])


def _names(text: np.ndarray, left: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Numbers for sorted pieces, equal for equal ones. A piece ends where the next one starts."""
    lengths = np.append(np.diff(left) + 1, 1)[np.searchsorted(left, pieces)]
    same = lengths[1:] == lengths[:-1]
    active, at = np.flatnonzero(same), 0
    while len(active):
        differ = text[pieces[active] + at] != text[pieces[active + 1] + at]
        same[active[differ]] = False
        at += 1
        active = active[~differ & (lengths[active] > at)]
    return np.concatenate([[0], np.cumsum(~same)])


def _by_doubling(symbols: np.ndarray) -> np.ndarray:
    """Suffix order for a large alphabet: rank by 1, 2, 4... symbols until all ranks differ."""
    rank, width = symbols.astype(np.int64), 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[:-width] = rank[width:] + 1
        keys = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(keys, kind="stable")
        ranked = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        if ranked[-1] == len(rank) - 1:
            return order
        rank[order] = ranked
        width *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in order, the symbols it shares with the one before it, ``most`` at most.

    They are computed in text order: where the symbols in front of both suffixes agree, the value
    is one less than that of the suffix one further left, so only the others are compared.
    """
    n = len(symbols)
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    inner = np.flatnonzero((previous > 0) & (np.arange(n) > 0))
    fresh = np.ones(n, bool)
    fresh[inner] = symbols[inner - 1] != symbols[previous[inner] - 1]
    shared = np.zeros(n, np.int64)
    active = np.flatnonzero(fresh & (previous >= 0))
    while len(active):
        a, b = active + shared[active], previous[active] + shared[active]
        inside = (a < n) & (b < n)
        active, a, b = active[inside], a[inside], b[inside]
        active = active[symbols[a] == symbols[b]]
        shared[active] += 1
    start = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return np.minimum(np.maximum(shared[start] - (np.arange(n) - start), 0), most)[order]
