"""Content-defined cut points from a gear rolling hash over the last 32 bytes.

A cut depends only on the bytes just before it, so an insertion moves the cuts after it along
with the text and equal passages are cut alike wherever they stand.
"""

from __future__ import annotations

import numpy as np

WINDOW = 32
GEAR = np.random.default_rng(20240501).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of GEAR[byte k back] << k over the last 32 bytes, modulo 2**32.

    The sum over 2w bytes is the sum over w bytes plus the one w bytes earlier, shifted, so five
    doublings replace a loop over the bytes.
    """
    hashes = GEAR[data]
    width = 1
    while width < WINDOW:
        hashes[width:] += hashes[:-width] << np.uint32(width)
        width *= 2
    return hashes


def cut_points(data: np.ndarray, offsets: np.ndarray, mean: int, least: int, most: int) -> np.ndarray:
    """Ascending chunk starts over texts laid end to end; every text starts a chunk.

    ``offsets`` has the start of each text and the total length. About one byte in ``mean``
    (a power of two) is a candidate. One that follows another by less than ``least`` bytes is
    skipped, and a chunk that would exceed ``most`` bytes is cut at multiples of ``most``. Cuts
    move back to the first byte of a UTF-8 character.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    found = np.flatnonzero((gear_hashes(data) >> np.uint32(32 - int(mean).bit_length() + 1)) == 0) + 1
    starts = offsets[:-1][np.diff(offsets) > 0]
    text = np.searchsorted(starts, found, side="right") - 1
    # The hash near the start of a text still covers bytes of the text before it.
    own = (found - starts[text] >= WINDOW) & (found < len(data))
    found, text = found[own], text[own]
    apart = (np.diff(found, prepend=-1) >= least) | (np.diff(text, prepend=-1) > 0)
    cuts = np.union1d(starts, found[apart & (found - starts[text] >= least)])
    lengths = np.diff(cuts, append=len(data))
    extra = (lengths - 1) // most
    if extra.any():
        step = np.arange(extra.sum() + len(cuts)) - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1)
        cuts = np.repeat(cuts, extra + 1) + step * most
    while (inside := (data[cuts] & 0xC0) == 0x80).any():
        cuts = cuts - inside
    return cuts


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def anchors(data: np.ndarray, offsets: np.ndarray, gram: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with a common anchor: first start, number of starts, anchor's hash.

    Every string of ``length`` bytes within a text has one anchor, the gram in it with the least
    hash, the first one of equals. So equal strings have equal anchors.
    """
    width = length - gram + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A gram's hash is put together from hashes of 1, 2, 4... bytes.
    part, hashes, size, done = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)[data], None, 1, 0
    while done < gram:
        if gram & size:
            ahead = part[done:]
            hashes = ahead if hashes is None else (hashes[: len(ahead)] * np.uint64(0x9E3779B97F4A7C15)) ^ (ahead >> np.uint64(29)) ^ ahead
            done += size
        if done < gram:
            part = part[:-size] * np.uint64(0xD6E8FEB86659FD93 + 2 * size) + (part[size:] ^ (part[size:] >> np.uint64(31)))
            size *= 2
    hashes = hashes[: len(data) - gram + 1]
    # The place in the lower half tells which gram is the least.
    placed = ((hashes ^ (hashes >> np.uint64(32))) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    least = (_sliding(placed, width, np.minimum) & np.uint64(2**32 - 1)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[: len(least)], dtype=np.int8))
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = least[starts]
    first = np.flatnonzero((np.diff(least, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    return starts[first], np.diff(first, append=len(starts)), hashes[least[first]].view(np.int64)
