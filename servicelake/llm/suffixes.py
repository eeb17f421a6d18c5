"""The order of a text's suffixes up to a given depth, with a difference cover.

Positions whose remainder by 16 lies in a difference cover are ranked first, by
doubling. Two suffixes that agree on their first 16 bytes then need no further
reading: some shift below 16 takes both to ranked positions. Suffixes are ordered one
bucket of equal first bytes after another, so the working set is a bucket, not the text.
"""

from __future__ import annotations

import numpy as np

PERIOD = 16
COVER = np.array([0, 1, 2, 5, 8])  # every remainder by 16 is a difference of two of these


def _shifts() -> np.ndarray:
    inside = np.isin(np.arange(PERIOD), COVER)
    table = np.zeros((PERIOD, PERIOD), np.int64)
    for i in range(PERIOD):
        for j in range(PERIOD):
            table[i, j] = next(d for d in range(PERIOD) if inside[(i + d) % PERIOD] and inside[(j + d) % PERIOD])
    return table


SHIFT = _shifts()


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _after(values: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` positions further on, 0 past the end."""
    moved = np.zeros_like(values)
    moved[:-by] = values[by:]
    return moved


def window_ranks(text: np.ndarray, starts: np.ndarray, width: int, bucket: int = 1 << 18) -> np.ndarray:
    """Rank, by byte order, of the ``width`` bytes at each of ``starts``; equal strings share a rank.

    ``width`` is at least 32 and each window lies within ``text``. ``bucket`` is the
    number of suffixes ordered at a time (more when one bucket of equal heads is larger)."""
    if not len(starts):
        return np.zeros(0, np.int64)
    word = np.concatenate([text, np.zeros(width, np.uint8)]).astype(np.uint64)
    for half in (1, 2, 4):
        word = (word << np.uint64(8 * half)) | _after(word, half)
    size = len(word)
    head = _dense(word)
    head = _dense(head * size + _after(head, 8))

    depth = (width - PERIOD) // PERIOD * PERIOD
    sample = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER))
    cover, reach = head.copy(), PERIOD
    while reach < depth:
        step = min(reach, depth - reach)
        cover[sample] = _dense(cover[sample] * size + np.where(sample + step < size, cover[np.minimum(sample + step, size - 1)], 0))
        reach += step

    order = np.argsort(head[starts], kind="stable")
    heads = head[starts[order]]
    ranks = np.empty(len(starts), np.int64)
    first = 0
    while first < len(order):
        last = min(first + bucket, len(order))
        last = int(np.searchsorted(heads, heads[last - 1], "right"))
        at = order[first:last]
        ranks[at] = first + _order_bucket(starts[at], heads[first:last], head, cover, depth, width)
        first = last
    return ranks


def _order_bucket(at: np.ndarray, group: np.ndarray, head: np.ndarray, cover: np.ndarray, depth: int, width: int) -> np.ndarray:
    """Ranks within one bucket. ``at`` comes sorted by ``group``, whose members agree on 16 bytes.

    All groups are partitioned around a pivot of their own at once, until each is a single
    string: cover ranks settle bytes up to ``depth`` past the shift, head ranks the rest."""
    ranks = np.empty(len(at), np.int64)
    member = np.arange(len(at))
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    place = np.repeat(first, np.diff(np.r_[first, len(at)]))  # the rank that the group's smallest string gets
    done = np.zeros(len(at), bool)
    while len(member):
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        sizes = np.diff(np.r_[first, len(place)])
        alone = np.repeat(sizes == 1, sizes) | done
        ranks[member[alone]] = place[alone]
        here, member = np.repeat(first + sizes // 2, sizes), member
        mine, pivot = at[member], at[member[here]]
        mine, pivot, member, place = mine[~alone], pivot[~alone], member[~alone], place[~alone]
        if not len(member):
            break
        shift = SHIFT[mine % PERIOD, pivot % PERIOD]
        side = np.sign(cover[mine + shift] - cover[pivot + shift])
        for tail in (depth, width - PERIOD):
            side = np.where(side == 0, np.sign(head[mine + tail] - head[pivot + tail]), side)
        turn = np.argsort(place * 3 + side, kind="stable")
        member, place, side = member[turn], place[turn], side[turn]
        cut = np.r_[True, (place[1:] != place[:-1]) | (side[1:] != side[:-1])]
        outer = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        outer = np.repeat(outer, np.diff(np.r_[outer, len(place)]))
        inner = np.flatnonzero(cut)
        inner = np.repeat(inner, np.diff(np.r_[inner, len(place)]))
        place, done = place + inner - outer, side == 0
    return ranks
