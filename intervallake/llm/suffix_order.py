"""Suffix array by grouping: linear time, with no recursion and no renaming of the sequence.

A suffix begins with a longest Lyndon word and goes on with the next smaller suffix.  The
first phase sorts suffixes into groups by that word.  It takes groups from the largest down;
each tells the nearest position to the left that lies in a smaller group that its word grows
by the group's word, as often as the group points there.  The second phase fills the groups:
members of a group are ordered as the smaller suffixes that follow their common word.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of integers in ascending order."""
    n = len(symbols)
    if n == 0:
        return np.empty(0, np.int64)
    group = _word_groups(np.asarray(symbols))
    # The next smaller suffix is the next position in the same or a smaller group.
    following = [n] * n
    tied: list[list[int] | None] = [None] * (n + 1)
    for i in range(n - 1, -1, -1):
        j = i + 1
        while j < n and group[j] > group[i]:
            j = following[j]
        following[i] = j
        if tied[j] is None:
            tied[j] = [i]
        else:
            tied[j].append(i)
    free = list(range(n))
    order = [0] * n
    for i in tied[n]:
        order[free[group[i]]] = i
        free[group[i]] += 1
    for at in range(n):
        followers = tied[order[at]]
        if followers:
            for i in followers:
                place = group[i]
                order[free[place]] = i
                free[place] += 1
    return np.array(order, np.int64)


def _word_groups(symbols: np.ndarray) -> list[int]:
    """For each suffix, where the group of its longest Lyndon prefix starts in sorted order."""
    by_symbol = np.argsort(symbols, kind="stable")
    ordered = symbols[by_symbol]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    sizes = np.diff(np.r_[starts, len(symbols)])
    first = np.empty(len(symbols), np.int64)
    first[by_symbol] = np.repeat(starts, sizes)
    place = np.empty(len(symbols), np.int64)
    place[by_symbol] = np.arange(len(symbols))
    members, place, group = by_symbol.tolist(), place.tolist(), first.tolist()
    end = dict(zip(starts.tolist(), (starts + sizes).tolist()))
    smaller = [-2] * len(symbols)  # nearest position to the left in a smaller group

    top = len(members)
    while top:
        start = group[members[top - 1]]
        pointed = []
        for i in (sorted(members[start:top]) if top - start > 1 else members[start:top]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed.append(j)
        top = start
        if len(pointed) == 1:
            moves = (pointed,)
        else:
            by_times = defaultdict(list)
            for j, times in Counter(pointed).items():
                by_times[times].append(j)
            moves = [by_times[times] for times in sorted(by_times, reverse=True)]
        for move in moves:
            # Swap the suffixes to the end of their groups, then cut the ends off as new groups.
            cut = {}
            for j in move:
                old = group[j]
                last = cut.get(old, end[old]) - 1
                other, at = members[last], place[j]
                members[at], members[last] = other, j
                place[other], place[j] = at, last
                cut[old] = last
            for old, new in cut.items():
                if new > old:
                    stop = end[old]
                    end[old], end[new] = new, stop
                    for at in range(new, stop):
                        group[members[at]] = new
    return group
