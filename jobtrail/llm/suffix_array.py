"""Suffix sorting in linear time by grouping suffixes that begin with the same Lyndon word."""

from __future__ import annotations

from collections.abc import Sequence


def group_suffixes(text: Sequence[int]) -> tuple[list[list[int]], list[int]]:
    """Groups of suffixes in ascending order, and for each suffix the last earlier one of a lower group.

    Suffixes start in groups of one first symbol. The groups are then taken from
    the highest down. The Lyndon word of a group extends that of the last lower
    suffix before it, as often as it stands there in a row. So that lower suffix
    moves to a new group just above its old one, higher for more repeats.
    """
    n, symbols = len(text), sorted(set(text))
    number = {symbol: k for k, symbol in enumerate(symbols)}
    group = [number[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in symbols]
    for suffix, own in enumerate(group):
        members[own].append(suffix)
    below = list(range(-1, len(symbols) - 1))
    above = [*range(1, len(symbols)), -1]
    done, before, ordered = [False] * n, [-1] * n, []
    current = len(symbols) - 1
    while current >= 0:
        own = [suffix for suffix in members[current] if group[suffix] == current]
        for suffix in own:
            done[suffix] = True
        repeats: dict[int, int] = {}
        for suffix in own:
            lower = suffix - 1
            while lower >= 0 and done[lower]:
                lower = before[lower]
            before[suffix] = lower
            if lower >= 0:
                repeats[lower] = repeats.get(lower, 0) + 1
        if own:
            ordered.append(own)
        moved: dict[tuple[int, int], list[int]] = {}
        for suffix in sorted(repeats):
            moved.setdefault((group[suffix], -repeats[suffix]), []).append(suffix)
        # Higher repeats first: each further group is put below the ones before it, just above the old one.
        for old, count in sorted(moved):
            new, rising = len(members), moved[old, count]
            members.append(rising)
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for suffix in rising:
                group[suffix] = new
        current = below[current]
    return ordered[::-1], before


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes in order; the last symbol must be smaller than all others.

    The smallest suffix is known. Each suffix in order places the one that begins
    a symbol earlier, and those that its pointers lead to, at the first free place
    of their group.
    """
    groups, before = group_suffixes(text)
    free, at = [0] * len(text), 0
    for own in groups:
        for suffix in own:
            free[suffix] = at
        at += len(own)
    place_of = {start: start for start in free}
    out, placed = [-1] * len(text), [False] * len(text)
    out[0], placed[len(text) - 1] = len(text) - 1, True
    place_of[0] = 1
    for rank in range(len(text)):
        suffix = out[rank] - 1
        while suffix >= 0 and not placed[suffix]:
            start = free[suffix]
            out[place_of[start]], placed[suffix] = suffix, True
            place_of[start] += 1
            suffix = before[suffix]
    return out
