"""Alignment of two versions of a list of named values, as in (name, value)."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence


def _numbered(items: Sequence[Hashable]) -> list[tuple[Hashable, int]]:
    """The items told apart: each with how often it has come so far."""
    seen: Counter = Counter()
    out = []
    for item in items:
        seen[item] += 1
        out.append((item, seen[item]))
    return out


def longest_rising(places: Sequence[int]) -> set[int]:
    """Indexes of a longest rising subsequence of distinct numbers."""
    ends: list[int] = []  # the smallest last number of a run of each length
    last: list[int] = []  # where that number stands
    before: list[int] = []
    for i, place in enumerate(places):
        length = bisect_left(ends, place)
        before.append(last[length - 1] if length else -1)
        ends[length:length + 1] = [place]
        last[length:length + 1] = [i]
    found, i = set(), last[-1] if last else -1
    while i >= 0:
        found.add(i)
        i = before[i]
    return found


def align(old: Sequence[tuple], new: Sequence[tuple]) -> list[tuple[str, int | None, int | None]]:
    """(change, old place, new place) of everything that differs, places from 1.

    As many equal items as possible stay in order; the other equal ones have
    'moved'.  Of the rest, items of one name are 'changed', in their order, and
    what is left was 'removed' or 'added'.  Copies of an item are matched first
    to first.  The time grows with n log n, so long lists do no harm."""
    at = {item: i for i, item in enumerate(_numbered(old))}
    equal = [(at[item], j) for j, item in enumerate(_numbered(new)) if item in at]
    stay = longest_rising([i for i, _ in equal])
    out = [("moved", i, j) for k, (i, j) in enumerate(equal) if k not in stay]
    olds, news = {i for i, _ in equal}, {j for _, j in equal}
    gone, come = [i for i in range(len(old)) if i not in olds], [j for j in range(len(new)) if j not in news]
    named = dict(zip(_numbered([old[i][0] for i in gone]), gone))
    for name, j in zip(_numbered([new[j][0] for j in come]), come):
        i = named.pop(name, None)
        out.append(("added" if i is None else "changed", i, j))
    out += [("removed", i, None) for i in named.values()]
    return [(change, None if i is None else i + 1, None if j is None else j + 1) for change, i, j in out]
