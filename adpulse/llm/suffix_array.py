"""Suffix arrays in linear time, by groups of suffixes that start with the same Lyndon word."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``text`` (numbers from 0) in rising order.

    Suffixes begin in one group per first number. Groups are taken from the highest to the
    lowest. Each member points to the nearest place before it in a group not yet taken,
    the previous smaller suffix. That suffix's leading Lyndon word grows by the member's, so
    it moves to a new group just above its own; the more members point to it, the higher.

    When all groups are taken, their order is final. Suffixes are then placed from the
    smallest on: each placed suffix shows, for the one before it and along the pointers,
    which member of a group comes next. No group is sorted or renamed.
    """
    n = len(text)
    first: dict[int, list[int]] = {}
    for i, letter in enumerate(text):
        first.setdefault(letter, []).append(i)
    letters = sorted(first)
    number = {letter: k + 1 for k, letter in enumerate(letters)}
    members = [[n], *(first[letter] for letter in letters)]
    group = [number[letter] for letter in text] + [0]
    lower, upper = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    lower.append(len(members) - 1)  # above all groups
    upper.append(-1)
    members.append([])
    smaller = [-1] * (n + 1)  # index -1 is the end of the text, which is never taken
    taken = bytearray(n + 1)
    now = lower[len(members) - 1]
    while now > 0:
        runs, last = [], -2
        for i in members[now]:
            if group[i] != now:
                continue
            taken[i] = 1
            p = i - 1
            while taken[p]:
                p = smaller[p]
            smaller[i] = p
            if p != last:
                runs.append([0, p])
                last = p
            runs[-1][0] += 1
        if runs and runs[0][1] < 0:  # nothing smaller before it
            del runs[0]
        if len(runs) > 1 and max(runs)[0] > 1:
            runs.sort(key=lambda run: -run[0])
        times, moved = 0, {}
        for count, p in runs:
            if count != times:
                times, moved = count, {}
            old = group[p]
            new = moved.get(old)
            if new is None:
                new = moved[old] = len(members)
                members.append([])
                above = upper[old]
                lower.append(old)
                upper.append(above)
                lower[above] = upper[old] = new
            members[new].append(p)
            group[p] = new
        now = lower[now]

    sizes = [0] * len(members)
    for g in group:
        sizes[g] += 1
    order, g = [], 0
    while g >= 0:
        order.append(g)
        g = upper[g]
    place = [0] * len(members)
    for g, start in zip(order, accumulate((sizes[g] for g in order), initial=0)):
        place[g] = start
    found, placed = [n] * (n + 1), bytearray(n + 1)
    for k in range(n + 1):
        i = found[k] - 1
        while i >= 0 and not placed[i]:
            placed[i] = 1
            g = group[i]
            found[place[g]] = i
            place[g] += 1
            i = smaller[i]
    return found[1:]
