"""Linear-time, non-recursive suffix array construction (GSACA; Baier, 2016)."""

from itertools import chain

import numpy as np

_ALPHABET_SIZE = 256


def suffix_array(text: bytes) -> list[int]:
    """Return the start offsets of all suffixes of ``text`` in lexicographic order.

    Suffixes are first grouped by their longest Lyndon prefix. Within a group, they are ordered by
    the remainder after that prefix, which is itself a smaller suffix. The sorted part of the array
    can therefore be scanned left to right: for each suffix, the suffixes whose Lyndon prefix ends
    immediately before it are appended to their groups.
    """
    group_ids, prev_smaller, next_slot = _build_lyndon_groups(text)
    sorted_suffixes = [0] * len(text)
    is_pending = [True] * len(text) + [False]
    for suffix in chain([len(text)], sorted_suffixes):
        pos = suffix - 1
        while is_pending[pos]:
            is_pending[pos] = False
            group_id = group_ids[pos]
            sorted_suffixes[next_slot[group_id]] = pos
            next_slot[group_id] += 1
            pos = prev_smaller[pos]
    return sorted_suffixes


def _build_lyndon_groups(text: bytes) -> tuple[list[int], list[int], dict[int, int]]:
    """Group suffixes by their longest Lyndon prefix.

    Returns each suffix's group ID, each suffix's previous smaller suffix (or -1), and each group's
    start index in the suffix array.

    Initially there is one group per leading byte. Groups form a doubly linked list (``prev_group``
    and ``next_group``) and are processed from highest to lowest. Processing a suffix appends its
    prefix to that of its previous smaller suffix, which then moves to a new group inserted directly
    above its old one.
    """
    data = np.frombuffer(text, np.uint8)
    group_ends = np.cumsum(np.bincount(data, minlength=_ALPHABET_SIZE))
    members = [
        part.tolist() for part in np.split(np.argsort(data, kind="stable"), group_ends)
    ]
    prev_group = list(range(-1, _ALPHABET_SIZE))
    next_group = list(range(1, _ALPHABET_SIZE + 2))
    group_ids = list(text)
    prev_smaller = [-1] * len(text)
    group_starts = {}
    is_processed = [False] * (len(text) + 1)

    current_group = _ALPHABET_SIZE - 1
    n_remaining = len(text)
    while current_group >= 0:
        first_new_group = len(members)
        for suffix in members[current_group]:
            if group_ids[suffix] != current_group:
                continue
            smaller = suffix - 1
            while is_processed[smaller]:
                smaller = prev_smaller[smaller]
            prev_smaller[suffix], is_processed[suffix] = smaller, True
            n_remaining -= 1
            if smaller < 0:
                continue
            old_group = group_ids[smaller]
            new_group = next_group[old_group]
            if new_group >= first_new_group:
                members[new_group].append(smaller)
            else:
                successor, new_group = new_group, len(members)
                members.append([smaller])
                prev_group.append(old_group)
                next_group.append(successor)
                prev_group[successor] = next_group[old_group] = new_group
            group_ids[smaller] = new_group
        members[current_group], group_starts[current_group] = None, n_remaining
        current_group = prev_group[current_group]
    return group_ids, prev_smaller, group_starts
