"""Sorting long strings with long common beginnings.

Deep-shallow sorting: multikey quicksort looks at one character after another
down to a shallow depth. Strings that are still equal there have much in common,
and a blind trie orders them: it keeps only the places where strings branch, so
each string is compared in full with a single other one.
"""

from __future__ import annotations

SHALLOW = 12


def common_length(a: bytes, b: bytes) -> int:
    """The length of the common beginning of two strings."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def _character(string: bytes, at: int) -> int:
    """The character at a place, or -1 after the end."""
    return string[at] if at < len(string) else -1


class _Branch:
    """Strings that agree up to ``at`` and differ there."""

    __slots__ = ("at", "ways")

    def __init__(self, at: int, ways: dict):
        self.at, self.ways = at, ways


def _leaf(node: _Branch | list) -> list:
    while isinstance(node, _Branch):
        node = next(iter(node.ways.values()))
    return node


def _by_trie(strings: list[bytes], chosen: list[int]) -> list[int]:
    """``chosen`` in the order of their strings. A leaf lists equal strings."""
    root: _Branch | list = [chosen[0]]
    for i in chosen[1:]:
        string, node = strings[i], root
        while isinstance(node, _Branch) and (way := _character(string, node.at)) in node.ways:
            node = node.ways[way]
        leaf = _leaf(node)
        other = strings[leaf[0]]
        if string == other:
            leaf.append(i)
            continue
        at = common_length(string, other)
        parent, node = None, root
        while isinstance(node, _Branch) and node.at < at:
            parent, node = node, node.ways[_character(string, node.at)]
        if isinstance(node, _Branch) and node.at == at:
            node.ways[_character(string, at)] = [i]
            continue
        branch = _Branch(at, {_character(other, at): node, _character(string, at): [i]})
        if parent is None:
            root = branch
        else:
            parent.ways[_character(string, parent.at)] = branch
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, _Branch):
            waiting += [node.ways[way] for way in sorted(node.ways, reverse=True)]
        else:
            order += node
    return order


def sorted_order(strings: list[bytes]) -> list[int]:
    """The numbers of ``strings`` in ascending order of their strings."""
    order, waiting = [], [(list(range(len(strings))), 0)]
    while waiting:
        chosen, at = waiting.pop()
        if len(chosen) < 2:
            order += chosen
        elif at >= SHALLOW:
            order += _by_trie(strings, chosen)
        else:
            pivot = _character(strings[chosen[len(chosen) // 2]], at)
            less, same, more = [], [], []
            for i in chosen:
                c = _character(strings[i], at)
                (less if c < pivot else more if c > pivot else same).append(i)
            waiting.append((more, at))
            if pivot < 0:  # these strings end here and are equal
                waiting.append((same, SHALLOW))
            else:
                waiting.append((same, at + 1))
            waiting.append((less, at))
    return order
