"""Deep-shallow suffix sorting, to a fixed depth.

Multikey quicksort orders suffixes while they still differ early; it takes eight bytes as one
character.  Suffixes that agree to the shallow depth tend to agree much further, so comparing them
character by character is slow.  These groups go into blind tries: a search looks only at the bytes on
which stored suffixes branch, and one comparison with the leaf it ends at gives the place of the new one.
"""

from __future__ import annotations

import numpy as np

from adstar.llm.text_arrays import words_at

SHALLOW = 24


def blind_trie_order(strings: list[bytes]) -> list[list[int]]:
    """Classes of equal strings (all of one length) in ascending order; members keep their order."""
    # A leaf is the list of its members; an inner node is (branching position, {byte: child}).
    root: list[int] | tuple[int, dict] = [0]
    for i in range(1, len(strings)):
        text, node = strings[i], root
        while type(node) is tuple:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = strings[node[0]]
        if text == other:
            node.append(i)
            continue
        differ = int.from_bytes(text, "big") ^ int.from_bytes(other, "big")
        at = len(text) - (differ.bit_length() + 7) // 8
        parent, node = None, root
        while type(node) is tuple and node[0] < at:
            parent, node = node, node[1][text[node[0]]]
        if type(node) is tuple and node[0] == at:
            node[1][text[at]] = [i]
            continue
        fork = (at, {other[at]: node, text[at]: [i]})
        if parent is None:
            root = fork
        else:
            parent[1][text[parent[0]]] = fork
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if type(node) is tuple:
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            out.append(node)
    return out


def suffix_classes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the numbers of the starts in that order, and for each place whether its suffix agrees with
    the one before in all ``depth`` bytes.  Equal suffixes keep the order of ``starts``.  Every start
    must have ``depth`` bytes after it.
    """
    order, same = np.arange(len(starts)), np.zeros(len(starts), bool)
    if len(starts) < 2:
        return order, same
    characters = words_at(text).byteswap()
    same[1:] = True  # so far in the group of the one before
    shallow = min(SHALLOW, depth // 8 * 8)
    for at in range(0, shallow, 8):
        group = np.cumsum(~same)
        open_ = same | np.append(same[1:], False)
        places = np.flatnonzero(open_)
        if not len(places):
            return order, same
        key = characters[starts[order[places]] + at]
        step = np.lexsort((key, group[places]))
        order[places], key = order[places[step]], key[step]
        same[places[1:]] &= key[1:] == key[:-1]
    blob = text.tobytes()
    heads = np.flatnonzero(~same & np.append(same[1:], False))
    ends = np.append(np.flatnonzero(~same), len(same))
    for a, b in zip(heads, ends[np.searchsorted(ends, heads, side="right")], strict=True):
        own = order[a:b].copy()
        classes = blind_trie_order([blob[s + shallow : s + depth] for s in starts[own].tolist()])
        order[a:b] = own[[i for c in classes for i in c]]
        first = np.cumsum([0] + [len(c) for c in classes[:-1]])
        same[a + first] = False
    return order, same
