"""Deep-shallow suffix sorting: multikey quicksort first, blind tries for long common prefixes."""

from __future__ import annotations

STEP = 8      # bytes compared at once by the quicksort
SHALLOW = 64  # where suffixes that are still equal go to a blind trie


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:  # a[:low] equals b[:low] and a[:high] differs from b[:high]
        mid = (low + high) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid
    return low


def deep_shallow_sort(suffixes: list[bytes]) -> list[int]:
    """Positions of ``suffixes`` in ascending order; equal ones keep their order."""
    out: list[int] = []
    todo = [(list(range(len(suffixes))), 0)]
    while todo:
        group, depth = todo.pop()
        if len(group) == 1:
            out += group
        elif depth >= SHALLOW:
            out += blind_trie_order(suffixes, group)
        else:
            keys = [suffixes[i][depth:depth + STEP] for i in group]
            pivot = keys[len(keys) // 2]
            less = [i for i, k in zip(group, keys) if k < pivot]
            equal = [i for i, k in zip(group, keys) if k == pivot]
            more = [i for i, k in zip(group, keys) if k > pivot]
            if more:
                todo.append((more, depth))
            if len(pivot) < STEP:  # all of them end here
                todo += [([i], depth) for i in reversed(equal)]
            else:
                todo.append((equal, depth + STEP))
            if less:
                todo.append((less, depth))
    return out


def blind_trie_order(suffixes: list[bytes], group: list[int]) -> list[int]:
    """Order of the suffixes in ``group`` by a trie that stores only where they branch.

    A node is [depth, {next byte, or -1 at the end: child}], a leaf a list of equal suffixes'
    positions after None. An insertion follows branch bytes blindly to any leaf, compares once
    with it, and adds a branch where the two differ.
    """
    root = [None, group[0]]
    for i in group[1:]:
        text = suffixes[i]
        node = root
        while node[0] is not None:
            depth, children = node
            node = children.get(text[depth] if depth < len(text) else -1) or next(iter(children.values()))
        other = suffixes[node[1]]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node.append(i)
            continue
        above, byte, node = None, None, root
        while node[0] is not None and node[0] < shared:
            above, byte = node, text[node[0]]
            node = node[1][byte]
        new = text[shared] if shared < len(text) else -1
        if node[0] == shared:
            node[1][new] = [None, i]
            continue
        old = other[shared] if shared < len(other) else -1
        branch = [shared, {old: node, new: [None, i]}]
        if above is None:
            root = branch
        else:
            above[1][byte] = branch
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if node[0] is None:
            out += node[1:]
        else:
            todo += [node[1][k] for k in sorted(node[1], reverse=True)]
    return out
