"""Search for sets that overlap enough, over inverted lists, within one task.

For a set of n elements that must share T with another, any match occurs in at
least T - L of the n - L shorter inverted lists.  Those are merged and counted;
the L longest are only probed by binary search, for the few sets that reached
the count.  Where many sets reach it without being similar, as in a large family
of distant copies, the longest lists are merged too, which settles all at once.
"""

from __future__ import annotations

import numpy as np

# So many sets are probed one by one before the longest lists are merged.
PROBES = 4


class Forest:
    """Union-find over row numbers."""

    def __init__(self, labels: np.ndarray):
        _, first, back = np.unique(labels, return_index=True, return_inverse=True)
        self.root = first[back].astype(np.int64)

    def join(self, a: int, b: int) -> None:
        keep, drop = self.root[a], self.root[b]
        self.root[self.root == drop] = keep


def enough(shared, size_a, size_b, percent: int):
    """Whether intersection over union is at least ``percent`` in a hundred, in whole numbers."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def _count_places(places: np.ndarray, starts: np.ndarray, lists: np.ndarray, end: int) -> np.ndarray:
    """In how many of the inverted ``lists`` each place below ``end`` occurs."""
    merged = np.concatenate([places[:0], *(places[starts[e]:starts[e + 1]] for e in lists)])
    return np.bincount(merged[merged < end], minlength=end)


def linking_pairs(sets: list[np.ndarray], percent: int, labels: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that join everything similar together.

    Sets with equal ``labels`` count as joined already.  A pair whose members
    are joined through others is not looked at, so a family of copies yields one
    pair per member rather than all pairs; no link between different groups is missed.
    """
    count = len(sets)
    forest = Forest(np.arange(count) if labels is None else labels)
    sizes = np.fromiter(map(len, sets), np.int64, count)
    order = np.argsort(sizes, kind="stable")
    place = np.empty(count, np.int64)
    place[order] = np.arange(count)
    # Inverted lists, one after the other: row places sorted within each element.
    elements, which = np.unique(np.concatenate(sets), return_inverse=True) if count else (np.empty(0), np.empty(0, int))
    rows = np.repeat(place, sizes)
    postings = np.sort(which * count + rows)
    starts = np.searchsorted(postings, np.arange(len(elements) + 1) * count)
    places = postings % max(count, 1)
    owned = np.split(which, np.cumsum(sizes)[:-1]) if count else []
    pairs = []
    for at, row in enumerate(order):
        size = sizes[row]
        if not size:
            continue
        least = -(-percent * size // 100)
        mine = owned[row]
        lengths = starts[mine + 1] - starts[mine]
        by_length = np.argsort(lengths, kind="stable")
        long_count = int(0.9 * (least - 1))
        short, long = mine[by_length[:size - long_count]], mine[by_length[size - long_count:]]
        # Each pair is met once, from the larger set; equal sizes by place.
        seen = _count_places(places, starts, short, at)
        found = np.flatnonzero(seen >= max(1, least - long_count))
        found = found[sizes[order[found]] * 100 >= percent * size]
        found = found[np.argsort(-seen[found], kind="stable")]
        probes, settled = 0, False
        while True:
            found = found[forest.root[order[found]] != forest.root[row]]
            if not len(found):
                break
            if probes == PROBES and not settled:
                seen, settled = seen + _count_places(places, starts, long, at), True
                found = found[enough(seen[found], size, sizes[order[found]], percent)]
                continue
            other, found = found[0], found[1:]
            if not settled:
                probes += 1
                keys = long * count + other
                spots = np.searchsorted(postings, keys)
                shared = seen[other] + int((postings[np.minimum(spots, len(postings) - 1)] == keys).sum())
                if not enough(shared, size, sizes[order[other]], percent):
                    continue
            pairs.append((int(row), int(order[other])))
            forest.join(int(row), int(order[other]))
    return pairs
