"""How to fill sequences from a histogram of lengths: a configuration linear program.

A configuration is a set of lengths that fits in one sequence.  The program asks
for the fewest sequences whose configurations serve every item.  It is solved by
multiplicative weights: lengths that are served too little gain weight, and a
knapsack over the weights finds the configurations to add.  The fractional
solution is rounded to whole sequences, and what is left is packed by best fit.
More rounds follow while the plan is far from the bound that the lengths' sum sets.
Everything here depends on the number of different lengths, not on the data.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# Rounds of the program, tried in turn until a plan is this near the least number of sequences.
ROUNDS = (20, 60, 180)
NEAR = 0.001

Configuration = tuple[tuple[int, int], ...]  # (length, how often), ascending


def _knapsack(lengths: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to ``capacity``, the best total price and the length to take first (0: none)."""
    value, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(int(lengths[0]), capacity + 1):
        k = np.searchsorted(lengths, room, side="right")
        tried = value[room - lengths[:k]] + price[:k]
        best = k - 1 - int(tried[::-1].argmax())  # of equal prices the longest, which leaves short ones for gaps
        value[room], take[room] = tried[best], lengths[best]
    return value, take


def _configuration(first: int, take: np.ndarray, capacity: int) -> Configuration:
    items, room = Counter([first]), capacity - first
    while take[room]:
        items[int(take[room])] += 1
        room -= int(take[room])
    return tuple(sorted(items.items()))


def fractional_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int, rate: float = 40.0) -> Counter:
    """Configurations with fractional numbers of sequences that serve all lengths about evenly."""
    plan: Counter = Counter()
    weight = np.ones(len(lengths))
    place = {int(n): i for i, n in enumerate(lengths)}
    for _ in range(rounds):
        price = weight * lengths / capacity
        value, take = _knapsack(lengths, price, capacity)
        served = np.zeros(len(lengths))
        # The best configuration around each length, dearest first; each length once a round.
        for i in np.argsort(-(price + value[capacity - lengths]), kind="stable"):
            if served[i]:
                continue
            c = _configuration(int(lengths[i]), take, capacity)
            at = [place[n] for n, _ in c]
            times = min(counts[j] / a for j, (_, a) in zip(at, c)) / rounds
            plan[c] += times
            for j, (_, a) in zip(at, c):
                served[j] += times * a * rounds / counts[j]
        weight *= np.exp(-rate / rounds * (served - served.mean()))
    return plan


def _best_fit(left: Counter, capacity: int, plan: Counter) -> None:
    """Pack what is left, longest first, each into the fullest sequence with room."""
    open_by_room: dict[int, Counter] = {}
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            room = min((r for r in open_by_room if r >= length), default=capacity)
            each = min(room // length, count)
            kinds = open_by_room.get(room)
            items, many = next(iter(kinds.items())) if kinds else ((), count // each)
            many = min(many, count // each)
            if kinds:
                kinds[items] -= many
                if not kinds[items]:
                    del kinds[items]
                if not kinds:
                    del open_by_room[room]
            open_by_room.setdefault(room - each * length, Counter())[items + ((length, each),)] += many
            count -= many * each
    for kinds in open_by_room.values():
        for items, many in kinds.items():
            plan[tuple(sorted(items))] += many


def _rounded(histogram: dict[int, int], fractional: Counter, capacity: int) -> Counter:
    """Whole numbers of sequences near the ``fractional`` ones that hold exactly ``histogram``."""
    left, plan = Counter(histogram), Counter()
    # Whole sequences first, then once more for the fractions. Configurations with
    # room to spare are left to the best fit, which may close the gap.
    full = (c for c in fractional if sum(n * a for n, a in c) == capacity)
    order = sorted(full, key=lambda c: (-max(c)[0], -fractional[c], c))
    for whole in (np.floor, np.ceil):
        for c in order:
            wanted = int(whole(fractional[c])) - plan[c]
            times = min([wanted, *(left[n] // a for n, a in c)])
            if times > 0:
                plan[c] += times
                for n, a in c:
                    left[n] -= times * a
    _best_fit(+left, capacity, plan)
    return +plan


def packing_plan(histogram: dict[int, int], capacity: int) -> Counter:
    """Configurations and how many sequences to fill with each; they hold exactly ``histogram``.

    Never more sequences than best fit alone needs.
    """
    counts = {n: k for n, k in sorted(histogram.items()) if k}
    if not counts:
        return Counter()
    lengths, items = np.array(list(counts)), np.array(list(counts.values()), float)
    least = float(lengths @ items) / capacity
    plans = []
    for rounds in ROUNDS:
        plans.append(_rounded(counts, fractional_plan(lengths, items, capacity, rounds), capacity))
        if min(p.total() for p in plans) <= (1 + NEAR) * least + 1:
            break
    alone: Counter = Counter()
    _best_fit(Counter(counts), capacity, alone)
    return min([*plans, +alone], key=Counter.total)
