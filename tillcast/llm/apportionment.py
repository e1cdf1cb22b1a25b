"""Allocate a total across sources by weight, using exact arithmetic."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

_HALF = Fraction(1, 2)


def allocate_capped_shares(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess so that no share exceeds its cap."""
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    shares = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        shares[i] = min(
            Fraction(caps[i]), remaining * positive_weights[i] / remaining_weight
        )
        remaining -= shares[i]
        remaining_weight -= positive_weights[i]
    return shares


def sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Allocate each seat to the highest quotient ``votes / (2 * allocated seats + 1)``.

    Ties go to the lowest index. Increasing ``seats`` never reduces an allocation. An initial pass
    allocates seats in bulk, using a divisor that cannot over-allocate, so the running time does not
    grow with the number of seats.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    bulk_seats = max(0, seats - len(votes))
    allocated = [
        math.ceil(Fraction(vote) * bulk_seats / total_votes - _HALF) for vote in votes
    ]

    def make_heap_entry(i: int) -> tuple[Fraction, int]:
        return -Fraction(votes[i]) / (2 * allocated[i] + 1), i

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(seats - sum(allocated)):
        winner = heap[0][1]
        allocated[winner] += 1
        heapq.heapreplace(heap, make_heap_entry(winner))
    return allocated
