"""Shapley values as the exact solution of a constrained least-squares problem.

Shapley values are the best additive fit to a game when coalitions are weighted by the Shapley
kernel and the values must sum to the grand coalition's payoff (Charnes et al., 1988). The solution
is linear in the payoffs, so the normal equations are solved once, in rational arithmetic, for each
payoff's coefficient. A coalition is a bitmask in which bit ``i`` represents player ``i``.
"""

from fractions import Fraction
from math import comb


def shapley_coefficients(n_players: int) -> list[list[Fraction]]:
    """Return each player's Shapley value as coefficients of the coalition payoffs.

    The empty coalition has payoff 0. The last row and column of the system hold the constraint and
    its Lagrange multiplier.
    """
    coalitions = range(1 << n_players)
    grand_coalition = (1 << n_players) - 1
    equations = []
    for i in range(n_players):
        weights = [
            _kernel_weight(n_players, coalition) * (coalition >> i & 1)
            for coalition in coalitions
        ]
        gram_row = [
            sum(w for c, w in enumerate(weights) if c >> j & 1)
            for j in range(n_players)
        ]
        equations.append([*gram_row, 1, *weights])
    equations.append(
        [
            *[1] * n_players,
            0,
            *(coalition == grand_coalition for coalition in coalitions),
        ]
    )
    return _solve_linear_system([[*map(Fraction, row)] for row in equations])[
        :n_players
    ]


def _kernel_weight(n_players: int, coalition: int) -> Fraction:
    size = coalition.bit_count()
    if size in (0, n_players):
        return Fraction(0)
    return Fraction(n_players - 1, comb(n_players, size) * size * (n_players - size))


def _solve_linear_system(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve a square system, given as an augmented matrix [A | B], by Gauss-Jordan elimination."""
    for col in range(len(rows)):
        pivot_index = next(i for i in range(col, len(rows)) if rows[i][col])
        rows[col], rows[pivot_index] = rows[pivot_index], rows[col]
        pivot_row = [value / rows[col][col] for value in rows[col]]
        rows = [
            [
                value - row[col] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[col] = pivot_row
    return [row[len(rows) :] for row in rows]
