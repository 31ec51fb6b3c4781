"""Markov chain arithmetic on array columns. A transition matrix is an array of rows that each sum to 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def advance_distribution(distribution: Column, transition: Column) -> Column:
    """Return the state distribution after one step."""
    weighted_rows = F.zip_with(
        distribution,
        transition,
        lambda mass, row: F.transform(row, lambda prob: mass * prob),
    )
    return F.aggregate(
        weighted_rows,
        F.transform(distribution, lambda _: F.lit(0.0)).cast("array<double>"),
        lambda acc, weighted_row: F.zip_with(acc, weighted_row, lambda x, y: x + y),
    )


def transition_power(transition: Column, steps: int) -> Column:
    """Return the matrix of transition probabilities over exactly ``steps`` steps."""
    return F.aggregate(
        F.array_repeat(F.lit(0), steps - 1),
        transition,
        lambda acc, _: F.transform(
            acc, lambda row: advance_distribution(row, transition)
        ),
    )


def long_run_distribution(initial: Column, transition: Column) -> Column:
    """Return the long-run fraction of steps spent in each state, starting from the ``initial`` distribution.

    Also valid for periodic chains and chains with unreachable or absorbing states. The lazy chain (P + I) / 2 has the
    same long-run distribution and always converges, so its matrix is squared until well past the worst-case mixing
    time, which assumes the least likely transition at every state.
    """
    lazy_transition = F.transform(
        transition,
        lambda row, i: F.transform(
            row, lambda prob, j: (prob + (j == i).cast("int")) / 2
        ),
    )
    min_prob = F.array_min(F.filter(F.flatten(transition), lambda prob: prob > 0))
    n_squarings = F.ceil((F.size(transition) - 1) * (1 - F.log2(min_prob)) + 10).cast(
        "int"
    )

    def square_matrix(matrix: Column, _: Column) -> Column:
        # Renormalise rows to sum to 1, since each squaring would double their rounding error.
        return F.transform(
            F.transform(matrix, lambda row: advance_distribution(row, matrix)),
            _normalise_row,
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), n_squarings),
        lazy_transition,
        square_matrix,
        lambda limit: advance_distribution(initial, limit),
    )


def _normalise_row(row: Column) -> Column:
    return F.aggregate(
        row,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda row_sum: F.transform(row, lambda x: x / row_sum),
    )
