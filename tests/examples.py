"""Small test datasets with known expected results."""

import random

# Variables z, a, b, t: the chain a -> b -> t, and z, which is independent of all three.
_CHAIN_COUNTS = {
    (0, 0, 0): 72,
    (0, 0, 1): 18,
    (0, 1, 0): 2,
    (0, 1, 1): 8,
    (1, 0, 0): 8,
    (1, 0, 1): 2,
    (1, 1, 0): 18,
    (1, 1, 1): 72,
}
CHAIN_ROWS = [
    (z, *codes) for z in (0, 1) for codes, n in _CHAIN_COUNTS.items() for _ in range(n)
]
CHAIN_GRAPH = [[], [], [1], [2]]

# The second variable is a copy of the first.
IDENTICAL_VARIABLE_ROWS = [(0, 0)] * 50 + [(1, 1)] * 50


def generate_correlated_rows(seed, num_rows, width):
    """Generate rows in which each variable often copies an earlier one. Codes include the int32 boundary values."""
    rng = random.Random(seed)
    codes = [-(2**31), 0, 2**31 - 1]
    parents = [rng.randrange(position) for position in range(1, width)]
    rows = []
    for _ in range(num_rows):
        row = [rng.choice(codes)]
        for parent in parents:
            row.append(row[parent] if rng.random() < 0.7 else rng.choice(codes))
        rows.append(tuple(row))
    return rows
