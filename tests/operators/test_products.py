import math
from collections import Counter

from tallynet.operators import products
from tallynet.operators.network import compute_joint_probability
from tests.events import EventLogReader
from tests.examples import generate_correlated_rows
from tests.support import assert_rows_equal, create_counts_df, frame


def test_joint_probability_avoids_per_node_shuffle(spark, monkeypatch, any_size):
    rows = [
        (7, *row, i % 5) for i, row in enumerate(generate_correlated_rows(2, 3000, 10))
    ]
    graph = [(node, [*range(max(0, node - 6), node)]) for node in range(12)]
    monkeypatch.setattr(products, "CHUNK_ROWS", 400)
    counts = create_counts_df(spark, rows)
    nodes = frame(spark, graph, "node_idx INT, parents ARRAY<INT>")
    events = EventLogReader(spark)
    actual = compute_joint_probability(counts, nodes).collect()

    def build_count_lookup(variables):
        marginal_counts = Counter(
            tuple(row[variable] for variable in variables) for row in rows
        )
        return lambda row: marginal_counts[
            tuple(row[variable] for variable in variables)
        ]

    count_lookups = [
        (build_count_lookup([*parents, node]), build_count_lookup(parents))
        for node, parents in graph
    ]
    joint = {
        row: math.prod(
            cell_count(row) / context_count(row)
            for cell_count, context_count in count_lookups
        )
        for row in rows
    }
    assert_rows_equal(
        actual,
        [
            (*row, n, joint[row], math.log(joint[row]))
            for row, n in Counter(rows).items()
        ],
    )
    assert events.total("shuffle.write.recordsWritten") < 4 * counts.rows
