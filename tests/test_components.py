from __future__ import annotations

import random

from mrrkit.operators.components import connected_components


def test_components_of_a_random_graph_and_a_long_shuffled_chain(spark):
    draw = random.Random(4)
    chain = draw.sample(range(10_000, 20_000), 2_000)
    edges = [*zip(chain, chain[1:]), *((draw.randrange(300), draw.randrange(300)) for _ in range(120)), (7, 7), (None, 1)]
    group: dict[int, int] = {}
    for a, b in edges:
        if a is not None and a != b:
            x, y = group.setdefault(a, a), group.setdefault(b, b)
            group = {n: min(x, y) if g in (x, y) else g for n, g in group.items()}
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found} == group and len(found) == len(group)
