import random

from formloom.operators.components import link_by_shared_keys
from tests.support import sort_rows, collect_sorted


def reference_components(rows):
    unvisited = set(rows)
    while unvisited:
        component = [unvisited.pop()]
        for _, number, card in component:
            neighbors = {
                row
                for row in unvisited
                if (number is not None and row[1] == number)
                or (card and row[2] == card)
            }
            unvisited -= neighbors
            component += neighbors
        yield from (
            (row[0], min(member[0] for member in component), len(component))
            for row in component
        )


def test_handles_long_chains_hot_keys_and_isolated_nodes(spark):
    rng = random.Random(4)
    chain_keys = [(i // 2, f"chain {(i + 1) // 2}") for i in range(400)]
    hot_keys = [(1000 + i % 350, "shared" if i < 300 else None) for i in range(700)]
    random_keys = [
        (rng.randint(2000, 2200), str(rng.randint(2000, 2200))) for _ in range(200)
    ]
    identifiers = chain_keys + hot_keys + random_keys + [(None, None)] * 3
    rows = [
        (f"p{i}", *pair)
        for i, pair in zip(rng.sample(range(10**6), len(identifiers)), identifiers)
    ]
    df = spark.createDataFrame(rows, "pid STRING, number INT, card STRING")
    assert collect_sorted(
        link_by_shared_keys(df, "pid", ["number", "card"])
    ) == sort_rows(reference_components(rows))
