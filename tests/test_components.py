import random

from adfreq.operators.components import connected_components


def test_shuffled_chain_and_loops(spark):
    ids = list(range(300))
    random.Random(3).shuffle(ids)
    links = [(a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if i != 99] + [(900, 900), (None, 5)]
    found = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    want = {x: min(part) for part in (ids[:100], ids[100:]) for x in part} | {900: 900}
    assert found == want
