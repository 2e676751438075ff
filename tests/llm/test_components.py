import random

from indexkit.llm.components import components


def test_chain_star_and_cycle(spark, scratch):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(10, 90)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    random.Random(1).shuffle(links)
    links = [(a, b) if a % 2 else (b, a) for a, b in links]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), scratch).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in [5, *range(10, 90)]}, 200: 200, 201: 200, 202: 200}


def test_no_links(spark, scratch):
    assert components(spark.createDataFrame([], "a long, b long"), scratch).collect() == []
