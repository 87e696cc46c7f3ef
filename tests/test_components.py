"""Connected components on made-up graphs: long chains, stars and lone vertices."""

import random

from dockfeeds.operators.components import connected_components


def test_chain_star_and_lone_vertex(spark):
    names = list(range(600))
    random.Random(4).shuffle(names)
    chain = list(zip(names, names[1:]))
    star = [(1000, 1001 + i) for i in range(300)]
    links = spark.createDataFrame(chain + star + star[:5] + [(5000, 5000), (7000, 6000)], "a long, b long")
    got = {r["v"]: r["component"] for r in connected_components(links).collect()}
    want = {v: 0 for v in range(600)} | {v: 1000 for v in range(1000, 1301)} | {5000: 5000, 6000: 6000, 7000: 6000}
    assert got == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
