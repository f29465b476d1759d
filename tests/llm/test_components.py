"""Connected components of links that are spread over many tasks."""

import numpy as np
import pytest

from tillroll.llm.components import components, forest


@pytest.fixture
def many_tasks(spark):
    """Shuffles over many partitions, so that neighbouring links seldom share a task."""
    changed = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def test_chains_stars_and_random_links(many_tasks):
    rng = np.random.default_rng(5)
    chain = rng.permutation(300)
    links = [*zip(chain, chain[1:]), *((1000, 1000 + i) for i in range(50)), (7000, 7000),
             *rng.integers(2000, 2400, (200, 2))]
    links = [(int(a), int(b)) for a, b in links]
    found = components(many_tasks.createDataFrame(links, "x long, y long").repartition(23)).collect()
    a, b = np.array([link for link in links if link[0] != link[1]]).T
    node, root = forest(a, b)
    assert sorted((r.node, r.root) for r in found) == list(zip(node.tolist(), root.tolist()))


def test_no_links(spark):
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0
