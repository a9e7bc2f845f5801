"""Components of random link tables against plain merging, in one chunk and in many."""

import random

import pytest

from tillroll.llm.components import connected_components


def merged(links):
    group = {n: n for link in links for n in link if None not in link}
    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    return {n: g for n, g in group.items() if n != g}


@pytest.mark.parametrize("chunk", [40, 10_000])
def test_components_equal_plain_merging(spark, chunk):
    pick = random.Random(chunk)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(160)] + [(i, i + 1) for i in range(400, 460)]
    links += [(5, 5), (None, 3), (7, None)] + links[:9]
    table = spark.createDataFrame(links, "x long, y long").repartition(5)
    assert {r.node: r.component for r in connected_components(table, chunk).collect()} == merged(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string")).count() == 0
