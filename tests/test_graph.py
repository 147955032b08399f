"""Connected components of chains, hubs and odd links."""

from __future__ import annotations

from brandcast.operators import identity
from brandcast.operators.graph import connected_components


def components_of(spark, links):
    return dict(map(tuple, connected_components(
        spark.createDataFrame(links, "left long, right long")).collect()))


def test_chain_hub_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    hub = [(1000, i) for i in range(1001, 1300)]
    odd = [(5000, 5000), (None, 3), (-7, 4000), (4000, -7), (4000, -7)]
    got = components_of(spark, chain + hub + odd)
    assert got == {**{i: 1 for i in range(2, 201)}, **{i: 1000 for i in range(1001, 1300)}, 4000: -7}
    assert components_of(spark, []) == {}


def test_long_chain_of_brand_ids_is_one_cluster(spark):
    rows = [(i, f"name {i + k}") for i in range(300) for k in (0, 1)]
    sales = spark.createDataFrame(rows, "brand_id long, brand string")
    got = identity.brand_identity_clusters(sales).collect()
    assert {r.brand_id: r.cluster_id for r in got} == {i: 0 for i in range(300)}
    assert got[0].ids == list(range(300))
