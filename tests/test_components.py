from reelfeed.operators.components import connected_components


def test_long_chain_converges_to_single_component(spark):
    edges_df = spark.range(200_000).selectExpr("id AS a", "id + 1 AS b")
    component_sizes = (
        connected_components(edges_df).groupBy("component").count().collect()
    )
    assert [row["count"] for row in component_sizes] == [200_001]


def test_chain_star_and_cycle_form_three_components(spark, as_if_large):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    ignored_edges = [(3000, 3000), (3001, None)]
    edges_df = spark.createDataFrame(
        chain + star + cycle + ignored_edges, "a int, b int"
    )

    nodes_by_component = {}
    for row in connected_components(edges_df).collect():
        nodes_by_component.setdefault(row.component, []).append(row.node)

    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(301)),
        list(range(1000, 1100)),
        [2000, 2001, 2002],
    ]
