"""Connected components against components known beforehand."""

from ledgerline.operators.graph import connected_components


def components(spark, links):
    return {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}


def test_chain_of_a_thousand_ids_is_one_component(spark):
    shuffled = [i * 7919 % 1009 for i in range(1009)]
    found = components(spark, list(zip(shuffled[:-1], shuffled[1:], strict=True)))
    assert found == dict.fromkeys(range(1009), 0)


def test_odd_links(spark):
    assert components(spark, [(7, 6), (6, 5), (5, 4), (4, 7), (2, 1), (1, 2), (3, 3), (None, 9), (8, None)]) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 4, 7: 4}
    assert components(spark, []) == {}
