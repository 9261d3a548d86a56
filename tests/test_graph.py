import random

from vatio.operators.graph import connected_components, connected_homes


def test_components_of_a_long_chain_and_a_hub(spark):
    # A path of 300 vertices in shuffled label order, a hub with 200 spokes, a pair, a lone vertex, a null link.
    order = list(range(1000, 1300))
    random.Random(3).shuffle(order)
    links = list(zip(order, order[1:])) + [(5, 2000 + i) for i in range(200)] + [(1, 2), (9, 9), (None, 4)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {v: 1000 for v in order} | {2000 + i: 5 for i in range(200)} | {5: 5, 1: 1, 2: 1, 9: 9}
    assert got == want


def test_homes_of_a_long_chain_form_one_group(spark):
    claims = [(f"H{i:03d}", f"D{i + j}") for i in range(300) for j in (0, 1)] + [("Z", "own"), ("Z", None)]
    got = {r.home_id: r.group_id for r in connected_homes(spark.createDataFrame(claims, "home_id string, id string")).collect()}
    assert got == {f"H{i:03d}": "H000" for i in range(300)} | {"Z": "Z"}
