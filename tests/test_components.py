"""Connected components on a long chain, a star, a pair and a lone node."""

from signalworks.operators.components import connected_components


def test_components(spark):
    chain = [(at, at + 1) for at in range(100, 700)]
    star = [(1000, 1000 + at) for at in range(1, 200)]
    links = spark.createDataFrame(chain[::-1] + star + [(7, 5), (9, 9), (None, 3)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(spark, links).collect()}
    assert found == {**{at: 100 for at in range(100, 701)}, **{at: 1000 for at in range(1000, 1200)}, 7: 5, 5: 5, 9: 9}
