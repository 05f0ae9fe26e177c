from licentia.operators import components


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    star = components._small_star
    monkeypatch.setattr(components, "_small_star", lambda links: rounds.append(1) or star(links))
    links = [(i, i + 1) for i in range(500)] + [(1000, 1001), (7, 7), (None, 3)]
    got = components.link_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {**dict.fromkeys(range(1, 501), 0), 1001: 1000}
    assert len(rounds) <= 20
