"""Connected components: groups found, and how the joins run."""

from __future__ import annotations

from storeledger.llm import components


def test_steps_send_no_table_through_the_driver(spark, monkeypatch):
    plans = []

    def watched(df):
        out = staged(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    staged = components.staged
    monkeypatch.setattr(components, "staged", watched)
    links = spark.range(1, 400).selectExpr("id AS a", "id - id % 7 AS b")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {n: n - n % 7 for n in range(399)}
    assert any("Join" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)
