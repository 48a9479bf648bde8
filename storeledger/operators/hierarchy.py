"""Management hierarchy jobs: chain tops, cycle detection and org roll-ups.

Both jobs are iterative joins over the employee → manager links, driven by
a small loop on the driver that only decides when to stop. Each round's
state is checkpointed to the shared checkpoint folder so lineage stays
short and a lost executor recomputes one round, not the whole history.

* Chain tops use pointer jumping: every unresolved node replaces its
  ancestor pointer with the ancestor's own pointer, doubling the distance
  covered per round, so a chain of length L resolves in about log2(L)
  rounds. Nodes still unresolved after the chain-length bound is covered
  lie on or lead into a cycle.
* Org roll-ups expand the reports-to closure breadth first; a pair enters
  the closure once, at its shortest depth.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import parsing as P
from storeledger.functions.measures import TOTAL
from storeledger.session import shared_dir


def manager_links(employees: DataFrame) -> DataFrame:
    """Distinct (employee_id, manager_id) links; NULL managers and self-links dropped."""
    return (
        employees.select("employee_id", P.manager_ref("manager_id").alias("manager_id"))
        .where(F.col("employee_id").isNotNull() & F.col("manager_id").isNotNull()
               & (F.col("manager_id") != F.col("employee_id")))
        .distinct()
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def manager_chain_depth(employees: DataFrame) -> DataFrame:
    """Top of each employee's management chain and its length; cycles flagged.

    Where an id has several managers the smallest is followed. A walk that
    revisits an id marks the employee as in a cycle, with NULL top and length.
    """
    parent = manager_links(employees).groupBy("employee_id").agg(F.min("manager_id").alias("parent"))
    ids = employees.where(F.col("employee_id").isNotNull()).select(F.col("employee_id").alias("node")).distinct()
    nodes = ids.unionByName(parent.select(F.col("parent").alias("node"))).distinct()
    state = nodes.join(parent, nodes["node"] == parent["employee_id"], "left").select(
        "node",
        F.coalesce("parent", "node").alias("anc"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        F.col("parent").isNull().alias("done"),
    )
    state = _checkpointed(state)
    n = max(state.count(), 1)
    for _ in range(math.ceil(math.log2(n + 1)) + 2):
        pending = state.where(~F.col("done"))
        if pending.isEmpty():
            break
        look = state.select(F.col("node").alias("anc"), F.col("anc").alias("_a2"),
                            F.col("dist").alias("_d2"), F.col("done").alias("_done2"))
        stepped = pending.join(look, "anc", "inner").select(
            "node", F.col("_a2").alias("anc"), (F.col("dist") + F.col("_d2")).alias("dist"),
            F.col("_done2").alias("done"))
        state = _checkpointed(state.where(F.col("done")).unionByName(stepped))
    out = ids.join(state, "node", "left")
    return out.select(
        F.col("node").alias("employee_id"),
        F.when(F.col("done"), F.col("anc")).cast("int").alias("top_manager_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("chain_length"),
        (~F.col("done")).alias("in_cycle"),
    )


def reporting_closure(employees: DataFrame) -> DataFrame:
    """All (report_id, manager_id, depth) pairs: depth is the shortest chain length."""
    links = manager_links(employees)
    up = links.select(F.col("employee_id").alias("_via"), F.col("manager_id").alias("_up"))
    reach = _checkpointed(links.select(F.col("employee_id").alias("report_id"), "manager_id",
                                       F.lit(1).alias("depth")))
    frontier = reach
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        nxt = (frontier.join(up, frontier["manager_id"] == up["_via"], "inner")
               .select("report_id", F.col("_up").alias("manager_id"))
               .where(F.col("report_id") != F.col("manager_id"))
               .distinct())
        new = nxt.join(reach.select("report_id", "manager_id"), ["report_id", "manager_id"], "left_anti")
        new = _checkpointed(new.withColumn("depth", F.lit(depth)))
        reach = reach.unionByName(new)
        frontier = new
    return reach


def manager_org_rollup(employees: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per manager: distinct direct and indirect reports, deepest shortest chain, their sales."""
    closure = reporting_closure(employees)
    lifetime = monthly.groupBy("employee_id").agg(F.sum("total_sales").alias("_sales"))
    j = closure.join(lifetime, closure["report_id"] == lifetime["employee_id"], "left")
    return j.groupBy("manager_id").agg(
        F.count_distinct("report_id").cast("bigint").alias("report_count"),
        F.max("depth").cast("int").alias("max_depth"),
        F.coalesce(F.sum("_sales"), F.lit(0)).cast(TOTAL).alias("org_total_sales"),
    )
