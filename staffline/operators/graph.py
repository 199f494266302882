"""Walks along the manager chain by pointer doubling.

Every employee points to at most one manager, so the reporting structure is
a functional graph: trees that end at a root (NULL manager) or at an orphan
(a manager id with no employee row), and rings (loops in the chain) with
trees hanging off them. Each round joins the node table with itself once
and doubles how far every pointer reaches, so a chain of any length needs
only ``log2(length)`` rounds. Rounds are checkpointed to keep the lineage
short and to let a lost executor recompute one round, not the whole walk.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.operators.merge import attach
from staffline.sources.store import checkpointed


def _absorb(nodes: DataFrame) -> DataFrame:
    """Follow ``nxt`` pointers until an absorbing node (``nxt`` NULL) is reached.

    ``nodes``: ``id, nxt``; ``nxt`` must be NULL or another node's id.
    Returns ``id, last, dist, fin``: for finishing nodes the absorbing node
    reached and the number of steps; nodes on or into a ring keep
    ``fin = false``. Absorbing nodes point to themselves with distance 0, so
    finished nodes stay put and every round is the same self-join; it stops
    at the first round that finishes no new node, since distances along a
    chain are contiguous.
    """
    absorbing = nodes.filter(F.col("nxt").isNull()).select(F.col("id").alias("aid"))
    st = nodes.join(absorbing, nodes["nxt"] == absorbing["aid"], "left").select(
        "id",
        F.coalesce("nxt", "id").alias("jump"),
        F.when(F.col("nxt").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
        (F.col("nxt").isNull() | F.col("aid").isNotNull()).alias("fin"),
    )
    st = checkpointed(st)
    counts = {r["fin"]: r["count"] for r in st.groupBy("fin").count().collect()}
    finished = counts.get(True, 0)
    while counts.get(False, 0):
        # Finished nodes all point at their root, a key that grows with the
        # tree; they stay put, and only open walks take the next jump.
        t = st.select(F.col("id").alias("tid"), F.col("jump").alias("tjump"), F.col("dist").alias("tdist"), F.col("fin").alias("tfin"))
        open_walks = st.filter(~F.col("fin"))
        stepped = open_walks.join(t, open_walks["jump"] == t["tid"], "inner").select(
            "id",
            F.col("tjump").alias("jump"),
            (F.col("dist") + F.col("tdist")).alias("dist"),
            F.col("tfin").alias("fin"),
        )
        # The union adds the partitions of both inputs; merge them back
        # without a shuffle so that rounds do not multiply tasks.
        merged = st.filter("fin").unionByName(stepped)
        st = checkpointed(merged.coalesce(max(1, st.rdd.getNumPartitions())))
        counts = {r["fin"]: r["count"] for r in st.groupBy("fin").count().collect()}
        if counts.get(True, 0) == finished:
            break
        finished = counts.get(True, 0)
    return st.select("id", F.when(F.col("fin"), F.col("jump")).alias("last"), "dist", "fin")


def _ring_nodes(ring_succ: DataFrame) -> DataFrame:
    """Nodes lying on rings, given ``id, nxt`` for nodes that never finish.

    The image of ``succ^(2^k)`` shrinks until it is exactly the set of ring
    nodes; it is stable from the first round where it stops shrinking.
    """
    j = checkpointed(ring_succ.select("id", F.col("nxt").alias("j")))
    size = j.select("j").distinct().count()
    while True:
        t = j.select(F.col("id").alias("tid"), F.col("j").alias("tj"))
        j2 = checkpointed(j.join(t, j["j"] == t["tid"]).select("id", F.col("tj").alias("j")))
        new_size = j2.select("j").distinct().count()
        j = j2
        if new_size == size:
            break
        size = new_size
    return j.select(F.col("j").alias("id")).distinct()


def _ring_labels(ring: DataFrame) -> DataFrame:
    """``id, ring_id, ring_len`` for ring nodes (``id, nxt`` with ``nxt`` on the same ring)."""
    n = ring.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    st = checkpointed(ring.select("id", F.col("nxt").alias("jump"), F.least("id", "nxt").alias("lab")))
    for _ in range(rounds):
        t = st.select(F.col("id").alias("tid"), F.col("jump").alias("tjump"), F.col("lab").alias("tlab"))
        st = checkpointed(st.join(t, st["jump"] == t["tid"]).select("id", F.col("tjump").alias("jump"), F.least("lab", "tlab").alias("lab")))
    sizes = st.groupBy("lab").agg(F.count(F.lit(1)).alias("ring_len"))
    return st.join(sizes, "lab").select("id", F.col("lab").alias("ring_id"), "ring_len")


def chain_walk(employees: DataFrame) -> DataFrame:
    """Per employee: ``id, depth, top_id, ends`` of the upward manager walk.

    ``depth`` counts the distinct other employees visited; the walk ends at a
    NULL manager ('root'), at a manager id with no row ('orphan', the last
    employee visited is the top) or on revisiting an employee ('loop', no top).
    """
    base = employees.select(F.col("id").cast("bigint").alias("id"), F.col("manager_id").cast("bigint").alias("mgr")).filter(
        F.col("id").isNotNull()
    )
    ids = base.select(F.col("id").alias("pid"))
    linked = base.join(ids, base["mgr"] == ids["pid"], "left").select(
        "id",
        "mgr",
        F.col("pid").alias("nxt"),
        F.when(F.col("mgr").isNull(), F.lit("root")).when(F.col("pid").isNull(), F.lit("orphan")).alias("kind"),
    )
    linked = checkpointed(linked)
    walked = _absorb(linked.select("id", "nxt"))
    kinds = linked.select(F.col("id").alias("kid"), F.col("kind").alias("end_kind"))
    finished = (
        walked.filter("fin")
        .join(kinds, walked["last"] == kinds["kid"])
        .select("id", F.col("dist").alias("depth"), F.col("last").alias("top_id"), F.col("end_kind").alias("ends"))
    )
    ringish = walked.filter("NOT fin").select("id").join(linked.select("id", "nxt"), "id")
    ringish = checkpointed(ringish)
    if ringish.isEmpty():
        return finished
    ring_ids = _ring_nodes(ringish)
    ring = ringish.join(ring_ids, "id", "left_semi")
    labels = _ring_labels(ring)
    # Tail nodes run into a ring; ring nodes are where the walk is absorbed.
    tail_nodes = ringish.join(labels.select("id"), "id", "left_anti")
    absorb_in = tail_nodes.select("id", "nxt").unionByName(labels.select("id", F.lit(None).cast("bigint").alias("nxt")))
    into = _absorb(absorb_in)
    looped = into.join(labels.select(F.col("id").alias("rid"), "ring_len"), into["last"] == F.col("rid")).select(
        "id",
        (F.col("dist") + F.col("ring_len") - F.lit(1)).alias("depth"),
        F.lit(None).cast("bigint").alias("top_id"),
        F.lit("loop").alias("ends"),
    )
    return finished.unionByName(looped)


def subtree_sizes(employees: DataFrame) -> DataFrame:
    """``id, reports``: how many other employees report to each one, directly or not.

    In round ``k`` every employee knows the number of people fewer than ``2^k``
    steps below, themselves included, and adds it to that of the manager ``2^k``
    steps up. So there is one row per employee and round, however long the
    chains are. Members of a loop report to each other and share all reports.
    """
    people = employees.select(F.col("id").cast("bigint").alias("id"), F.col("manager_id").cast("bigint").alias("up"))
    managers = people.select(F.col("id").alias("nxt"))
    nodes = checkpointed(attach(people, "up", managers).select("id", "nxt"))
    circling = checkpointed(_absorb(nodes).filter("NOT fin").select("id").join(nodes, "id"))
    rings = circling.select("id", F.col("nxt").alias("ring_id"))
    if not circling.isEmpty():
        rings = checkpointed(_ring_labels(circling.join(_ring_nodes(circling), "id", "left_semi")).select("id", "ring_id"))
    # Members of a loop pass nothing on: every chain ends at the first one it meets.
    up = checkpointed(nodes.filter("nxt IS NOT NULL").join(rings, "id", "left_anti").select("id", F.col("nxt").alias("up")))
    sizes = nodes.select("id", F.lit(1).cast("bigint").alias("n"))
    while not up.isEmpty():
        passed = up.join(sizes, "id").groupBy(F.col("up").alias("id")).agg(F.sum("n").alias("more"))
        sizes = checkpointed(sizes.join(passed, "id", "left").select("id", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n")))
        further = up.select(F.col("id").alias("via"), F.col("up").alias("further"))
        up = checkpointed(attach(up, "up", further).filter("via IS NOT NULL").select("id", F.col("further").alias("up")))
    members = rings.join(sizes, "id")
    whole = members.groupBy("ring_id").agg(F.sum("n").alias("whole"))
    shared = members.join(whole, "ring_id").select("id", "whole")
    return sizes.join(shared, "id", "left").select("id", (F.coalesce("whole", "n") - 1).alias("reports"))


def next_staying(employees: DataFrame, gone: Column) -> DataFrame:
    """``id, heir`` for the employees that ``gone`` marks: the first unmarked manager above each.

    ``heir`` is NULL where the chain ends, meets an unknown id or loops first.
    Only marked employees take part in the rounds.
    """
    people = employees.select(F.col("id").cast("bigint").alias("id"), F.col("manager_id").alias("up"), gone.alias("gone"))
    managers = people.select(F.col("id").alias("manager"), F.col("gone").alias("manager_gone"))
    marked = checkpointed(attach(people.filter("gone"), "up", managers).select("id", "manager", "manager_gone"))
    ends = _absorb(marked.select("id", F.when(F.col("manager_gone"), F.col("manager")).alias("nxt"))).filter("fin")
    heirs = marked.filter("NOT manager_gone").select(F.col("id").alias("last"), F.col("manager").alias("heir"))
    return marked.select("id").join(ends.join(heirs, "last").select("id", "heir"), "id", "left")
