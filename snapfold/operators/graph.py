"""Connected components of entities linked through shared keys.

Entities sharing a key (an address, a coordinate pair) are linked; the
components are the transitive closure of those links. The graph is kept
bipartite -- entity to key edges -- so a key shared by many entities adds
one edge per entity rather than one per pair.

A key shared by more than KEY_LIMIT entities is first dealt into several, each
of which also gets the key's smallest entity. That entity holds them together,
and no task has to take all of a large group.

The algorithm is iterative minimum-label propagation with pointer jumping:
each round every key takes the smallest label of its entities, every
entity the smallest label of its keys, then each entity jumps to its
label's label. Labels only decrease, and the loop stops when a round
changes nothing. Every round's labels are checkpointed (reliably, to the
session's checkpoint folder) so lineage stays short and a lost executor
only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.session import checkpoint_root


#: Entities that one key links before it is dealt into several.
KEY_LIMIT = 1000


def _split_large_keys(links: DataFrame) -> DataFrame:
    """The same components without keys that link very many nodes: (n, k) rows whose k is the key and a part number."""
    limit = max(KEY_LIMIT, links.count() // 100_000)  # so there are at most 100,000 large keys
    large = (links.groupBy("k").agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("hub"))
             .where(F.col("size") > limit).select("k", "hub", F.ceil(F.col("size") / limit).cast("int").alias("parts")))
    dealt = links.join(F.broadcast(large), "k", "left").select(
        "n", F.struct("k", F.coalesce(F.pmod(F.xxhash64("n"), F.col("parts")).cast("int"), F.lit(0)).alias("part")).alias("k"))
    hubs = large.select(F.col("hub").alias("n"), "k", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return dealt.unionByName(hubs.select("n", F.struct("k", "part").alias("k")))


def connected_components(edges: DataFrame, node_col: str = "node", key_col: str = "key") -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has one row per (node, key) link. Returns ``(node, component)``
    for every node that appears in ``edges``.
    """
    checkpoint_root(edges.sparkSession)
    links = _split_large_keys(edges.select(F.col(node_col).alias("n"), F.col(key_col).alias("k")).distinct().checkpoint()).checkpoint()
    labels = links.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    while True:
        key_label = (links.join(labels, "n").groupBy("k").agg(F.min("label").alias("kl")))
        pulled = (links.join(key_label, "k").groupBy("n").agg(F.min("kl").alias("pl")))
        step = (labels.join(pulled, "n", "left")
                .select("n", F.least("label", F.coalesce("pl", "label")).alias("label")))
        jump = step.select(F.col("n").alias("j"), F.col("label").alias("jl"))
        jumped = (step.join(jump, step["label"] == jump["j"], "left")
                  .select("n", F.least("label", F.coalesce("jl", "label")).alias("label"))).checkpoint()
        changed = (jumped.join(labels.select("n", F.col("label").alias("old")), "n")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node_col), F.col("label").alias("component"))
