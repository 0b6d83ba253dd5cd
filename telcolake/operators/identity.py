"""Linking customer ids that share a contact into components.

Ids and contact values form a bipartite graph. Components are found by
alternating minimum-label propagation: every contact takes the smallest label of
its ids, then every id the smallest label of its contacts, and every id then
jumps to its label's label, until no label changes. Each step is a grouped
``min`` with partial aggregation, so a contact shared by a large share of the
ids never materialises the pairs between them. Labels come back to the ids by
lookups that spread the rows of a common contact or label over all tasks, so no
task gathers a large component. Each round's labels are written to the session's
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.functions.text import contact_email_key, contact_phone_key
from telcolake.operators.relational import look_up, most_frequent
from telcolake.sources.storage import stored


def contact_edges(customers: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, contact)`` pairs from normalised e-mails and phone digits."""
    base = customers.filter(F.col("customer_id") >= 0)
    emails = base.select("customer_id", F.concat(F.lit("e:"), contact_email_key(F.col("email"))).alias("contact"))
    phones = base.select(
        "customer_id", F.concat(F.lit("p:"), contact_phone_key(F.col("phone_number"))).alias("contact")
    )
    return emails.unionByName(phones).filter(F.col("contact").isNotNull()).distinct()


def connected_components(edges: DataFrame, node: str = "customer_id", via: str = "contact",
                         max_iterations: int = 100) -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node id."""
    edges = stored(edges.select(node, via), "component-edges")
    common_nodes = stored(most_frequent(edges, node), "common-nodes")
    common_vias = stored(most_frequent(edges, via), "common-contacts")
    labels = edges.select(node).distinct().withColumn("label", F.col(node))
    for _ in range(max_iterations):
        via_label = look_up(edges, labels, node, common_nodes).groupBy(via).agg(F.min("label").alias("vlabel"))
        proposed = look_up(edges, via_label, via, common_vias).groupBy(node).agg(F.min("vlabel").alias("new_label"))
        candidate = F.coalesce("new_label", "label")
        stepped = stored(labels.join(proposed, node, "left").select(
            node,
            F.least(F.col("label"), candidate).alias("label"),
            (candidate < F.col("label")).alias("_changed"),
        ), "component-steps")
        # Pointer jumping: a label is itself a node of the same component, so a
        # node may take its label's label. Long chains then settle in a number of
        # rounds that grows with the logarithm of their length.
        jumps = stepped.filter(F.col("label") < F.col(node)).select(
            F.col(node).alias("label"), F.col("label").alias("_jump"))
        updated = stored(look_up(stepped, jumps, "label", most_frequent(stepped, "label")).select(
            node,
            F.coalesce("_jump", "label").alias("label"),
            (F.col("_changed") | F.col("_jump").isNotNull()).alias("_changed"),
        ), "component-labels")
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels.withColumnRenamed("label", "component_id")
    raise RuntimeError(f"components did not converge in {max_iterations} iterations")


def linked_customer_identities(customers: DataFrame) -> DataFrame:
    """Customer ids in components of two or more ids linked by a shared e-mail or phone."""
    comps = connected_components(contact_edges(customers))
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes.filter(F.col("component_size") >= 2), "component_id").select(
        "customer_id", "component_id", "component_size"
    )
