"""Buyer identity: connect customer records, emails and orders that belong to one person.

People are found as connected components of that graph, whatever the length of
the chain that links two records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refpay.functions.payload import payload_subscription_id
from refpay.functions.text import non_empty, normalize_email
from refpay.operators.components import connected_components
from refpay.session import checkpoint_root


def order_contacts(orders: DataFrame, history: DataFrame) -> DataFrame:
    """(order, contact): each order id with the emails and customers that it names, as typed vertex ids."""
    email = orders.select(F.col("id").alias("order"), _email_vertex().alias("contact"))
    bought = orders.select(F.col("id").alias("order"), payload_subscription_id(F.col("json")).alias("_s")).where(F.col("_s").isNotNull())
    subs = history.select(F.col("id").alias("_s"), F.concat(F.lit("c:"), "customer_id").alias("contact")).distinct()
    both = email.unionByName(bought.join(subs, "_s").select("order", "contact"))
    return both.where(F.col("order").isNotNull() & F.col("contact").isNotNull())


def contact_links(contacts: DataFrame) -> DataFrame:
    """(src, dst, orders): each order's smallest contact ``src`` linked to all its contacts, with the number of orders behind the link.

    So orders connect their contacts without being vertices themselves, and the
    graph grows with the people in it. Each order counts in just one link from a
    contact to itself.
    """
    linked = contacts.withColumn("src", F.min("contact").over(Window.partitionBy("order"))).dropDuplicates(["order", "contact"])
    return linked.groupBy("src", F.col("contact").alias("dst")).agg(F.count("*").alias("orders"))


def _email_vertex() -> Column:
    return F.concat(F.lit("e:"), non_empty(normalize_email(F.col("email"))))


def buyer_identity_clusters(orders: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """Per customer id: its cluster (smallest customer id of the component), customers and orders in it."""
    checkpoint_root(orders.sparkSession)
    by_order = contact_links(order_contacts(orders, history)).checkpoint()
    own_email = customers.select(F.concat(F.lit("c:"), "id").alias("src"), _email_vertex().alias("dst"))
    labels = connected_components(own_email.unionByName(by_order.select("src", "dst"))).withColumnRenamed("v", "_v")

    ids = customers.select("id").unionByName(history.select(F.col("customer_id").alias("id"))).where(F.col("id").isNotNull()).distinct()
    people = ids.select(F.concat(F.lit("c:"), "id").alias("v"), "id", F.lit(0).cast("long").alias("orders"))
    counted = by_order.where(F.col("src") == F.col("dst")).select(F.col("src").alias("v"), F.lit(None).cast("string").alias("id"), "orders")
    vertices = people.unionByName(counted)
    comp = vertices.join(labels, vertices["v"] == labels["_v"], "left").select("id", "orders", F.coalesce("label", "v").alias("label"))
    per_comp = comp.groupBy("label").agg(F.min("id").alias("cluster"), F.count("id").alias("cluster_size"), F.sum("orders").alias("orders"))
    members = comp.where(F.col("id").isNotNull()).select("id", "label")
    return members.join(per_comp, "label").select(F.col("id").alias("customer_id"), "cluster", "cluster_size", "orders")
