"""Grouping tickets that belong to one customer.

Tickets sharing a phone number (last nine digits) or a device serial are
linked; groups are the connected components of those links.  The links are
never expanded into ticket pairs: tickets and keys form a bipartite graph and
the smallest ticket id is propagated through it (ticket -> key -> ticket)
until no label changes.  Each round also lets every ticket take its label's
own label (pointer jumping), which halves the length of any chain of linked
tickets, so a long chain needs a logarithmic number of rounds rather than one
round per link.  The aggregations combine map-side, so a key shared by a large
share of tickets costs no more than any other; labels are checkpointed every
round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.functions.domain import is_active
from deskline.functions.text import device_key, phone_key
from deskline.session import ensure_checkpoint_dir


def ticket_keys(tickets: DataFrame) -> DataFrame:
    """(id, key) links: 'p:' + phone key and 's:' + serial key, where present."""
    phone = tickets.select("id", F.concat(F.lit("p:"), phone_key(F.col("customer_phone"))).alias("key"))
    serial = tickets.select("id", F.concat(F.lit("s:"), device_key(F.col("serial_number"))).alias("key"))
    return phone.unionByName(serial).where(F.col("key").isNotNull()).distinct()


def customer_groups(tickets: DataFrame) -> DataFrame:
    """Per ticket: group_id (smallest ticket id of its group) and group_size."""
    ensure_checkpoint_dir(tickets.sparkSession)
    links = ticket_keys(tickets).checkpoint()
    labels = tickets.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        key_label = links.join(labels, "id").groupBy("key").agg(F.min("label").alias("key_label"))
        reached = links.join(key_label, "key").groupBy("id").agg(F.min("key_label").alias("reached"))
        stepped = (labels.join(reached, "id", "left")
                   .select("id", F.col("label").alias("_old"),
                           F.least("label", F.coalesce("reached", "label")).alias("label")))
        parents = stepped.select(F.col("id").alias("_parent"), F.col("label").alias("_parent_label"))
        jumped = (stepped.join(parents, stepped["label"] == parents["_parent"], "left")
                  .select("id", F.least("label", F.coalesce("_parent_label", "label")).alias("label"), "_old"))
        new_labels = jumped.withColumn("_changed", F.col("label") < F.col("_old")).drop("_old").checkpoint()
        changed = new_labels.where("_changed").limit(1).count()
        labels = new_labels.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("group_id"), "group_size")


def customer_directory(tickets: DataFrame, credits: DataFrame) -> DataFrame:
    """One row per customer: latest known contact details, devices, ticket counts and credits of the devices.

    A device belongs to one customer, since sharing it links tickets.  Credits
    are summed per device before they meet the customers.
    """
    grouped = (tickets.join(customer_groups(tickets).select("id", F.col("group_id").alias("customer_id")), "id")
               .withColumn("device", device_key(F.col("serial_number"))))

    def latest(name: str):
        return F.max_by(name, F.when(F.col(name).rlike(r"\S"), F.struct("created_at", "id"))).alias(name)

    people = grouped.groupBy("customer_id").agg(
        *[latest(c) for c in ("customer_name", "customer_phone", "customer_region")],
        F.count(F.lit(1)).alias("ticket_count"), F.count_if(is_active(F.col("status"))).alias("active_count"))
    issued = credits.groupBy(device_key(F.col("serial_number")).alias("device")).agg(F.sum("credits_issued").alias("issued"))
    owned = (grouped.where("device is not null").select("customer_id", "device").distinct().join(issued, "device", "left")
             .groupBy("customer_id").agg(F.array_sort(F.collect_list("device")).alias("devices"), F.sum("issued").alias("issued")))
    return people.join(owned, "customer_id", "left").select(
        "customer_id", "customer_name", "customer_phone", "customer_region",
        F.coalesce("devices", F.array().cast("array<string>")).alias("devices"), "ticket_count", "active_count",
        F.coalesce("issued", F.lit(0)).cast("decimal(20,2)").alias("credits_issued"))
