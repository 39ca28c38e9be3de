"""Customers behind several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.operators.components import checkpointed, connected_components


def customer_identities(feed: DataFrame) -> DataFrame:
    """The customer of every account: ``user_identifier, customer_id, customer_accounts``.

    Accounts belong together if their identifiers differ only in outer spaces or if
    any of their orders share an email, whatever its case and outer spaces; links
    chain.  A customer is named by its smallest account.  An empty email links
    nothing, and orders without an account are left out.

    Each account is linked to the smallest one with the same identifier or email,
    never to all of them, so a shared mailbox costs a row per account.
    """
    identifier, email = F.trim("user_identifier"), F.lower(F.trim("user_email"))
    contacts = F.array(F.struct(F.lit("identifier").alias("kind"), identifier.alias("value")),
                       F.struct(F.lit("email").alias("kind"), F.when(email != "", email).alias("value")))
    held = checkpointed(feed.where(F.col("user_identifier").isNotNull())
                        .select("user_identifier", F.explode(contacts).alias("c")).select("user_identifier", "c.*").distinct())
    smallest = held.where(F.col("value").isNotNull()).groupBy("kind", "value").agg(F.min("user_identifier").alias("first"))
    links = held.join(smallest, ["kind", "value"]).select(F.col("user_identifier").alias("a"), F.col("first").alias("b"))
    customers = connected_components(links).withColumnsRenamed({"node": "user_identifier", "component": "customer_id"})
    accounts = (held.where("kind = 'identifier'").select("user_identifier").join(customers, "user_identifier", "left")
                .withColumn("customer_id", F.coalesce("customer_id", "user_identifier")))
    sizes = accounts.groupBy("customer_id").agg(F.count("*").alias("customer_accounts"))
    return accounts.join(sizes, "customer_id").select("user_identifier", "customer_id", "customer_accounts")
