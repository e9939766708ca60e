"""Grouping accounts that belong to one person.

Accounts are linked through a shared email (trimmed, lower-case) or a shared
address and postcode (address trimmed, lower-case, runs of spaces collapsed);
NULL or empty values never link, and the guest account links to nothing.
Groups are the connected components of these links, of any path length.

Accounts that share a key are linked to the key's smallest account, so a key
shared by very many accounts costs one link each, and the linked accounts are
grouped by :mod:`orderlake.operators.components`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import address_key, email_key
from orderlake.operators.components import connected_components

GUEST_ACCOUNT = 1

def link_keys(users: DataFrame, addresses: DataFrame, guest: int = GUEST_ACCOUNT) -> DataFrame:
    """(key, account id) memberships: one per distinct email key and address key of an account."""
    accounts = users.select(F.col("id").alias("account")).distinct()
    emails = users.select(F.concat(F.lit("e:"), email_key("email")).alias("key"), F.col("id").alias("account"))
    addr = (addresses.where(F.col("address").isNotNull() & F.col("postcode").isNotNull())
            .select(F.concat(F.lit("a:"), address_key("address"), F.lit("|"),
                             F.col("postcode").cast("string")).alias("key"),
                    F.col("user_id").cast("bigint").alias("account")))
    keys = emails.unionByName(addr).where(F.col("key").isNotNull() & (F.col("account") != F.lit(guest)))
    return keys.join(accounts, "account", "left_semi").distinct()


def connected_accounts(users: DataFrame, addresses: DataFrame, guest: int = GUEST_ACCOUNT) -> DataFrame:
    """One row per account: user_id, group_id (smallest id in its group), group_size."""
    members = link_keys(users, addresses, guest)
    firsts = members.groupBy("key").agg(F.min("account").alias("first"))
    groups = connected_components(members.join(firsts, "key").select("account", "first"))
    labels = (users.select(F.col("id").alias("node")).distinct().join(groups, "node", "left")
              .select("node", F.coalesce("component", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").cast("bigint").alias("user_id"), F.col("label").cast("bigint").alias("group_id"),
        F.col("group_size").cast("bigint").alias("group_size"))
