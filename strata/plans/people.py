"""Who the customers are: accounts of one person, and customers as they were at an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import config
from strata.functions import normalize_email
from strata.operators.components import connected_groups
from strata.operators.dedup import latest_per_key
from strata.operators.keyed_join import join_unique_keys
from strata.plans.history import customer_history_replay_job
from strata.plans.silver import silver_orders_full_build_job
from strata.sources import tables

# Text before the first @ and a dot after it.
LINKING_ADDRESS = r"^[^@]+@[^.]*\."
# The newest row of an order; what follows updated_at only settles ties.
NEWEST_ORDER = ["updated_at", "status", "amount", "created_at", "customer_id"]
SHOWN = ["email", "first_name", "last_name"]


def link_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account of ``accounts`` (``table_name, account_id, email``, a row for each
    address an account ever had) with the person it belongs to.

    Accounts that share an address are one person, also through a chain of others. Addresses
    are compared trimmed and in lower case; one without text before its ``@`` or a dot after
    it links nothing. Each account is linked to the least account of its addresses, so an
    address that very many accounts share adds one link for each, not one for each pair.
    """
    named = accounts.where("account_id IS NOT NULL").select(
        "table_name", "account_id", F.concat_ws(":", "table_name", "account_id").alias("a"), normalize_email("email").alias("address"))
    held = named.where(F.col("address").rlike(LINKING_ADDRESS)).select("a", "address").distinct()
    least = held.groupBy("address").agg(F.min("a").alias("b"))
    groups = connected_groups(join_unique_keys(held, least, "address").select("a", "b"))
    people = groups.groupBy("root").agg(F.min("node").alias("person_id"), F.count(F.lit(1)).alias("person_accounts"))
    linked = join_unique_keys(groups, people, "root").select(F.col("node").alias("a"), "person_id", "person_accounts")
    return named.select("table_name", "account_id", "a").distinct().join(linked, "a", "left").select(
        "table_name", "account_id", F.coalesce("person_id", "a").alias("person_id"),
        F.coalesce("person_accounts", F.lit(1)).cast("long").alias("person_accounts"))


def orders_with_customer(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with its customer's name and address when it was created, and the latest ones.

    A customer's versions are gathered into one row (at most one version for each landing
    day), so that orders meet a unique key and a customer with very many orders can be
    split over tasks. An order created before its customer's first version, or without a
    creation time, has no name or address of that time.
    """
    version = F.struct("valid_from", "valid_to", *SHOWN)
    versions = history.groupBy("customer_id").agg(F.collect_list(version).alias("_versions"))
    created = F.col("created_at")
    then = F.get(F.filter("_versions", lambda v: (v.valid_from <= created) & (v.valid_to.isNull() | (v.valid_to > created))), F.lit(0))
    now = F.get(F.filter("_versions", lambda v: v.valid_to.isNull()), F.lit(0))
    met = join_unique_keys(orders.select("order_id", "customer_id", "created_at"), versions, "customer_id", "left")
    return met.withColumn("_then", then).withColumn("_now", now).select(
        "order_id", "customer_id", "created_at", *[F.col(f"_then.{c}").alias(c) for c in SHOWN],
        *[F.col(f"_now.{c}").alias(f"current_{c}") for c in SHOWN])


# Jobs over a data root.

def link_customer_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """The accounts of both source systems and the person each belongs to."""
    customers = tables.landed_customers(spark, root).select(
        F.lit("landed_customers").alias("table_name"), F.col("customer_id").alias("account_id"), "email")
    users = tables.user_accounts(spark, root).select(F.lit("user_accounts").alias("table_name"), F.col("id").alias("account_id"), "email")
    return link_accounts(customers.union(users))


def orders_with_customer_as_of_job(spark: SparkSession, root: str, loaded_at=config.LOADED_AT) -> DataFrame:
    """Every cleaned order, in its newest version, with its buyer then and now."""
    orders = latest_per_key(silver_orders_full_build_job(spark, root, loaded_at), ["order_id"], NEWEST_ORDER)
    return orders_with_customer(orders, customer_history_replay_job(spark, root, loaded_at))
