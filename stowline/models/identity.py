"""Identity resolution by shared e-mail address, since neither id nor username identifies a person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lower,
    trim,
    when,
)

from stowline.operators.graphs import connected_components
from stowline.operators.joins import join_on
from stowline.scratch import materialize_as_parquet


def address() -> Column:
    """Return the trimmed, lowercased e-mail address, or null if it does not contain an ``@``."""
    return when(col("user_email").contains("@"), lower(trim("user_email")))


def get_account_addresses(events: DataFrame) -> DataFrame:
    """Return the distinct (``id``, ``address``) pairs. The address is null for events without one."""
    return (
        events.where(col("id") != "")
        .select("id", address().alias("address"))
        .distinct()
    )


def build_address_edges(account_addresses: DataFrame) -> DataFrame:
    """Build an edge from each account to the smallest account id that shares its address.

    This star topology connects the same accounts as pairwise edges would, with a linear number of edges.
    """
    hubs = account_addresses.groupBy("address").agg(
        F.min("id").alias("dst"), count("*").alias("sharers")
    )
    edges = join_on(
        account_addresses, hubs.where(col("sharers") > 1), ["address"]
    ).where(col("id") != col("dst"))
    return edges.select(col("id").alias("src"), "dst")


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies the connected component of each id."""
    components = connected_components(edges).withColumnRenamed("node", "id")
    return join_on(df, components, ["id"], "left").withColumn(
        "component", coalesce("component", "id")
    )


def identity_clusters(events: DataFrame) -> DataFrame:
    """Return each account's cluster id (the smallest member id) and the cluster's account and address counts."""
    account_addresses = materialize_as_parquet(get_account_addresses(events))
    members = materialize_as_parquet(
        with_component(account_addresses, build_address_edges(account_addresses))
    )
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        count_distinct("id").alias("cluster_size"),
        count_distinct("address").alias("address_count"),
    )
    return join_on(
        members.select("id", "component").distinct(), clusters, ["component"]
    ).drop("component")
