"""Client households: clients linked through shared accounts, directly or in chains.

Every silver client and account is a node and every disposition whose client
and account both exist is an edge; a household is a connected component of
that bipartite graph. Client and account ids share one 64-bit id space by
parity (client ``c`` is ``2c``, account ``a`` is ``2a + 1``), so no pairs of
clients are ever generated, even for an account shared by very many clients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.operators.components import connected_components
from layerline.plans.silver import SilverFrames


def client_node(c) -> F.Column:
    return F.col(c).cast("long") * 2


def account_node(c) -> F.Column:
    return F.col(c).cast("long") * 2 + 1


def client_households(clients: DataFrame, disps: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per silver client: ``client_id, household_id, household_size``.

    ``household_id`` is the smallest client id in the component (the client's
    own id when it has no edge); ``household_size`` counts its clients.
    """
    client_ids = clients.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    account_ids = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    links = (
        disps.select("client_id", "account_id")
        .join(client_ids, "client_id", "left_semi")
        .join(account_ids, "account_id", "left_semi")
        .distinct()
    )
    edges = links.select(client_node("client_id").alias("src"), account_node("account_id").alias("dst"))
    labels = connected_components(edges)
    placed = client_ids.withColumn("node", client_node("client_id")).join(labels, "node", "left").select(
        "client_id", F.coalesce("component", "node").alias("component")
    )
    households = placed.groupBy("component").agg(
        F.min("client_id").alias("household_id"), F.count(F.lit(1)).alias("household_size")
    )
    return placed.join(households, "component").select("client_id", "household_id", "household_size")


def client_households_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Household id and size per client: components of the client-account graph."""
    s = SilverFrames(spark, source_dir)
    return client_households(s.table("clients"), s.table("disps"), s.table("accounts"))
