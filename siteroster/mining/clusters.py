"""Connected components per tenant: groups linked by shared users, accounts by shared names."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.functions.text import is_non_empty, or_empty, normalize_whitespace
from siteroster.functions.urls import extract_tenant
from siteroster.scaling.components import with_component
from siteroster.scaling.joins import skew_join
from siteroster.sources.archive import GROUP_KEY
from siteroster.workspace import materialize

ACCOUNT_KEY = ("tenant", "user_uid")


def access_components(memberships: DataFrame) -> DataFrame:
    """Assign each group to a connected component of its tenant's groups, linked by shared members.

    Each component is labeled with its minimum user id.
    """
    group_key = ("tenant", *GROUP_KEY)
    labeled = with_component(
        memberships.select(extract_tenant(), "*"), group_key, ACCOUNT_KEY
    )
    groups = labeled.select("component_id", *group_key).distinct()
    group_counts = groups.groupBy("component_id").agg(
        F.count("*").alias("component_groups")
    )
    user_counts = (
        labeled.select("component_id", "user_uid")
        .distinct()
        .groupBy("component_id")
        .agg(
            F.min("user_uid").alias("component"), F.count("*").alias("component_users")
        )
    )
    components = group_counts.join(user_counts, "component_id")
    return skew_join(groups, components, ["component_id"]).select(
        *GROUP_KEY, "tenant", "component", "component_groups", "component_users"
    )


def normalize_name(col_name: str) -> Column:
    """Normalize a name column to lowercase Unicode NFC with collapsed whitespace."""

    @F.pandas_udf("string")
    def to_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return normalize_whitespace(F.lower(to_nfc(or_empty(col_name))))


def linked_accounts(users: DataFrame) -> DataFrame:
    """Cluster each tenant's user ids into likely identities by matching current and past names."""
    names = users.where(is_non_empty("user_uid")).select(
        extract_tenant(), "user_uid", "user_name"
    )
    edges = (
        names.distinct()
        .select(*ACCOUNT_KEY, normalize_name("user_name").alias("name"))
        .distinct()
    )
    # Scope blank names to their own account so that they never link accounts together.
    edges = edges.withColumn(
        "private_to", F.when(F.col("name") == "", F.col("user_uid"))
    )
    labeled = with_component(edges, ("tenant", "name", "private_to"), ACCOUNT_KEY)
    accounts = materialize(labeled.select("component_id", *ACCOUNT_KEY).distinct())
    clusters = accounts.groupBy("component_id").agg(
        F.min("user_uid").alias("cluster_uid"), F.count("*").alias("cluster_size")
    )
    return skew_join(accounts, clusters, ["component_id"]).drop("component_id")
