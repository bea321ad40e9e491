"""Deterministic membership sampling that auditors can reproduce and verify manually."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteroster.functions.text import sha256
from siteroster.functions.urls import extract_tenant
from siteroster.scaling.joins import skew_join
from siteroster.scaling.ordering import with_position
from siteroster.sources.archive import MEMBERSHIP_KEY


def access_review_sample(
    memberships: DataFrame, seed: str, one_in: int = 20
) -> DataFrame:
    """Sample one in ``one_in`` of each tenant's memberships, rounded up, by lowest hash.

    The hash is the SHA-256 of the seed and the membership key, so the same seed gives the same
    sample. Rows are first counted in buckets by their two leading hex digits, and only the buckets
    needed to fill a tenant's quota are sorted.
    """
    sample_hash = sha256(F.concat_ws("|", F.lit(seed), *MEMBERSHIP_KEY)).alias("ticket")
    hashed = memberships.select(*MEMBERSHIP_KEY, extract_tenant(), sample_hash)
    hashed = hashed.withColumn("lot", F.left("ticket", F.lit(2)))

    # Each window partition has at most 256 rows, one per bucket.
    tenant_window = Window.partitionBy("tenant")
    buckets = (
        hashed.groupBy("tenant", "lot")
        .count()
        .withColumn("population", F.sum("count").over(tenant_window))
        .withColumn(
            "earlier",
            F.sum("count").over(tenant_window.orderBy("lot")) - F.col("count"),
        )
        .filter(F.col("earlier") * one_in < F.col("population"))
        .select("tenant", "lot", "population")
    )
    candidates = skew_join(hashed, buckets, ["tenant", "lot"])
    return (
        with_position(
            candidates, "draw_no", ["tenant"], ["ticket", *MEMBERSHIP_KEY], start=1
        )
        .filter((F.col("draw_no") - 1) * one_in < F.col("population"))
        .select(*MEMBERSHIP_KEY, "tenant", "draw_no", "population")
    )
