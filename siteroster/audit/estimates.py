"""Archive-wide statistics computed from sketches and other bounded-size summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.functions.text import is_non_empty
from siteroster.functions.times import utc_date
from siteroster.functions.urls import extract_tenant
from siteroster.scaling.joins import skew_join
from siteroster.sources.archive import RUN_KEY, Archive
from siteroster.workspace import materialize

# Labels for the total rows. Tenant names never contain a dot, so they cannot collide.
ALL_TENANTS = "all.tenants"
ALL_PERIODS = "all"


def _users_with_month(archive: Archive) -> DataFrame:
    """Return the Users rows that have a user id, adding the tenant and UTC month of their run."""
    month = F.trunc(utc_date("saved_at"), "month").alias("month_start")
    runs = archive.runs.select(*RUN_KEY, extract_tenant(), month)
    return skew_join(archive.all_users.filter(is_non_empty("user_uid")), runs, RUN_KEY)


def user_sketches(archive: Archive, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of accounts per tenant and month: ``tenant, period, sketch``.

    At the default precision, a sketch uses at most about 16 KB and has a standard error of 0.8%.
    """
    return (
        _users_with_month(archive)
        .groupBy("tenant", "month_start")
        .agg(F.hll_sketch_agg("user_uid", precision).alias("sketch"))
        .select(
            "tenant", F.date_format("month_start", "yyyy-MM").alias("period"), "sketch"
        )
    )


def distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per tenant and month, with totals, by merging the sketches."""
    return (
        sketches.cube("tenant", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("user_estimate"))
        .fillna({"tenant": ALL_TENANTS, "period": ALL_PERIODS})
    )


def group_size_quantiles(
    archive: Archive, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate monthly group size percentiles with a rank error of at most 1 / ``accuracy``."""
    estimates = F.percentile_approx(
        "size", [pct / 100 for pct in percentiles], accuracy
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        _users_with_month(archive)
        .groupBy("month_start", "run_id", "group_uid")
        .agg(F.count_distinct("user_uid").alias("size"))
        .groupBy("month_start")
        .agg(F.count("*").alias("group_count"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("percentile", "size_estimate"))
        .select("month_start", "percentile", "group_count", "size_estimate")
    )


def frequent_members(
    users: DataFrame, one_in: int = 500, buckets: int = 2**16
) -> DataFrame:
    """Find heavy hitters: accounts that appear in at least 1 / ``one_in`` of the Users rows.

    To avoid counting every account, the first pass counts rows in a fixed number of hash buckets.
    A frequent account always falls in a frequent bucket, so the second pass counts only the few
    accounts in those buckets. There are no false negatives, and the counts are exact.
    """
    bucket = F.pmod(F.xxhash64("user_uid"), F.lit(buckets)).alias("bucket")
    bucketed_users = users.filter(is_non_empty("user_uid")).select("user_uid", bucket)
    bucket_counts = materialize(bucketed_users.groupBy("bucket").count())
    total_rows = bucket_counts.agg(F.sum("count")).scalar()
    is_frequent = F.col("count") * one_in >= total_rows
    # Safe to broadcast: at most ``one_in`` buckets can meet the threshold.
    frequent_buckets = F.broadcast(bucket_counts.filter(is_frequent))
    return (
        bucketed_users.join(frequent_buckets, "bucket", "left_semi")
        .groupBy("user_uid")
        .count()
        .filter(is_frequent)
        .select(
            "user_uid",
            F.col("count").alias("row_estimate"),
            total_rows.alias("total_rows"),
        )
    )
