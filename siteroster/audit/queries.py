"""Entry points that run the access review queries on the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from siteroster.audit import (
    access,
    changes,
    estimates,
    findings,
    retention,
    revocation,
    sampling,
    sizes,
    worklists,
)
from siteroster.folders import Folder
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.plans.extraction import Extraction
from siteroster.sinks.datasets import read_dataset, write_dataset
from siteroster.sources.archive import MEMBERSHIP_KEY, Archive
from siteroster.sources.tables import read_table, read_tables
from siteroster.workspace import new_temp_path

CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)


def _run_extraction(
    spark: SparkSession, data_dir: str, layout: SiteLayout
) -> Extraction:
    sites, captures = read_tables(spark, data_dir, "sites", "captures")
    return Extraction.run(sites, captures, layout=layout).materialized()


def _read_current_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive.read(spark, data_dir).current()


def _read_archive_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[Archive, DataFrame]:
    return Archive.read(spark, data_dir), read_table(
        spark, data_dir, "membership_reviews"
    )


def _save_and_reload(df: DataFrame, name: str) -> DataFrame:
    folder = Folder(df.sparkSession, new_temp_path(df.sparkSession, name))
    write_dataset(df, folder)
    return read_dataset(folder)


def effective_access(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """List each user's accessible categories and the granting groups from the captured pages."""
    return access.effective_access(_run_extraction(spark, data_dir, layout))


def access_drift_since_export(
    spark: SparkSession, data_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """List the categories that users gained or lost since their site was last exported."""
    archive = Archive.read(spark, data_dir)
    return access.access_drift_since_export(
        _run_extraction(spark, data_dir, layout), archive
    )


def category_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the groups and users with access to each category."""
    return access.category_exposure(_read_current_archive(spark, data_dir))


def access_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's users into roles by the exact set of categories they can access."""
    return access.access_roles(_read_current_archive(spark, data_dir))


def user_access_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's access across all sites, for reviews and offboarding."""
    return access.user_access_profiles(_read_current_archive(spark, data_dir))


def administrator_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tenant's administrators and count the sites where they are the sole admin."""
    return access.administrator_accounts(_read_current_archive(spark, data_dir))


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's groups by size, including those without members or categories."""
    return sizes.group_sizes(_read_current_archive(spark, data_dir))


def tenant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites, groups, memberships and users per site, per tenant and overall."""
    return sizes.tenant_rollup(_read_current_archive(spark, data_dir))


def export_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's three sheets for consistency and find rows from unfinished exports."""
    return findings.export_integrity(Archive.read(spark, data_dir))


def stale_directory_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each directory-synced group's last sync as fresh, stale, blank or unreadable."""
    return findings.stale_directory_sync(_read_current_archive(spark, data_dir))


def directory_group_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users missing from a group but present in others with the same directory group."""
    return findings.directory_group_gaps(_read_current_archive(spark, data_dir))


def redundant_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find memberships that could each be removed without the user losing a category."""
    return findings.redundant_memberships(_read_current_archive(spark, data_dir))


def builtin_group_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find built-in groups whose built-in categories differ from those on most sites."""
    return findings.builtin_group_deviations(_read_current_archive(spark, data_dir))


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the group membership history with validity intervals."""
    return _save_and_reload(
        changes.membership_history(Archive.read(spark, data_dir)), "history"
    )


def group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups created, deleted and edited between successive exports."""
    return changes.group_changes(Archive.read(spark, data_dir))


def joiners_movers_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who joined a site, changed groups or left between successive exports."""
    return changes.joiners_movers_leavers(Archive.read(spark, data_dir))


def revocation_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the status in later exports of each membership that auditors flagged as incorrect."""
    reviews = read_table(spark, data_dir, "membership_reviews")
    return revocation.revocation_followup(reviews, Archive.read(spark, data_dir))


def deliver_review_worklists(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Write a worklist of memberships due for review for each site and return the saved rows."""
    archive, reviews = _read_archive_and_reviews(spark, data_dir)
    snapshot = worklists.write_worklists(
        archive, reviews, cutoff, new_temp_path(spark, "review")
    )
    return worklists.read_worklists(snapshot)


def mask_departed_accounts(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    secret: str = "retention-1",
) -> DataFrame:
    """Copy the Users sheets and reviews with inactive accounts masked and return the saved rows.

    The default secret is a placeholder. Pass your own before sharing the output.
    """
    archive, reviews = _read_archive_and_reviews(spark, data_dir)
    output_dir = new_temp_path(spark, "masked")
    snapshot = retention.mask_departed_accounts(
        archive, reviews, cutoff, secret, output_dir
    )
    masked_users = snapshot.read("export_users").selectExpr(
        "'users' as relation",
        "run_id as record_id",
        "row_no",
        *MEMBERSHIP_KEY,
        "user_name"
    )
    masked_reviews = snapshot.read("membership_reviews").selectExpr(
        "'reviews' as relation", "review_id as record_id", *MEMBERSHIP_KEY
    )
    return masked_users.unionByName(masked_reviews, allowMissingColumns=True)


def lingering_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually assigned memberships of accounts that have left all directory-synced groups."""
    return revocation.lingering_access(Archive.read(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save HyperLogLog sketches of accounts per tenant and month and estimate licence counts."""
    sketches = _save_and_reload(
        estimates.user_sketches(Archive.read(spark, data_dir)), "sketches"
    )
    return estimates.distinct_users(sketches)


def approx_group_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of group size for each month."""
    return estimates.group_size_quantiles(Archive.read(spark, data_dir))


def approx_frequent_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that appear most frequently in the archive, such as service accounts."""
    return estimates.frequent_members(read_table(spark, data_dir, "export_users"))


def access_review_sample(
    spark: SparkSession, data_dir: str, label: str = "review-1"
) -> DataFrame:
    """Draw a deterministic 5% sample of memberships for auditors, stratified by tenant."""
    return sampling.access_review_sample(
        _read_current_archive(spark, data_dir).memberships, label
    )
