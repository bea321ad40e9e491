"""Entry points for the mining jobs, which read the export archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from siteroster.mining import clusters, overlap, roles, rules
from siteroster.sources.archive import Archive


def _read_current_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive.read(spark, data_dir).current()


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: pairs of same-site groups that share at least half their users."""
    current = _read_current_archive(spark, data_dir)
    return overlap.group_overlap(current.memberships, current.grants)


def similar_groups_across_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-site group pairs similar enough to be synced from a single directory group."""
    return overlap.similar_groups_across_sites(
        _read_current_archive(spark, data_dir).memberships
    )


def group_nesting_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the hierarchy implied by each site's flat groups."""
    return overlap.group_nesting_levels(
        _read_current_archive(spark, data_dir).memberships
    )


def access_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tenant's groups into components that share no users and can migrate separately."""
    return clusters.access_components(
        _read_current_archive(spark, data_dir).memberships
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each tenant's user ids to likely identities, using shared names and name changes."""
    return clusters.linked_accounts(Archive.read(spark, data_dir).users)


def membership_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between each site's groups, for use as onboarding templates."""
    return rules.membership_rules(_read_current_archive(spark, data_dir).memberships)


def role_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine roles that cover 95% of each tenant's existing access without granting new access."""
    current = _read_current_archive(spark, data_dir)
    return roles.role_mining(current.memberships, current.grants)
