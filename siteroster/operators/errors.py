"""Report failures as error rows, so that one bad URL or page never blocks the other sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.functions.text import or_empty
from siteroster.functions.urls import DETAIL, LISTING
from siteroster.operators.captures import is_ready

ERROR_COLUMNS = ("site_url", "group_uid", "url", "stage", "reason")


def get_failed_pages(requests: DataFrame) -> DataFrame:
    """Return failed listing and detail requests for reports, with null group ids and names as ""."""
    return requests.filter(~is_ready()).select(
        "site_url",
        F.col("kind").alias("stage"),
        *(or_empty(name).alias(name) for name in ("group_uid", "group_name")),
        "url",
        F.col("status").alias("reason"),
        "group_pos",
    )


def extraction_errors(
    sites: DataFrame, listings: DataFrame, details: DataFrame
) -> DataFrame:
    """Return one error row per invalid site entry, failed listing page and failed detail page.

    ``sites`` holds validated site entries; ``listings`` and ``details`` are requests joined to
    their pages.
    """
    null_string = F.lit(None).cast("string")

    def to_error_rows(
        requests: DataFrame, stage: str, group_uid: Column | str
    ) -> DataFrame:
        failed = requests.filter(~is_ready())
        return failed.select("site_url", group_uid, "url", F.lit(stage), "status")

    return (
        sites.filter("not is_valid")
        .select(
            null_string, null_string, "raw_url", F.lit("site"), F.lit("invalid_url")
        )
        .toDF(*ERROR_COLUMNS)
        .union(to_error_rows(listings, LISTING, null_string))
        .union(to_error_rows(details, DETAIL, "group_uid"))
    )
