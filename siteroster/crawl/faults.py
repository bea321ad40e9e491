"""Detect login outages and selector drift in failed captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteroster.functions.urls import DETAIL, LISTING, parse_page_url
from siteroster.layout import DEFAULT_LAYOUT, SiteLayout
from siteroster.operators.captures import (
    CAPTURE_ORDER,
    NOT_READY,
    flag_login_redirects,
    is_ready,
    filter_by_kind,
    page_readiness,
)
from siteroster.scaling.ordering import OrderedGroups


def login_outages(
    captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per series of a site's consecutive captures that redirected to the login host.

    All captures in an outage share the same next non-redirected capture, so that capture provides
    both the grouping key and the recovery time. No HTML is read.
    """
    timestamped = filter_by_kind(captures, LISTING, DETAIL, layout=layout).filter(
        "fetched_at is not null"
    )
    site_url = parse_page_url(layout)["site_url"].alias("site_url")
    flagged = flag_login_redirects(timestamped, layout)
    visits = flagged.select(
        site_url, "url", *CAPTURE_ORDER, "login_redirect"
    ).distinct()
    order_key = F.struct(*CAPTURE_ORDER)
    return (
        OrderedGroups.of(visits, ["site_url"], CAPTURE_ORDER)
        .with_next("recovery", F.when(~F.col("login_redirect"), order_key))
        .rows.filter("login_redirect")
        .groupBy("site_url", "recovery")
        .agg(
            F.min(order_key)["page_id"].alias("first_page_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("capture_count"),
            F.count_distinct("url").alias("url_count"),
        )
        .withColumn("recovered_at", F.col("recovery.fetched_at"))
        .drop("recovery")
    )


def selector_drift(
    captures: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return element IDs on pages that never became ready, with their frequency on ready pages.

    An ID found only on not-ready pages indicates a loading page, denied access or a renamed control.
    """
    relevant = filter_by_kind(captures, LISTING, DETAIL, layout=layout)
    pages = page_readiness(relevant, ["element_ids"], layout)
    not_ready = F.col("status") == NOT_READY
    return (
        pages.withColumn("element_id", F.explode("element_ids"))
        .groupBy("kind", "element_id")
        .agg(
            F.count_if(not_ready).alias("not_ready_pages"),
            F.count_if(is_ready()).alias("ready_pages"),
            F.count_distinct(F.when(not_ready, F.col("site_url"))).alias("site_count"),
            F.min(F.when(not_ready, F.col("fetched_at"))).alias("first_seen"),
        )
        .filter("not_ready_pages > 0")
    )
