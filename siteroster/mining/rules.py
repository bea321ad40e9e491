"""Association rules between the groups of a site.

Itemsets (combinations of groups) are counted per account, which is quadratic or cubic in the
account's width, i.e. its number of groups. That is negligible for a regular user but prohibitive
for a service account that is in every group. The few widest members of each group are therefore
deferred, then looked up for each candidate itemset generated from the remaining memberships.
Support counts stay exact.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteroster.scaling.joins import salted_join, skew_join
from siteroster.sources.archive import GROUP_KEY, MEMBERSHIP_KEY, USER_KEY
from siteroster.workspace import materialize, stage


def membership_rules(
    memberships: DataFrame,
    min_support: int = 5,
    min_confidence: Fraction = Fraction(4, 5),
    wide_above: int = 16,
) -> DataFrame:
    """Mine association rules with one or two antecedent groups and one consequent group.

    ``wide_above`` is the group count above which an account may be deferred. It affects only
    performance.
    """
    memberships = materialize(memberships)
    groups = memberships.groupBy(*GROUP_KEY).agg(F.count("*").alias("support"))
    groups = groups.filter(F.col("support") >= min_support)
    frequent_memberships = materialize(
        skew_join(memberships, groups, GROUP_KEY, "left_semi")
    )
    pairs, triples = _find_frequent_itemsets(
        frequent_memberships, min_support, wide_above
    )

    def to_itemsets(df: DataFrame, *item_cols: str) -> DataFrame:
        return df.select("site_url", F.array(*item_cols).alias("groups"), "support")

    antecedents = to_itemsets(groups, "group_uid").union(to_itemsets(pairs, "a", "b"))
    rules = (
        to_itemsets(pairs, "a", "b")
        .union(to_itemsets(triples, "a", "b", "c"))
        .withColumn("then_group", F.explode("groups"))
        .withColumn("if_groups", F.array_remove("groups", F.col("then_group")))
    )
    antecedents = antecedents.toDF("site_url", "if_groups", "if_users")
    numerator, denominator = min_confidence.as_integer_ratio()
    confident_rules = skew_join(rules, antecedents, ["site_url", "if_groups"]).filter(
        F.col("support") * denominator >= F.col("if_users") * numerator
    )
    site_sizes = memberships.groupBy("site_url").agg(
        F.count_distinct("user_uid").alias("site_users")
    )
    base_rates = skew_join(groups, site_sizes, ["site_url"]).selectExpr(
        "site_url", "group_uid as then_group", "support / site_users as then_share"
    )
    return skew_join(
        confident_rules, base_rates, ["site_url", "then_group"]
    ).selectExpr(
        "site_url",
        "if_groups",
        "then_group",
        "support",
        "support / if_users as confidence",
        "support / if_users / then_share as lift",
    )


def _find_frequent_itemsets(
    memberships: DataFrame, min_support: int, wide_above: int
) -> tuple[DataFrame, DataFrame]:
    """Return the group pairs ``a < b`` and triples ``a < b < c`` that meet ``min_support``."""
    widths = memberships.groupBy(*USER_KEY).agg(F.count("*").alias("width"))
    wide_memberships = skew_join(
        memberships, widths.filter(F.col("width") > wide_above), USER_KEY
    )

    # The narrowest account supporting a frequent itemset ranks behind at least min_support - 1
    # others in each of the itemset's groups, so deferring that many never loses a frequent itemset.
    widest_first = Window.partitionBy(*GROUP_KEY).orderBy(F.desc("width"), "user_uid")
    ranked = wide_memberships.withColumn("place", F.row_number().over(widest_first))
    deferred = stage(
        ranked.filter(F.col("place") < min_support).select(*MEMBERSHIP_KEY)
    )
    remaining = materialize(memberships.join(deferred, [*MEMBERSHIP_KEY], "left_anti"))

    def count_frequent(occurrences: DataFrame, item_cols: Sequence[str]) -> DataFrame:
        key = ["site_url", *item_cols]
        counts = materialize(
            occurrences.groupBy(key).agg(F.count("*").alias("support"))
        )
        by_group = counts.select(
            *key, F.explode(F.array(*item_cols)).alias("group_uid")
        )
        uncounted = (
            skew_join(by_group, deferred, GROUP_KEY).select(*key, "user_uid").distinct()
        )
        for name in item_cols:
            members = memberships.select(*USER_KEY, F.col("group_uid").alias(name))
            uncounted = skew_join(uncounted, members, members.columns, "left_semi")
        totals = (
            counts.union(uncounted.select(*key, F.lit(1))).groupBy(key).sum("support")
        )
        return materialize(
            totals.toDF(*counts.columns).filter(F.col("support") >= min_support)
        )

    left, right = (remaining.withColumnRenamed("group_uid", name) for name in "ab")
    user_pairs = materialize(salted_join(left, right, USER_KEY).filter("a < b"))
    pairs = count_frequent(user_pairs, ["a", "b"])

    pruned_pairs = materialize(
        skew_join(user_pairs, pairs, ["site_url", "a", "b"], "left_semi")
    )
    user_triples = salted_join(
        pruned_pairs, pruned_pairs.withColumnRenamed("b", "c"), [*USER_KEY, "a"]
    )
    return pairs, count_frequent(user_triples.filter("b < c"), ["a", "b", "c"])
