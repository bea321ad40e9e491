"""Set equality, similarity and containment joins that avoid all-pairs comparison.

A set is never collected into a single row. It is stored as one row per element, or per fixed-width
bitmap, so it can be arbitrarily large.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.scaling.joins import salted_join, skew_join
from siteroster.scaling.ordering import with_position
from siteroster.workspace import materialize

BITMAP_WORDS = 16


def fingerprint(*columns: str) -> Column:
    """Aggregate a set of distinct rows into an order-independent 128-bit hash.

    Rows whose first column is null are ignored.
    """
    is_not_null = F.isnotnull(columns[0])
    hashes = (
        F.bit_xor(F.when(is_not_null, F.xxhash64(F.lit(seed), *columns)))
        for seed in (1, 2)
    )
    return F.concat_ws("-", *map(F.hex, hashes))


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` in integer arithmetic to avoid floating-point error."""
    scaled = count * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator))


def _build_bitmaps(encoded_df: DataFrame) -> DataFrame:
    """Return ``set_id, block, bits``: a bitmap per set and block of consecutive ``number``s."""
    word_index = F.shiftright("number", 6)
    mask = F.expr("shiftleft(1L, int(number % 64))")
    words = (
        F.bit_or(F.when(word_index % BITMAP_WORDS == i, mask))
        for i in range(BITMAP_WORDS)
    )
    return encoded_df.groupBy(
        "set_id", F.floor(word_index / BITMAP_WORDS).alias("block")
    ).agg(F.array(*map(F.zeroifnull, words)).alias("bits"))


@dataclass(frozen=True)
class SetFamily:
    """Sets keyed by owner. Identical sets are deduplicated so that each is processed only once."""

    owners: DataFrame
    """The owner columns, ``set_id`` and ``size``."""
    elements: DataFrame
    """``set_id``, ``size`` and the element columns."""
    element: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        owner_cols: Sequence[str],
        element_cols: Sequence[str],
        min_size: int = 1,
    ) -> Self:
        """Build the sets from ``df``, whose rows must be distinct (owner, element) pairs."""
        df = materialize(df)
        set_stats = df.groupBy(*owner_cols).agg(
            fingerprint(*element_cols).alias("set_id"), F.count("*").alias("size")
        )
        owners = materialize(set_stats.filter(F.col("size") >= min_size))
        elements = (
            skew_join(df, owners, owner_cols)
            .select("set_id", "size", *element_cols)
            .distinct()
        )
        return cls(owners, materialize(elements), tuple(element_cols))

    def similar_pairs(
        self, threshold: Fraction, across: str | None = None
    ) -> DataFrame:
        """Return ``set_a, set_b, size_a, size_b, shared, jaccard`` where Jaccard >= ``threshold``.

        Pairs appear in both orders, and a set with several owners is paired with itself. If
        ``across`` names an owner column, two sets whose owners all have the same value in it are
        never compared.

        This is an exact prefix-filtered join (Xiao et al., "Efficient Similarity Joins for Near
        Duplicate Detection", 2008). With elements sorted by ascending frequency, similar sets must
        share an element in their prefixes, so frequent elements generate no candidate pairs.
        """
        size_a, size_b = F.col("size_a"), F.col("size_b")
        min_overlap = _ceil_fraction(size_a + size_b, threshold / (1 + threshold))
        candidates = (
            self._prefix_matches(threshold, across)
            .filter(
                (size_a < size_b)
                | ((size_a == size_b) & (F.col("set_a") < F.col("set_b")))
            )
            .filter(F.least("rest_a", "rest_b") >= min_overlap)
            .select("set_a", "set_b", "size_a", "size_b")
            .distinct()
        )
        symmetric_pairs = F.array(
            F.struct("set_a", "set_b", "size_a", "size_b"),
            F.expr(
                "struct(set_b as set_a, set_a as set_b, size_b as size_a, size_a as size_b)"
            ),
        )
        duplicate_sets = (
            self.owners.groupBy("set_id", "size").count().filter("count > 1")
        )
        return (
            self._with_shared(candidates)
            .filter(F.col("shared") >= min_overlap)
            .select(F.inline(symmetric_pairs), "shared")
            .union(duplicate_sets.select("set_id", "set_id", "size", "size", "size"))
            .withColumn(
                "jaccard", F.col("shared") / (size_a + size_b - F.col("shared"))
            )
        )

    def subsets_of(self, other: Self) -> DataFrame:
        """Return pairs where this family's ``set_a`` is a subset of ``set_b`` from ``other``.

        A set is checked only against the sets that contain its rarest element. The check compares
        bitmaps, so a long chain of nested sets does not cost a row per element for each pair.
        """
        element_ids = materialize(
            with_position(other._holders(), "number", [], self.element)
        )

        def encode_elements(family: Self) -> DataFrame:
            joined = skew_join(family.elements, element_ids, self.element)
            return materialize(joined.drop(*self.element))

        encoded_a = encode_elements(self)
        encoded_b = encoded_a if other is self else encode_elements(other)
        rarest = encoded_a.groupBy("set_id", "size").agg(
            F.min(F.struct("holders", "number"))["number"]
        )
        candidates = salted_join(
            encoded_b.selectExpr("set_id as set_b", "size as size_b", "number"),
            materialize(rarest.toDF("set_a", "size_a", "number")),
            ["number"],
        ).filter("size_a <= size_b")
        candidate_bitmaps = salted_join(
            _build_bitmaps(encoded_a).toDF("set_a", "block", "bits_a"),
            materialize(candidates.select("set_a", "set_b", "size_a")),
            ["set_a"],
        )
        bitmaps_b = _build_bitmaps(encoded_b).toDF("set_b", "block", "bits_b")
        overlaps = (
            F.expr(f"bit_count(bits_a[{i}] & bits_b[{i}])") for i in range(BITMAP_WORDS)
        )
        return (
            skew_join(candidate_bitmaps, bitmaps_b, ["set_b", "block"])
            .groupBy("set_a", "set_b", "size_a")
            .agg(F.sum(sum(overlaps)).alias("shared"))
            .filter("shared = size_a")
            .select("set_a", "set_b")
        )

    def _prefix_matches(self, threshold: Fraction, across: str | None) -> DataFrame:
        """Pair sets that share a prefix element; ``rest`` counts that element and those after it.

        The smaller set of a pair, ``set_a``, needs a shorter prefix than the larger.
        """

        def in_prefix(min_overlap_ratio: Fraction) -> Column:
            return F.col("rest") >= _ceil_fraction(F.col("size"), min_overlap_ratio)

        def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
            names = {"set_id": "set", "size": "size", "rest": "rest", "home": "home"}
            return df.withColumnsRenamed(
                {old: f"{new}_{suffix}" for old, new in names.items()}
            )

        with_frequency = skew_join(self.elements, self._holders(), self.element)
        prefixes = (
            with_position(
                with_frequency, "rank", ["set_id"], ["holders", *self.element]
            )
            .selectExpr(*self.element, "set_id", "size", "size - rank as rest")
            .filter(in_prefix(threshold))
        )
        if across:
            scope = (
                F.when(F.min(across) == F.max(across), F.min(across))
                .otherwise("")
                .alias("home")
            )
            prefixes = skew_join(
                prefixes, self.owners.groupBy("set_id").agg(scope), ["set_id"]
            )
        prefixes = materialize(prefixes)
        prefixes_a = add_suffix(
            prefixes.filter(in_prefix(2 * threshold / (1 + threshold))), "a"
        )
        prefixes_b = add_suffix(prefixes, "b")
        if not across:
            return salted_join(prefixes_a, prefixes_b, self.element)

        scopes_b = prefixes_b.select(*self.element, "home_b").distinct()
        probes = salted_join(prefixes_a, scopes_b, self.element)
        probes = materialize(probes.filter("home_a != home_b or home_a = ''"))
        return salted_join(probes, prefixes_b, scopes_b.columns)

    def _holders(self) -> DataFrame:
        """Count the sets that contain each distinct element."""
        return self.elements.groupBy(*self.element).agg(F.count("*").alias("holders"))

    def _with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared``, the size of the intersection of ``set_a`` and ``set_b``."""
        elements_a = self.elements.select(F.col("set_id").alias("set_a"), *self.element)
        elements_b = self.elements.select(F.col("set_id").alias("set_b"), *self.element)
        candidate_elements = salted_join(elements_a, materialize(pairs), ["set_a"])
        intersection = skew_join(
            candidate_elements, elements_b, elements_b.columns, "left_semi"
        )
        return intersection.groupBy(pairs.columns).agg(F.count("*").alias("shared"))
