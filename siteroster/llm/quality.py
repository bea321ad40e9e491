"""Perplexity-based quality filtering using a language model trained on trusted text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroster.llm.blocks import Blocks
from siteroster.llm.columns import unpack_row
from siteroster.llm.kneser_ney import BLOCK_BYTES, KneserNey
from siteroster.scaling.joins import skew_join
from siteroster.workspace import stage

MIN_HELD_OUT = 3

# Quantiles are computed from a histogram of all texts, with bins 0.001 wide in ln(perplexity).
_QUANTILE_STEPS = 1000


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    model: KneserNey | None = None,
    order: int = 5,
    held_out: float = 0.2,
    quantile: float = 2 / 3,
    tolerance: float = 1.5,
    slack_bits: float = 32,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Score each document's perplexity and compare it with a per-language threshold.

    Returns ``doc_id, lang, n_bytes, perplexity, threshold, kept, threshold_from`` for every row.

    ``trusted`` contains the ``doc_id`` of known good documents. A ``held_out`` fraction of their
    distinct texts is selected by hash, and an n-gram model of the given ``order`` is trained on the
    remaining deduplicated texts. If a ``model`` pretrained on other text is provided, all trusted
    texts are held out.

    Each language's threshold is ``tolerance`` times the ``quantile`` of its held-out perplexities,
    so untrusted text cannot affect it. The exception is a language with fewer than ``MIN_HELD_OUT``
    held-out texts, which falls back to all of its distinct texts and is therefore vulnerable to
    spam. ``threshold_from`` reports the source: ``held_out`` or ``all_texts``. Each document is
    also allowed ``slack_bits`` of extra total surprisal, so that a single rare word does not cause
    a short text to be rejected.

    The threshold is inclusive, and texts are never truncated. Null and empty texts are scored but
    never kept. A null ``lang`` is treated as a separate language. Duplicate rows are each scored
    and get the same result. With no trusted documents, all perplexities are 256 and pass the
    threshold. Empty input produces empty output.
    """
    if not (0 < quantile <= 1 and 0 <= held_out < 1):
        raise ValueError(
            "the quantile must be in (0, 1] and the share held out in [0, 1)"
        )
    blocks = Blocks.of(documents, BLOCK_BYTES, ["lang", *carry])
    trusted_ids = trusted.select(F.col("doc_id").cast("long")).distinct()
    is_unseen = F.lit(True)
    if model is None:
        is_unseen = F.col("digest") < F.lit(int(held_out * 2**32).to_bytes(4))
        doc_sizes = documents.select("doc_id", F.octet_length("text").alias("size"))
        trusted_bytes = (
            doc_sizes.join(trusted_ids, "doc_id", "semi").agg(F.sum("size")).first()[0]
            or 0
        )
        model = KneserNey.train_on_blocks(
            blocks, order, trusted_ids, ~is_unseen
        ).sized_for(trusted_bytes)
    scores = stage(model.perplexities(blocks)).withColumn(
        "language", F.struct("row.lang")
    )

    scores_with_id = scores.withColumn("doc_id", F.col("row.doc_id").cast("long"))
    flagged = skew_join(
        scores_with_id,
        trusted_ids.withColumn("is_trusted", F.lit(True)),
        ["doc_id"],
        "left",
    )
    is_held_out = F.isnotnull("is_trusted") & is_unseen & (F.col("n_bytes") > 0)
    slack_factor = F.pow(2.0, slack_bits / (F.col("n_bytes") + 1))
    classified = (
        skew_join(scores, _quantiles(flagged, is_held_out, quantile), ["language"])
        .withColumn("threshold", tolerance * F.col("quantile") * slack_factor)
        .withColumn("kept", F.expr("n_bytes > 0 and perplexity <= threshold"))
    )
    return unpack_row(
        classified, "n_bytes", "perplexity", "threshold", "kept", "threshold_from"
    )


def _quantiles(scores: DataFrame, is_held_out: Column, quantile: float) -> DataFrame:
    """Compute each language's perplexity quantile, rounded up to a histogram bin edge.

    Returns ``language, quantile, threshold_from``.
    """
    log_bin = F.ceil(F.log(F.min("perplexity")) * _QUANTILE_STEPS).alias("step")
    distinct_texts = scores.groupBy("language", "digest").agg(
        log_bin, F.bool_or(is_held_out).alias("held_out")
    )
    held_out_bin, fallback_bin = (
        F.expr(
            f"percentile_disc({float(quantile)}d) within group (order by {bin_expr})"
        )
        for bin_expr in ("if(held_out, step, null)", "step")
    )
    has_enough = F.count_if("held_out") >= MIN_HELD_OUT
    return distinct_texts.groupBy("language").agg(
        F.exp(
            F.when(has_enough, held_out_bin).otherwise(fallback_bin) / _QUANTILE_STEPS
        ).alias("quantile"),
        F.when(has_enough, "held_out").otherwise("all_texts").alias("threshold_from"),
    )
