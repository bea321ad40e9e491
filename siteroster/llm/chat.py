"""Format conversations as training text with attachment placeholders and a loss mask.

Each turn is rendered as ``<|turn|>ROLE<|content|>CONTENT<|end|>`` followed by a newline. The
content is the turn's parts joined by newlines: text parts appear inline, and attachments become
placeholders such as ``<|image_1|>`` or ``<|audio_2|>``, numbered across the whole conversation.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteroster.llm.columns import let, or_empty
from siteroster.scaling.ordering import OrderedGroups

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>\n"
# Must be escaped in input text: the prefix of the markers above, and common chat template markers.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_PAGE = 1024
_ATTACHMENTS = "array<struct<placeholder string, type string, uri string, tokens long>>"


@dataclass(frozen=True)
class PartVisitor:
    """Computes how many tokens the model expands a placeholder to, for each attachment type."""

    patch_pixels: int = 28
    max_image_tokens: int = 1280
    tokens_per_second: float = 25
    tokens_per_page: int = 1500

    def image(self, part: Column) -> Column:
        """Count one token per patch, up to ``max_image_tokens`` (larger images are downscaled)."""
        patches_x, patches_y = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        patches = patches_x * patches_y
        return F.when(patches > self.max_image_tokens, self.max_image_tokens).otherwise(
            patches
        )

    def audio(self, part: Column) -> Column:
        """Count tokens at a fixed rate per second of audio."""
        return F.ceil(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        """Count a fixed number of tokens per page."""
        return part["pages"].cast("long") * self.tokens_per_page

    @property
    def _visits(self) -> dict[str, Callable[[Column], Column]]:
        return {"image": self.image, "audio": self.audio, "document": self.document}

    def is_attachment(self, part: Column) -> Column:
        """Check whether a part is an attachment. Any other type, or null, is treated as text."""
        return part["type"].isin(*self._visits)

    def count_attachments(self, parts: Column) -> Column:
        """Count the attachments among a turn's parts."""
        return F.array_size(F.filter(parts, self.is_attachment))

    def flatten(self, parts: Column, attachments_before: Column) -> Column:
        """Fold a turn's parts, in order, into a struct of ``lines`` and ``attachments``."""

        def build_state(lines: Column, attachments: Column) -> Column:
            return F.struct(lines.alias("lines"), attachments.alias("attachments"))

        def append_part(acc: Column, part: Column) -> Column:
            lines = acc["lines"]
            attachments = acc["attachments"]
            attachment = self._attachment(
                part, attachments_before + F.size(attachments) + 1
            )
            as_placeholder = build_state(
                F.array_append(lines, attachment["placeholder"]),
                F.array_append(attachments, attachment),
            )
            as_text = build_state(
                F.array_append(lines, escape(or_empty(part["text"]))), attachments
            )
            return F.when(self.is_attachment(part), as_placeholder).otherwise(as_text)

        empty_state = build_state(
            F.array().cast("array<string>"), F.array().cast(_ATTACHMENTS)
        )
        return F.coalesce(F.aggregate(parts, empty_state, append_part), empty_state)

    def _attachment(self, part: Column, ordinal: Column) -> Column:
        token_counts = (
            F.when(part["type"] == part_type, visit(part))
            for part_type, visit in self._visits.items()
        )
        return F.struct(
            F.format_string("<|%s_%d|>", part["type"], ordinal).alias("placeholder"),
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            F.greatest(*token_counts, F.lit(1)).alias("tokens"),
        )


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a turn that consists of a single text part."""
    values = {"type": "text", "text": text}
    fields = (
        F.lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return F.array(F.struct(*fields))


def format_conversations(
    turns: DataFrame, visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """Return ``conv_id, text, loss_spans, attachments, attachment_tokens`` for each conversation.

    ``turns`` must have ``conv_id, turn, role`` and ``parts``, an array of ``PART_FIELDS`` structs;
    other columns are ignored. ``loss_spans`` holds the 0-based ``start`` and ``stop`` code point
    offsets of each assistant turn's content. An attachment of unknown size counts as one token.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), with ties
    broken by role and then content. A null role, text or parts array is treated as empty. Rows with
    a null ``conv_id`` form one conversation, and empty input gives empty output. Uses one shuffle,
    and each conversation must fit in a single output row; ``format_turns`` has no such limit.
    """
    conversation_window = Window.partitionBy("conv_id")
    ordered_window = conversation_window.orderBy(*_turn_order())
    preceding_window = conversation_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(value: Column) -> Column:
        return F.zeroifnull(F.sum(value).over(preceding_window))

    numbered_df = (
        _select_turn_columns(turns)
        .withColumn("place", F.row_number().over(ordered_window))
        .withColumn(
            "attachments_before",
            sum_preceding(visitor.count_attachments(F.col("parts"))),
        )
    )
    rendered_df = _render_turns(
        numbered_df, visitor, offset=sum_preceding(F.length("text"))
    )
    turn = F.struct("place", "text", "loss", "flat.attachments")
    conversations_df = rendered_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    attachments = F.flatten("turns.attachments")
    total_tokens = F.aggregate(
        attachments["tokens"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return conversations_df.select(
        "conv_id",
        F.array_join("turns.text", "").alias("text"),
        F.array_compact("turns.loss").alias("loss_spans"),
        attachments.alias("attachments"),
        total_tokens.alias("attachment_tokens"),
    )


def format_turns(turns: DataFrame, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """Return ``conv_id, place, text, loss_spans, attachments`` for each turn.

    Supports conversations of any length: a heavily skewed one is range-partitioned and sorted
    across many tasks. Concatenating the texts in ``place`` order (0-based) reproduces the text from
    ``format_conversations``, and nulls, ties and duplicates are handled the same way. Placeholders
    are numbered across the whole conversation, but ``loss_spans`` is relative to each turn's text.
    """
    keyed_df = _select_turn_columns(turns).withColumn(
        "conversation", F.struct("conv_id")
    )
    ordered_groups = (
        OrderedGroups.of(keyed_df, ["conversation"], _turn_order())
        .with_position("place")
        .with_total_before(
            "attachments_before", visitor.count_attachments(F.col("parts"))
        )
    )
    spans = F.array_compact(F.array("loss")).alias("loss_spans")
    rendered_df = _render_turns(
        ordered_groups.rows, visitor, offset=F.lit(0).cast("long")
    )
    return rendered_df.select("conv_id", "place", "text", spans, "flat.attachments")


def _select_turn_columns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", or_empty("role").alias("role"), "parts")


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "parts"]


def _render_turns(turns: DataFrame, visitor: PartVisitor, offset: Column) -> DataFrame:
    """Add each turn's rendered ``text`` and its ``loss`` span, shifted by ``offset``."""
    return (
        turns.withColumn(
            "flat", visitor.flatten(F.col("parts"), F.col("attachments_before"))
        )
        .withColumn(
            "head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(CONTENT))
        )
        .withColumn("content", F.array_join("flat.lines", "\n"))
        .withColumn("text", F.concat("head", "content", F.lit(END)))
        .withColumn("start", offset + F.length("head"))
        .withColumn("stop", F.col("start") + F.length("content"))
        .withColumn(
            "loss", F.when(F.col("role") == "assistant", F.struct("start", "stop"))
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``content`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        return let(
            F.split(F.substr(turn, F.lit(len(TURN) + 1)), re.escape(CONTENT)),
            lambda fields: F.struct(
                unescape(fields[0]).alias("role"), unescape(fields[1]).alias("content")
            ),
        )

    return F.transform(F.array_remove(F.split(text, re.escape(END)), ""), parse_turn)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each loss span."""

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            F.floor(span[bound] / _PAGE).cast("int") for bound in ("start", "stop")
        )
        page_text = F.array_join(
            F.transform(F.sequence(first_page, last_page), lambda i: F.get(pages, i)),
            "",
        )
        return unescape(
            page_text.substr(span["start"] % _PAGE + 1, span["stop"] - span["start"])
        )

    # Spark scans from the start of a string to find a code point, so split into fixed-size pages.
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}+"), 0)
    return let(
        pages,
        lambda page_array: F.transform(
            spans, lambda span: extract_span(page_array, span)
        ),
    )


def escape(text: Column) -> Column:
    """Insert a backslash after the first character of each control string.

    Already escaped control strings get an additional backslash, which makes escaping reversible.
    Text without control strings is unchanged.
    """
    return F.regexp_replace(text, f"({_control_prefix_pattern('*')})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"({_control_prefix_pattern('+')})\\", "$1")


def _control_prefix_pattern(quantifier: str) -> str:
    """Build a regex that matches the first character of any control string.

    ``quantifier`` specifies how many backslashes may follow that character.
    """
    return "|".join(
        rf"{re.escape(control[0])}(?=\\{quantifier}+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
