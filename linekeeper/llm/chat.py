"""Format conversations of typed content parts for training, using only DataFrame functions.

A turn is rendered as ``<|im_start|>role<|im_sep|>content<|im_end|>`` plus a newline. Its content
has one line per part: either text, or a placeholder such as ``<|image|>`` that the model's encoder
later expands. Every special token starts with ``<|``, which cannot occur in escaped text or roles.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from linekeeper.llm.columns import let, null_to_empty, prefix_sums
from linekeeper.operators.running import with_row_number

PART_SCHEMA = (
    "struct<type: string, text: string, reference: string, "
    "width: int, height: int, seconds: double, pages: int>"
)
TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Insert a backslash wherever ``<`` is followed by zero or more backslashes and then ``|``."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`, restoring the original text."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text message."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part and computes how many tokens an attachment expands to.

    To support another type, add a ``visit_TYPE`` method in a subclass. A null type is treated as
    text. Attachments with an unknown type or no valid size metadata expand to ``default_tokens``.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as ``text``, plus ``type``, ``reference`` and ``tokens`` if an attachment."""
        rendered = self.attachment(part, "attachment", lit(None))
        for name in dir(self):
            if name.startswith("visit_"):
                matches_type = coalesce(part["type"], lit("text")) == name.removeprefix(
                    "visit_"
                )
                rendered = when(matches_type, getattr(self, name)(part)).otherwise(
                    rendered
                )
        return rendered

    def visit_text(self, part: Column) -> Column:
        """Render a text part as its escaped text."""
        return _rendered_part_struct(
            escape(null_to_empty(part["text"])), lit(None), lit(None), lit(None)
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder with one token per patch, including partial edge patches."""
        patch_cols, patch_rows = (
            ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.attachment(
            part, "image", when(patch_cols > 0, patch_cols * patch_rows)
        )

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder with a fixed number of tokens per second."""
        frames = part["seconds"] * self.tokens_per_second
        return self.attachment(part, "audio", when(frames < float("inf"), ceil(frames)))

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder with a fixed number of tokens per page."""
        tokens = part["pages"].cast("bigint") * self.tokens_per_page
        return self.attachment(part, "document", tokens)

    def attachment(self, part: Column, placeholder: str, tokens: Column) -> Column:
        """Render a part as a placeholder, using ``default_tokens`` unless ``tokens`` is positive."""
        token_count = when(tokens > 0, tokens).otherwise(self.default_tokens)
        return _rendered_part_struct(
            lit(f"<|{placeholder}|>"), part["type"], part["reference"], token_count
        )


def format_conversations(
    messages_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Format messages with ``conv_id``, ``turn``, ``role`` and ``parts``, ignoring other columns.

    Each conversation produces one row per zero-based ``segment`` of up to ``segment_turns`` turns,
    so no row is too large for a task. Concatenating the segments in order gives the full text. Each
    row has ``n_turns``, ``text``, ``loss_spans`` covering the trained role's content,
    ``attachments`` in placeholder order, and their total ``attachment_tokens``. Offsets are in code
    points of the row's text, and end offsets are exclusive.

    Turns are ordered by number, nulls first, then by role and content. Duplicate rows are kept.
    Null roles, texts and part lists are treated as empty, and null parts are skipped. Rows with a
    null ``conv_id`` form one conversation. Empty input produces empty output.
    """
    parts = array_compact(coalesce("parts", array()))
    turns_df = messages_df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        transform(parts, lambda part: visitor.visit(part)).alias("parts"),
    )
    numbered_df = with_row_number(
        turns_df, ["conv_id"], ["turn", "role", "parts"], "place"
    )
    segment = floor((col("place") - 1) / segment_turns).alias("segment")
    sorted_turns = sort_array(collect_list(struct("place", "role", "parts")))
    segments_df = numbered_df.groupBy("conv_id", segment).agg(
        sorted_turns.alias("turns")
    )
    pieces = flatten(
        transform("turns", lambda turn: _build_turn_pieces(turn, trained_role))
    )
    pieces_df = segments_df.select(
        "conv_id",
        "segment",
        size("turns").alias("n_turns"),
        _with_offsets(pieces).alias("pieces"),
    )

    loss_spans = transform(
        F.filter("pieces", lambda piece: piece["is_trained"]),
        lambda piece: struct(piece["start"].alias("start"), piece["end"].alias("end")),
    )
    attachments = transform(
        F.filter("pieces", lambda piece: piece["tokens"].isNotNull()),
        lambda piece: piece.dropFields("text", "is_trained"),
    )
    attachment_tokens = aggregate(
        attachments["tokens"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return pieces_df.select(
        "conv_id",
        "segment",
        "n_turns",
        array_join("pieces.text", "").alias("text"),
        loss_spans.alias("loss_spans"),
        attachments.alias("attachments"),
        attachment_tokens.alias("attachment_tokens"),
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substr(turn, lit(len(TURN_START) + 1)), re.escape(ROLE_END), 2)
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    turns = F.filter(
        split(formatted_text, re.escape(TURN_END)), lambda turn: turn != ""
    )
    return transform(turns, parse_turn)


def extract_span_texts(formatted_text: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span."""
    return transform(
        spans,
        lambda s: unescape(
            substring(formatted_text, s["start"] + 1, s["end"] - s["start"])
        ),
    )


def _rendered_part_struct(
    text: Column, part_type: Column, reference: Column, tokens: Column
) -> Column:
    schema = "struct<text: string, type: string, reference: string, tokens: bigint>"
    return struct(text, part_type, reference, tokens).cast(schema)


def _build_turn_pieces(turn: Column, trained_role: str) -> Column:
    """Build a turn's header, parts, newlines and end marker, each with an ``is_trained`` flag."""
    is_trained_role = turn["role"] == trained_role

    def make_text_piece(text: Column, is_trained: Column) -> Column:
        return _rendered_part_struct(text, lit(None), lit(None), lit(None)).withField(
            "is_trained", is_trained
        )

    def make_part_pieces(part: Column, index: Column) -> Column:
        piece = part.withField("is_trained", is_trained_role)
        with_leading_newline = array(make_text_piece(lit("\n"), is_trained_role), piece)
        return when(index > 0, with_leading_newline).otherwise(array(piece))

    header = concat(lit(TURN_START), escape(turn["role"]), lit(ROLE_END))
    return concat(
        array(make_text_piece(header, lit(False))),
        flatten(transform(turn["parts"], make_part_pieces)),
        array(make_text_piece(lit(TURN_END), lit(False))),
    )


def _with_offsets(pieces: Column) -> Column:
    """Add each piece's ``start`` and ``end`` offsets within the concatenated text."""

    def add_offsets(piece: Column, end: Column) -> Column:
        return piece.withField("start", end - length(piece["text"])).withField(
            "end", end
        )

    def add_all_offsets(piece_array: Column) -> Column:
        ends = prefix_sums(transform(piece_array, lambda piece: length(piece["text"])))
        return zip_with(piece_array, ends, add_offsets)

    return let(pieces, add_all_offsets)
