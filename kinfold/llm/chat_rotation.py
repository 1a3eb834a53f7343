"""Convert multi-speaker conversations into one training example per speaker, using only Spark SQL functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.operators.numbering import with_row_number
from kinfold.sources.workspace import materialize

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
# Sort key for the turns within a conversation.
TURN_FIELDS = ("is_unnumbered", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters. A message is rendered as ``opening``, a header line, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, value: Column) -> Column:
        """Escape markers in ``value`` by inserting a space after their first character, to prevent message injection."""
        for marker in (self.opening, self.closing):
            value = F.replace(value, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return value


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the others as named users.

    ``turns_df`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. The result has
    ``conv_id``, ``part``, ``speaker``, ``n_turns``, the rendered ``text`` and its loss mask: ``loss_spans`` holds the
    code point ranges [``start``, ``end``) of the participant's messages, including their closing markers, and
    ``n_loss_chars`` is their total length.

    Turns by 'system' remain system messages, and turns with a null speaker are attributed to the user 'unknown';
    neither counts as a participant. Turns are sorted by turn number (nulls last), then by speaker and text. Rows are
    deduplicated, null text is treated as empty, and rows with a null ``conv_id`` are dropped. To bound row and task
    size, conversations are split into parts of at most ``max_turns`` turns, numbered from 0 and rendered separately.
    """
    normalized_df = turns_df.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    grouped_parts = _split_long_conversations(normalized_df, max_turns).groupBy(
        "conv_id", "part"
    )
    dialogues_df = grouped_parts.agg(
        F.sort_array(F.collect_set(F.struct(*TURN_FIELDS))).alias("turns")
    )
    participants = F.array_distinct(
        F.filter(dialogues_df.turns.speaker, lambda name: name != SYSTEM_ROLE)
    )
    examples_df = dialogues_df.withColumn("speaker", F.explode(participants))
    examples_df = examples_df.withColumn(
        "messages",
        F.transform(
            "turns", lambda turn: _render_message(turn, examples_df.speaker, template)
        ),
    )
    examples_df = examples_df.withColumn(
        "loss_spans", _compute_loss_spans(examples_df.messages)
    )
    rendered_messages = F.transform(
        "messages", lambda message: F.concat(message.header, message.body, F.lit("\n"))
    )
    n_loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return examples_df.select(
        "conv_id",
        "part",
        "speaker",
        F.size("messages").cast("bigint").alias("n_turns"),
        F.array_join(rendered_messages, "").alias("text"),
        "loss_spans",
        n_loss_chars.alias("n_loss_chars"),
    )


def _split_long_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add the ``part`` column. Only long conversations need row numbers, which are computed per range partition."""
    long_ids_df = materialize(
        turns_df.groupBy("conv_id")
        .count()
        .where(F.col("count") > max_turns)
        .drop("count"),
        "long",
    )
    if long_ids_df.isEmpty():
        return turns_df.withColumn("part", F.lit(0).cast("bigint"))
    numbered_df = with_row_number(
        turns_df.join(long_ids_df, "conv_id", "left_semi").distinct(),
        ["conv_id"],
        TURN_FIELDS,
        "part",
    )
    split_df = numbered_df.withColumn("part", F.floor((F.col("part") - 1) / max_turns))
    return split_df.unionByName(
        turns_df.join(long_ids_df, "conv_id", "left_anti").withColumn("part", F.lit(0))
    )


def _render_message(turn: Column, assistant: Column, template: ChatTemplate) -> Column:
    is_assistant = turn.speaker.eqNullSafe(assistant)
    name = template.defused(
        F.regexp_replace(F.coalesce(turn.speaker, F.lit(UNKNOWN_SPEAKER)), r"\s+", "_")
    )
    role = F.when(is_assistant, "assistant").when(
        turn.speaker == SYSTEM_ROLE, SYSTEM_ROLE
    )
    header = F.concat(
        F.lit(template.opening),
        role.otherwise(F.concat(F.lit("user name="), name)),
        F.lit("\n"),
    )
    body = F.concat(template.defused(turn.text), F.lit(template.closing))
    return F.struct(
        header.alias("header"), body.alias("body"), is_assistant.alias("is_own")
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + F.length(message.header)
        end = start + F.length(message.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.is_own, extended_spans).otherwise(acc.spans)
        return F.struct((end + 1).alias("position"), spans.alias("spans"))

    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("position"),
        F.array().cast(SPANS_SCHEMA).alias("spans"),
    )
    return F.aggregate(messages, initial_state, accumulate_spans).spans
