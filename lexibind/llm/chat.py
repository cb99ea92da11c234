"""Render a conversation from each participant's perspective, using only DataFrame functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibind.llm.dialogues import (
    MAX_TURNS_PER_TASK,
    split_by_length,
    totals_in_one_task,
)
from lexibind.llm.repeats import totals_in_ranges
from lexibind.operators.lookup import Lookup
from lexibind.sources.scratch import stage

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, a header, a newline, the content, ``closing`` and a trailing newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_header: str = "system"
    assistant_header: str = "assistant"
    user_header: str = "user name=%s"

    def defuse(self, text: Column) -> Column:
        """Escape each turn delimiter in ``text`` by inserting a space, so a speaker cannot inject a fake turn."""
        for delimiter in filter(None, (self.opening, self.closing)):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[0]} {delimiter[1:]}")
            )
        return text

    def header(self, speaker: Column) -> Column:
        """Return the header for a non-assistant speaker."""
        name = self.defuse(F.regexp_replace(speaker, r"\s+", "_"))
        return F.when(speaker == SYSTEM, self.system_header).otherwise(
            F.format_string(self.user_header, name)
        )

    def body(self, content: Column) -> Column:
        """Return the part of a turn that the model generates: the escaped content and the closing delimiter."""
        return F.concat(self.defuse(content), F.lit(self.closing))

    def render(self, header: Column, body: Column) -> Column:
        """Render a complete turn."""
        return F.concat(F.lit(self.opening), header, F.lit("\n"), body, F.lit("\n"))


def render_speaker_views(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each conversation once per participant, returning one row per participant and turn.

    Every role except ``system`` is a participant. In each view, ``speaker`` is the assistant and the other
    participants are named users. A row contains the turn's rendered ``text``, its 1-based ``position`` and its
    ``start`` offset in the full view. For the speaker's own turns, ``loss_start`` and ``loss_end`` give the span of
    the view to train on: the content plus the closing delimiter. Offsets are 0-based code points with exclusive
    ends. A conversation of any length can therefore be one example without having to fit in a single row or task.

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are read, and rows are deduplicated on these four columns.
    Turns are ordered by ``turn`` (nulls last), then role and text. A null or blank role becomes ``unknown``, null
    text becomes an empty string, and rows with a null ``conv_id`` are dropped. System-only conversations and empty
    input produce no rows.
    """
    cleaned_df = turns_df.filter("conv_id is not null").select(
        "conv_id",
        "turn",
        F.when(F.col("role").rlike(r"\S"), F.col("role"))
        .otherwise(UNKNOWN_SPEAKER)
        .alias("author"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    short_df, long_df = split_by_length(cleaned_df, MAX_TURNS_PER_TASK)
    authors = F.collect_set("author").over(Window.partitionBy("conv_id"))
    with_authors_df = (
        short_df.repartition("conv_id").distinct().withColumn("authors", authors)
    )
    views_df = _render_turns(
        with_authors_df.withColumn("speaker", F.explode("authors")),
        template,
        totals_in_one_task,
    )
    if long_df is None:
        return views_df
    long_df = stage(long_df.distinct())
    speaker_lookup = Lookup(
        long_df.selectExpr("conv_id", "author as speaker").distinct(), "conv_id"
    )
    speaker_turns_df = speaker_lookup.attach(long_df, "conv_id", name="view").select(
        *cleaned_df.columns, "view.speaker"
    )
    return views_df.union(_render_turns(speaker_turns_df, template, totals_in_ranges))


def assemble_examples(views_df: DataFrame) -> DataFrame:
    """Aggregate ``text``, ``loss_spans``, ``n_turns`` and ``n_loss_chars`` per conversation and ``speaker``.

    Intended for trainers that expect one example per row, so each conversation must fit in a single row.
    """
    sorted_texts = F.sort_array(F.collect_list(F.struct("position", "text")))["text"]
    loss_span = F.expr(
        "if(loss_start is null, null, struct(loss_start as start, loss_end as end))"
    )
    return views_df.groupBy("conv_id", "speaker").agg(
        F.array_join(sorted_texts, "").alias("text"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        F.count("*").alias("n_turns"),
        F.sum(F.col("loss_end") - F.col("loss_start")).alias("n_loss_chars"),
    )


def _render_turns(
    turns_df: DataFrame,
    template: ChatTemplate,
    add_running_totals: Callable[..., DataFrame],
) -> DataFrame:
    """Render turns and compute offsets. Expects each turn once per author in its conversation, given as ``speaker``."""
    is_assistant = F.col("author") == F.col("speaker")
    body = template.body(F.col("content"))
    text = template.render(
        F.when(is_assistant, template.assistant_header).otherwise(
            template.header(F.col("author"))
        ),
        body,
    )
    order = [F.asc_nulls_last("turn"), F.col("author"), F.col("content")]
    with_length_df = turns_df.filter(F.col("speaker") != SYSTEM).withColumn(
        "length", F.length(text)
    )
    with_offsets_df = add_running_totals(
        with_length_df,
        ["conv_id", "speaker"],
        order,
        {"position": F.lit(1), "end": F.col("length")},
    )
    loss_end = F.when(is_assistant, F.col("end") - 1)
    return with_offsets_df.select(
        "conv_id",
        "speaker",
        "position",
        text.alias("text"),
        (F.col("end") - F.col("length")).alias("start"),
        (loss_end - F.length(body)).alias("loss_start"),
        loss_end.alias("loss_end"),
    )
