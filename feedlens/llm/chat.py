"""Chat conversations as training text with a loss mask.

A template says, as plain data, how each role's turn is written, which roles'
text is trained on, which strings steer the model and so may not stand in a
text, and which role may follow which. From it the operator builds Spark
expressions only: a state machine checks the order of turns, and every turn
becomes segments with a loss flag.

Control strings inside a text are broken by an escape, so a user cannot forge
a turn; `unescape` gives the text back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE, OF_ESCAPE, OF_CONTROL, OF_NEWLINE = "\\", "\\-", "\\_", "\\n"


@dataclass(frozen=True)
class ChatTemplate:
    """`transitions` maps a state and a role to the next state; a pair that is
    missing is an error, and a conversation may end in the `final` states."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    start: str = "start"
    final: tuple[str, ...] = ("answered",)
    transitions: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "instructed",
            ("start", "user"): "asked",
            ("instructed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )


CHAT = ChatTemplate()


def escape(text: Column, template: ChatTemplate = CHAT) -> Column:
    """`text` without control strings."""
    marked = F.replace(text, F.lit(ESCAPE), F.lit(OF_ESCAPE))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c[0] + OF_CONTROL + c[1:])), template.controls, marked)


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    whole = F.replace(text, F.lit(OF_CONTROL), F.lit(""))
    return F.replace(whole, F.lit(OF_ESCAPE), F.lit(ESCAPE))


def _role_line(role: Column, template: ChatTemplate) -> Column:
    return F.concat(F.replace(escape(role, template), F.lit("\n"), F.lit(OF_NEWLINE)), F.lit("\n"))


def _final_state(roles: Column, template: ChatTemplate) -> Column:
    """The state after all roles; null once a role was out of turn."""
    moves = F.create_map(*[F.lit(x) for (s, r), to in template.transitions.items() for x in (f"{s}\n{r}", to)])
    return F.aggregate(
        roles, F.lit(template.start), lambda state, role: F.try_element_at(moves, F.concat(state, F.lit("\n"), role))
    )


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text):
    `segments` (text and loss flag, in order), `formatted` (all segments
    joined) and `valid` (whether the turns keep the template's order).

    Turns are taken by number; equal numbers by role, then text. A null role
    or text counts as empty. Conversations out of order are formatted like all
    others, so a caller can inspect or drop them. A conversation is one row,
    so it has to fit into one.
    """
    told = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(told)).alias("_turns"))

    def segments(turn: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            part(F.concat(F.lit(template.turn_start), _role_line(turn["role"], template)), F.lit(False)),
            part(escape(turn["text"], template), turn["role"].isin(*template.loss_roles)),
            part(F.lit(template.turn_end), F.lit(False)),
        )

    state = _final_state(F.transform("_turns", lambda t: t["role"]), template)
    shaped = talks.select(
        "conv_id",
        F.flatten(F.transform("_turns", segments)).alias("segments"),
        F.coalesce(state.isin(*template.final), F.lit(False)).alias("valid"),
    )
    return shaped.select("*", F.array_join(F.col("segments.text"), "").alias("formatted"))


def parse_formatted(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    pieces = F.split(formatted, f"\\Q{template.turn_end}\\E")

    def turn(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        role = F.replace(F.substring(line, len(template.turn_start) + 1, 1 << 30), F.lit(OF_NEWLINE), F.lit("\n"))
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring(piece, F.length(line) + 2, F.length(piece))).alias("text"),
        )

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Formats conversations and reads the output back: per conversation the
    number of turns, a digest of all roles and texts, and the length and digest
    of what is trained on. Equal digests before and after mean that nothing
    was lost or forged."""
    read = format_conversations(turns, template).select(
        "conv_id",
        "formatted",
        "valid",
        parse_formatted(F.col("formatted"), template).alias("_turns"),
        unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")).alias("_loss"),
    )
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
    )
