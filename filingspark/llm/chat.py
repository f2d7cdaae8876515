"""Chat formatting: conversations to training text with a loss mask.

A declarative :class:`Template` names the control strings, the roles that are
trained on, and the turn order as a finite-state machine. The machine runs
over each conversation's roles and reports the first turn out of order; it
rejects nothing, callers filter on ``valid``. Each turn becomes segments of
text with a loss flag each, and joined together they are the training text.

Control strings inside messages are escaped, so they can neither open nor
close a turn, and :func:`read_turns` and :func:`read_loss` restore the messages exactly.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """How conversations are written.

    A turn reads ``open + role + middle + text + close``. ``moves`` maps a state
    and a role to the next state; the machine starts in ``start``. ``control``
    lists further strings that messages must not contain as they are.
    """

    open: str = "[INST]"
    middle: str = "[/INST]"
    close: str = "</s>"
    control: tuple[str, ...] = ("<s>", "<<SYS>>", "<</SYS>>")
    escape: str = "\\"
    trained: tuple[str, ...] = ("assistant",)
    start: str = "start"
    moves: tuple[tuple[str, str, str], ...] = (
        ("start", "system", "prompted"), ("start", "user", "asked"), ("prompted", "user", "asked"),
        ("asked", "assistant", "answered"), ("answered", "user", "asked"))


def _codes(template: Template) -> list[tuple[str, str]]:
    """Each control string with its escape: the escape character and one letter."""
    strings = [template.escape, template.open, template.middle, template.close, *template.control]
    return [(s, template.escape + chr(ord("a") + n)) for n, s in enumerate(strings)]


def escape(text: Column, template: Template) -> Column:
    for string, code in _codes(template):
        text = F.replace(text, F.lit(string), F.lit(code))
    return text


def unescape(text: Column, template: Template) -> Column:
    for string, code in reversed(_codes(template)):
        text = F.replace(text, F.lit(code), F.lit(string))
    return text


def first_error(roles: Column, template: Template) -> Column:
    """Position (from 0) of the first turn whose role may not come there, else NULL."""
    moves = F.create_map(*[F.lit(x) for state, role, then in template.moves
                           for x in (f"{state}\n{role}", then)])

    def step(at: Column, role: Column) -> Column:
        then = F.try_element_at(moves, F.concat(at["state"], F.lit("\n"), role))
        return F.struct(F.coalesce(then, F.lit("wrong")).alias("state"),
                        (at["n"] + F.when((at["state"] != "wrong") & then.isNotNull(), 1).otherwise(0)).alias("n"))

    begin = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("n"))
    return F.aggregate(roles, begin, step, lambda at: F.when(at["state"] == "wrong", at["n"]))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, n_turns, valid, first_error, segments, formatted``: one row per conversation.

    ``turns`` has ``conv_id, turn, role, text``, one row per message. Messages
    are ordered by turn (NULL first); ties are ordered by role and text and
    repeated rows stay, so the result is the same on every run, and the turn
    order decides whether it is valid. A NULL role or text counts as empty; an
    empty role is valid nowhere. Rows without a ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.open), escape(turn["role"], template), F.lit(template.middle))
        return F.array(segment(head, F.lit(False)),
                       segment(escape(turn["text"], template), turn["role"].isin(*template.trained)),
                       segment(F.lit(template.close), F.lit(False)))

    rows = rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       first_error(F.transform("turns", lambda t: t["role"]), template).alias("first_error"),
                       F.flatten(F.transform("turns", segments)).alias("segments"))
    return rows.select("conv_id", "n_turns", F.col("first_error").isNull().alias("valid"), "first_error",
                       "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))


def read_turns(formatted: Column | str, template: Template = Template()) -> Column:
    """The ``(role, text)`` messages that a formatted text was made from."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    literal = lambda s: F.lit("\\Q" + s + "\\E")
    turns = F.split(text, literal(template.close), -1)
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def message(turn: Column) -> Column:
        parts = F.split(F.substring(turn, len(template.open) + 1, 2_147_483_647), literal(template.middle), -1)
        return F.struct(unescape(parts[0], template).alias("role"), unescape(parts[1], template).alias("text"))

    return F.transform(turns, message)


def read_loss(segments: Column | str, template: Template = Template()) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"], template)), "")


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Formats conversations and reads them back: counts and SHA-256 digests per conversation."""
    rows = format_conversations(turns, template).withColumn("loss", read_loss("segments", template))
    said = F.transform(read_turns("formatted", template),
                       lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select("conv_id", "n_turns", F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid")
