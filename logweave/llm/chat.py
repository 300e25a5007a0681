"""Format conversations for training, such that every rendered text reads back exactly.

A conversation becomes one text; each turn is ``<|im_start|>role``, a newline, the turn's
text, ``<|im_end|>`` and a newline. Every turn is first rendered as it is and parsed again.
Where that does not give the turn back, because it contains a control string, its role and
text are escaped: a control string gets a backslash after its ``<``, as does one that
already has backslashes there, so the parser can always take one away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
CONTROL = r"<(\\*)\|im_(start|end)\|>"
ESCAPED = r"<\\(\\*)\|im_(start|end)\|>"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"<\\$1|im_$2|>")


def unescaped(text: Column) -> Column:
    """Undo the escapes in a rendered text."""
    return F.regexp_replace(text, ESCAPED, r"<$1|im_$2|>")


def _role_out(role: Column) -> Column:
    """A role ends at the first newline, so its own newlines are written as %0A."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _read_turn(rendered: Column) -> Column:
    """``role`` and ``text`` of one rendered turn without its end mark; null when it has none or other control strings."""
    body = F.substring(rendered, len(START) + 1, 2**31 - 1)
    cut = F.instr(body, "\n")
    role = _role_in(unescaped(F.substring(body, F.lit(1), cut - 1)))
    fair = F.startswith(rendered, F.lit(START)) & (cut > 0) & ~F.contains(body, F.lit(START)) & ~F.contains(body, F.lit(END.strip()))
    return F.when(fair, F.struct(role.alias("role"), unescaped(F.substring(body, cut + 1, F.lit(2**31 - 1))).alias("text")))


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``loss_spans`` has the
    ``[first, end)`` code points of ``formatted`` that hold the texts of the ``learn`` role,
    the only ones a model is trained on.

    Turns come in the order of ``turn``, then role and text; null comes first. Repeated rows
    are repeated turns. A null role or text is written as an empty one. Turns without a
    ``conv_id`` form one conversation. A conversation is one text, so its turns meet in one
    task.
    """
    plain = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    head = F.concat(F.lit(START), "role", F.lit("\n"))
    same = F.coalesce(_read_turn(F.concat(head, "text")) == F.struct("role", "text"), F.lit(False))
    tried = plain.withColumn("same", same)
    sure = tried.select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.when(F.col("same"), head).otherwise(F.concat(F.lit(START), _escaped(_role_out(F.col("role"))), F.lit("\n"))).alias("head"),
        F.when(F.col("same"), F.col("text")).otherwise(_escaped(F.col("text"))).alias("body"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.length("head") + F.length("body") + len(END)
    placed = sure.select(
        "conv_id",
        F.row_number().over(order).alias("at"),
        F.concat("head", "body", F.lit(END)).alias("piece"),
        F.when(F.col("role") == learn, (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END))).alias("end"),
        F.length("body").alias("length"),
    )
    span = F.struct((F.col("end") - F.col("length")).alias("first"), F.col("end"))
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("at", "piece"))), lambda x: x.piece)
    return placed.groupBy("conv_id").agg(
        F.array_join(pieces, "").alias("formatted"), F.array_sort(F.collect_list(F.when(F.col("end").isNotNull(), span))).alias("loss_spans")
    )


def read_turns(formatted: Column | str = "formatted") -> Column:
    """The turns of a formatted conversation, an array of ``role`` and ``text``, with nothing but the text to go by."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    parts = F.split(column, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), _read_turn)


def read_loss_texts(formatted: str = "formatted", loss_spans: str = "loss_spans") -> Column:
    """The texts under the loss mask, unescaped, as an array."""
    return F.transform(loss_spans, lambda x: unescaped(F.substring(F.col(formatted), x["first"].cast("int") + 1, (x["end"] - x["first"]).cast("int"))))
