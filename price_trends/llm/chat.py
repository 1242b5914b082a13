"""Format conversations for training, and prove that the text reads back.

A turn is rendered as ``[INST role] text [/INST]``, the assistant's as
``[INST] text </s>``.  A deterministic parser (one regular expression) reads the
rendered text back into turns.  If they differ from the conversation, because a
text itself holds control strings, the conversation is rendered again with its
content escaped and parsed again, until both are identical.

Escaping puts one more backslash into everything that looks like a control
string (``[INST``, ``[/INST]`` or ``</s>``, with any number of backslashes after
its first character), and reading takes one out, so it reverses exactly,
however often a text went through it.  All steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
# Control strings: start of a turn, end of a turn, end of an assistant's turn.
LOOKALIKE = r"(\[|<)(\\*)(/?INST|/s>)"
ESCAPED = r"(\[|<)\\(\\*)(/?INST|/s>)"
# A turn: its role (none for the assistant), then its content up to the end mark.
TURN = r"(?s)\[INST(?: (.*?))?\] (.*?)(?: \[/INST\]|</s>)"


def escape(text: Column) -> Column:
    """Add a backslash to every control string in ``text``."""
    return F.regexp_replace(text, LOOKALIKE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take out the backslash that :func:`escape` added."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _render_turn(role: Column, text: Column) -> Column:
    # A role may hold "]" too; it is spelled out as an escape of its own.
    spelled = F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("]"), F.lit("%5D"))
    return (F.when(role == ASSISTANT, F.concat(F.lit("[INST] "), text, F.lit("</s>")))
            .otherwise(F.concat(F.lit("[INST "), spelled, F.lit("] "), text, F.lit(" [/INST]"))))


def parse(rendered: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    roles = F.regexp_extract_all(rendered, F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all(rendered, F.lit(TURN), F.lit(2))
    opened = F.regexp_extract_all(rendered, F.lit(r"(?s)(\[INST.)(?:.*?)(?: \[/INST\]|</s>)"), F.lit(1))

    def read(turn: Column) -> Column:
        spelled = F.replace(F.replace(turn["roles"], F.lit("%5D"), F.lit("]")), F.lit("%25"), F.lit("%"))
        return F.struct(F.when(turn["opened"] == "[INST]", F.lit(ASSISTANT)).otherwise(unescape(spelled)).alias("role"),
                        unescape(turn["texts"]).alias("text"))

    return F.transform(F.arrays_zip(roles.alias("roles"), texts.alias("texts"), opened.alias("opened")), read)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: ``formatted`` (the training text), ``escaped``
    (whether its content had to be escaped), ``parsed`` (the turns read back)
    and ``loss_spans``, the ``start`` (from 0) and ``length`` in ``formatted`` of
    each assistant text.

    ``turns`` has one row per turn.  Turns are ordered by ``turn``, ties by role
    and text, nulls first; repeated rows are repeated turns.  A null role or
    text is empty.  Rows with a null conversation form one conversation.  An
    empty table gives an empty result; other columns are not read.
    """
    ordered = F.transform(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col(turn).cast("long"), F.lit(-(2 ** 63))).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    talks = turns.groupBy(F.col(conversation)).agg(ordered.alias("turns"))

    def pieces(content) -> Column:
        return F.transform("turns", lambda t: _render_turn(
            F.when(t["role"] == ASSISTANT, t["role"]).otherwise(content(t["role"])), content(t["text"])))

    plain = talks.withColumn("pieces", pieces(lambda c: c))
    # First round trip: as it is.  Second one, where that fails: escaped.
    tried = (plain.withColumn("escaped", ~parse(F.array_join("pieces", "")).eqNullSafe(F.col("turns")))
             .withColumn("pieces", F.when(F.col("escaped"), pieces(escape)).otherwise(F.col("pieces")))
             .withColumn("formatted", F.array_join("pieces", ""))
             .withColumn("parsed", parse(F.col("formatted"))))
    proven = F.when(F.col("parsed").eqNullSafe(F.col("turns")), F.col("parsed")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not read back")))
    head, tail = len("[INST] "), len("</s>")
    spans = F.aggregate(
        F.arrays_zip("turns", "pieces"),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda state, t: F.struct(
            (state["at"] + F.length(t["pieces"])).cast("long").alias("at"),
            F.when(t["turns"]["role"] == ASSISTANT, F.concat(state["spans"], F.array(F.struct(
                (state["at"] + head).alias("start"),
                (F.length(t["pieces"]) - head - tail).cast("long").alias("length"))))).otherwise(state["spans"]).alias("spans")),
        lambda state: state["spans"])
    return tried.select(conversation, "formatted", "escaped", proven.alias("parsed"), spans.alias("loss_spans"))


def loss_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, unescaped and joined without separator."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(F.col(formatted), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
