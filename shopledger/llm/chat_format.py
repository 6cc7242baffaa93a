"""Chat formatting of conversations whose turns hold typed content parts.

A turn's content is a list of parts: text, or an image, audio clip or document
named by a reference. Text is written out; every other part becomes a
placeholder, and its reference and the number of tokens it expands to are
recorded in the same order.

A formatted turn reads ``<|turn|>role<|says|>content<|end|>``. In roles and
texts a backslash is written as ``\\b`` and ``<`` as ``\\l``, so no text can form
a control string, not even across two parts, and ``unescape`` restores it.

Only DataFrame functions are used.

Defined cases: a null role or text is empty; null or missing parts give an empty
turn; equal turn numbers are ordered by role, then content; repeated rows are
repeated turns; other input columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

# One content part; tokens is what the part's placeholder expands to.
PART = "struct<kind:string,text:string,ref:string,tokens:int>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens")).cast(PART))


def _render(part: Column) -> Column:
    """One part in the template: escaped text, or a placeholder of its kind."""
    return F.when(part["kind"] == "text", escape(part["text"])).otherwise(
        F.concat(F.lit("<|"), escape(part["kind"]), F.lit("|>")))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per conversation: its ``formatted`` text, what to train on, and its attachments.

    ``loss`` lists the places of the assistant's contents in ``formatted`` (start
    from 0 and length, in characters). ``attachments`` lists kind, reference,
    turn and tokens of each placeholder in order; ``expanded_tokens`` is their sum.
    """
    listed = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    rows = turns.select(
        F.col(conversation), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.array_join(F.transform(listed, _render), "").alias("content"),
        F.filter(listed, lambda p: p["kind"] != "text").alias("others"),
    ).withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)))
    order = ["turn", "role", "content"]
    size = F.length("head") + F.length("content") + F.lit(len(END))
    before = Window.partitionBy(conversation).orderBy(*order, "others").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)))
    whole = placed.groupBy(conversation).agg(
        F.sort_array(F.collect_list(F.struct("at", "turn", "role", "head", "content", "others"))).alias("t"))
    attachments = F.flatten(F.transform("t", lambda x: F.transform(x["others"], lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"), x["turn"].alias("turn"),
        F.coalesce(p["tokens"], F.lit(0)).alias("tokens")))))
    return whole.select(
        conversation,
        F.size("t").cast("long").alias("n_turns"),
        F.array_join(F.transform("t", lambda x: F.concat(x["head"], x["content"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("t", lambda x: x["role"] == "assistant"), lambda x: F.struct(
            (x["at"] + F.length(x["head"])).cast("int").alias("start"),
            F.length(x["content"]).alias("length"))).alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``, restored."""
    ended = F.split(formatted, "<\\|end\\|>")
    return F.transform(F.slice(ended, 1, F.size(ended) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
        unescape(F.substring_index(t, SAYS, -1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, restored, in order."""
    return F.transform(loss, lambda x: unescape(F.substr(formatted, x["start"] + 1, x["length"])))
