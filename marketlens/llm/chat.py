"""Chat training examples with one trainable reply each.

Every assistant turn of a conversation becomes an example of its own: all turns
before it as context, then the reply, of which alone the text is trained on.
A turn reads ``<|role|>text<|end|>``. Control strings inside a text, of this
template and of other common ones, are escaped so that no text can pose as a
turn; ``unescape`` gives the exact text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
#: Every control string begins with one of these once ``&`` is escaped.
ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"), ("<s>", "&lt;s>"), ("</s>", "&lt;/s>"),
           ("[INST]", "&lsqb;INST]"), ("[/INST]", "&lsqb;/INST]"))


def escape(text: Column) -> Column:
    """The text without control strings; reversible."""
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for safe, plain in (("&lt;", "<"), ("&lsqb;", "["), ("&bar;", "|"), ("&amp;", "&")):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: conv_id, example, text, loss_start, loss_end.

    ``text`` is the formatted context and reply; its code points from
    loss_start (from 0) up to loss_end are the trainable reply. Turns after
    the last reply make a last example with nothing to train on, so no turn
    is lost.

    Rows are ordered by turn (nulls first), then by role and text; repeated
    turns all stay. A null text or role is an empty one, rows without a
    conv_id are one conversation, and other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("<|"), F.replace(escape(role), F.lit("|"), F.lit("&bar;")), F.lit("|>"))
    # The context of a reply is all that came before, so a conversation has to
    # fit one row; what is grouped is no larger than its last example.
    turns = F.array_sort(F.collect_list(F.struct(
        "turn", role.alias("role"), text.alias("text"), F.length(head).alias("head"),
        F.concat(head, escape(text), F.lit(END)).alias("marked"))))
    talks = conversations.groupBy("conv_id").agg(turns.alias("turns")).withColumn("n", F.size("turns"))
    places = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: (
        F.element_at("turns", i)["role"] == "assistant") | (i == F.col("n")))
    cut = talks.select("conv_id", "turns", F.posexplode(places).alias("example", "at"))
    last = F.element_at("turns", F.col("at"))
    whole = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("at")), lambda t: t["marked"]), "")
    size = F.length("text")
    start = size - F.length(last["marked"]) + last["head"]
    is_reply = last["role"] == "assistant"
    return cut.withColumn("text", whole).select(
        "conv_id", "example", "text", F.when(is_reply, start).otherwise(size).alias("loss_start"),
        F.when(is_reply, size - len(END)).otherwise(size).alias("loss_end"))


def read_back(examples: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation say, by parsing them.

    Returns conv_id, ``turns`` (an array of role and text, from the longest
    example), ``loss_text`` (all trainable texts in order) and
    ``formatted_chars`` (the length of all examples).
    """
    trained = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"), F.sum(F.length("text")).cast("bigint").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", trained.alias("loss")))).alias("parts"))
    pieces = F.split("whole", r"<\|end\|>")
    turn = lambda piece: F.struct(  # the first |> ends the role, which holds no bar itself
        unescape(F.substring_index(piece, "|>", 1).substr(F.lit(3), F.length(piece))).alias("role"),
        unescape(piece.substr(F.instr(piece, F.lit("|>")) + 2, F.length(piece))).alias("text"))
    return whole.select(
        "conv_id", F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn).alias("turns"),
        unescape(F.array_join(F.transform("parts", lambda p: p["loss"]), "")).alias("loss_text"), "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what each conversation's examples hold, to compare with the source."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(reply_examples(conversations)).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
