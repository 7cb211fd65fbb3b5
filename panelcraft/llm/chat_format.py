"""Format conversations of typed parts as training text with a loss mask.

A turn is ``<turn ROLE>`` + parts + ``</turn>`` and a line feed. Inside roles and texts the
three characters ``& < >`` are written ``&amp; &lt; &gt;``, so no text can imitate a mark and
every text can be read back. Parts that are not text become placeholders such as ``<image>``;
their addresses, places and token counts are kept beside the text. All steps are column
expressions: a visitor turns each part into a piece of text, a running sum over the pieces of
a conversation gives their places, and one aggregate joins them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,uri:string,units:bigint>"
#: Tokens that one unit of an attachment takes in a model's input: image patches, audio
#: frames, document pages.
TOKENS_PER_UNIT = {"image": 1, "audio": 1, "document": 512}


def escape(text: Column) -> Column:
    for plain, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def visit(part: Column, loss: Column) -> Column:
    """The piece of output for one part: its text, whether it is learned, and its attachment.

    Text parts (and parts of null kind) give their escaped text, null as empty; other kinds
    give a placeholder named for the kind and are never learned.
    """
    kind = F.coalesce(part["kind"], F.lit("text"))
    units = F.coalesce(part["units"], F.lit(1))
    rate = F.coalesce(*[F.when(kind == k, F.lit(n)) for k, n in TOKENS_PER_UNIT.items()], F.lit(1))
    is_text = kind == "text"
    return F.struct(
        F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(
            F.concat(F.lit("<"), escape(kind), F.lit(">"))).alias("piece"),
        (is_text & loss).alias("loss"),
        F.when(~is_text, F.struct(kind.alias("kind"), part["uri"].alias("uri"), (units * rate).alias("tokens")))
        .alias("attachment"),
    )


def mark(text: Column) -> Column:
    nothing = F.lit(None).cast("struct<kind:string,uri:string,tokens:bigint>")
    return F.array(F.struct(text.alias("piece"), F.lit(False).alias("loss"), nothing.alias("attachment")))


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``messages``: conv_id, turn, role and ``parts`` (an array
    of :data:`PART`).

    Turns follow ``turn``, nulls first, ties by role and parts; repeated rows are turns of
    their own. A null role is empty; null or empty parts give a turn without text; rows of null
    conv_id form one conversation. Returns conv_id, formatted, loss (start and length of each
    learned text, in characters of ``formatted``), attachments (kind, uri, tokens and start of
    each placeholder) and attachment_tokens. A conversation is one value and so is built in one
    task.
    """
    turns = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("parts", F.array().cast(f"array<{PART}>")).alias("parts"))
    numbered = turns.withColumn("number", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "parts")))
    loss = F.col("role") == learned_role
    pieces = F.concat(
        mark(F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))),
        F.transform("parts", lambda p: visit(p, loss)),
        mark(F.lit("</turn>\n")),
    )
    rows = numbered.select("conv_id", "number", F.posexplode(pieces).alias("place", "p")).select("conv_id", "number", "place", "p.*")
    before = Window.partitionBy("conv_id").orderBy("number", "place").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    parts = F.array_sort(F.collect_list(F.struct("number", "place", "start", "piece", "loss", "attachment")))
    whole = placed.groupBy("conv_id").agg(parts.alias("all"))
    return whole.select(
        "conv_id",
        F.array_join(F.col("all.piece"), "").alias("formatted"),
        F.transform(F.filter("all", lambda p: p["loss"]),
                    lambda p: F.struct(p["start"].alias("start"), F.length(p["piece"]).alias("length"))).alias("loss"),
        F.transform(F.filter("all", lambda p: p["attachment"].isNotNull()),
                    lambda p: F.struct(p["attachment"]["kind"].alias("kind"), p["attachment"]["uri"].alias("uri"),
                                       p["attachment"]["tokens"].alias("tokens"), p["start"].alias("start"))).alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of formatted text as an array of (role, text), with text parts unescaped."""
    marked = F.filter(F.split(formatted, "</turn>\n"), lambda t: t != "")
    return F.transform(marked, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, 7, 2**31 - 1), ">", 1)).alias("role"),
        unescape(F.substring(t, F.instr(t, ">") + 1, F.lit(2**31 - 1))).alias("text"),
    ))


def text_messages(conversations: DataFrame) -> DataFrame:
    """Messages of one text part each, from plain conv_id, turn, role and text columns."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("uri"),
                    F.lit(None).cast("bigint").alias("units"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and describe each from what its output says.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (over all learned text) and formatted_chars.
    """
    out = format_conversations(text_messages(conversations)).withColumn("turns", read_turns(F.col("formatted")))
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"]))), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
