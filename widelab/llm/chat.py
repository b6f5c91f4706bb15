"""Chat formatting: conversations with typed content parts become training text with a loss mask.

A message holds parts of type text, image, audio or document.  A visitor turns
each part into text: plain text is escaped, and every other part becomes a
numbered placeholder, in order, with its reference and the number of tokens it
will take recorded in ``attachments``.  The text comes in segments, each inside
or outside the loss; joined they are the formatted conversation:

    <s><|user|>hello<|end|><|assistant|>hi<|end|></s>

Control strings inside texts and roles get a backslash after their first
character (one more if there are some already), so they lose their effect and
can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PART = "type string, text string, ref string, width int, height int, seconds double, pages int"
#: What models commonly read as control strings, after its first character: <| <s> </s> [INST] [/INST].
_CONTROL = r"(\||/?s>|/?INST\])"
IMAGE_PATCH = 14
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 800
TRAINED_ROLE = "assistant"


def escape_control(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape_control(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def escape_role(role: Column) -> Column:
    """As ``escape_control``; ``|>``, which would end the role, gets a backslash too."""
    return F.regexp_replace(escape_control(role), r"\|(\\*)>", r"|\\$1>")


def unescape_role(role: Column) -> Column:
    return unescape_control(F.regexp_replace(role, r"\|\\(\\*)>", r"|$1>"))


def _visit(parts: Column) -> Column:
    """Parts as one text.  Neighbouring texts are escaped as one, as together they may spell a control string."""
    step = lambda state, p: F.when(_is_attachment(p), F.struct(
        F.concat(state["done"], escape_control(state["open"]), F.lit("<|"), p["type"], F.lit("|>")).alias("done"),
        F.lit("").alias("open"))).otherwise(F.struct(
            state["done"].alias("done"), F.concat(state["open"], F.coalesce(p["text"], F.lit(""))).alias("open")))
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, start, step, lambda state: F.concat(state["done"], escape_control(state["open"])))


def _expanded_tokens(part: Column) -> Column:
    patches = lambda side: F.ceil(F.coalesce(part[side], F.lit(0)) / F.lit(IMAGE_PATCH))
    return (F.when(part["type"] == "image", patches("width") * patches("height"))
            .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * F.lit(AUDIO_TOKENS_PER_SECOND)))
            .when(part["type"] == "document", F.coalesce(part["pages"], F.lit(0)) * F.lit(TOKENS_PER_PAGE))
            .otherwise(F.lit(0)).cast("long"))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")).isin("image", "audio", "document")


def text_parts(text: Column) -> Column:
    """A message's plain text as its only part."""
    names = [f.strip().split(" ") for f in PART.split(",")]
    value = {"type": F.lit("text"), "text": text}
    return F.array(F.struct(*[value.get(n, F.lit(None)).cast(kind).alias(n) for n, kind in names]))


def format_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts") -> DataFrame:
    """One row per conversation: ``segments`` (text, in_loss), ``attachments`` (position, type, ref, tokens), ``n_turns``.

    Messages are ordered by turn, then role and content; repeated rows stay.
    Null roles and texts count as empty, parts of unknown type as text, null
    parts as none; null conversation ids form one conversation.  Other columns
    of the input are ignored.
    """
    content = F.coalesce(F.col(parts), F.array().cast(f"array<struct<{PART.replace(' ', ':').replace(',:', ',')}>>"))
    files = F.transform(F.filter(content, _is_attachment), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"), _expanded_tokens(p).alias("tokens")))
    rows = messages.select(F.col(conversation), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), _visit(content).alias("body"),
        files.alias("files")).alias("message"))
    ordered = rows.groupBy(conversation).agg(F.array_sort(F.collect_list("message")).alias("messages"))
    segment = lambda text, in_loss: F.struct(text.alias("text"), in_loss.alias("in_loss"))
    turns = F.flatten(F.transform("messages", lambda m: F.array(
        segment(F.concat(F.lit("<|"), escape_role(m["role"]), F.lit("|>")), F.lit(False)),
        segment(m["body"], m["role"] == TRAINED_ROLE),
        segment(F.lit("<|end|>"), F.lit(False)))))
    edge = lambda text: F.array(segment(F.lit(text), F.lit(False)))
    numbered = F.transform(F.flatten(F.transform("messages", lambda m: m["files"])), lambda f, i: F.struct(
        i.alias("position"), f["type"].alias("type"), f["ref"].alias("ref"), f["tokens"].alias("tokens")))
    return ordered.select(conversation, F.concat(edge("<s>"), turns, edge("</s>")).alias("segments"),
                          numbered.alias("attachments"), F.size("messages").cast("long").alias("n_turns"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what the formatted conversations hold, read back from their text and loss mask.

    ``turns_sha256`` covers role, newline, text, newline of each turn;
    ``loss_sha256`` the unescaped text under the mask.
    """
    turns = F.split(F.regexp_replace("formatted", r"^<s>|</s>$", ""), r"<\|end\|>", -1)
    read = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.concat(
        unescape_role(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>", 1)), F.lit("\n"),
        unescape_control(F.regexp_replace(t, r"(?s)^<\|.*?\|>", "")), F.lit("\n")))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape_control(s["text"])), "")
    out = formatted.withColumn("formatted", formatted_text()).withColumn("loss", loss).withColumn("read", read)
    return out.select("conv_id", F.size("read").cast("long").alias("n_turns"),
                      F.sha2(F.array_join("read", ""), 256).alias("turns_sha256"),
                      F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"))
