"""Chat training text in windows of a token budget.

Prefix sums of the turns' tokens place every turn in its conversation.
Windows take whole turns one after another while the budget lasts, with room
left for what they repeat: the conversation's system turn and a limited
stretch of the turns before.  Repeated turns are context only, as the loss
mask covers each assistant text exactly once, in the window that is new to it.

All work is DataFrame functions.  A long conversation is summed and cut in
blocks of turns, so it spreads over many tasks; a block's end also ends a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.session import stored

START, END = "<|im_start|>", "<|im_end|>"
TURNS_PER_BLOCK = 512
#: Tokens of a turn's marks, role and line breaks.
TOKENS_PER_MARK = 5


def escape(text: Column) -> Column:
    """Make control strings in a text plain: ``<|`` gets a backslash inside, and so does what looks escaped."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def about_tokens(text: Column) -> Column:
    """An estimate of a text's tokens: pieces of words up to five letters, of numbers up to three digits, marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]{1,5}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"))


def placed_turns(conversations: DataFrame, token_column: str | None = None) -> DataFrame:
    """Turns with ``tokens``, ``start``, the tokens of all turns before it in its conversation, and ``block``.

    Turns follow each other by turn number (NULL first), then role and text.
    ``conv`` stands for conv_id and also tells the rows where that is NULL.
    ``token_column`` names a column with the exact tokens of each text; a NULL
    there, like no such column, is estimated.
    """
    counted = about_tokens(F.col("text"))
    conversations = conversations.withColumn("exact", F.col(token_column) if token_column else F.lit(None).cast("long"))
    turns = conversations.select(
        F.struct(F.col("conv_id").isNull().alias("missing"), F.coalesce("conv_id", F.lit(0)).alias("id")).alias("conv"),
        F.col("turn"),
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(1 << 62))).alias("part"),
        _escape_role(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
        "exact",
    ).withColumn("tokens", (F.coalesce("exact", counted) + TOKENS_PER_MARK).cast("long"))
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    parts = turns.groupBy("conv", "part").agg(F.sum("tokens").alias("n"), F.count("*").alias("rows")).select(
        "conv", "part", sums("n").alias("first"), sums("rows").alias("rows")
    )
    ordered = Window.partitionBy("conv", "part").orderBy("turn", "role", "text", "tokens")
    start = F.col("first") + F.coalesce(F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Repeated turn numbers can make a part long; blocks go by position and never hold more than their number.
    block = F.floor((F.col("rows") + F.row_number().over(ordered) - 1) / TURNS_PER_BLOCK)
    return turns.join(parts, ["conv", "part"]).select("conv", "role", "text", "tokens", start.alias("start"), block.alias("block"))


def _window_begins(turns: Column, system: Column, budget: int, history: int) -> Column:
    """Where windows begin in a block's ``turns`` (start, tokens), each filled up before the next."""

    def step(begins: Column, t: Column) -> Column:
        begin = F.element_at(begins, -1)
        repeated = F.when(begin > 0, system + F.least(F.lit(history), begin - system)).otherwise(0)
        fits = (t.start == begin) | (t.start + t.tokens - begin + repeated <= budget)
        return F.when(fits, begins).otherwise(F.concat(begins, F.array(t.start)))

    return F.aggregate(turns, F.array(F.element_at(turns, 1).start), step)


def chat_windows(
    conversations: DataFrame, budget: int = 1024, history: int = 256, token_column: str | None = None
) -> DataFrame:
    """Formatted windows of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, ``start`` (tokens before the window's new turns), ``text``,
    ``loss`` (spans of code points, end exclusive), ``n_repeated`` (leading turns
    that repeat earlier ones) and ``n_tokens``.  A window has up to ``budget``
    tokens, all it repeats included, unless the system turn and a single new
    turn have more; its history starts at most ``history`` tokens back.  Tokens
    are estimated, or exact with ``token_column``.  A NULL role or text is an
    empty one; repeated rows are turns like any other; rows without a conv_id
    form one conversation.
    """
    turns = stored(placed_turns(conversations, token_column), "chat_turns")
    system = turns.filter((F.col("start") == 0) & (F.col("role") == "system"))
    lengths = F.array_sort(F.collect_list(F.struct("start", "tokens")))
    blocks = (
        turns.groupBy("conv", "block").agg(lengths.alias("lengths"))
        .join(system.select("conv", F.col("tokens").alias("system")), "conv", "left")
        .withColumn("system", F.coalesce("system", F.lit(0)))
        .withColumn("begins", _window_begins(F.col("lengths"), F.col("system"), budget, history))
        .withColumn("end", F.element_at("lengths", -1).start + F.element_at("lengths", -1).tokens)
        .select("conv", "block", "begins", "system", "end")
    )
    begin = F.array_max(F.filter("begins", lambda b: b <= F.col("start")))
    parts = turns.join(blocks, ["conv", "block"]).select(
        "conv", begin.alias("begin"), "start", F.lit(False).alias("again"), "role", "text", "tokens"
    )
    ends = F.concat(F.slice("begins", 2, TURNS_PER_BLOCK), F.array("end"))
    later = (
        blocks.select("conv", "system", F.explode(F.arrays_zip(F.col("begins").alias("begin"), ends.alias("end"))).alias("of"))
        .select("conv", "of.begin", (budget - F.col("system") - F.col("of.end") + F.col("of.begin")).alias("room"))
        .filter("begin > 0")
    )
    repeated = [later.join(system, "conv")]
    if history > 0:
        near = F.array(F.floor(F.col("start") / history), F.floor(F.col("start") / history) + 1)
        earlier = turns.filter((F.col("start") > 0) | (F.col("role") != "system")).withColumn("near", F.explode(near))
        back = F.col("begin") - F.col("start")
        repeated.append(
            later.filter("room > 0").withColumn("near", F.floor(F.col("begin") / history))
            .join(earlier, ["conv", "near"])
            .filter((back > 0) & (back <= history) & (back <= F.col("room")))
        )
    for more in repeated:
        parts = parts.unionByName(more.select("conv", "begin", "start", F.lit(True).alias("again"), "role", "text", "tokens"))
    turn = F.struct("start", "again", "role", "text", "tokens")
    windows = parts.groupBy("conv", "begin").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    formatted = F.transform("turns", lambda t: F.concat(F.lit(START), t.role, F.lit("\n"), t.text, F.lit(f"{END}\n")))
    return windows.select(
        F.when(~F.col("conv.missing"), F.col("conv.id")).alias("conv_id"),
        F.col("begin").alias("start"),
        F.array_join(formatted, "").alias("text"),
        _loss_spans(F.col("turns")).alias("loss"),
        F.size(F.filter("turns", lambda t: t.again)).alias("n_repeated"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t.tokens).alias("n_tokens"),
    )


def _loss_spans(turns: Column) -> Column:
    """Where the new assistant texts lie in the formatted window."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, t: Column) -> Column:
        first = state.at + len(START) + F.length(t.role) + 1
        end = first + F.length(t.text)
        span = F.array(F.struct(first.alias("start"), end.alias("end")))
        spans = F.when(~t.again & (t.role == "assistant"), F.concat(state.spans, span)).otherwise(state.spans)
        return F.struct((end + len(END) + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s.spans)


def read_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows: conv_id, start, the new ``turns`` (role, text) and the texts under the loss mask."""
    pieces = F.slice(F.split("text", r"<\|im_start\|>"), F.col("n_repeated") + 2, 1 << 30)

    def parse(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - len(END) - 2)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return windows.select(
        "conv_id",
        "start",
        F.transform(pieces, parse).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s.start + 1, s.end - s.start))).alias("targets"),
        F.length("text").cast("long").alias("chars"),
    )


def conversation_digests(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Write the windows of all conversations, read them back and return a digest per conversation."""
    read = read_windows(stored(chat_windows(conversations, budget, history), "chat_windows")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n"),
        "chars",
        F.struct(
            "start",
            F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "").alias("all"),
            F.array_join("targets", "").alias("loss"),
        ).alias("part"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(joined("all"), 256).alias("turns_sha256"),
        F.length(joined("loss")).cast("long").alias("loss_chars"),
        F.sha2(joined("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
