r"""Formatting conversations as training windows of bounded length.

Prefix sums over the turns' tokens cut a conversation into spans of whole
turns.  Each window starts with the conversation's system turn, repeats up to a
limited number of tokens of the turns before it, and then holds its own span.
Only assistant turns of the own span are targets; repeated ones are masked, so
every assistant text is learnt exactly once.

The template is ``<|im_start|>role\ntext<|im_end|>\n``.  Inside texts, a backslash
is put before the bar of ``<|im_`` (one more if there are some already), so no text
can pass for a mark and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: The template's marks and role around a text, spelt out in the vocabulary.
TOKENS_PER_TURN = 18
TURNS_PER_BLOCK = 256
BUDGET = 1024
HISTORY = 128
SPANS = "array<struct<start:int,end:int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|im_", r"<$1\\|im_")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|im_", "<$1|im_")


def estimated_tokens(text: Column) -> Column:
    """About how many tokens of the vocabulary a turn takes: one for two ASCII
    characters and 2.25 for one of three bytes, such as a Chinese one, plus the
    template's own.  Latin text has 2.55 bytes a token on average and hardly ever
    less than 2, so the estimate is about a quarter high and seldom low."""
    return F.ceil((7 * F.octet_length(text) - 3 * F.length(text)) / 8 + TOKENS_PER_TURN).cast("long")


def turn_spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``leads`` (the opening system
    turn), the token position ``at`` and the window ``w`` that each belongs to.

    The room a window leaves for its own turns is cut into two halves.  The
    turns that start in one half share a window, unless the last of them is
    longer than a half and crosses the border; that one gets its own.  So a
    window exceeds the budget only if a single turn does."""
    order = ["turn", "role", "text"]
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(1 << 62))))
    turns = turns.withColumn("tokens", estimated_tokens(F.col("text")))

    # Running totals in two steps, so that a very long conversation is spread
    # over many tasks.
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("n"), F.min(F.struct(*order, "tokens")).alias("first"))
    whole = Window.partitionBy("conv_id").orderBy("block")
    blocks = blocks.select(
        F.col("conv_id").alias("c"),
        F.col("block").alias("b"),
        F.coalesce(F.sum("n").over(whole.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.first("first").over(whole).alias("first"),
    )
    led = F.col("first")["role"] == "system"
    blocks = blocks.withColumn("lead_tokens", F.when(led, F.col("first")["tokens"]).otherwise(0)).withColumn(
        "lead_text", F.when(led, F.col("first")["text"])
    )
    inner = Window.partitionBy("conv_id", "block").orderBy(*order)
    placed = turns.withColumn("row", F.row_number().over(inner)).withColumn(
        "inside", F.coalesce(F.sum("tokens").over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    placed = placed.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
    position = F.col("before") + F.col("inside")
    half = F.floor(F.greatest(F.lit(budget - history) - F.col("lead_tokens"), F.lit(2 * history)) / 2)
    placed = placed.withColumn("leads", (position == 0) & F.col("lead_text").isNotNull())
    placed = placed.withColumn("at", F.greatest(position - F.col("lead_tokens"), F.lit(0)))
    span = F.floor(F.col("at") / half)
    alone = ~F.col("leads") & (F.col("tokens") > half) & (F.floor((F.col("at") + F.col("tokens") - 1) / half) > span)
    return placed.select(
        "conv_id", "role", "text", "leads", "lead_text", "at", (2 * span + alone.cast("long")).alias("w")
    )


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of every conversation in ``turns`` (conv_id, turn, role, text;
    rows in the order of turn, then role, then text; NULL roles and texts count
    as empty, a NULL conv_id as one conversation).

    Returns conv_id, w (orders a conversation's windows), formatted,
    n_context (turns at its start that repeat earlier ones) and targets (start
    and end of the texts under the loss mask, in characters of formatted)."""
    spans = turn_spans(turns, budget, history)
    starts = spans.groupBy("conv_id", "w").agg(F.min("at").alias("start"), F.max("lead_text").alias("lead_text"))
    order = Window.partitionBy("conv_id").orderBy("w")
    starts = starts.select(
        F.col("conv_id").alias("c"),
        F.col("w").alias("own"),
        "lead_text",
        F.lag("w").over(order).isNull().alias("opens"),
        F.lead("w").over(order).alias("next"),
        F.lead("start").over(order).alias("next_start"),
    )
    own = spans.select("conv_id", "w", F.lit(2).alias("part"), "at", (~F.col("leads")).alias("after"), "role", "text")
    repeated = (
        spans.join(starts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("w") == F.col("own")))
        .where(~F.col("leads") & (F.col("next_start") - F.col("at") <= history))
        .select("conv_id", F.col("next").alias("w"), F.lit(1).alias("part"), "at", F.lit(True).alias("after"), "role", "text")
    )
    leads = starts.where(~F.col("opens") & F.col("lead_text").isNotNull()).select(
        F.col("c").alias("conv_id"),
        F.col("own").alias("w"),
        F.lit(0).alias("part"),
        F.lit(0).cast("long").alias("at"),
        F.lit(False).alias("after"),
        F.lit("system").alias("role"),
        F.col("lead_text").alias("text"),
    )
    rows = own.union(repeated).union(leads)
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    turn = F.struct("part", "at", "after", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    windows = rows.groupBy("conv_id", "w").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        target = (t["part"] == 2) & (t["role"] == "assistant")
        found = F.when(target, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array().cast(SPANS))
        return F.struct((end + len(END)).alias("at"), F.concat(state["targets"], found).alias("targets"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("targets"))
    return windows.select(
        "conv_id",
        "w",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["part"] < 2)).alias("n_context"),
        F.aggregate("turns", nothing, add)["targets"].alias("targets"),
    )


def read_turns(formatted: Column, n_context: Column) -> Column:
    """The (role, text) pairs of a window's own turns, as they were."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    own = F.slice(parts, n_context + 2, F.size(parts))

    def read(part: Column) -> Column:
        cut = F.instr(part, "\n")
        body = F.substring(part, cut + 1, F.length(part) - cut - len(END))
        return F.struct(F.url_decode(F.substring(part, F.lit(1), cut - 1)).alias("role"), unescape(body).alias("text"))

    return F.transform(own, read)


def read_targets(formatted: Column, targets: Column) -> Column:
    """The texts under the loss mask, joined."""
    texts = F.transform(targets, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
    return F.array_join(texts, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read the windows back and digest what each
    conversation says and what its loss mask covers."""
    windows = chat_windows(conversations).select(
        "conv_id",
        "w",
        read_turns(F.col("formatted"), F.col("n_context")).alias("turns"),
        read_targets(F.col("formatted"), F.col("targets")).alias("loss"),
        F.length("formatted").alias("chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = F.sort_array(F.collect_list(F.struct("w", said.alias("said"), "loss")))
    per = windows.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), parts.alias("parts"), F.sum("chars").cast("long").alias("formatted_chars")
    )
    loss = F.array_join(F.col("parts")["loss"], "")
    return per.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(F.col("parts")["said"], ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
