"""Conversations formatted as training windows of a bounded number of tokens.

A turn becomes <|im_start|>role, a line break, its text, <|im_end|> and a line break.  Control strings inside a text get a
backslash after their first character, and those that had backslashes there one more, which unescaped() takes back.

Running sums of the turns' tokens place each turn on a line that is cut into stretches a quarter shorter than what a window can
hold.  Turns that begin in one stretch share a window.  One that would exceed the budget there gets a window of its own.  So
windows always end between turns.  Only a turn that is larger than the budget, or than what the system turn leaves of it, makes
its window exceed the budget, because it stays whole.

Each window begins with the conversation's system turn, if it has one, and repeats up to HISTORY_TURNS earlier turns that
fit HISTORY_TOKENS.  A system turn of more than SYSTEM_TOKENS would leave too little room and is an ordinary turn.  The loss
mask covers the text of assistant turns, and only in the window where a turn is new, so that no target is learnt twice.

Tokens are estimated without a vocabulary: up to four ASCII letters are one, as is any other character but white space.

Defined results: null texts and roles are empty.  Turns are ordered by turn, role and text; repeated rows are turns of their
own.  Rows without a conv_id form one conversation.  No rows give no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY_TURNS = 2
HISTORY_TOKENS = 256
SYSTEM_TOKENS = 384
TURN_TOKENS = 8
BEGIN, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of the control strings of common chat templates, ours included.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def token_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[A-Za-z]{1,4}|[^\sA-Za-z]"))


def _loss_places(repeated: Column, turns: Column) -> Column:
    """Where the bodies of assistant turns lie when turns follow repeated characters."""

    def add(state: Column, turn: Column) -> Column:
        place = F.struct((state["at"] + F.length(turn["head"]) + 1).alias("begin"), F.length(turn["body"]).alias("length"))
        return F.struct((state["at"] + F.length(turn["piece"])).alias("at"), F.when(
            turn["role"] == "assistant", F.array_append(state["places"], place)).otherwise(state["places"]).alias("places"))

    begin = F.struct(repeated.alias("at"), F.expr("cast(array() as array<struct<begin: int, length: int>>)").alias("places"))
    return F.aggregate(turns, begin, add, lambda state: state["places"])


def chat_windows(turns: DataFrame, budget: int = BUDGET) -> DataFrame:
    """(conv_id, window, text, repeated, loss) from the rows (conv_id, turn, role, text).

    repeated is how many characters at the text's beginning earlier windows already held; loss lists the places (begin,
    length) of the characters to learn, counted from 1.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head, body = F.concat(F.lit(BEGIN), escaped(role), F.lit("\n")), escaped(text)
    rows = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), body.alias("body"), F.concat(
        head, body, F.lit(END)).alias("piece")).withColumn("tokens", token_count(F.concat("head", "body")) + TURN_TOKENS)

    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    leading = (F.col("number") == 1) & (F.col("role") == "system") & (F.col("tokens") <= SYSTEM_TOKENS)
    rows = rows.withColumns({"number": F.row_number().over(in_order), "end": F.sum("tokens").over(so_far)})
    rows = rows.withColumn("is_system", leading)
    rows = rows.withColumn("system", F.first(F.when(F.col("is_system"), F.struct("piece", "tokens"))).over(so_far))

    # The system turn and the repeated ones are in the window too, so new turns share what they leave.
    system_tokens = F.coalesce("system.tokens", F.lit(0))
    room = F.lit(budget - HISTORY_TOKENS) - system_tokens
    stretch = F.greatest(F.floor(room * 0.75), F.lit(1))
    begin = F.when(F.col("is_system"), 0).otherwise(F.col("end") - F.col("tokens") - system_tokens)
    rows = rows.withColumns({"stretch": F.floor(begin / stretch), "alone": ~F.col("is_system") & (begin % stretch + F.col("tokens") > room)})
    before = {name: F.lag(name).over(in_order) for name in ("stretch", "alone", "is_system")}
    parted = (F.col("stretch") != before["stretch"]) | F.col("alone") | before["alone"]
    rows = rows.withColumn("opens", F.coalesce(parted & ~before["is_system"], F.lit(False)))
    rows = rows.withColumn("window", F.sum(F.col("opens").cast("int")).over(so_far).cast("int"))

    # A turn that exceeds the room has less history before it, or none.
    left = F.lit(budget) - system_tokens - F.col("tokens")
    history, pieces, total = F.lit(""), F.lit(""), F.lit(0)
    for back in range(1, HISTORY_TURNS + 1):
        total = total + F.lag("tokens", back).over(in_order)
        pieces = F.concat(F.lag("piece", back).over(in_order), pieces)
        fits = ~F.lag("is_system", back).over(in_order) & (total <= F.least(F.lit(HISTORY_TOKENS), left))
        history = F.when(fits, pieces).otherwise(history)
    again = F.when(F.col("opens"), F.concat(F.coalesce("system.piece", F.lit("")), history))
    rows = rows.withColumn("again", again)

    windows = rows.groupBy("conv_id", "window").agg(
        F.coalesce(F.max("again"), F.lit("")).alias("again"),
        F.array_sort(F.collect_list(F.struct("number", "role", "head", "body", "piece"))).alias("new"))
    repeated = F.length("again")
    return windows.select("conv_id", "window", F.concat("again", F.array_join(F.col("new")["piece"], "")).alias("text"),
                          repeated.alias("repeated"), _loss_places(repeated, F.col("new")).alias("loss"))
