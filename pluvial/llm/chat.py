"""Chat training windows: turns formatted, cut to a token budget, with a loss mask.

Running token totals place each turn in a span.  Every window holds its span,
the conversation's system turn and the turns of history that still fit; the loss
covers the assistant turns of the span alone, so each is trained on once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvial.sources.tables import stage

#: Control strings of common chat templates, as first character and rest; a
#: backslash between the two makes them plain text.
_CONTROL = r"(\|[^|<>]*\|>|\||/?s>|/?INST\]|<?/?SYS>>)"
_PLAIN = r"([<\[])(\\*)" + _CONTROL
_ESCAPED = r"([<\[])\\(\\*)" + _CONTROL
#: Turns of one conversation whose totals are summed together.
BLOCK_TURNS = 4096
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Text in which no control string is left; ``unescape`` gives it back exactly."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$1$2$3")


def most_tokens(role: Column, text: Column) -> Column:
    """The bytes of a formatted turn: no byte-level vocabulary makes more tokens of it."""
    return F.octet_length(escape(role)) + F.octet_length(escape(text)) + len(TURN + TEXT + END)


def matched(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on equal keys, where null equals null."""
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(other, same).drop(*(f"_{k}" for k in keys))


def numbered_turns(turns: DataFrame, tokens: str | None = None) -> DataFrame:
    """Turns in order with their number, the tokens before them and those of the largest system turn.

    Order is by turn, then role and text, nulls first.  Totals are summed within
    blocks of turn numbers and then over the blocks, so a conversation with very
    many turns spreads over tasks.
    """
    given = F.col(tokens) if tokens else F.lit(None)
    rows = turns.select("conv_id", "turn", given.cast("long").alias("tokens"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2 ** 62))).alias("block"))
    rows = rows.withColumn("tokens", F.coalesce("tokens", most_tokens(F.col("role"), F.col("text"))))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    system = F.coalesce(F.max("s").over(Window.partitionBy("conv_id")), F.lit(0))
    blocks = (rows.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.sum("tokens").alias("t"),
                                                   F.max(F.when(F.col("role") == "system", F.col("tokens"))).alias("s"))
              .select("conv_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
                      F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("t0"), system.alias("system")))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    return (matched(rows, blocks, "conv_id", "block")
            .select("conv_id", "role", "text", "tokens", "system", (F.col("n0") + F.row_number().over(inside)).alias("seq"),
                    (F.col("t0") + F.coalesce(F.sum("tokens").over(before), F.lit(0))).alias("before")))


def training_windows(turns: DataFrame, budget: int = 2048, history: int = 2, tokens: str | None = None) -> DataFrame:
    """One row per window: conv_id, span, formatted, parts.

    ``turns`` has conv_id, turn, role and text; null texts and roles count as
    empty, repeated rows are turns of their own, other columns are ignored.
    Turns without a conv_id form one conversation.
    ``tokens`` names a column with each turn's tokens, marks included; without it
    a turn counts by its bytes, which no byte-level vocabulary exceeds.

    Three quarters of what the system turn leaves of the budget bound a span; a
    turn that would cross the bound is a span of its own.  The system turn and
    up to ``history`` earlier turns, as far as they fit, are repeated before it.
    Turns stay whole, so a window exceeds the budget only where a single turn
    does together with the system turn.  ``parts`` tells for each turn in
    ``formatted`` where its head and its text begin, the text's length, whether
    it is repeated and whether the loss covers it.
    """
    bound = F.greatest(F.floor((budget - F.col("system")) * 3 / 4), F.lit(1))
    begins, ends = F.floor(F.col("before") / bound), F.floor((F.col("before") + F.col("tokens") - 1) / bound)
    numbered = stage(numbered_turns(turns, tokens)
                     .withColumn("span", 2 * begins + F.when(ends > begins, 1).otherwise(0)), "turns")
    spans = numbered.groupBy("conv_id", "span").agg(
        F.min("seq").alias("first"), (budget - F.sum("tokens") - F.max("system")).alias("room"))
    system = matched(spans.filter("first > 1"), numbered.filter("seq = 1 AND role = 'system'").drop("span"), "conv_id")
    wanted = spans.filter("first > 1 AND room > 0").withColumn(
        "seq", F.explode(F.sequence(F.greatest(F.col("first") - history, F.lit(1)), F.col("first") - 1)))
    latest = Window.partitionBy("conv_id", "span").orderBy(F.desc("seq"))
    past = (matched(wanted, numbered.drop("span"), "conv_id", "seq")
            .filter(~((F.col("seq") == 1) & (F.col("role") == "system")))
            .withColumn("used", F.sum("tokens").over(latest)).filter("used <= room"))
    columns = ["conv_id", "span", "seq", "role", "text"]
    rows = (numbered.select(*columns, F.lit(False).alias("repeated"))
            .unionByName(system.select(*columns, F.lit(True).alias("repeated"))))
    if history:
        rows = rows.unionByName(past.select(*columns, F.lit(True).alias("repeated")))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rows = rows.select("conv_id", "span", "seq", "role", "repeated", head.alias("head"),
                       escape(F.col("text")).alias("body"))
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(END)))
    so_far = Window.partitionBy("conv_id", "span").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("piece")).over(so_far), F.lit(0))
    part = F.struct("seq", F.col("at").alias("head"), (F.col("at") + F.length("head")).alias("start"),
                    F.length("body").alias("length"), "repeated",
                    ((F.col("role") == "assistant") & ~F.col("repeated")).alias("loss"), "piece")
    whole = F.array_sort(F.collect_list("part"))
    return (rows.withColumn("at", at).select("conv_id", "span", part.alias("part"))
            .groupBy("conv_id", "span").agg(whole.alias("parts"))
            .select("conv_id", "span", F.array_join(F.col("parts.piece"), "").alias("formatted"),
                    F.transform("parts", lambda p: p.dropFields("piece", "seq")).alias("parts")))


def read_windows(windows: DataFrame) -> DataFrame:
    """What training windows hold, per conversation, read from the formatted text.

    Columns: conv_id, n_turns, turns_sha256 (over role and text of each turn, a
    line break after each), loss_chars, loss_sha256 (all text under the loss
    mask), formatted_chars.
    """
    head = F.expr("substring(formatted, part.head + 1, part.start - part.head)")
    body = F.expr("substring(formatted, part.start + 1, part.length)")
    turns = (windows.select("conv_id", "span", "formatted", F.explode("parts").alias("part"))
             .filter(~F.col("part.repeated"))
             .select("conv_id", "span", F.col("part.start").alias("start"), "part.loss",
                     unescape(F.regexp_extract(head, r"(?s)^<\|turn\|>(.*)<\|text\|>$", 1)).alias("role"),
                     unescape(body).alias("text")))
    line = F.struct("span", "start", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("line"))
    loss = F.struct("span", "start", F.col("text").alias("line"))
    sizes = windows.groupBy("conv_id").agg(F.sum(F.length("formatted")).alias("formatted_chars"))

    def joined(lines):
        return F.array_join(F.array_sort(lines)["line"], "")

    told = (turns.groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), joined(F.collect_list(line)).alias("all"),
                 joined(F.collect_list(F.when(F.col("loss"), loss))).alias("trained")))
    return (matched(told, sizes, "conv_id")
            .select("conv_id", "n_turns", F.sha2(F.col("all").cast("binary"), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
