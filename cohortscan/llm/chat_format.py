"""Chat conversations as training windows of bounded length.

A turn is written ``<s>role``, a line end, its text and ``</s>``; such control
strings inside a text are escaped and come back when it is read.  Prefix sums
of the turns' token counts cut a conversation between turns, each window taking as
many as its budget holds.  Each further window repeats a leading system turn and
the last turns of the window before, up to a limit; both count towards its budget.
The loss covers assistant texts where they appear first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<s>", "</s>"


def escape(text: Column) -> Column:
    """Break control strings by a tilde code; tildes get one too."""
    return F.regexp_replace(F.replace(text, F.lit("~"), F.lit("~0")), "<(?=/?s>)", "<~1")


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("~1"), F.lit("")), F.lit("~0"), F.lit("~"))


def window_starts(sizes: Column, budget: int) -> Column:
    """Places of the turns that open a window, from an array of ``place, tokens, opening``.

    ``opening`` is what a window holds that starts with the turn, repeated turns included.
    """
    def place(state: Column, turn: Column) -> Column:
        full = state["held"] + turn["tokens"] > budget
        return F.struct(F.when(full, turn["opening"]).otherwise(state["held"] + turn["tokens"]).alias("held"),
                        F.when(full, F.array_append(state["starts"], turn["place"])).otherwise(state["starts"]).alias("starts"))

    nothing = F.struct(F.lit(budget).cast("bigint").alias("held"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(sizes, nothing, place, lambda state: state["starts"])


def format_windows(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Windows of ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id, window`` (from 0), ``formatted``, ``loss`` (character
    ranges ``first, size`` under the loss, in order) and ``n_repeated`` (leading
    turns that an earlier window has too).  A window holds at most ``budget`` tokens,
    of which at most ``history`` are repeated beside the system turn; a token is
    a word or a punctuation mark, and each turn has four more.  Turns are never
    cut: one that doesn't fit beside the system turn gets a window without history.

    Rows go by ``turn``, nulls first, equal ones by role and text; null roles
    and texts read as empty, repeated rows are repeated turns and other columns
    are ignored.
    """
    turns = conversations.select(
        "conv_id", "turn", F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("~2")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    by_place = Window.partitionBy("conv_id").orderBy("place")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, 0)
    whole, span = Window.partitionBy("conv_id"), Window.partitionBy("conv_id", "window")
    leads = (F.col("place") == 1) & (F.col("role") == "system")
    fits = F.col("lead") + F.col("recent") + F.col("tokens") <= budget
    counted = (turns.withColumn("tokens", F.regexp_count("text", F.lit(r"\w+|[^\w\s]")).cast("bigint") + 4)
               .withColumn("place", F.row_number().over(ordered))
               .withColumn("before", F.sum("tokens").over(so_far) - F.col("tokens"))
               .withColumn("lead", F.when(leads, 0).otherwise(F.coalesce(F.max(F.when(leads, F.col("tokens"))).over(whole), F.lit(0))))
               .withColumn("recent", F.col("before") - F.min("before").over(
                   Window.partitionBy("conv_id").orderBy("before").rangeBetween(-history, 0)))
               .withColumn("recent", F.when(fits, F.col("recent")).otherwise(0)))
    opening = F.col("lead") + F.col("recent") + F.col("tokens")
    starts = (counted.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "tokens", opening.alias("opening")))).alias("sizes"))
              .select("conv_id", F.explode(window_starts(F.col("sizes"), budget)).alias("place"), F.lit(1).alias("opens")))
    cut = (counted.alias("t").join(starts.alias("s"), F.col("t.conv_id").eqNullSafe(F.col("s.conv_id")) & (F.col("t.place") == F.col("s.place")), "left")
           .select("t.*", "s.opens")
           .withColumn("window", F.count("opens").over(so_far) - 1)
           .withColumn("last_window", F.max("window").over(whole))
           .withColumn("next_recent", F.lead("recent").over(by_place))
           .withColumn("repeats", F.max_by("next_recent", "place").over(span))
           .withColumn("to_end", F.max(F.col("before") + F.col("tokens")).over(span) - F.col("before")))
    shown = F.when(leads, F.sequence("window", "last_window")).when(
        F.col("to_end") <= F.col("repeats"), F.array("window", F.col("window") + 1)).otherwise(F.array("window"))
    header = F.concat(F.lit(START), "role", F.lit("\n"))
    placed = (cut.withColumn("shown", F.explode(shown))
              .withColumn("piece", F.concat(header, "text", F.lit(END)))
              .withColumn("ends", F.sum(F.length("piece")).over(
                  Window.partitionBy("conv_id", "shown").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))))
    size = F.length("text")
    learned = (F.col("role") == "assistant") & (F.col("shown") == F.col("window"))
    loss = F.when(learned, F.struct((F.col("ends") - len(END) - size + 1).cast("int").alias("first"), size.alias("size")))
    return (placed.groupBy("conv_id", F.col("shown").alias("window"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
                 F.array_sort(F.collect_list(loss)).alias("loss"),
                 F.count_if(F.col("shown") != F.col("window")).alias("n_repeated"))
            .select("conv_id", "window", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"),
                    "loss", "n_repeated"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from their windows.

    Returns ``conv_id, turns`` (``role, text``, each turn once, in order),
    ``learned`` (the texts under the loss) and ``formatted_chars``.
    """
    def turn(piece: Column) -> Column:
        body = F.substring(piece, len(START) + 1, 1 << 30)
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape(F.replace(role, F.lit("~2"), F.lit("\n"))).alias("role"),
                        unescape(body.substr(F.length(role) + 2, F.length(body))).alias("text"))

    pieces = F.split("formatted", END)
    fresh = F.slice(pieces, F.col("n_repeated").cast("int") + 1, F.size(pieces) - 1 - F.col("n_repeated").cast("int"))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["first"], s["size"])))
    parts = windows.select("conv_id", F.struct("window", F.transform(fresh, turn).alias("turns"), learned.alias("learned")).alias("part"),
                           F.length("formatted").alias("chars"))
    joined = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return joined.select("conv_id", F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"),
                         F.flatten(F.transform("parts", lambda p: p["learned"])).alias("learned"), "formatted_chars")


def digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe each by checksums.

    ``turns_sha256`` covers role, line end, text, line end of every turn and
    ``loss_sha256`` all text under the loss.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read_windows(format_windows(conversations)).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
