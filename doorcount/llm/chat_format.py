"""Conversations as marked-up texts within a budget of tokens, with the spans to learn from.

A long conversation becomes several windows.  Prefix sums of its turns' tokens
deal the turns out, whole, to windows that are three quarters full; the rest
of each window repeats the last turns of the one before.  The system turn
opens every window.  Only assistant texts are learnt, each in one window:
where a turn is repeated it is masked.

Every turn reads ``<|start|>role<|message|>text<|end|>``.  Control strings of
common templates that stand inside roles or texts get a backslash after their
first character, so they neither end a turn nor reach a model as control
tokens; reading back removes it.  Everything is built from Spark's own column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
#: Words and single marks: a stand-in for the tokens of a model.
TOKENS = r"[\p{L}\p{N}]{1,8}|[^\p{L}\p{N}\s]"
#: Tokens that the marks around a turn take.
MARKS = 4


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def _dealt(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Each turn with its window ``own``, the ``last`` window, and whether the next one ``repeats`` it."""
    talk = Window.partitionBy("id").orderBy("place")
    before, whole = talk.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("id")
    system = (F.col("place") == 1) & (F.col("role") == "system")
    placed = (turns.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("turn", "role", "text")))
              .withColumn("system", system)
              .withColumn("size", F.regexp_count("text", F.lit(TOKENS)) + MARKS)
              # The system turn takes room in every window; the others share what it leaves.
              .withColumn("room", F.greatest(budget - F.coalesce(F.max(F.when(F.col("system"), F.col("size"))).over(whole), F.lit(0)), F.lit(1)))
              .withColumn("size", F.when(F.col("system"), 0).otherwise(F.col("size")).cast("long"))
              .withColumn("begin", F.coalesce(F.sum("size").over(before), F.lit(0))))
    # Turns that begin in the same stretch of three quarters of the room share a window.  Only the
    # last of them can exceed the room; it then has a window of its own.
    stretch = F.floor(F.col("begin") / F.greatest(F.floor(F.col("room") * 0.75), F.lit(1)))
    shared = Window.partitionBy("id").orderBy("stretch").rangeBetween(0, 0)
    cut = (placed.withColumn("stretch", stretch)
           .withColumn("alone", F.col("begin") + F.col("size") - F.min("begin").over(shared) > F.col("room"))
           .withColumn("own", F.dense_rank().over(Window.partitionBy("id").orderBy("stretch", "alone")) - 1))
    window = Window.partitionBy("id").orderBy("own")
    end = F.max(F.col("begin") + F.col("size")).over(window.rangeBetween(0, 0))
    following = F.sum("size").over(window.rangeBetween(1, 1))
    free = F.least(F.col("room") - following, F.lit(history))
    return (cut.withColumn("repeats", ~F.col("system") & F.coalesce(end - F.col("begin") <= free, F.lit(False)))
            .withColumn("last", F.max("own").over(whole)))


def format_conversations(rows: DataFrame, budget: int = 1024, history: int = 256, key: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Windows of at most ``budget`` tokens that together hold every turn of every conversation.

    Returns for each window ``key``, ``window`` (from 0), ``formatted``,
    ``n_repeated`` (turns at its head that an earlier window has too: the
    system turn and up to ``history`` tokens of history) and ``learnt``, the
    spans (``start``, ``length``, in characters) of the assistant texts to
    learn.  Tokens are counted as words of up to eight letters and single
    marks.

    Turns are never cut: one that exceeds the budget has a window of its own.
    Turns are taken in ascending order, null ones first; equal ones by role
    and text.  Null roles and texts are empty; repeated rows are repeated
    turns; rows without a key form one conversation.  Other columns are ignored.
    """
    plain = rows.select(F.col(key).alias("id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    everywhere = F.sequence(F.col("own"), F.col("last"))
    windows = F.when(F.col("system"), everywhere).when(F.col("repeats"), F.array("own", F.col("own") + 1)).otherwise(F.array("own"))
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(MESSAGE))
    pieces = (_dealt(plain, budget, history).withColumn("window", F.explode(windows))
              .select("id", "window", "place", (F.col("window") > F.col("own")).alias("again"),
                      (F.col("role") == "assistant").alias("answer"), head.alias("head"), escaped(F.col("text")).alias("body"))
              .groupBy("id", "window").agg(F.sort_array(F.collect_list(F.struct("place", "again", "answer", "head", "body"))).alias("turns")))
    length = lambda t: F.length(t["head"]) + F.length(t["body"]) + len(END)
    earlier = lambda i: F.aggregate(F.slice("turns", F.lit(1), i), F.lit(0), lambda total, t: total + length(t))
    spans = F.transform("turns", lambda t, i: F.struct(
        (t["answer"] & ~t["again"]).alias("learn"), (earlier(i) + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))
    return pieces.select(
        F.col("id").alias(key), "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["again"])).alias("n_repeated"),
        F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["start"], s["length"])).alias("learnt"))


def formatted_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted window."""
    ended = F.split(formatted, r"<\|end\|>")
    parts = F.transform(F.slice(ended, F.lit(1), F.size(ended) - 1), lambda x: F.split(F.substring(x, len(START) + 1, 1 << 30), r"<\|message\|>"))
    return F.transform(parts, lambda x: F.struct(unescaped(x[0]).alias("role"), unescaped(x[1]).alias("text")))


def learnt_texts(formatted: Column, learnt: Column) -> Column:
    """The texts under the loss mask of a formatted window."""
    return F.transform(learnt, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"])))


def read_conversations(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per window the turns that no earlier window has, and the texts to learn."""
    turns = formatted_turns(F.col("formatted"))
    return windows.select(
        key, "window", F.slice(turns, F.col("n_repeated") + 1, F.size(turns)).alias("turns"),
        learnt_texts(F.col("formatted"), F.col("learnt")).alias("learnt"), F.length("formatted").alias("n_chars"))


def conversation_digests(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """What formatted windows hold of each conversation: its turns and the text learnt from it, as hashes."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_conversations(windows, key).select(
        key, F.size("turns").alias("n"), "n_chars", F.struct("window", said.alias("said"), F.array_join("learnt", "").alias("learnt")).alias("part"))
    whole = parts.groupBy(key).agg(F.sum("n").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"),
                                   F.sort_array(F.collect_list("part")).alias("parts"))
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    return whole.select(key, "n_turns", F.sha2(joined("said"), 256).alias("turns_sha256"),
                        F.length(joined("learnt")).cast("long").alias("loss_chars"), F.sha2(joined("learnt"), 256).alias("loss_sha256"),
                        "formatted_chars")
