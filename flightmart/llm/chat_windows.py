"""Chat formatting: conversations as training texts of a bounded number of tokens, with a mask of what to learn.

Prefix sums of the turns' tokens cut each conversation at turns. Every text
repeats the system turn and a little of the history before it, and each
assistant turn is a target exactly once: where it is repeated it is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.shared import Workspace, ordered_scan
from flightmart.sources.feeds import read_table

TURN_END = "<|end|>\n"
BUDGET_TOKENS, HISTORY_TOKENS, HISTORY_TURNS = 1024, 128, 2

# Control strings of common chat templates start like this; a backslash after the bracket makes them ordinary text.
_CONTROL = r"([<\[])(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Make control strings inside a text harmless; ``unescape`` gives the text back exactly."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, _ESCAPED, "$1$2"), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS,
                         history_turns: int = HISTORY_TURNS, tokens: Column | None = None) -> DataFrame:
    """Cut conversations (conv_id, turn, role, text) into training texts of at most ``budget`` tokens.

    Returns ``conv_id``, ``window`` (ascending along the conversation), ``text``,
    ``n_context`` (turns at its start that only repeat earlier ones) and
    ``targets``, the (start, length) of every span to learn, in characters of
    ``text`` from 0.

    A turn reads ``<|role|>``, newline, escaped text, ``<|end|>``, newline. The
    conversation is laid along a scale of tokens divided into cells of the
    budget less history and system turn. The turns inside a cell form a text,
    and so does a turn that crosses into the next cell. A single turn over the
    budget is never cut and makes a longer text of its own. ``tokens`` counts a
    turn's tokens; by default a quarter of its UTF-8 bytes.

    A null text or role counts as empty. Turns are ordered by turn (null first),
    then role and text; repeated rows are separate turns. An empty table gives
    an empty result.
    """
    work = Workspace(turns.sparkSession, "chat-windows")
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        F.greatest(F.lit(1), tokens if tokens is not None else F.ceil(F.octet_length(text) / 4)).cast("long").alias("tokens"))
    placed = ordered_scan(work, rows, ["conv_id"], ["turn", "role", "text"], {"start": "tokens"})
    head = F.concat(F.lit("<|"), _escape_role(F.col("role")), F.lit("|>\n"))
    placed = work.save(placed.select(
        "conv_id", "rank", "start", "tokens", (F.col("rank").eqNullSafe(0) & (F.col("role") == "system")).alias("is_system"),
        (F.col("role") == "assistant").alias("is_target"), head.alias("head"), escape(F.col("text")).alias("body")), "turns")

    system = placed.where("is_system").select("conv_id", F.struct("rank", F.lit(False).alias("is_target"), "head", "body").alias("system"),
                                              F.col("tokens").alias("system_tokens"))
    room = F.greatest(F.lit(budget // 4), budget - history - F.coalesce("system_tokens", F.lit(0)))
    cells = placed.join(system.select("conv_id", "system_tokens"), "conv_id", "left").withColumn("room", room)
    first, last = F.floor(F.col("start") / F.col("room")), F.floor((F.col("start") + F.col("tokens") - 1) / F.col("room"))
    cells = cells.withColumn("window", 2 * first + F.when(last > first, 1).otherwise(0))
    own = cells.select("conv_id", "window", "rank", "is_target", "head", "body", F.lit(False).alias("repeated"))

    begins = cells.groupBy("conv_id", "window").agg(F.min("rank").alias("at"), F.min("start").alias("from"))
    earlier = placed.where(~F.col("is_system")).withColumn(
        "at", F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + history_turns)))
    repeated = earlier.join(begins, ["conv_id", "at"]).where(F.col("start") >= F.col("from") - history).select(
        "conv_id", "window", "rank", F.lit(False).alias("is_target"), "head", "body", F.lit(True).alias("repeated"))

    part = F.struct("rank", "is_target", "head", "body")
    texts = own.unionByName(repeated).groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(part)).alias("parts"), F.count_if("repeated").alias("n_repeated"))
    texts = texts.join(system.select("conv_id", "system"), "conv_id", "left")
    retained = F.col("system").isNotNull() & (F.col("parts")[0]["rank"] > 0)
    texts = texts.select("conv_id", "window", (F.col("n_repeated") + retained.cast("int")).alias("n_context"),
                         F.when(retained, F.concat(F.array("system"), "parts")).otherwise(F.col("parts")).alias("parts"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.char_length(turn["head"])
        size = F.char_length(turn["body"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size + len(TURN_END)).alias("at"),
                        F.when(turn["is_target"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), "array<struct<start:int,length:int>>").alias("spans"))
    return texts.select(
        "conv_id", "window", F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), "").alias("text"),
        "n_context", F.aggregate("parts", none, add)["spans"].alias("targets"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    turns = F.split(text, r"<\|end\|>\n", -1)
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.struct(
        _unescape_role(F.regexp_extract(t, r"\A<\|([^|]*)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"\A<\|[^|]*\|>\n", "")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read every turn and target back from the texts; one digest row per conversation."""
    texts = format_conversations(turns)
    new = F.filter(read_turns(F.col("text")), lambda t, i: i >= F.col("n_context"))
    said = F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("targets", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))), "")
    read = texts.select("conv_id", "window", F.size(new).alias("n"), said.alias("said"), learned.alias("learned"),
                        F.char_length("text").alias("formatted"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sort_array(F.collect_list(F.struct("window", "said", "learned"))).alias("windows"),
        F.sum("formatted").alias("formatted_chars"))
    said, learned = F.array_join("windows.said", ""), F.array_join("windows.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
                        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        "formatted_chars")


def all_conversation_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Check that every stored conversation survives formatting, and how much text there is to learn."""
    return conversation_digests(read_table(spark, tables, "conversations"))
