"""Chat formatting in budgeted windows, with DataFrame functions only.

A template turns each turn into ``<s>role[INST]text</s>``. Control strings inside roles and texts get
a backslash, which reading takes away again. Long conversations are cut into windows that fit a
model's context. Running sums of the turns' tokens decide which turns share a window, so turns stay
whole and no conversation is processed as one. A window also repeats the system turn and a limited
stretch of history; only texts that the assistant says for the first time are learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.operators.joins import encoded_key
from catalake.operators.running import running

START, BODY, END = "<s>", "[INST]", "</s>"
WINDOW_TOKENS = 2_048
HISTORY_TOKENS = 256
LEARNED_ROLE, SYSTEM_ROLE = "assistant", "system"

# A control string, with any backslashes behind its first sign.
_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"
_TURN = r"(?s)<s>(.*?)\[INST\](.*?)</s>"
_TOKEN = r"[\p{L}\p{M}]+|\p{N}|[^\s\p{L}\p{M}\p{N}]"
_MARK_TOKENS = 3


def escaped(text: Column) -> Column:
    """The text without control strings: each gets a backslash behind its first sign."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS
) -> DataFrame:
    """Format conversations, given a row per turn, as training windows.

    Returns the conversation's id, ``window`` (ascending in a conversation), ``n_repeated`` (how many of
    the first turns an earlier window has too), ``formatted`` and ``loss``, the spans of ``formatted`` to
    learn from (start and end in code points). Words, digits and signs count as tokens. A window holds at
    most ``window_tokens`` unless a turn with more than about a quarter of them is in it; no turn is ever
    cut or left out. The first turn, if it is a system turn of at most a quarter of a window, is repeated
    in every window, and so are the last turns of the window before, up to ``history_tokens``.

    Null roles and texts count as empty. Turns with the same number follow in an order of their own, and
    repeated rows are turns of their own. Other columns are ignored.
    """
    lead_tokens = window_tokens // 4
    step = max(1, (window_tokens - lead_tokens - history_tokens) // 2)
    role, text = F.coalesce(F.col(f"`{role_col}`"), F.lit("")), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    tokens = F.regexp_count(role, F.lit(_TOKEN)) + F.regexp_count(text, F.lit(_TOKEN)) + _MARK_TOKENS
    rows = turns.select(F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"), role.alias("role"), F.xxhash64(text).alias("tie"), text.alias("text"), tokens.cast("long").alias("tokens"))
    placed = running(rows, "conv", ["turn", "role", "tie"], "tokens", "sum", "before").select(
        "conv",
        "before",
        (F.col("before") + F.col("tokens")).alias("after"),
        F.expr(f"before DIV {step}").alias("window"),
        ((F.col("before") == 0) & (F.col("role") == SYSTEM_ROLE) & (F.col("tokens") <= lead_tokens)).alias("leads"),
        (F.col("role") == LEARNED_ROLE).alias("learned"),
        F.concat(F.lit(START), escaped(F.col("role")), F.lit(BODY)).alias("head"),
        escaped(F.col("text")).alias("body"),
    )

    # Turns that begin within the same step share a window; the next one begins where its last turn ends.
    ends = placed.groupBy("conv", "window").agg(F.max("after").alias("end")).select(F.col("conv").alias("of_conv"), F.col("window").alias("of_window"), "end")
    known = placed.join(ends, F.col("conv").eqNullSafe(F.col("of_conv")) & (F.col("window") == F.col("of_window")))
    own = F.struct(F.col("window").alias("in_window"), F.lit(False).alias("repeated"))
    again = F.struct(F.expr(f"end DIV {step}").alias("in_window"), F.lit(True).alias("repeated"))
    # In a conversation's last window, the end may still lie within its own step.
    is_history = (F.col("end") - F.col("before") <= history_tokens) & (again["in_window"] > F.col("window")) & ~F.col("leads")
    dealt = known.select("conv", "before", "learned", "head", "body", F.inline(F.when(is_history, F.array(own, again)).otherwise(F.array(own))))
    turn = F.struct("before", "repeated", "learned", "head", "body")
    windows = dealt.groupBy("conv", "in_window").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.min(F.when(~F.col("repeated"), F.col("before"))).alias("begins"))
    windows = windows.where("begins IS NOT NULL")  # behind a conversation's last turn there is only history

    leads = placed.where("leads").select(encoded_key(F.col("conv")).alias("lead_conv"), F.struct("before", F.lit(True).alias("repeated"), F.lit(False).alias("learned"), "head", "body").alias("lead"))
    led = windows.join(leads, (encoded_key(F.col("conv")) == F.col("lead_conv")) & (F.col("begins") > 0), "left")
    turns_shown = F.when(F.col("lead").isNotNull(), F.concat(F.array("lead"), F.col("turns"))).otherwise(F.col("turns"))
    led = led.select("conv", "in_window", turns_shown.alias("turns"))

    def place(so_far: Column, t: Column) -> Column:
        start = so_far["at"] + F.char_length(t["head"])
        end = start + F.char_length(t["body"])
        longer = F.concat(so_far["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct((end + len(END)).alias("at"), F.when(t["learned"] & ~t["repeated"], longer).otherwise(so_far["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return led.select(
        F.col("conv").alias(conv_col),
        F.col("in_window").alias("window"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", nothing, place, lambda done: done["spans"]).alias("loss"),
    )


def new_turns(formatted: Column, n_repeated: Column) -> Column:
    """The turns of a window that no earlier one has, read back from it: structs of role and text."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(i)) for i in (1, 2))
    turns = F.zip_with(roles, texts, lambda role, text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))
    return F.slice(turns, n_repeated + 1, F.size(turns))


def learned_texts(formatted: Column, loss: Column) -> Column:
    """The texts under a window's loss spans, as they were before escaping."""
    return F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))


def conversation_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation, all read back from its windows: ``n_turns``, ``turns_sha256`` (of role and text of
    each turn, a line feed behind both), ``loss_chars`` and ``loss_sha256`` of the learned texts, and
    ``formatted_chars``. A digest needs a conversation's text in one row; the formatting doesn't."""
    told = F.array_join(F.transform(new_turns(F.col("formatted"), F.col("n_repeated")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("window", F.size(new_turns(F.col("formatted"), F.col("n_repeated"))).alias("n"), told.alias("told"), F.array_join(learned_texts(F.col("formatted"), F.col("loss")), "").alias("learned"))
    whole = windows.select(F.col(f"`{conv_col}`").alias("conv"), part.alias("part"), F.char_length("formatted").alias("chars"))
    whole = whole.groupBy("conv").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    learned = F.array_join("parts.learned", "")
    return whole.select(
        F.col("conv").alias(conv_col),
        F.aggregate("parts.n", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_turns"),
        F.sha2(F.array_join("parts.told", ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
