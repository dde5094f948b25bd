"""Chat logs as training text, without conversations that others continue.

Chat services often log the whole conversation at every request, so one
dialogue is logged many times, each time a turn longer. Every turn has a
hash of its place, role and text, and the running sum of these hashes names
the conversation up to that turn. A conversation whose full sum is a running
sum inside another one is a snapshot of it and is dropped; of equal
conversations the one with the smallest id stays. The rest is rendered.

Only DataFrame operations are used. A conversation is handled in blocks of
turn numbers, so a very long one is spread over tasks and over output rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.storage import stored

BLOCK_TURNS = 256


def _null_safe_hash(*columns: str) -> Column:
    """Hash that tells a null in one column from a null in another; ``xxhash64`` alone skips nulls."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def _turns(log: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Distinct turns with their block and hash."""
    rows = log.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv"), F.col(turn).cast("bigint").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    rows = rows.distinct()
    return rows.select("*", F.floor(F.coalesce("turn", F.lit(0)) / BLOCK_TURNS).alias("block"),
                       # Longs could overflow in a sum, decimals can't.
                       _null_safe_hash("turn", "role", "text").cast("decimal(20,0)").alias("hash"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv) of conversations that are no snapshot of another and no copy
    of one with a smaller id. ``turns``: conv, turn, block, hash."""
    blocks = turns.groupBy("conv", "block").agg(F.sum("hash").alias("block_hash"), F.count("*").alias("block_rows"))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv", "block", *[
        F.coalesce(F.sum(f"block_{x}").over(earlier), F.lit(0)).alias(f"{x}_before") for x in ("hash", "rows")])
    upto = Window.partitionBy("conv", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = turns.select("conv", "block", F.sum("hash").over(upto).alias("hash"), F.count("*").over(upto).alias("rows"))
    prefixes = running.join(before, ["conv", "block"]).select(
        "conv", (F.col("hash") + F.col("hash_before")).alias("sum"), (F.col("rows") + F.col("rows_before")).alias("n"))
    whole = turns.groupBy("conv").agg(F.sum("hash").alias("sum"), F.count("*").alias("n"))
    whole = whole.groupBy("sum", "n").agg(F.min("conv").alias("conv"))
    # A prefix is proper if its conversation has more turns than it.
    sizes = turns.groupBy("conv").agg(F.count("*").alias("size"))
    inner = prefixes.join(sizes, "conv").where(F.col("n") < F.col("size")).select("sum", "n").distinct()
    return whole.join(inner, ["sum", "n"], "left_anti").select("conv")


def _render(role: Column, text: Column) -> Column:
    """One turn between markers; marker openings inside the role or the text are broken up."""
    name, plain = (F.replace(F.coalesce(x, F.lit(other)), F.lit("<|"), F.lit("< |")) for x, other in ((role, "unknown"), (text, "")))
    return F.concat(F.lit("<|im_start|>"), name, F.lit("\n"), plain, F.lit("<|im_end|>\n"))


def format_conversations(log: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Rendered text of every maximal conversation: its id, ``part`` (0, or
    higher for turn numbers from 256 on), ``n_turns`` and ``text``.

    Identical rows are one turn. Different rows of one turn number all stay,
    ordered by role and text; they belong to the same step of the dialogue.
    A null turn number comes first, a null role is written ``unknown``, a
    null text is empty, and rows without a conversation id are left out."""
    turns = stored(_turns(log, conversation, turn, role, text))
    kept = stored(maximal_conversations(turns.select("conv", "turn", "block", "hash")))
    parts = turns.join(kept, "conv", "left_semi").groupBy("conv", "block").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return parts.select(
        F.col("conv").alias(conversation), F.col("block").alias("part"), F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: _render(t["role"], t["text"])), "").alias("text"))
