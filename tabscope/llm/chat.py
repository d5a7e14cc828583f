"""Chat formatting: collapse logged snapshots of a conversation, then render it.

A chat service that logs the whole conversation after every turn leaves many
prefixes of each conversation.  A rolling hash over the turns gives every prefix
a fingerprint; a conversation whose fingerprint is a proper prefix of another one
is dropped by an anti-join, so only maximal conversations are rendered.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.staging import Staging

#: What stands before a turn's role, between role and text, and after the text.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def prefix_hashes(roles: list[str | None], texts: list[str | None]) -> list[bytes]:
    """A fingerprint of the first turn, the first two turns, and so on."""
    rolling, out = blake2b(digest_size=16), []
    for role, text in zip(roles, texts):
        for part in (role, text):
            raw = b"" if part is None else part.encode("utf-8", "replace")
            rolling.update(b"%d:" % (-1 if part is None else len(raw)) + raw)
        out.append(rolling.digest())
    return out


def _prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"conv_id": batch["conv_id"], "prefixes": [
            prefix_hashes([t["role"] for t in x], [t["text"] for t in x]) for x in batch["turns"]]})


def render(turns):
    """The turns as one text; marks inside a turn's text lose their bars."""
    clean = lambda x: F.replace(F.replace(F.coalesce(x, F.lit("")), F.lit(OPEN), F.lit("<im_start>")),
                                F.lit(CLOSE), F.lit("<im_end>"))
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), F.coalesce(clean(t["role"]), F.lit("")), F.lit("\n"), clean(t["text"]),
        F.lit(CLOSE + "\n"))), "")


def format_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``, ``text``.

    ``turns`` has a row per turn.  Of equal conversations the one with the
    smallest id stays.  Repeated rows count once; turns with equal numbers follow
    each other by role and text, turns without a number come first.  Null roles
    and texts are rendered empty.  Rows without a conversation id form one
    conversation.
    """
    staging = Staging(turns.sparkSession, "chat")
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    whole = staging.put(turns.groupBy(F.col(id_col).alias("conv_id"))
                        .agg(F.array_sort(F.collect_set(turn)).alias("turns")), "whole")
    kind = turns.schema[id_col].dataType.simpleString()
    prefixes = staging.put(whole.mapInPandas(_prefixes, f"conv_id {kind}, prefixes array<binary>"), "prefixes")
    full = F.element_at("prefixes", -1)
    longer = (prefixes.select(F.explode(F.slice("prefixes", F.lit(1), F.size("prefixes") - 1)).alias("whole"))
              .distinct())
    kept = (prefixes.groupBy(full.alias("whole")).agg(F.min("conv_id").alias("conv_id"))
            .join(longer, "whole", "left_anti").select(F.col("conv_id").alias("kept")))
    return (whole.join(kept, F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi")
            .select("conv_id", F.size("turns").alias("n_turns"), render(F.col("turns")).alias("text")))
