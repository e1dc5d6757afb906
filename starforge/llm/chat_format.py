"""Conversations as token ids with a loss mask, and back.

Roles and texts are encoded on their own and joined with reserved ids, so no text
can imitate the marks between turns. Control strings that occur in a text are also
escaped, so they are harmless wherever the formatted text is read as a string.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from starforge.llm.tokens import load_tokenizer

#: The marks of this template, in the order of their reserved ids: a turn begins, its text begins, it ends.
MARKS = ("<|turn|>", "<|says|>", "<|end|>")
#: Control strings of this and other chat templates.
CONTROLS = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>",
            "<</SYS>>")
TRAINED_ROLE = "assistant"
_CONTROL = re.compile("|".join(rf"({re.escape(c[0])})(\\*)({re.escape(c[1:])})" for c in CONTROLS))


def _may_hold_control(text: str) -> bool:
    return "<" in text or "[" in text


def escape(text: str) -> str:
    """The text with a backslash after the first sign of every control string.

    Control strings that hold backslashes there already get one more, so
    ``unescape`` restores every text exactly.
    """
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text) if _may_hold_control(text) else text


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    if not _may_hold_control(text):
        return text
    return _CONTROL.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


def _tokenizer(definition: str):
    tokenizer = load_tokenizer(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are then ordinary text
    return tokenizer, tokenizer.get_vocab_size()


def assemble(roles: list[np.ndarray], texts: list[np.ndarray], trained: list[bool],
             first_mark: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, loss mask) of a conversation from its encoded roles and texts.

    The mask is the running sum of +1 where a trained text begins and -1 where it ends.
    """
    marks = [np.array([first_mark + i], np.int32) for i in range(len(MARKS))]
    parts = [p for role, text in zip(roles, texts) for p in (marks[0], role, marks[1], text, marks[2])]
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    change = np.zeros((int(ends[-1]) if len(ends) else 0) + 1, np.int8)
    own = np.array(trained, bool)
    np.add.at(change, ends[2::5][own], 1)
    np.add.at(change, ends[3::5][own], -1)
    return np.concatenate([*parts, np.zeros(0, np.int32)]), np.cumsum(change[:-1], dtype=np.int8).astype(bool)


def format_conversations(turns: DataFrame, definition: str, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """(conv_id, ids, loss_mask) per conversation of ``turns`` (conv_id, turn, role, text).

    ``definition`` is that of a byte-level tokenizer; the marks take the ids after
    its vocabulary. Turns stand by number, those without one last, equal ones by
    role and text. A NULL role or text counts as empty. Repeated rows are turns of
    their own, rows without a conv_id form one conversation, and other columns are
    not read.
    """
    shared = turns.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("ids array<int>, loss_mask array<boolean>")
    def encode(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        tokenizer, first_mark = _tokenizer(shared.value)
        rows = []
        for names, own in zip(roles, texts):
            said = tokenizer.encode_batch_fast([escape(s) for s in (*names, *own)], add_special_tokens=False)
            ids = [np.array(s.ids, np.int32) for s in said]
            rows.append(assemble(ids[:len(names)], ids[len(names):], [n == trained_role for n in names], first_mark))
        return pd.DataFrame(rows, columns=["ids", "loss_mask"])

    told = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn",
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(told)).alias("told"))
    return grouped.select("conv_id", encode("told.role", "told.text").alias("f")).select("conv_id", "f.*")


def read_conversation(ids: np.ndarray, mask: np.ndarray, tokenizer, first_mark: int) -> dict:
    """Roles, texts, trained text and the formatted string of a conversation, from its ids and mask alone."""
    def text_of(part: np.ndarray) -> str:
        return tokenizer.decode(part.tolist(), skip_special_tokens=False) if len(part) else ""

    marks = np.flatnonzero(ids >= first_mark)
    parts = [text_of(ids[a + 1:b]) for a, b in zip(marks, marks[1:])]
    roles, texts = parts[0::3], parts[1::3]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    trained = "".join(unescape(text_of(ids[a:b])) for a, b in zip(edges[::2], edges[1::2]))
    written = "".join(f"{MARKS[0]}{role}{MARKS[1]}{text}{MARKS[2]}" for role, text in zip(roles, texts))
    return {"roles": [unescape(r) for r in roles], "texts": [unescape(t) for t in texts], "trained": trained,
            "formatted": written}


def read_conversations(formatted: DataFrame, definition: str) -> DataFrame:
    """(conv_id, roles, texts, trained, formatted) read back from ``format_conversations``' result."""
    shared = formatted.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("roles array<string>, texts array<string>, trained string, formatted string")
    def decode(ids: pd.Series, masks: pd.Series) -> pd.DataFrame:
        tokenizer, first_mark = _tokenizer(shared.value)
        return pd.DataFrame([read_conversation(i, m, tokenizer, first_mark) for i, m in zip(ids, masks)],
                            columns=["roles", "texts", "trained", "formatted"])

    return formatted.select("conv_id", decode("ids", "loss_mask").alias("r")).select("conv_id", "r.*")


def conversation_digests(turns: DataFrame, definition: str) -> DataFrame:
    """Per conversation, digests of what its formatted token ids and loss mask say when read back."""
    read = read_conversations(format_conversations(turns, definition), definition)
    told = F.array_join(F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("roles").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
