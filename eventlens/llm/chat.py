"""Conversations as training text, with the parts that a model should learn to say.

An assistant's turn is written ``<s>role\\ntext</s>``, any other turn
``[INST]role\\ntext[/INST]``. If a text itself holds one of these marks, a
backslash goes into the mark, and marks that already have backslashes get one
more, so reading back gives every text exactly. Each batch is put together
column by column: lengths and offsets of all pieces are computed at once, and
headers, texts and ends are scattered into one buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import bounded

MARK = r"([<\[])(\\*)(/?s>|/?INST\])"
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
TURN = re.compile(r"(?:<s>|\[INST\])(.*?)\n(.*?)(?:</s>|\[/INST\])", re.DOTALL)
LEARNT = "assistant"


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _role_text(role: str) -> str:
    """A role on one line, without marks."""
    return re.sub(MARK, r"\1\\\2\3", role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def _scatter(out: np.ndarray, pieces: pa.Array, to: np.ndarray) -> None:
    """Copy the strings of an array to the given offsets of the buffer."""
    _, offsets, data = pieces.buffers()
    ends = np.frombuffer(offsets, np.int32)[pieces.offset:pieces.offset + len(pieces) + 1].astype(np.int64)
    if ends[-1] > ends[0]:
        place = np.repeat(to - ends[:-1], np.diff(ends)) + np.arange(ends[0], ends[-1])
        out[place] = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all turns in a row, each turn's end in them, and its length and header length in code points."""
    coded = pc.fill_null(roles, "").dictionary_encode()
    names, which = coded.dictionary.to_pylist(), coded.indices
    heads = pa.array([("<s>" if r == LEARNT else "[INST]") + _role_text(r) + "\n" for r in names], pa.string()).take(which)
    tails = pa.array(["</s>" if r == LEARNT else "[/INST]" for r in names], pa.string()).take(which)
    texts = pc.replace_substring_regex(pc.fill_null(texts, ""), MARK, r"\1\\\2\3")
    sizes = np.array([pc.binary_length(x).to_numpy() for x in (heads, texts, tails)], np.int64)
    ends = np.cumsum(sizes.sum(0))
    out, start = np.empty(int(ends[-1]), np.uint8), ends - sizes.sum(0)
    for piece, to in zip((heads, texts, tails), (start, start + sizes[0], start + sizes[0] + sizes[1])):
        _scatter(out, piece, to)
    chars = np.array([pc.utf8_length(x).to_numpy() for x in (heads, texts, tails)], np.int64)
    return out, ends, chars.sum(0), chars[:2]


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, part = object(), 0
    for batch in bounded(batches):
        out, ends, chars, (head, text) = assemble(batch["role"], batch["text"])
        ids = batch["conv_id"].to_pylist()
        first = np.array([i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]])
        parts = []
        for i in first.tolist():
            part = part + 1 if ids[i] == last else 0
            last = ids[i]
            parts.append(part)
        until = np.append(first[1:], len(ids))
        formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.append(0, ends[until - 1]).astype(np.int32)), pa.py_buffer(out))
        begin = np.cumsum(chars) - chars
        begin += head - np.repeat(begin[first], until - first)
        learnt = np.array([r == LEARNT for r in batch["role"].to_pylist()])
        spans = pa.StructArray.from_arrays([pa.array(begin[learnt]), pa.array((begin + text)[learnt])], ["start", "end"])
        counts = np.add.reduceat(learnt.astype(np.int32), first)
        loss = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), spans)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"].take(pa.array(first)), pa.array(parts, pa.int64()), formatted, loss], names=["conv_id", "part", "formatted", "loss"]
        )


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, part, formatted, loss): each conversation's text and the spans, in code points, that count for the loss.

    Turns go by number, then role and text; repeated rows are repeated turns,
    null roles and texts are empty, and null conv_ids make one conversation.
    Other columns are ignored. A conversation of many megabytes comes as
    several consecutive parts, cut between turns, so no row grows without
    bound. A conversation's parts follow each other in one partition.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(_format_batches, "conv_id long, part long, formatted string, loss array<struct<start:long,end:long>>")


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    state = None

    def row() -> list:
        conv, turns, turn_hash, loss, loss_hash, chars = state
        return [conv, turns, turn_hash.hexdigest(), loss, loss_hash.hexdigest(), chars]

    for batch in batches:
        done = []
        for conv, part, text, spans in zip(*(batch[c] for c in ("conv_id", "part", "formatted", "loss"))):
            if part.as_py() == 0:
                if state:
                    done.append(row())
                state = [conv.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = text.as_py()
            state[5] += len(text)
            for role, said in TURN.findall(text):
                state[1] += 1
                state[2].update(f"{_read_role(role)}\n{unescape(said)}\n".encode())
            for span in spans.as_py():
                learnt = unescape(text[span["start"]:span["end"]])
                state[3] += len(learnt)
                state[4].update(learnt.encode())
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], DESCRIBED)
    if state:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row()))], DESCRIBED)


DESCRIBED = pa.schema({
    "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64(),
})


def describe(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from ``format_conversations``: turns, text under the loss spans, digests and length."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(_describe_batches, schema)
