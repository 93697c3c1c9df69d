"""Format conversations for training, with a mask of what the model learns.

Texts are assembled by columns, not turn by turn: the lengths of all segments
of a batch give their offsets, these give for each output byte the byte it
comes from, and one gather fills a buffer allocated once.

A turn reads ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.
Control strings inside roles and texts get a backslash after their first
character, one more if they have some already, so reading back is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relink.llm.text import row_slices, text_bytes

OPEN, BREAK, CLOSE = b"<|im_start|>", b"\n", b"<|im_end|>\n"
#: What is escaped in texts: any ``<|name|>``, and the marks of other common templates.
CONTROL = r"([<\[])(\\*)(\|\w+\|>|/?s>|/?INST\])"
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\|\w+\|>|/?s>|/?INST\])", re.ASCII)
_TURNS = "array<struct<role:string,text:string>>"


def escape(texts: pa.Array, name: bool = False) -> pa.Array:
    """Texts without control strings; for a ``name`` also without line breaks."""
    texts = pc.replace_substring_regex(pc.fill_null(texts, ""), CONTROL, r"\1\\\2\3")
    if name:
        texts = pc.replace_substring(pc.replace_substring(texts, "%", "%25"), "\n", "%0A")
    return texts


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """All turns end to end in one buffer, and the offsets of their five
    segments: opening mark, role, line break, text, closing mark."""
    role, role_at = text_bytes(escape(roles, name=True))
    text, text_at = text_bytes(escape(texts))
    marks = np.frombuffer(OPEN + BREAK + CLOSE, np.uint8)
    source = np.concatenate([marks, role, text])
    fixed = lambda mark, at: (np.full(len(roles), at), np.full(len(roles), len(mark)))
    begin, size = (np.stack(x, axis=1).ravel() for x in zip(
        fixed(OPEN, 0), (len(marks) + role_at[:-1], np.diff(role_at)), fixed(BREAK, len(OPEN)),
        (len(marks) + len(role) + text_at[:-1], np.diff(text_at)), fixed(CLOSE, len(OPEN + BREAK)),
    ))
    offsets = np.concatenate(([0], np.cumsum(size)))
    out = pa.allocate_buffer(int(offsets[-1]))
    np.take(source, np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size), out=np.frombuffer(out, np.uint8), mode="clip")
    return out, offsets


def format_chats(rows: DataFrame, key: str, turn: str, role: str, text: str, learned: str = "assistant") -> DataFrame:
    """One row a conversation: its key, ``formatted`` and ``loss_spans``, the
    byte ranges of the texts of role ``learned``.

    Turns go by ``turn``, equal ones by role and text; repeated rows are
    repeated turns.  A null role or text counts as empty.  Rows with a null key
    form a conversation of their own."""
    chats = rows.select(F.col(key).alias("_id"), F.struct(turn, role, text).alias("_turn")).groupBy("_id").agg(
        F.sort_array(F.collect_list("_turn")).alias("_turns")
    ).select("_id", F.col(f"_turns.{role}").alias("_roles"), F.col(f"_turns.{text}").alias("_texts"))
    kind = rows.schema[key].dataType.simpleString()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column("_roles"), batch.column("_texts")
            turns = np.concatenate(([0], np.cumsum(pc.list_value_length(texts).to_numpy(zero_copy_only=False))))
            sizes = text_bytes(texts.flatten())[1]
            for part in row_slices(sizes[turns]):
                first, last = turns[part.start], turns[part.stop]
                role = pc.fill_null(roles.flatten()[first:last], "")
                out, offsets = assemble(role, texts.flatten()[first:last])
                ends = offsets[::5][turns[part.start : part.stop + 1] - first]
                strings = pa.LargeStringArray.from_buffers(part.stop - part.start, pa.py_buffer(ends.astype(np.int64)), out)
                mine = np.flatnonzero(pc.equal(role, learned).to_numpy(zero_copy_only=False))
                of = np.searchsorted(turns[part.start : part.stop + 1] - first, mine, side="right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(offsets[5 * mine + 3] - ends[of]), pa.array(offsets[5 * mine + 4] - ends[of])], ["start", "end"]
                )
                per = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=part.stop - part.start))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id")[part], strings.cast(pa.string()),
                     pa.ListArray.from_arrays(pa.array(per, pa.int32()), spans)], [key, "formatted", "loss_spans"],
                )

    return chats.mapInArrow(formatted, f"`{key}` {kind}, formatted string, loss_spans array<struct<start:bigint,end:bigint>>")


def parse_chat(formatted: str) -> list[dict[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for turn in formatted.split(CLOSE.decode())[:-1]:
        role, text = turn[len(OPEN) :].split("\n", 1)
        role = unescape(role.replace("%0A", "\n").replace("%25", "%"))
        turns.append({"role": role, "text": unescape(text)})
    return turns


def read_chats(chats: DataFrame, key: str) -> DataFrame:
    """Turns and learned texts as the formatted conversations hold them: the
    key, ``turns``, ``learned`` and ``formatted_chars``."""
    kind = chats.schema[key].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, spans in zip(batch.column("formatted"), batch.column("loss_spans")):
                turns.append(parse_chat(text.as_py()))
                raw = text.as_buffer().to_pybytes()
                learned.append([unescape(raw[s["start"] : s["end"]].decode()) for s in spans.as_py()])
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                pa.array(learned, pa.list_(pa.string())), pc.utf8_length(batch.column("formatted")).cast(pa.int64()),
            ], [key, "turns", "learned", "formatted_chars"])

    return chats.select(key, "formatted", "loss_spans").mapInArrow(
        read, f"`{key}` {kind}, turns {_TURNS}, learned array<string>, formatted_chars long"
    )


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return counts and digests of
    what was read, by which the round trip can be checked."""
    read = read_chats(format_chats(rows, "conv_id", "turn", "role", "text"), "conv_id")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
