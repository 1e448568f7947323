r"""Chat transcripts in a marked-up text format that provably reads back as the same turns.

A formatted conversation follows this grammar, in which ``role`` and ``text`` hold
no control string (``<|im_start|>`` or ``<|im_end|>``) and ``role`` no line feed::

    conversation = { "<|im_start|>" role "\n" text "<|im_end|>" "\n" }

Instead of guessing which texts are dangerous, every turn is written down as it
is and read again by a parser of this grammar.  If anything but the very same
turn comes back, its content is escaped and read once more.  An escaped control
string has a backslash more after ``<|``, which the parser takes away.  A turn
ends where the next begins, so turns that read back alone read back in a row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.batches import keep_batches_small

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<\|(\\*)(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<\|\\(\\*)(im_start|im_end)\|>")
_ROLE_ESCAPE = re.compile(r"\\([\\n])")


class GrammarError(ValueError):
    """A text that no sequence of turns is written as."""


def escape(text: str) -> str:
    """Add a backslash to every control string, and to those that have some already."""
    return _CONTROL.sub(r"<|\\\1\2|>", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"<|\1\2|>", text)


def escape_role(role: str) -> str:
    """A role on one line, without control strings."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """Undo :func:`escape_role`."""
    return _ROLE_ESCAPE.sub(lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


class TurnReader:
    """Parser of formatted conversations that arrive in pieces."""

    def __init__(self):
        self.rest = ""

    def feed(self, piece: str) -> list[tuple[str, str]]:
        """Turns (role, text) that are complete with this piece; an unfinished one waits for the next."""
        data, at, turns = self.rest + piece, 0, []
        while at < len(data):
            if not data.startswith(START, at) and not START.startswith(data[at:]):
                raise GrammarError("a turn must begin here")
            line = data.find("\n", at)
            end = data.find(END, line) if line >= 0 else -1
            if end < 0 or end + len(END) == len(data):
                break
            role, text = data[at + len(START):line], data[line + 1:end]
            if START in text or START in role or END in role or data[end + len(END)] != "\n":
                raise GrammarError("a control string stands in the middle of a turn")
            turns.append((unescape_role(role), unescape(text)))
            at = end + len(END) + 1
        self.rest = data[at:]
        return turns


def reads_back(formatted: str, role: str, text: str) -> bool:
    """Whether a formatted text is read as this one turn and nothing else."""
    reader = TurnReader()
    try:
        return reader.feed(formatted) == [(role, text)] and not reader.rest
    except GrammarError:
        return False


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text begins and ends in it (code points)."""
    for shown_role, shown in ((role, text), (role, escape(text)), (escape_role(role), escape(text))):
        head = f"{START}{shown_role}\n"
        formatted = f"{head}{shown}{END}\n"
        if reads_back(formatted, role, text):
            return formatted, len(head), len(head) + len(shown)
    raise GrammarError(f"a turn of {role!r} can't be written")


def _format(trained: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
        made = [format_turn(r, t) for r, t in zip(roles, texts)]
        spans = [(a, b) if r == trained else (None, None) for r, (_, a, b) in zip(roles, made)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array([f for f, _, _ in made], pa.string()),
             pa.array([a for a, _ in spans], pa.int64()), pa.array([b for _, b in spans], pa.int64())],
            ["conv_id", "turn", "formatted", "loss_start", "loss_end"])


def format_turns(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """Each turn in the chat format; those of a conversation, in order, make up its formatted text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are
    ignored, and a null role or text counts as empty.  Returns ``conv_id``,
    ``turn``, ``formatted``, and the loss mask: ``loss_start`` and ``loss_end``
    (code points, end excluded) mark the text of turns whose role is ``trained``,
    and are null for others.
    """
    keep_batches_small(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.mapInArrow(lambda batches: _format(trained, batches),
                           "conv_id long, turn long, formatted string, loss_start long, loss_end long")


class _Digest:
    """What is read back from one conversation so far."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.reader = conv_id, TurnReader()
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text in self.reader.feed(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        if start is not None:
            masked = unescape(formatted[start:end])
            self.loss.update(masked.encode())
            self.loss_chars += len(masked)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        if self.reader.rest:
            raise GrammarError(f"conversation {self.conv_id} ends within a turn")
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars)


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if digest is None or digest.conv_id != conv_id:
                done += [digest.row()] if digest else []
                digest = _Digest(conv_id)
            digest.add(*turn)
        yield pa.RecordBatch.from_pylist([dict(zip(_DIGEST.names, row)) for row in done], _DIGEST)
    if digest:
        yield pa.RecordBatch.from_pylist([dict(zip(_DIGEST.names, digest.row()))], _DIGEST)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its formatted text says when it is read again.

    ``formatted`` comes from :func:`format_turns`.  Turns are taken in the order
    of ``turn``, null first, equal ones by their formatted text; repeated rows are
    turns of their own.  Turns pass one at a time, so a long conversation takes no
    more memory than a short one.  Returns ``conv_id``, ``n_turns``,
    ``turns_sha256`` (role, line feed, text, line feed of each turn),
    ``loss_chars`` and ``loss_sha256`` (the text under the loss mask) and
    ``formatted_chars``.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted", "loss_start")
    return ordered.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")
