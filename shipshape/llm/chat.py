"""Format chat records of mixed layouts with one template, reversibly.

Records arrive as JSON in many layouts. The sorted paths of a record's fields are
hashed to a fingerprint; each new fingerprint is matched once against declarative
layouts, which say where roles and texts lie, and every record with that fingerprint
is converted the same way into canonical turns.

A turn is written as ``<turn ROLE>text</turn>`` and a line break. Inside roles and
texts a backslash goes before ``\\``, ``<`` and ``>``, so a text can hold any control
string and still be read back exactly. The loss mask covers the assistant's texts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record layout keeps its turns.

    ``turns`` names the list of messages (None: the record itself is one message),
    ``role`` and ``text`` the fields of a message. ``fields`` instead lists
    (role, field) pairs of a record that keeps one field per role; fields of one role
    next to each other are joined by a blank line.
    """

    name: str
    requires: frozenset[str]
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    fields: tuple[tuple[str, str], ...] = ()


#: Known layouts; the first whose required paths a record has is used.
LAYOUTS = (
    Layout("messages", frozenset({"messages[].role"}), "messages"),
    Layout("conversations", frozenset({"conversations[].from"}), "conversations", "from", "value"),
    Layout("instruction", frozenset({"instruction", "output"}),
           fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("prompt", frozenset({"prompt", "response"}),
           fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("prompt-completion", frozenset({"prompt", "completion"}),
           fields=(("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout("turn", frozenset({"role"}), None, "role", "text"),
)

#: Other names of roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, at: str = "") -> set[str]:
    """The nested field paths of a JSON value, such as ``messages[].role``."""
    if isinstance(value, dict):
        return set().union({at} - {""}, *(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union({f"{at}[]"}, *(field_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str]) -> str:
    """The hash of a record's sorted field paths."""
    return xxhash.xxh64_hexdigest("\n".join(sorted(paths)))


def _text(value: object) -> str:
    if value is None:
        return ""
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def turns_of(record: object, layout: Layout) -> list[tuple[str, str]]:
    """The canonical (role, text) turns of a record in ``layout``."""
    if layout.fields:
        turns: list[tuple[str, str]] = []
        for role, name in layout.fields:
            text = _text(record.get(name))
            if turns and turns[-1][0] == role:
                turns[-1] = (role, "\n\n".join(x for x in (turns[-1][1], text) if x))
            elif text or role != "system":
                turns.append((role, text))
        return turns
    messages = [record] if layout.turns is None else record.get(layout.turns)
    messages = [m for m in messages if isinstance(m, dict)] if isinstance(messages, list) else []
    roles = [_text(m.get(layout.role)) for m in messages]
    return [(ROLE_NAMES.get(r, r), _text(m.get(layout.text))) for r, m in zip(roles, messages, strict=True)]


def _mapper(layouts: tuple[Layout, ...]) -> Callable[[str | None], tuple[str, str | None, list[tuple[str, str]]]]:
    chosen: dict[str, Layout | None] = {}

    def convert(text: str | None) -> tuple[str, str | None, list[tuple[str, str]]]:
        try:
            record = json.loads(text) if text is not None else None
        except ValueError:
            record = None
        paths = field_paths(record)
        key = fingerprint(paths)
        if key not in chosen:
            chosen[key] = next((x for x in layouts if isinstance(record, dict) and x.requires <= paths), None)
        layout = chosen[key]
        return key, layout and layout.name, turns_of(record, layout) if layout else []

    return convert


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\([\\<>])", r"\1", text)


#: A written turn: role, escaped text.
_TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>\n", re.DOTALL)


def format_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Convert and format ``records``: conv_id, turn (order within it), record (JSON).

    Returns a row per turn: conv_id, turn, position (in the record), formatted, and
    the loss mask's span in it, loss_start to loss_end (equal when nothing is
    learned), with the record's fingerprint and layout. Records that are null, no JSON
    or in an unknown layout give one row without formatted text, so they stay visible.
    A conversation's formatted text is its rows in order; it may span any number of
    records, and no task needs to hold it whole.
    """
    names = ["conv_id", "turn", "position", "formatted", "loss_start", "loss_end", "fingerprint", "layout"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns_in = _mapper(layouts)
        for batch in batches:
            rows = []
            for conv, turn, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                key, layout, turns = turns_in(text)
                for k, (role, said) in enumerate(turns):
                    head, body = f"<turn {escape(role)}>", escape(said)
                    loss = len(head) + len(body) if role == "assistant" else len(head)
                    rows.append((conv, turn, k, f"{head}{body}</turn>\n", len(head), loss, key, layout))
                if not turns:
                    rows.append((conv, turn, 0, None, 0, 0, key, layout))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return records.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "record").mapInArrow(
        convert, "conv_id long, turn long, position int, formatted string, loss_start long, loss_end long, "
                 "fingerprint string, layout string")


class _Digest:
    """What is read back of one conversation, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str, loss_start: int, loss_end: int) -> None:
        self.chars += len(formatted)
        for found in _TURN.finditer(formatted):
            role, text = unescape(found[1]), unescape(found[2])
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        learned = unescape(formatted[loss_start:loss_end])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode("utf-8", "surrogatepass"))

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_records`` and sum up each conversation.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of every
    turn), loss_chars and loss_sha256 (all text under the loss mask, unescaped) and
    formatted_chars. Conversations stream through in order, so a very long one needs
    no more memory than a short one. Turns with equal numbers are ordered by content.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)],
                               names=names)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Digest | None = None
        for batch in batches:
            done = []
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conv_id != conv:
                    done += [now.row()] if now else []
                    now = _Digest(conv)
                if text is not None:
                    now.read(text, start, end)
            if done:
                yield rows(done)
        if now:
            yield rows([now.row()])

    ordered = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "position", "formatted")
               .select("conv_id", "formatted", "loss_start", "loss_end"))
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
