"""Formats conversations of typed parts as training text with a loss mask.

A turn is a list of parts: text, image, audio or document. A visitor flattens them in order:
text stays text, an attachment becomes a numbered placeholder, its reference is recorded and
the tokens it will expand to are counted. The template marks turns; control strings inside
texts are escaped so that no text can open or close a turn, and reading back undoes it.

A conversation comes out in pieces of bounded length, cut between turns, so that one very
long conversation never has to fit into a row or into memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.llm.tables import row_and

OPEN, MIDDLE, CLOSE = "<|turn|>", "<|says|>", "<|end|>"
# Every string that a template or tokenizer may take for control, this template's and common others'.
CONTROL = re.compile(r"(<)(?=\|[^|<>]{1,40}\|>|/?s>|/?SYS>|<SYS>)|(\[)(?=/?INST\]|/?[A-Z_]{3,30}\])")
ESCAPE = "␛"
PIECE_CHARS = 1 << 20
# Rows that a task hands over at a time.
ROWS = 1000

PART = "struct<kind:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = (
    "conv_id long, piece long, formatted string, loss_spans array<struct<start:long,end:long>>, "
    "attachments array<struct<turn:long,kind:string,reference:string,tokens:long>>"
)


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0] + ESCAPE + "-", text.replace(ESCAPE, ESCAPE + "+"))


def unescape(text: str) -> str:
    return text.replace(ESCAPE + "-", "").replace(ESCAPE + "+", ESCAPE)


@dataclass
class Flattener:
    """Visits a turn's parts in order and gathers text, references and token counts.

    Texts that follow one another are escaped as one, so none can begin a control string that
    the next one ends.
    """

    patch: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 600
    attachments: list[tuple[str, str, int]] = field(default_factory=list)

    def flatten(self, parts: list[dict]) -> str:
        runs = groupby(parts, key=lambda part: (part.get("kind") or "text") == "text")
        return "".join(self.visit_texts(run) if texts else "".join(map(self.visit, run)) for texts, run in runs)

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_texts(self, parts: Iterable[dict]) -> str:
        return escape("".join(part.get("text") or "" for part in parts))

    def visit_image(self, part: dict) -> str:
        across, down = (ceil((part.get(side) or self.patch) / self.patch) for side in ("width", "height"))
        return self.attach("image", part, across * down)

    def visit_audio(self, part: dict) -> str:
        return self.attach("audio", part, ceil((part.get("seconds") or 0) * self.tokens_per_second))

    def visit_document(self, part: dict) -> str:
        return self.attach("document", part, (part.get("pages") or 1) * self.tokens_per_page)

    def visit_other(self, part: dict) -> str:
        return self.attach("file", part, 0)

    def attach(self, kind: str, part: dict, tokens: int) -> str:
        self.attachments.append((kind, part.get("reference") or "", tokens))
        return f"<|{kind}|>"


def table(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def format_conversations(turns: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One or more pieces per conversation: `formatted` text, `loss_spans`, `attachments`.

    Reads conv_id, turn, role, text and, if there, `parts` (an array of typed parts, which
    then stand in place of the text unless null). Turns are put in order of turn, role and
    text, nulls first; null roles and texts count as empty and repeated rows are turns of
    their own. Spans [start, end) are code points of the piece and cover the contents of
    `learn_from` turns only. The pieces of a conversation come in order, one after another,
    within one partition. An empty table gives no pieces; other columns are left out.
    """
    parts = F.col("parts") if "parts" in turns.columns else F.lit(None)
    rows = turns.select("conv_id", "turn", "role", "text", parts.cast(f"array<{PART}>").alias("parts"))
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, piece, texts, length, spans, attached = None, 0, [], 0, [], []
        begun, done, size = False, [], 0

        def finished() -> Iterator[pd.DataFrame]:
            nonlocal done, size
            done.append((current, piece, "".join(texts), spans, attached))
            size += length
            if size >= PIECE_CHARS or len(done) >= ROWS:
                yield table(done, ["conv_id", "piece", "formatted", "loss_spans", "attachments"])
                done, size = [], 0

        for batch in batches:
            for conv_id, turn, role, text, own_parts in batch.itertuples(index=False):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if begun and (conv_id != current or length >= PIECE_CHARS):
                    yield from finished()
                    piece = piece + 1 if conv_id == current else 0
                    texts, length, spans, attached = [], 0, [], []
                current, begun = conv_id, True
                flattener = Flattener()
                given = [{"text": text}] if own_parts is None else own_parts
                content = flattener.flatten([p if isinstance(p, dict) else p.asDict() for p in given])
                head = OPEN + escape(role or "") + MIDDLE
                if role in learn_from:
                    spans.append({"start": length + len(head), "end": length + len(head) + len(content)})
                number = None if pd.isna(turn) else int(turn)
                attached.extend({"turn": number, "kind": k, "reference": r, "tokens": n} for k, r, n in flattener.attachments)
                texts.append(head + content + CLOSE)
                length += len(head) + len(content) + len(CLOSE)
        if begun:
            yield from finished()
        if done:
            yield table(done, ["conv_id", "piece", "formatted", "loss_spans", "attachments"])

    return in_order.mapInPandas(write, FORMATTED)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted piece, as they were before."""
    for turn in formatted.split(OPEN)[1:]:
        role, _, content = turn.partition(MIDDLE)
        yield unescape(role), unescape(content.removesuffix(CLOSE))


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """One row per conversation, worked out from its formatted pieces alone.

    n_turns and turns_sha256 come from reading the turns back; loss_chars and loss_sha256
    from the text under the loss mask, without escapes; formatted_chars is the length of the
    formatted text. Takes what `format_conversations` returns, in the order it returns it.
    """
    from hashlib import sha256

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None

        def finished() -> tuple:
            conv_id, n, turns, chars, loss, length = current
            return conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), length

        for batch in batches:
            done = []
            for conv_id, piece, formatted, spans in zip(batch["conv_id"], batch["piece"], batch["formatted"], batch["loss_spans"], strict=True):
                if piece == 0:
                    if current:
                        done.append(finished())
                    current = [None if pd.isna(conv_id) else int(conv_id), 0, sha256(), 0, sha256(), 0]
                for role, text in read_turns(formatted):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                for span in spans:
                    learned = unescape(formatted[span["start"] : span["end"]])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(formatted)
            yield table(done, names)
        if current:
            yield table([finished()], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return pieces.mapInPandas(digest, schema)
