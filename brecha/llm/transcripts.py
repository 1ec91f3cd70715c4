"""Recovering the turns of plain-text chat transcripts.

A hidden Markov model reads each line's speaker marker, length and ending. Its states are the
roles, each opening or continuing a turn. Viterbi's best path gives the turns, which are
then rendered in one canonical form.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brecha.llm.common import by_size

ROLES = ("system", "user", "assistant")
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))
MARKER = re.compile(r"^\s*[\[<(*#]*\s*([A-Za-z]{1,12})\s*[\]>)*]*\s*(?::|>)\s*")
TURNS = "transcript_id long, n_lines long, roles array<string>, texts array<string>, rendered string"


def observe(line: str) -> tuple[str, str, str]:
    """A line's features: its speaker marker in lower case (or none), its length class, its ending."""
    marker = MARKER.match(line)
    size = len(line)
    return (marker[1].lower() if marker else "", str(min(9, size.bit_length())),
            line.rstrip()[-1:] if line.rstrip()[-1:] in "?!.:," else "other")


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities: of the first state, of steps between states, and of features by state."""

    start: dict[int, float]
    step: dict[tuple[int, int], float]
    emit: list[dict[tuple[int, str], float]]
    unseen: list[list[float]]

    def path(self, lines: list[str]) -> list[int]:
        """The most likely states of ``lines``; the first line always opens a turn."""
        best, back = {}, []
        for t, line in enumerate(lines):
            seen = observe(line)
            odds = [sum(self.emit[k].get((s, v), self.unseen[k][s]) for k, v in enumerate(seen))
                    for s in range(len(STATES))]
            if not t:
                best = {s: p + odds[s] for s, p in self.start.items()}
                continue
            came = {}
            now = {}
            for s in range(len(STATES)):
                came[s] = max((r for r in best if (r, s) in self.step), key=lambda r: best[r] + self.step[r, s])
                now[s] = best[came[s]] + self.step[came[s], s] + odds[s]
            best = now
            back.append(came)
        if not lines:
            return []
        out = [max(best, key=best.get)]
        for came in reversed(back):
            out.append(came[out[-1]])
        return out[::-1]


def fit_roles(labelled: DataFrame) -> RoleModel:
    """Estimate the model from transcripts with known lines.

    ``labelled`` has ``text`` and ``states``, for each line the position in ``STATES``, or null where
    the speaker is unknown; such lines are left out. Counts are
    summed by Spark; what reaches the driver is one row per state and distinct feature value,
    where rare markers (fewer than five lines) are left out.
    """
    def count(batches):
        for batch in by_size(batches, "text"):
            counts: Counter = Counter()
            for text, states in zip(batch.column("text").to_pylist(), batch.column("states").to_pylist()):
                for k, (line, s) in enumerate(zip((text or "").split("\n"), states or ())):
                    if s is None:
                        continue
                    if (before := states[k - 1] if k else -1) is not None:
                        counts["step", before, str(s)] += 1
                    for name, value in zip(("0", "1", "2"), observe(line)):
                        counts[name, s, value] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in counts], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string()))]
                + [pa.array(counts.values(), pa.int64())], ["kind", "state", "value", "n"])

    rows = (labelled.select("text", "states").mapInArrow(count, "kind string, state long, value string, n long")
            .groupBy("kind", "state", "value").agg(F.sum("n").alias("n"))
            .where("n >= 5 OR kind != '0'").collect())
    return estimate({(r["kind"], r["state"], r["value"]): r["n"] for r in rows})


def estimate(counts: dict[tuple[str, int, str], int]) -> RoleModel:
    """Log probabilities from counts, each with one added for what was never seen."""
    states = range(len(STATES))

    def possible(before: int, after: int) -> bool:  # a turn continues only with its own role
        return STATES[after][1] or before >= 0 and STATES[before][0] == STATES[after][0]

    def log_share(kind: str, state: int, values: list[str]) -> dict[str, float]:
        total = sum(counts.get((kind, state, v), 0) + 1 for v in values)
        return {v: math.log((counts.get((kind, state, v), 0) + 1) / total) for v in values}

    steps = {b: log_share("step", b, [str(s) for s in states if possible(b, s)]) for b in (-1, *states)}
    emit, unseen = [], []
    for kind in "012":
        values = sorted({v for k, _, v in counts if k == kind} | {"\n"})  # a value no line can have
        shares = [log_share(kind, s, values) for s in states]
        emit.append({(s, v): p for s in states for v, p in shares[s].items()})
        unseen.append([shares[s]["\n"] for s in states])
    return RoleModel({int(s): p for s, p in steps[-1].items()},
                     {(b, int(s)): p for b in states for s, p in steps[b].items()}, emit, unseen)


def render(roles: list[str], texts: list[str]) -> str:
    """Canonical form of a conversation. Marks of this form inside a text get a space, so they stay text."""
    return "".join(f"<|im_start|>{role}\n{text.replace('<|im_', '<| im_')}<|im_end|>\n" for role, text in zip(roles, texts))


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """One row per row of ``transcripts`` (transcript_id, text): roles, texts and rendered turns.

    Speaker markers that open a turn are removed. A null or empty text has no turns.
    """
    def parse(batches):
        for batch in by_size(batches, "text"):
            out = []
            for transcript_id, text in zip(batch.column("transcript_id").to_pylist(), batch.column("text").to_pylist()):
                lines, roles, turns = text.split("\n") if text else [], [], []
                for line, s in zip(lines, model.path(lines)):
                    role, opens = STATES[s]
                    if opens:
                        roles.append(role)
                        turns.append([MARKER.sub("", line, count=1)])
                    else:
                        turns[-1].append(line)
                texts = ["\n".join(t) for t in turns]
                out.append((transcript_id, len(lines), roles, texts, render(roles, texts)))
            types = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             ["transcript_id", "n_lines", "roles", "texts", "rendered"])

    return transcripts.select("transcript_id", "text").mapInArrow(parse, TURNS)
