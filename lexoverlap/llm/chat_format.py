"""Chat formatting: recover who says what in a plain transcript, and render it as canonical turns.

A transcript's lines are the observations of a hidden Markov model. A line shows a
speaker marker (``User:``, ``### Assistant``, ``[system]``, ``Q:``, a name), or none,
with its length and whether it asks something. The hidden states are a role's first
line and its further lines. Viterbi finds the most likely states of the whole
transcript, so a turn without a marker is still given to the right role, and a line
such as ``Note: ...`` inside a turn does not begin a new one.

The model is counted from labelled lines, on top of prior counts for common markers.
Null and blank transcripts have no turns. Blank lines belong to the turn around them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from lexoverlap.llm.common import slices

ROLES = ("system", "user", "assistant")
STATES = [(role, first) for role in ROLES for first in (True, False)]
MARKERS = {
    "system": "system instruction instructions context",
    "user": "user human customer client question q me prompter",
    "assistant": "assistant ai bot agent answer a model gpt",
}
ROLE_OF = {w: role for role, words in MARKERS.items() for w in words.split()}
NAMES_TOLD_APART = 3
MARKER = re.compile(r"\s*(?:[#*<\[(|]+\s*)?([^\W\d_]{1,20})\s*(?:[*>\])|]+\s*:?|:(?!//)\**)\s*")
HEADING = re.compile(r"\s*#+\s*([^\W\d_]{1,20})\s*:?\s*$")
TURN = "<|im_start|>{}\n{}<|im_end|>\n"
PRIOR = 20.0


def marker_of(line: str) -> tuple[str, int]:
    """The line's speaker word in lower case and the length of its marker, or ``("", 0)``."""
    found = HEADING.match(line) or MARKER.match(line)
    return (found[1].lower(), found.end()) if found else ("", 0)


def observations(lines: list[str]) -> list[str]:
    """What each line shows: its marker, its length class, and whether it ends as a question."""
    names: dict[str, int] = {}
    out = []
    for line in lines:
        word, _ = marker_of(line)
        if word and word not in ROLE_OF:
            word = f"name{min(NAMES_TOLD_APART, names.setdefault(word, len(names)))}"
        out.append(f"{word}|{min(4, len(line).bit_length() // 2)}|{'?' * line.rstrip().endswith('?')}")
    return out


class Model:
    """Log probabilities of states following each other and of what they show."""

    def __init__(self, follows: dict[tuple[int, int], float], shows: dict[tuple[int, str], float]):
        n = len(STATES)
        start = [follows.get((-1, s), 0) + (1.0 if STATES[s][1] else 1e-3) for s in range(n)]
        self.start = [math.log(x / sum(start)) for x in start]
        self.step = []
        for before in range(n):
            row = []
            for after, (role, first) in enumerate(STATES):
                # A further line belongs to the role before; a new turn mostly to another role.
                likely = (role != STATES[before][0] or 0.05) if first else (role == STATES[before][0]) * 2.0
                row.append(follows.get((before, after), 0) + likely + 1e-6)
            self.step.append([math.log(x / sum(row)) for x in row])
        self.marks: list[Counter[str]] = [Counter() for _ in STATES]
        self.forms: list[Counter[str]] = [Counter() for _ in STATES]
        for (state, seen), count in shows.items():
            mark, form = seen.split("|", 1)
            self.marks[state][mark] += count
            self.forms[state][form] += count
        for s, (role, first) in enumerate(STATES):
            for word, meant in ROLE_OF.items():
                self.marks[s][word] += PRIOR / 10 if first and meant == role else 0.01
            self.marks[s][""] += PRIOR / 4 if first else PRIOR
        self.known: dict[str, list[float]] = {}

    def emission(self, seen: str) -> list[float]:
        """The log probability of what a line shows, for each state."""
        if seen not in self.known:
            mark, form = seen.split("|", 1)
            self.known[seen] = [math.log((m[mark] + 0.1) / (m.total() + 1)) + math.log((f[form] + 1) / (f.total() + 10))
                                for m, f in zip(self.marks, self.forms)]
        return self.known[seen]

    def states(self, seen: list[str]) -> list[int]:
        """The most likely states of a transcript, by Viterbi."""
        if not seen:
            return []
        best = [a + b for a, b in zip(self.start, self.emission(seen[0]))]
        back = []
        for now in seen[1:]:
            came = [max(range(len(best)), key=lambda b, s=s: best[b] + self.step[b][s]) for s in range(len(best))]
            best = [best[b] + self.step[b][s] + e for s, (b, e) in enumerate(zip(came, self.emission(now)))]
            back.append(came)
        path = [max(range(len(best)), key=best.__getitem__)]
        for came in reversed(back):
            path.append(came[path[-1]])
        return path[::-1]


def spoken_lines(transcript: str | None) -> list[str]:
    return [line for line in (transcript or "").split("\n") if line.strip()]


def speakers(marks: list[str]) -> set[str]:
    """Which of the words that mark the turns of a transcript name a speaker.

    A role's word does. Another word does if it marks several turns, or if all marked turns, two or
    more, have such words. So ``Warning: ...`` is what someone says.
    """
    marked = Counter(m for m in marks if m)
    by_name = marked.total() > 1 and not ROLE_OF.keys() & marked.keys()
    return {m for m, n in marked.items() if m in ROLE_OF or n > 1 or by_name}


def turns(transcript: str | None, model: Model) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn, without the markers of its speakers."""
    lines = spoken_lines(transcript)
    states = model.states(observations(lines))
    named = speakers([marker_of(line)[0] for k, (line, s) in enumerate(zip(lines, states)) if STATES[s][1] or not k])
    out: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, states):
        role, first = STATES[state]
        if first or not out:
            out.append((role, []))
            word, length = marker_of(line)
            line = line[length:] if word in named else line
        if line.strip():
            out[-1][1].append(line.strip())
    return [(role, "\n".join(said)) for role, said in out]


def learn(labelled: DataFrame) -> Model:
    """A model from ``labelled`` transcripts: ``text``, and ``roles`` with the role of each line that is not blank.

    A role is written with a leading ``+`` on a turn's first line. Roles beyond
    ``ROLES`` and transcripts with another number of roles than lines teach nothing.
    Counts cover all rows and have one row for each kind of line, not for each line.
    """
    number = {f"{'+' * first}{role}": s for s, (role, first) in enumerate(STATES)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[int, int, str]] = Counter()
        for part in slices(batches):
            for text, roles in zip(part["text"], part["roles"]):
                lines, states = spoken_lines(text), [number.get(r) for r in roles or ()]
                if len(lines) == len(states) and None not in states:
                    seen.update(zip([-1, *states], states, observations(lines)))
        before, after, shown = zip(*seen) if seen else ((), (), ())
        yield pa.RecordBatch.from_pydict({
            "before": pa.array(before, pa.int32()), "after": pa.array(after, pa.int32()),
            "shown": pa.array(shown, pa.string()), "n": pa.array(seen.values(), pa.int64())})

    rows = (labelled.select("text", "roles").mapInArrow(run, "before int, after int, shown string, n long")
            .groupBy("before", "after", "shown").agg(F.sum("n").alias("n")).collect())
    follows: Counter[tuple[int, int]] = Counter()
    shows: Counter[tuple[int, str]] = Counter()
    for r in rows:
        follows[r.before, r.after] += r.n
        shows[r.after, r.shown] += r.n
    return Model(follows, shows)


def parse(transcripts: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``transcripts``, and from their ``text``: ``roles``, ``texts`` and ``chat``.

    ``roles`` and ``texts`` have an element for each turn; ``chat`` is the canonical rendering.
    """
    schema = transcripts.select(*keep).schema
    schema = schema.add("roles", ArrayType(StringType())).add("texts", ArrayType(StringType())).add("chat", StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [turns(t.as_py(), model) for t in batch.column("text")]
            strings = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), pa.array([[r for r, _ in f] for f in found], strings),
                 pa.array([[t for _, t in f] for f in found], strings),
                 pa.array(["".join(TURN.format(*turn) for turn in f) for f in found], pa.string())],
                names=[*keep, "roles", "texts", "chat"])

    return transcripts.select(*keep, *([] if "text" in keep else ["text"])).mapInArrow(run, schema)
