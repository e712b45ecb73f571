"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or has user and assistant in turns, each user first,
after at most one system message. ``repair`` finds the cheapest edits that get
there: keep a turn, give it another role, delete it, or insert an empty one.

The search is a depth-first branch and bound over the turns. A prefix of edits is
dropped if its cost and the least that the remaining turns can cost exceed the best
whole repair known, or if another prefix came to the same place cheaper. It stops
when no prefix is left, which proves the best repair.

Only a hash of each text takes part in the search, so a long conversation costs its
task some bytes a turn. The texts are joined to the turns that are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3
# What follows a role in a sound conversation; "" is the beginning.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
# The search settles the best ways to this many turns before it goes on.
STRETCH = 16

NOT_BLANK = r"[^\x20\x09-\x0D]"
ENDS_WELL = r"[.!?][\x20\x09-\x0D]*\z"


def _edits(turn: str, last: str) -> Iterator[tuple[str, int, str]]:
    """Edits of one turn after role ``last``: the edit, its cost and the role that is then last."""
    kind, extra = turn.lower(), CUT_OFF_COST if turn.isupper() else 0
    yield DELETE, COST[DELETE], last
    if kind == "-":
        return
    yield REROLE, COST[REROLE] + extra, NEXT[last]
    if kind == NEXT[last] or (kind == "s" and last == ""):
        yield KEEP, COST[KEEP] + extra, kind


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of a repair and its edits as letters; among equally cheap ones the first in ASCII order.

    ``turns`` has a letter for every turn: the role's initial, in upper case if
    the text is cut off, or ``-`` if the turn must go. Other letters are other roles.
    """
    n = len(turns)
    least = [0] * (n + 1)
    for k in range(n - 1, -1, -1):
        least[k] = least[k + 1] + (COST[DELETE] if turns[k] == "-" else CUT_OFF_COST if turns[k].isupper() else 0)
    best = (COST[DELETE] * n, DELETE * n)
    # The best prefix up to the current stretch for each role that it can end with.
    settled = {"": (0, "")}
    for start in range(0, n + 1, STRETCH):
        end = min(start + STRETCH, n)

        def written(prefix: tuple, settled: dict = settled) -> str:
            return settled[prefix[1]][1] + prefix[2]

        # Cost, role after the last stretch and edits since then, for each place reached.
        reached = {(start, last): (cost, last, "") for last, (cost, _) in settled.items()}
        stack = list(reached.items())
        while stack:
            (k, last), prefix = stack.pop()
            if prefix[0] + least[k] > best[0] or reached[k, last] is not prefix:
                continue
            if k == n and last in COMPLETE:
                best = min(best, (prefix[0], written(prefix)))
            steps = [(COST[INSERT], INSERT, (k, NEXT[last]))]
            if k < end:
                steps += [(price, edit, (k + 1, role)) for edit, price, role in _edits(turns[k], last)]
            # The cheapest step is taken first, so it goes on the stack last.
            for price, edit, place in sorted(steps, reverse=True):
                new, known = (prefix[0] + price, prefix[1], prefix[2] + edit), reached.get(place)
                if known is None or new[0] < known[0] or (new[0] == known[0] and written(new) < written(known)):
                    reached[place] = new
                    stack.append((place, new))
        settled = {last: (prefix[0], written(prefix)) for (k, last), prefix in reached.items() if k == end}
        # A sound beginning and nothing else is a repair too.
        rest = n - end
        sound = [(cost + COST[DELETE] * rest, done + DELETE * rest) for last, (cost, done) in settled.items() if last in COMPLETE]
        best = min(best, *sound) if sound else best
        if end == n:
            break
    return best


def _repaired(turns: str, audit: str) -> Iterator[tuple[str, int | None, str | None]]:
    """Edit, number of the turn (None for a new one) and new role (None: as it was) of all turns but the deleted."""
    k, last = 0, ""
    for edit in audit:
        if edit in (REROLE, INSERT):
            last = NEXT[last]
        elif edit == KEEP:
            last = turns[k].lower()
        if edit != DELETE:
            yield edit, None if edit == INSERT else k, None if edit == KEEP else ROLES[last]
        k += edit != INSERT


class _Conversation:
    """The turns of one conversation in order, as they come in."""

    def __init__(self, key):
        self.key, self.codes, self.texts, self.roles, self.seen = key, [], [], [], set()
        self.blank = self.duplicate = self.cut_off = self.illegal = self.distinct = 0
        self.first = self.latest = None

    def add(self, turn: int | None, role: str, text: bytes, blank: bool, cut_off: bool) -> None:
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if self.roles:
            self.illegal += self.roles[-1][:1] + role[:1] not in ("su", "ua", "au")
        repeated = (role, text) in self.seen
        self.seen.add((role, text))
        self.blank += blank
        self.duplicate += repeated and not blank
        self.cut_off += cut_off and not (blank or repeated)
        self.codes.append("-" if blank or repeated else initial.upper() if cut_off else initial)
        self.roles.append(role)
        self.texts.append(text)
        if turn is not None and turn != self.latest:
            self.first, self.latest, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1

    def result(self) -> tuple:
        codes = "".join(self.codes)
        cost, audit = cheapest_edits(codes)
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        turns = [
            {"edit": edit, "role": role or self.roles[k], "text_key": None if k is None else self.texts[k]}
            for edit, k, role in _repaired(codes, audit)
        ]
        return self.key, gaps, self.blank, self.duplicate, self.cut_off, self.illegal, cost, audit, turns


TURNS = "array<struct<edit: string, role: string, text_key: binary>>"
MEASURES = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and the edits that mend it, and the turns of the mended conversations.

    The first table has one row per conversation: ``conversation``, ``gaps``
    (numbers missing between the least and greatest turn), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns, each turn counted for its
    first fault, ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and ``audit``, the
    edits' initials. The second has ``conversation``, ``place``, ``role``,
    ``text`` and ``edit`` of every turn after the repair. Other columns are not kept.

    Turns are taken in order of their number, nulls first, and equal ones in
    order of role and a hash of the text. A null role or text is empty. Rows
    with a null conversation form one.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.col(f"`{turn}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role}`").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
    ).withColumn("text_key", F.unhex(F.md5("text")))
    judged = rows.select(
        "conversation",
        "turn",
        "role",
        "text_key",
        (~F.col("text").rlike(NOT_BLANK)).alias("blank"),
        (~F.col("text").rlike(ENDS_WELL)).alias("cut_off"),
    )
    kind = rows.schema["conversation"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key_type = None, None
        for batch in batches:
            key_type, done = batch.schema.field("conversation").type, []
            for key, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or key != current.key:
                    done += [current.result()] if current else []
                    current = _Conversation(key)
                current.add(*values)
            if done:
                yield _batch(done, key_type)
        if current:
            yield _batch([current.result()], key_type)

    ordered = judged.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text_key")
    found = stored(ordered.mapInArrow(search, f"conversation {kind}, {MEASURES}, turns {TURNS}"), "repairs")

    kept = found.select("conversation", F.posexplode("turns").alias("place", "turn")).select("conversation", "place", "turn.*")
    # Equal texts of a conversation have one key, so any of them will do.
    texts = rows.groupBy("conversation", "text_key").agg(F.first("text").alias("text"))
    texts = texts.select(F.col("conversation").alias("owner"), F.col("text_key").alias("key"), "text")
    same = F.col("conversation").eqNullSafe(F.col("owner")) & (F.col("text_key") == F.col("key"))
    mended = kept.join(texts, same, "left")
    return found.drop("turns"), mended.select("conversation", "place", "role", F.coalesce("text", F.lit("")).alias("text"), "edit")


def _batch(results: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    turn = pa.struct([("edit", pa.string()), ("role", pa.string()), ("text_key", pa.binary())])
    types = [key_type, *[pa.int64()] * 6, pa.string(), pa.list_(turn)]
    names = ["conversation", *(m.split()[0] for m in MEASURES.split(", ")), "turns"]
    columns = zip(*results, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def content_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines, from the turns that ``repair`` returns.

    The hash of a whole conversation can't be put together from parts, so one
    task reads its turns in order; it holds one batch at a time.
    """
    lines = turns.select("conversation", "place", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    lines = lines.repartition("conversation").sortWithinPartitions("conversation", "place")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, names = None, None, ["conversation", "content_sha256"]
        for batch in batches:
            done, key_type = [], batch.schema.field("conversation").type
            for key, line in zip(batch.column("conversation").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if running is not None and key == current:
                    running.update(b"\n" + line)
                    continue
                done += [] if running is None else [(current, running.hexdigest())]
                current, running = key, hashlib.sha256(line)
            if done:
                keys, sums = zip(*done, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(sums)], names)
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], key_type), pa.array([running.hexdigest()])], names)

    kind = turns.schema["conversation"].dataType.simpleString()
    return lines.mapInArrow(digest, f"conversation {kind}, content_sha256 string")
