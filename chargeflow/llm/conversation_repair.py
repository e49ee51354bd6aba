"""Repair conversations that lost, repeated or mislabelled turns, at the lowest cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Each turn may be kept, given another role or deleted, and empty turns may be
inserted; every edit has a price. The cheapest repair is a lightest derivation: an item says
that the first turns have been dealt with and which role came last, and each edit derives an
item from another one. Items leave an agenda in order of (cost, audit trail). An edit never
lowers either, so the first complete item to leave it is the cheapest repair.

Most of the work sees one byte for each turn. Texts travel once, next to their conversation's
audit trail, and are never held together, however long the conversation.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.operators.materialize import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WHITE_SPACE = " \t\n\x0b\f\r"

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
NO_TURN = 255
#: Roles by initial; a turn's code is its role's place here, times four, plus its fault.
ROLES = ("system", "user", "assistant", "")
SYSTEM, USER, ASSISTANT, OTHER = range(4)

#: What came last: nothing, the system turn, a user turn, an assistant turn. Which role may follow, and where it leads.
START, AFTER_SYSTEM, AFTER_USER, COMPLETE = range(4)
FOLLOWS = {START: {SYSTEM: AFTER_SYSTEM, USER: AFTER_USER}, AFTER_SYSTEM: {USER: AFTER_USER}, AFTER_USER: {ASSISTANT: COMPLETE}, COMPLETE: {USER: AFTER_USER}}
LEGAL_PAIRS = [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER]
#: A deletion and an insertion bring any state to where any other could go on.
MOST_APART = INSERT_COST + DELETE_COST
#: Turns on the agenda at a time.
STRETCH = 128

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

Weights = dict[int, tuple[int, str]]


def derive(codes: bytes, seeds: Weights, last: bool) -> Weights:
    """The least (cost, audit) with which each state follows the turns ``codes``.

    ``seeds`` has the states before them. With ``last``, only the best complete one is wanted.
    """
    agenda = [(cost, audit, 0, state) for state, (cost, audit) in seeds.items()]
    heapq.heapify(agenda)
    finished, found, limit = set(), {}, None
    while agenda:
        cost, audit, place, state = heapq.heappop(agenda)
        if (place, state) in finished:
            continue
        if limit is not None and cost > limit:
            break
        finished.add((place, state))
        ways = FOLLOWS[state]
        if place == len(codes):
            found[state] = (cost, audit)
            if last and state in (START, COMPLETE):
                return {state: (cost, audit)}
            if limit is None:
                limit = None if last else cost + MOST_APART
        else:
            role, fault = divmod(codes[place], 4)
            heapq.heappush(agenda, (cost + DELETE_COST, audit + DELETE, place + 1, state))
            if fault not in (BLANK, DUPLICATE):
                price = cost + TRUNCATED_COST * (fault == TRUNCATED)
                if role in ways:
                    heapq.heappush(agenda, (price, audit + KEEP, place + 1, ways[role]))
                for other in (USER, ASSISTANT):
                    if other in ways and other != role:
                        heapq.heappush(agenda, (price + REROLE_COST, audit + REROLE, place + 1, ways[other]))
        for other in (USER, ASSISTANT):
            if other in ways:
                heapq.heappush(agenda, (cost + INSERT_COST, audit + INSERT, place, ways[other]))
    return found


def cheapest_repair(codes: bytes) -> tuple[int, str]:
    """Cost and audit trail (one letter for each edit) of the cheapest repair; of equally cheap ones the first in ASCII order."""
    if len(codes) <= STRETCH:
        return _short_repair(codes)
    settled, open_ends = [], {START: (0, "")}
    for place in range(0, len(codes), STRETCH):
        open_ends = derive(codes[place : place + STRETCH], open_ends, place + STRETCH >= len(codes))
        # What all open ends agree on is decided.
        agreed = os.path.commonprefix([audit for _, audit in open_ends.values()])
        settled.append(agreed)
        open_ends = {state: (cost, audit[len(agreed) :]) for state, (cost, audit) in open_ends.items()}
    (cost, audit), = open_ends.values()
    return cost, "".join(settled) + audit


@lru_cache(100_000)
def _short_repair(codes: bytes) -> tuple[int, str]:
    return next(iter(derive(codes, {START: (0, "")}, True).values()))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, object, pa.RecordBatch]]:
    """Stretches of rows with one ``conv_id``, and whether each begins a new conversation."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        ids = batch["conv_id"]
        numbers, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        borders = np.flatnonzero((numbers[1:] != numbers[:-1]) | (missing[1:] != missing[:-1])) + 1
        for a, b in zip([0, *borders.tolist()], [*borders.tolist(), len(batch)]):
            own = (ids[a].as_py(),)
            yield own != last, own[0], batch.slice(a, b - a)
            last = own


def _report(codes: np.ndarray, turns: np.ndarray) -> tuple:
    """The columns of ``REPORT`` for one conversation; ``turns`` are its known turn numbers in order."""
    gaps = int(turns[-1] - turns[0]) - np.count_nonzero(np.diff(turns)) if len(turns) else 0
    faults = np.bincount(codes % 4, minlength=4)
    role = codes // 4
    pairs = role[:-1] * 4 + role[1:]
    illegal = np.count_nonzero(~np.isin(pairs, LEGAL_PAIRS))
    return gaps, *faults[1:].tolist(), int(illegal), *cheapest_repair(codes.tobytes())


def _find_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, reports, codes, turns = [], [], [], []

    def close() -> None:
        if ids:
            reports.append(_report(np.concatenate(codes), np.concatenate(turns)))
            codes.clear(), turns.clear()

    def emit() -> pa.RecordBatch:
        columns = [pa.array(ids[: len(reports)], pa.int64())]
        kinds = [pa.int64()] * 6 + [pa.string()]
        columns += [pa.array(c, k) for c, k in zip(zip(*reports), kinds)] if reports else [pa.array([], k) for k in kinds]
        done = pa.RecordBatch.from_arrays(columns, ["conv_id", *(c.split()[0] for c in REPORT.split(", "))])
        del ids[: len(reports)]
        reports.clear()
        return done

    for new, conversation, rows in _groups(batches):
        if new:
            close()
            if len(reports) >= 5000:
                yield emit()
            ids.append(conversation)
        code = rows["code"].to_numpy()
        real = code != NO_TURN
        codes.append(code[real].astype(np.uint8))
        turns.append(rows["turn"].filter(pa.array(real)).drop_null().to_numpy())
    close()
    yield emit()


def _repaired_turns(audit: Iterator[str], state: int, rows: pa.RecordBatch | None) -> Iterator[tuple[int, str, str, str]]:
    """Apply the edits that the turns in ``rows`` need; without rows, the insertions that are left.

    Yields (state after it, edit, role, text) for each turn that stays or is new.
    """
    waiting = [(r or "", t or "") for r, t, real in zip(rows["role"].to_pylist(), rows["text"].to_pylist(), rows["real"].to_pylist()) if real] if rows is not None else []
    at = 0
    while rows is None or at < len(waiting):
        edit = next(audit, None)
        if edit is None:
            return
        own, text = ("", "") if edit == INSERT else waiting[at]
        at += edit != INSERT
        if edit == DELETE:
            continue
        if edit == KEEP:
            role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[own[0]]
        else:
            role = USER if USER in FOLLOWS[state] else ASSISTANT
            own = ROLES[role]
        state = FOLLOWS[state][role]
        yield state, edit, own, text


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple[str, str, str]] | None]]:
    """(conversation, its next repaired turns), and (conversation, None) where it ends."""
    current, audit, state = None, iter(""), START
    for new, conversation, rows in _groups(batches):
        if new:
            if current is not None:
                yield current[0], [x[1:] for x in _repaired_turns(audit, state, None)]
                yield current[0], None
            # A conversation's audit trail sorts before its turns.
            current, audit, state = (conversation,), iter(rows["text"][0].as_py()), START
            rows = rows.slice(1)
        done = list(_repaired_turns(audit, state, rows))
        state = done[-1][0] if done else state
        yield conversation, [x[1:] for x in done]
    if current is not None:
        yield current[0], [x[1:] for x in _repaired_turns(audit, state, None)]
        yield current[0], None


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, found, digest, empty = [], [], hashlib.sha256(), True
    for conversation, turns in _streamed(batches):
        if turns is None:
            ids.append(conversation)
            found.append(digest.hexdigest())
            digest, empty = hashlib.sha256(), True
        elif turns:
            digest.update(("" if empty else "\n").encode() + "\n".join(f"{role}:{text}" for _, role, text in turns).encode())
            empty = False
        if len(ids) >= 5000:
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["conv_id", "repaired_sha256"])
            ids, found = [], []
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["conv_id", "repaired_sha256"])


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = 0
    for conversation, turns in _streamed(batches):
        if turns is None:
            place = 0
        elif turns:
            edit, role, text = zip(*turns)
            numbers = pa.array(range(place, place + len(turns)), pa.int64())
            place += len(turns)
            yield pa.RecordBatch.from_arrays(
                [pa.array([conversation] * len(turns), pa.int64()), numbers, pa.array(role, pa.string()), pa.array(text, pa.string()), pa.array(edit, pa.string())],
                ["conv_id", "turn", "role", "text", "edit"],
            )


#: Turns with one number are ordered by role and text.
_ORDER = ["turn", "role", "head", "digest"]


def _ordered_turns(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    ).select("*", F.substring("text", 1, 64).alias("head"), F.unhex(F.sha2("text", 256)).alias("digest"), (F.col("role").isNotNull() | F.col("text").isNotNull()).alias("real"))


def find_repairs(rows: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``rows``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are taken in order of ``turn``, nulls first, and turns of one number in order of role and
    text. A turn's first fault counts: ``blank`` (no text but white space; a null text is
    empty), ``duplicate`` (role and text as in an earlier turn of the conversation) or
    ``truncated`` (no full stop, exclamation or question mark at the end).

    Returns a row for each ``conv_id``, a null one included, with the numbers of faults,
    ``gaps`` (turn numbers missing between the first and the last), ``illegal`` (neighbours whose
    roles may not follow each other), ``cost`` and ``audit``: K keeps a turn, R gives it another
    role, D deletes it, I inserts an empty one. Rows without role and text are no turns, they
    only name their conversation; one without turns has an empty audit trail.
    """
    turns = _ordered_turns(rows)
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy(*_ORDER)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    fault = F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(F.col("open_end"), TRUNCATED).otherwise(SOUND)
    marked = turns.select("conv_id", "turn", "role", "head", "digest", "real", (trimmed == "").alias("blank"), (~F.substring(trimmed, -1, 1).isin(*".!?")).alias("open_end"))
    coded = marked.withColumn("copy", F.row_number().over(earlier)).withColumn("code", F.when(F.col("real"), role * 4 + fault).otherwise(NO_TURN))
    ordered = coded.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER, "copy")
    return ordered.select("conv_id", "turn", "code").mapInArrow(_find_repairs, f"conv_id long, {REPORT}")


def _beside_texts(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """Each conversation's audit trail, then its turns, in one partition and in order."""
    turns = _ordered_turns(rows).withColumn("is_turn", F.lit(True))
    trails = repairs.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    both = turns.unionByName(trails, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_ORDER).select("conv_id", "role", "text", "real")


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and the ``edit`` that gave the turn.

    ``repairs`` is what :func:`find_repairs` returned for ``rows``.
    """
    return _beside_texts(rows, repairs).mapInArrow(_turns, "conv_id long, turn long, role string, text string, edit string")


def repair_report(rows: DataFrame) -> DataFrame:
    """:func:`find_repairs`, with the SHA-256 of each repaired conversation as lines ``role:text``."""
    repairs = materialize(find_repairs(rows))
    digests = _beside_texts(rows, repairs).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    same = repairs["conv_id"].eqNullSafe(digests["conv_id"])
    return repairs.join(digests, same).select(repairs["*"], "repaired_sha256")
