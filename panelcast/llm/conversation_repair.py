"""Repair of chats: drop blank and repeated turns and let user and assistant take turns again.

The cheapest edits follow from backward cost vectors (see :mod:`role_costs`), which normally need all
later turns. Long conversations are therefore cut into segments that start from a speculative vector
at once. Fix-up passes run them again from the vectors that their successors really hand on, until no
new vector turns up; a run stops where its vector and the former one differ by a constant only. Then
each segment's true end vector and first state are known, and its edits can be traced on their own.

Most conversations lie whole in one sorted partition and are one segment, which needs none of this.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm import role_costs as C
from panelcast.llm.frames import stored

WHITE_SPACE = " \t\n\v\f\r"
SEGMENT_TURNS = 4096
SEGMENT_CHARS = 1 << 22
#: Pairs of initials that may follow each other.
IN_ORDER = {"su", "ua", "au"}
#: One letter per turn: its first fault, or none.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."

Rows = Iterator[dict]


def fault(text: str) -> str:
    """The fault that a turn's own text shows."""
    text = text.rstrip(WHITE_SPACE)
    return BLANK if not text else SOUND if text[-1] in ".!?" else TRUNCATED


def _over_rows(df: DataFrame, work: Callable[[Rows], Rows], schema: T.StructType) -> DataFrame:
    """Apply a function from rows to rows, both dictionaries, to each partition in its order."""
    arrow = [(f.name, f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        target = pa.schema([(name, to_arrow_type(kind)) for name, kind in arrow])
        held, size = [], 0
        for row in work(r for b in batches for r in b.to_pylist()):
            held.append(row)
            size += 1 + len(row.get("texts") or ())
            if size >= SEGMENT_TURNS:
                yield pa.RecordBatch.from_pylist(held, schema=target)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema=target)

    return df.mapInArrow(run, schema)


def _cut(most_turns: int, most_chars: int) -> Callable[[Rows], Rows]:
    """Pack sorted turns into segments, each of one conversation.

    A segment is open if its conversation may have others: it was cut, or it is the first or the last
    one of the partition. Open segments carry a digest of each turn to find copies across segments.
    """
    def work(rows: Rows) -> Rows:
        number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        segment, first, cut = None, True, False

        def closed(last: bool) -> dict:
            segment["open"] = first or cut or last
            if not segment["open"]:
                segment["digests"] = None
            return segment

        for row in rows:
            other = segment is not None and row["conv"] != segment["conv"]
            if segment is None or other or len(segment["texts"]) >= most_turns or chars >= most_chars:
                if segment is not None:
                    cut = cut or not other
                    yield closed(last=False)
                    if other:
                        first = cut = False
                number += 1
                segment = {"conv": row["conv"], "segment": number, "turns": [], "initials": "", "faults": "", "digests": [],
                           "roles": [], "texts": []}
                seen, chars = set(), 0
            role, text = row["role"], row["text"]
            digest = hashlib.md5(f"{row['conv']}\n{len(role)}\n{role}{text}".encode()).digest()
            found = fault(text)
            segment["faults"] += DUPLICATE if found != BLANK and digest in seen else found
            seen.add(digest)
            segment["initials"] += role[:1] if role[:1] in tuple("sua") else "x"
            for name, value in (("turns", row["turn"]), ("digests", digest), ("roles", role), ("texts", text)):
                segment[name].append(value)
            chars += len(text)
        if segment is not None:
            yield closed(last=True)
    return work


def _codes(faults: str, initials: str) -> str:
    return "".join(C.MUST_GO if f in (BLANK, DUPLICATE) else i.upper() if f == TRUNCATED else i
                   for f, i in zip(faults, initials))


def _marked(rows: Rows) -> Rows:
    """Mark turns whose copy stands in an earlier segment."""
    for row in rows:
        earlier = set(row["earlier"] or ())
        faults = "".join(DUPLICATE if d in earlier and f != BLANK else f for f, d in zip(row["faults"], row["digests"]))
        yield {"conv": row["conv"], "segment": row["segment"], "faults": faults, "codes": _codes(faults, row["initials"])}


def _vectors(ends: list[C.Vector]) -> Callable[[Rows], Rows]:
    def work(rows: Rows) -> Rows:
        for row in rows:
            for end, begin in zip(ends, C.begins(row["codes"], ends)):
                yield {"conv": row["conv"], "segment": row["segment"], "end": list(end), "begin": list(begin)}
    return work


def _end_vectors(rows: Rows) -> Rows:
    """Follow each conversation from its last segment to its first and pick the runs that really follow each other."""
    conv, need, done = object(), C.END, None
    for row in rows:
        if row["conv"] != conv:
            conv, need, done = row["conv"], C.END, None
        if row["segment"] != done and tuple(row["end"]) == need:
            yield {"segment": row["segment"], "end": row["end"], "last": done is None}
            need, done = tuple(row["begin"]), row["segment"]


def _exits(rows: Rows) -> Rows:
    """The state in which a segment leaves a conversation, for each state in which it may find it."""
    for row in rows:
        after, states = C.trajectory(row["codes"], tuple(row["end"]))[1:], list(range(4))
        for code, vector in zip(row["codes"], after):
            states = [C.step_on(s, code, vector)[2] for s in states]
        yield {k: row[k] for k in ("conv", "segment", "end", "last", "faults")} | {"exits": states}


def _first_states(rows: Rows) -> Rows:
    conv, state = object(), C.NOTHING
    for row in rows:
        if row["conv"] != conv:
            conv, state = row["conv"], C.NOTHING
        yield {k: row[k] for k in ("segment", "end", "last", "faults")} | {"state": state}
        state = row["exits"][state]


def _traced(rows: Rows) -> Rows:
    """Edit the turns of each segment."""
    for row in rows:
        state, cost, audit, roles, texts = row["state"], 0, [], [], []
        codes = _codes(row["faults"], row["initials"])
        after = C.trajectory(codes, tuple(row["end"]))[1:]
        for code, vector, role, text in zip(codes, after, row["roles"], row["texts"]):
            letters, spent, last = C.step_on(state, code, vector)
            for letter in letters:
                if letter in "IR":
                    state = C.FITTING[state]
                    roles.append(C.ROLE[state])
                elif letter == "K":
                    roles.append(role)
                if letter != "D":
                    texts.append("" if letter == "I" else text)
            state, cost = last, cost + spent
            audit.append(letters)
        while row["last"] and C.END[state]:
            state, cost = C.FITTING[state], cost + C.INSERT_COST
            roles.append(C.ROLE[state])
            texts.append("")
            audit.append("I")
        turns = [t for t in row["turns"] if t is not None]
        illegal = sum(a + b not in IN_ORDER for a, b in zip(row["initials"], row["initials"][1:]))
        yield {"conv": row["conv"], "segment": row["segment"], "first_turn": min(turns, default=None),
               "last_turn": max(turns, default=None), "distinct_turns": len(set(turns)),
               "ends": row["initials"][0] + row["initials"][-1], "illegal": illegal, "cost": cost,
               "audit": "".join(audit), "roles": roles, "texts": texts}\
            | {name: row["faults"].count(f) for name, f in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}


def _reported(rows: Rows) -> Rows:
    """Put the segments of each conversation together; texts only pass through the hash."""
    conv, total = object(), None

    def finished() -> dict:
        low, high, turns = (total.pop(k) for k in ("low", "high", "turns"))
        return total | {"gaps": high - low + 1 - turns if turns else 0, "audit": "".join(total["audit"]),
                        "repaired_sha256": total["hash"].hexdigest()}

    for row in rows:
        if total is None or row["conv"] != conv:
            if total is not None:
                yield finished()
            conv = row["conv"]
            total = {"conv": conv, "low": None, "high": None, "turns": 0, "blank": 0, "duplicate": 0, "truncated": 0,
                     "illegal": 0, "cost": 0, "audit": [], "hash": hashlib.sha256(), "separator": "", "last": None}
        if row["distinct_turns"]:                               # turns rise, so only the first can be the last one again
            total["turns"] += row["distinct_turns"] - (row["first_turn"] == total["high"])
            total["low"] = row["first_turn"] if total["low"] is None else total["low"]
            total["high"] = row["last_turn"]
        if total["last"] and total["last"] + row["ends"][0] not in IN_ORDER:
            total["illegal"] += 1
        total["last"] = row["ends"][1]
        for name in ("blank", "duplicate", "truncated", "illegal", "cost"):
            total[name] += row[name]
        total["audit"].append(row["audit"])
        for role, text in zip(row["roles"], row["texts"]):
            total["hash"].update(f"{total['separator']}{role}:{text}".encode())
            total["separator"] = "\n"
    if total is not None:
        yield finished()


def _schema(conv: T.DataType, fields: str) -> T.StructType:
    kinds = {"long": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "boolean": T.BooleanType(),
             "longs": T.ArrayType(T.LongType()), "ints": T.ArrayType(T.IntegerType()),
             "strings": T.ArrayType(T.StringType()), "binaries": T.ArrayType(T.BinaryType()), "conv": conv}
    return T.StructType([T.StructField(*(name, kinds[kind])) for name, kind in (f.split(":") for f in fields.split())])


def _places(open_segments: DataFrame, conv: T.DataType) -> DataFrame:
    """First state, end vector and faults of every segment whose conversation may have several.

    Only roles' initials, faults and digests take part here, never texts.
    """
    light = open_segments.select("conv", "segment", "initials", "faults", "digests")
    copies = light.select("segment", F.explode(F.array_distinct("digests")).alias("digest"))
    first = copies.groupBy("digest").agg(F.min("segment").alias("first"), F.count("*").alias("n")).filter("n > 1")
    earlier = (copies.join(first, "digest").filter("segment > first").groupBy("segment")
               .agg(F.collect_list("digest").alias("earlier")))
    codes = stored(_over_rows(light.join(earlier, "segment", "left"), _marked,
                              _schema(conv, "conv:conv segment:long faults:string codes:string")))
    run, tried, new = None, set(), {C.END}
    while new:                                                  # ends, as few different vectors exist at all
        more = stored(_over_rows(codes.select("conv", "segment", "codes"), _vectors(sorted(new)),
                                 _schema(conv, "conv:conv segment:long end:ints begin:ints")))
        tried |= new
        new = {tuple(r.begin) for r in more.select("begin").distinct().collect()} - tried
        run = more if run is None else run.unionAll(more)
    ends = _over_rows(run.repartition("conv").sortWithinPartitions("conv", F.desc("segment")), _end_vectors,
                      _schema(conv, "segment:long end:ints last:boolean"))
    exits = _over_rows(codes.join(ends, "segment"), _exits,
                       _schema(conv, "conv:conv segment:long end:ints last:boolean faults:string exits:ints"))
    return _over_rows(exits.repartition("conv").sortWithinPartitions("conv", "segment"), _first_states,
                      _schema(conv, "segment:long end:ints last:boolean faults:string state:int"))


def repaired_segments(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text", most_turns: int = SEGMENT_TURNS, most_chars: int = SEGMENT_CHARS) -> DataFrame:
    """Edit every conversation so that its roles read: a system turn or none, then user and assistant in turn.

    Turns are taken in the order of ``turn``, nulls first, then of role and text. Keeping a turn is
    free, giving it the fitting role costs 3, deleting it 4 and inserting an empty one 3. Blank
    turns and copies of earlier ones must go. Keeping a truncated turn, whose last character is none
    of ``.!?``, costs 3 more. Of equally cheap edits, those whose initials come first in ASCII order are made.

    Returns one row per segment, a stretch of one conversation ``conv``: ``roles`` and ``texts`` after the
    edits, their ``audit`` (D, I, K or R for each) and counts for :func:`repair_report`. ``closed`` tells
    whether it is the whole conversation. Null roles and texts count as one space; turns without a
    conversation id form one conversation. Other columns don't matter.
    """
    conv = turns.schema[conv_id].dataType
    given = turns.select(F.col(f"`{conv_id}`").alias("conv"), F.col(f"`{turn}`").cast("long").alias("turn"),
                         F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"),
                         F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("text"))
    # the partition that a row comes from splits even a turn that is repeated very often
    order = ["conv", "turn", "role"]
    dealt = given.repartitionByRange(*order, F.substring("text", 1, 64), F.spark_partition_id())
    segments = stored(_over_rows(dealt.sortWithinPartitions(*order, "text"), _cut(most_turns, most_chars), _schema(
        conv, "conv:conv segment:long open:boolean turns:longs initials:string faults:string digests:binaries "
              "roles:strings texts:strings")))
    columns = ["conv", "segment", "turns", "initials", "roles", "texts"]
    whole = segments.filter("not open").select(
        *columns, "faults", F.lit(True).alias("last"), F.lit(C.NOTHING).alias("state"), F.array(*[F.lit(c) for c in C.END]).alias("end"))
    parts = segments.filter("open")
    parts = parts.select(*columns).join(stored(_places(parts, conv)), "segment").select(*columns, "faults", "last", "state", "end")
    made = _schema(conv, "conv:conv segment:long first_turn:long last_turn:long distinct_turns:long ends:string illegal:long "
                         "cost:long audit:string roles:strings texts:strings blank:long duplicate:long truncated:long")
    return (_over_rows(whole, _traced, made).withColumn("closed", F.lit(True))
            .unionAll(_over_rows(parts, _traced, made).withColumn("closed", F.lit(False))))


def repaired_turns(turns: DataFrame, **columns) -> DataFrame:
    """The turns of every conversation after its repair: ``conv``, ``place`` (to sort by), ``role``, ``text``."""
    return repaired_segments(turns, **columns).select(
        "conv", "segment", F.posexplode(F.arrays_zip("roles", "texts")).alias("i", "turn")).select(
        "conv", F.struct("segment", "i").alias("place"), F.col("turn.roles").alias("role"), F.col("turn.texts").alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", **columns) -> DataFrame:
    """What was wrong with each conversation, and what its repair costs and gives.

    Returns the id, ``gaps`` (numbers missing between its turns' numbers), ``blank``, ``duplicate`` and
    ``truncated`` turns (each counted by its first fault), ``illegal`` (turns whose role doesn't fit the one
    before), ``cost`` and ``audit`` of the edits, and ``repaired_sha256``, the hash of ``role:text`` of all
    repaired turns, one a line. ``conversations`` may list all ids; those without turns get zeros. See
    :func:`repaired_segments` for the rules.

    Such a hash can only be taken from start to end, so a conversation's repaired text streams through
    one task, which holds one segment at a time.
    """
    segments = repaired_segments(turns, conv_id=conv_id, **columns)
    report = _schema(segments.schema["conv"].dataType, "conv:conv gaps:long blank:long duplicate:long truncated:long "
                     "illegal:long cost:long audit:string repaired_sha256:string")
    parts = segments.filter("not closed").repartition("conv").sortWithinPartitions("conv", "segment")
    found = _over_rows(segments.filter("closed"), _reported, report).unionAll(_over_rows(parts, _reported, report))
    if conversations is None:
        return found.withColumnRenamed("conv", conv_id)
    every = conversations.select(F.col(f"`{conv_id}`").alias("id")).distinct()
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return every.join(found, F.col("id").eqNullSafe(F.col("conv")), "left").select(
        F.col("id").alias(conv_id), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
