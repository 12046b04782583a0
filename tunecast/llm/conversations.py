"""Repair conversations: drop empty and repeated turns and restore the order of roles with the cheapest edits.

The rows of all conversations are put in order once and cut into pieces of bounded size, wherever
conversations begin or end. What lies before and after a piece reaches it as a few costs, so a very
long conversation is repaired by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.llm import edit_paths as paths
from tunecast.llm.shipping import ship_package
from tunecast.llm.tables import saved

BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"
_SPACES = " \t\n\x0b\x0c\r"
_PIECE_BITS = 17  # a piece has up to 2^17 rows
_ROLES = {"s": paths.SYSTEM, "u": paths.USER, "a": paths.ASSISTANT}
_ROLE_NAMES = {paths.USER: "user", paths.ASSISTANT: "assistant"}
# The roles inserted before a state, by their number.
_INSERTED = {(1, paths.USER): [paths.USER], (1, paths.ASSISTANT): [paths.ASSISTANT],
             (2, paths.USER): [paths.ASSISTANT, paths.USER], (2, paths.ASSISTANT): [paths.USER, paths.ASSISTANT]}


def _turns(df: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Rows as (conv, turn, role, text, key), with null roles and texts as one space; the key stands for role and text."""
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")) for c in (role_col, text_col))
    rows = df.select(F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("key", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))


def _in_order(turns: DataFrame) -> DataFrame:
    """Different rows in order, with their number of copies, kind and piece."""
    said = F.rtrim(F.col("text"), F.lit(_SPACES))
    role = F.lit(paths.START)
    for initial, state in _ROLES.items():
        role = F.when(F.substring("role", 1, 1) == initial, state).otherwise(role)
    facts = turns.select("conv", "turn", "key", role.alias("role"), (said == "").alias("blank"), (~F.substring(said, -1, 1).isin(*".!?")).alias("cut"))
    rows = saved(facts.groupBy("conv", "turn", "key").agg(
        F.count("*").alias("copies"), F.max("role").alias("role"), F.max("blank").alias("blank"), F.max("cut").alias("cut")), "conversation-rows")
    # A text that several turns of a conversation have is new in the first of them; a null turn comes before all others.
    often = rows.groupBy("conv", "key").agg(F.count("*").alias("n"), F.min("turn").alias("least"), F.max(F.col("turn").isNull()).alias("early"))
    often = often.where("n > 1").select(F.col("conv").alias("c"), F.col("key").alias("k"), F.when(~F.col("early"), F.col("least")).alias("first"))
    known = rows.join(often, F.col("conv").eqNullSafe(F.col("c")) & (F.col("key") == F.col("k")), "left")
    repeated = F.col("k").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first"))
    fault = F.when(F.col("blank"), BLANK).when(repeated, DUPLICATE).when(F.col("cut"), CUT)
    placed = known.select("conv", "turn", "key", "copies", "role", fault.alias("fault")).repartitionByRange("conv", "turn", "key").sortWithinPartitions("conv", "turn", "key")
    placed = saved(placed.withColumn("at", F.monotonically_increasing_id()), "conversation-order")
    return placed.withColumn("piece", F.shiftright("at", _PIECE_BITS))


class _Piece:
    """The rows of a piece as arrays, and its parts, each of one conversation."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        conv = rows["conv"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        self.start = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))
        self.stop = np.append(self.start[1:], len(conv))
        self.role = rows["role"].to_numpy()
        self.fault = np.array(rows["fault"].to_pylist(), object)
        kind = np.where(np.isin(self.fault, [BLANK, DUPLICATE]), paths.MUST_GO, np.where(self.fault == CUT, paths.TRUNCATED, paths.FINE))
        self.kinds = self.role * 3 + kind.astype(np.int64)
        self.extra = rows["copies"].to_numpy() - 1


def _by_piece(rows: DataFrame, work: Callable[[_Piece], pa.RecordBatch], schema: str) -> DataFrame:
    """Hand all rows of each piece to a function."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            piece = batch.column("piece").to_numpy()
            cuts = (np.flatnonzero(piece[1:] != piece[:-1]) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(piece)], strict=True):
                if waiting and a < b and waiting[0].column("piece")[0].as_py() != piece[a]:
                    yield work(_Piece(pa.Table.from_batches(waiting)))
                    waiting = []
                if a < b:
                    waiting.append(batch.slice(a, b - a))
        if waiting:
            yield work(_Piece(pa.Table.from_batches(waiting)))

    return rows.repartition("piece").sortWithinPartitions("piece", "at").mapInArrow(run, schema)


def _edges(rows: DataFrame) -> DataFrame:
    """Per piece that begins or ends inside a conversation: the state it enters in, the role before, and the costs after it."""
    conv = rows.schema["conv"].dataType.simpleString()

    def spans(piece: _Piece) -> pa.RecordBatch:
        parts = sorted({0, len(piece.start) - 1})
        first, stop = piece.start[parts], np.repeat(piece.stop, piece.stop - piece.start)
        costs = paths.span_costs(piece.kinds, stop)[first].reshape(-1, 16)
        return pa.RecordBatch.from_arrays(
            [piece.rows["conv"].take(pa.array(first)).combine_chunks(), pa.array([piece.rows["piece"][0].as_py()] * len(parts), pa.int64()),
             pa.array(list(costs), pa.list_(pa.int64())), pa.array(piece.role[piece.stop[parts] - 1], pa.int32())], names=["conv", "piece", "costs", "role"])

    def ends(parts: list[dict]) -> list[dict]:
        after, out = paths.END, []
        for i in range(len(parts) - 1, -1, -1):
            out.append({"piece": parts[i]["piece"], "ends": after.tolist(), "last": i == len(parts) - 1, "before": parts[i - 1]["role"] if i else None})
            after = (np.array(parts[i]["costs"]).reshape(4, 4) + after).min(axis=1)
        return out

    def exits(piece: _Piece) -> pa.RecordBatch:
        info = piece.rows.slice(0, 1).to_pylist()[0]
        found = paths.find_paths(piece.kinds, piece.start, piece.stop, np.array([info["ends"]]), np.array([info["last"]]))
        return pa.RecordBatch.from_arrays(
            [piece.rows["conv"].combine_chunks().slice(0, 1), pa.array([info["piece"]], pa.int64()), pa.array(list(found.exits(found.layer[:1])), pa.list_(pa.int64()))],
            names=["conv", "piece", "exits"])

    def entries(parts: list[dict]) -> list[dict]:
        state, out = paths.START, []
        for part in parts:
            out.append({"piece": part["piece"], "entry": state})
            state = part["exits"][state]
        return out

    def along(parts: DataFrame, follow: Callable[[list[dict]], list[dict]], kind: str) -> DataFrame:
        """Go through the parts of each conversation that has several: one for each 2^17 of its rows."""
        listed = parts.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct(*[c for c in parts.columns if c != "conv"]))).alias("parts")).where(F.size("parts") > 1)
        names = [f.split()[0] for f in kind.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, found = [], []
                for i, group in enumerate(batch.column("parts").to_pylist()):
                    new = follow(group)
                    at += [i] * len(new)
                    found += new
                columns = [pa.array([r[n] for r in found], k) for n, k in zip(names, _arrow_types(kind), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("conv").take(pa.array(at, pa.int32())), *columns], names=["conv", *names])

        return listed.mapInArrow(run, f"conv {conv}, {kind}")

    after = saved(along(_by_piece(rows, spans, f"conv {conv}, piece long, costs array<long>, role int"), ends, "piece long, ends array<long>, last boolean, before int"), "conversation-ends")
    shared = rows.join(after.withColumnRenamed("conv", "c").withColumnRenamed("piece", "p"), (F.col("piece") == F.col("p")) & F.col("conv").eqNullSafe(F.col("c")))
    # A piece can end one conversation and begin another: each of them is worked on alone.
    shared = shared.withColumn("part", F.col("piece") * 2 + (F.col("before").isNull()).cast("int"))
    alone = shared.withColumn("piece", F.col("part"))
    way = along(_by_piece(alone, exits, f"conv {conv}, piece long, exits array<long>"), entries, "piece long, entry long")
    way = way.select((F.shiftright("piece", 1)).alias("piece"), (F.col("piece") % 2 == 0).alias("goes_on"), "entry")
    # What enters a piece concerns its first conversation, what follows it the last.
    first = way.where("goes_on").select("piece", "entry").join(after.where("before is not null").select("piece", "before"), "piece")
    last = after.where(~F.col("last")).select("piece", "ends")
    return saved(first.join(last, "piece", "full"), "conversation-edges")


def _arrow_types(kind: str) -> list[pa.DataType]:
    known = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    return [known[f.split()[1]] for f in kind.split(", ")]


def _edit(piece: _Piece) -> pa.RecordBatch:
    """The edits of a piece in order: one row for each letter of the audits."""
    edge = piece.rows.slice(0, 1).to_pylist()[0]
    parts = len(piece.start)
    ends, closed, entry = np.tile(paths.END, (parts, 1)), np.ones(parts, bool), np.full(parts, paths.START)
    if edge["ends"] is not None:
        ends[-1], closed[-1] = edge["ends"], False
    if edge["entry"] is not None:
        entry[0] = edge["entry"]
    found = paths.find_paths(piece.kinds, piece.start, piece.stop, ends, closed)
    on = found.visited(found.layer[piece.start] * 4 + entry)
    inserts = on & (found.letter.reshape(-1, 4) == paths.INSERT)
    added, state = inserts.sum(axis=1), (on & ~inserts).argmax(axis=1)
    before = np.concatenate(([paths.START], piece.role[:-1]))
    before[piece.start] = -1
    if edge["before"] is not None:
        before[0] = edge["before"]
    fits = ((before == paths.SYSTEM) & (piece.role == paths.USER)) | ((before == paths.USER) & (piece.role == paths.ASSISTANT)) | ((before == paths.ASSISTANT) & (piece.role == paths.USER))
    letter = found.letter[found.layer * 4 + state[found.layer]]
    last = dict(zip((piece.stop - 1).tolist(), found.final.tolist(), strict=True))
    out: dict[str, list] = {name: [] for name in ("row", "step", "edit", "new_role", "fault", "illegal", "cost")}

    def add(row: int, step: int, edit: int, role: str | None, fault: str | None, illegal: bool, cost: int) -> None:
        for values, value in zip(out.values(), (row, step, str(paths.LETTERS[edit]), role, fault, illegal, cost), strict=True):
            values.append(value)

    def insert(row: int, step: int, layer: int) -> int:
        for role in _INSERTED.get((int(added[layer]), int(state[layer])), []):
            add(row, step, paths.INSERT, _ROLE_NAMES[role], None, False, int(paths.COSTS[paths.INSERT]))
            step += 1
        return step

    faults, extra = piece.fault.tolist(), piece.extra.tolist()
    for row, (layer, edit, fault, copies) in enumerate(zip(found.layer.tolist(), letter.tolist(), faults, extra, strict=True)):
        step = insert(row, 0, layer)
        cost = int(paths.COSTS[edit]) + (paths.TRUNCATED_COST if fault == CUT and edit != paths.DELETE else 0)
        role = _ROLE_NAMES[int(paths.FOLLOWING[state[layer]])] if edit == paths.REROLE else None
        add(row, step, edit, role, fault, bool(before[row] >= 0 and not fits[row]), cost)
        for copy in range(copies):
            add(row, step + copy + 1, paths.DELETE, None, BLANK if fault == BLANK else DUPLICATE, True, int(paths.COSTS[paths.DELETE]))
        if row in last and closed[np.searchsorted(piece.stop, row + 1)]:
            insert(row, step + copies + 1, last[row])
    rows = pa.array(out.pop("row"), pa.int64())
    source = {name: piece.rows[name].combine_chunks().take(rows) for name in ("conv", "turn", "key", "at")}
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64()]
    return pa.RecordBatch.from_arrays([*source.values(), *[pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)]], names=[*source, *out])


def repair_conversations(df: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The cheapest edits that repair each conversation, in order, with the role and text that they leave.

    Turns go by their number, null first; turns with the same number by a digest of role and text. A
    row is at fault if its text is blank, its role and text came earlier in the conversation, or its
    text does not end with one of .!? (the first of these counts). Blank and repeated rows are deleted.
    The roles left, by their initials, are one system turn or none, then user and assistant in turn,
    or nothing. Keeping a row costs 0, another role 1, deleting 2, an inserted empty turn 5, and a
    truncated row that stays 5 more; of equally cheap repairs the one whose letters (D, I, K, R) come
    first is taken. Null roles and texts count as one space, a null conversation as one of its own.

    Returns one row per edit: conv, at and step (its place), turn, edit, fault, illegal (the row's role
    could not follow the one before), cost, role and text (null where a row was deleted).
    """
    ship_package(df.sparkSession)
    turns = _turns(df, conv_col, turn_col, role_col, text_col)
    rows = _in_order(turns)
    conv = rows.schema["conv"].dataType.simpleString()
    edits = _by_piece(rows.join(_edges(rows), "piece", "left"), _edit, f"conv {conv}, turn long, key binary, at long, step long, edit string, new_role string, fault string, illegal boolean, cost long")
    stays = F.col("edit").isin("K", "R")
    edits = edits.withColumn("k", F.when(stays, F.col("key")))
    texts = turns.select(F.col("conv").alias("c"), F.col("turn").alias("t"), F.col("key").alias("k"), "role", "text").dropDuplicates(["c", "t", "k"])
    found = edits.join(texts, F.col("conv").eqNullSafe(F.col("c")) & F.col("turn").eqNullSafe(F.col("t")) & (edits.k == texts.k), "left")
    return found.select(
        "conv", "at", "step", F.when(F.col("edit") != "I", F.col("turn")).alias("turn"), "edit", "fault", "illegal", "cost",
        F.coalesce("new_role", "role").alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, cost, the letters of all edits, and a digest of the repaired turns.

    `conversations` (one column) lists all that are wanted; those without edits have zeros, no letters
    and the digest of nothing. Rows of a conversation stream through one task, as its digest goes
    through its turns one by one; only the letters are held.
    """
    schema = edits.select("conv").schema["conv"].dataType.simpleString()
    counts = ("gaps", BLANK, DUPLICATE, CUT, "illegal", "cost")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: dict | None = None
        done: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or row["conv"] != now["conv"]:
                    now = {"conv": row["conv"], "turns": [], "audit": bytearray(), "hash": hashlib.sha256(), "any": False, **dict.fromkeys(counts, 0)}
                    done.append(now)
                if row["fault"]:
                    now[row["fault"]] += 1
                now["illegal"] += row["illegal"]
                now["cost"] += row["cost"]
                now["audit"] += row["edit"].encode()
                if row["turn"] is not None:
                    # Turns rise, so the first, the last and their number tell how many are missing.
                    known = now["turns"]
                    now["turns"] = [known[0], row["turn"], known[2] + (row["turn"] != known[1])] if known else [row["turn"], row["turn"], 1]
                if row["role"] is not None:
                    now["hash"].update((("\n" if now["any"] else "") + f"{row['role']}:{row['text']}").encode())
                    now["any"] = True
            if len(done) > 1:
                yield result(done[:-1])
                done = done[-1:]
        if done:
            yield result(done)

    def result(done: list[dict]) -> pa.RecordBatch:
        for c in done:
            c["gaps"] = c["turns"][1] - c["turns"][0] + 1 - c["turns"][2] if c["turns"] else 0
        columns = [pa.array([c[name] for c in done], pa.int64()) for name in counts]
        texts = [pa.array([c["audit"].decode() for c in done], pa.string()), pa.array([c["hash"].hexdigest() for c in done], pa.string())]
        return pa.RecordBatch.from_arrays([pa.array([c["conv"] for c in done], key), *columns, *texts], names=["conv", *counts, "audit", "repaired_sha256"])

    from pyspark.sql.pandas.types import to_arrow_type

    key = to_arrow_type(edits.schema["conv"].dataType)
    ordered = edits.repartition("conv").sortWithinPartitions("conv", "at", "step")
    found = ordered.mapInArrow(run, f"conv {schema}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string")
    wanted = conversations.select(F.col(conversations.columns[0]).alias("wanted")).distinct()
    joined = wanted.join(found, F.col("wanted").eqNullSafe(F.col("conv")), "left")
    nothing: list[Column] = [F.coalesce(c, F.lit(0)).alias(c) for c in counts]
    return joined.select(F.col("wanted").alias("conv"), *nothing, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
