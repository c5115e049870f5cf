"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Each turn may be kept, given another role or deleted, and empty turns may
be inserted. Dynamic programming over the turns finds the cheapest edits, and among equally
cheap ones those whose letters come first in ASCII order.

The edits up to a turn are a path of linked nodes, so alternatives share what they have in
common. Two paths are compared by their longest common prefix: each node holds a hash of
its whole path and links to ancestors at distances of powers of two, over which a search
jumps to the place where the paths part.

Long conversations are cut into stretches of turns that are worked out side by side: for
each state in which a stretch may begin and end, its cheapest edits. Only these edits, a
few letters per turn, come together for the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.written import stored

#: Turn numbers that one stretch spans.
STRETCH = 1024
WHITE = " \t\n\x0b\f\r"

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after a user or assistant turn, whichever is due.
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: The state after a kept turn, by the first letter of its role; others cannot be kept there.
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Inserts that bring each state to a sound end.
ENDING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BASE, PRIME = 1_000_003, 2**61 - 1


class Trails:
    """Strings that share their beginnings; node 0 is the empty one."""

    def __init__(self) -> None:
        self.letter, self.depth, self.hash = [""], [0], [0]
        #: Ancestors 1, 2, 4, ... letters back, as far as the power of two divides the depth.
        self.back: list[tuple[int, ...]] = [()]

    def add(self, node: int, letter: str) -> int:
        """The node for the string of ``node`` and one more letter."""
        depth, back, step = self.depth[node] + 1, [node], 0
        while depth % (2 << step) == 0:
            back.append(self.back[back[-1]][step])
            step += 1
        self.letter.append(letter)
        self.depth.append(depth)
        self.hash.append((self.hash[node] * BASE + ord(letter)) % PRIME)
        self.back.append(tuple(back))
        return len(self.depth) - 1

    def spell(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.back[node][0]
        return "".join(reversed(letters))

    def _cut(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = next(up for up in reversed(self.back[node]) if self.depth[up] >= depth)
        return node

    def precedes(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``.

        Where hashes say that two beginnings are equal, they must be one and the same
        node. Otherwise the hashes may have collided, and the strings are spelled out.
        """
        depth = min(self.depth[a], self.depth[b])
        x, y = self._cut(a, depth), self._cut(b, depth)
        if self.hash[x] == self.hash[y]:
            sure, before = x == y, self.depth[a] < self.depth[b]
        else:
            while up := next(((u, v) for u, v in zip(self.back[x][::-1], self.back[y][::-1]) if self.hash[u] != self.hash[v]), None):
                x, y = up
            sure, before = self.back[x][0] == self.back[y][0], self.letter[x] < self.letter[y]
        return before if sure else self.spell(a) < self.spell(b)


@lru_cache(maxsize=20_000)
def cheapest_edits(codes: str) -> list[tuple[int, int, int, str]]:
    """(first state, last state, cost, edits) for all ways through a stretch of turns.

    Each turn is a letter: b or d if it must go (blank, duplicate), else the first letter
    of its role, or o for others, in upper case if its text is truncated. Edits are K, R, D and I;
    inserts belong to the turn after them, so none stands at the end.
    """
    ways = []
    for first in DUE:
        trails = Trails()
        best = {first: (0, 0)}

        def offer(states: dict, state: int, cost: int, node: int, letter: str) -> None:
            known = states.get(state)
            if known and known[0] < cost:
                return
            node = trails.add(node, letter)
            if not known or cost < known[0] or trails.precedes(node, known[1]):
                states[state] = cost, node

        for code in codes:
            for state in (NOTHING, SYSTEM, ASSISTANT, USER):
                if state in best:
                    offer(best, DUE[state], best[state][0] + INSERT, best[state][1], "I")
            after: dict[int, tuple[int, int]] = {}
            for state, (cost, node) in best.items():
                offer(after, state, cost + DELETE, node, "D")
                if code not in "bd":
                    stays = cost + TRUNCATED * code.isupper()
                    offer(after, DUE[state], stays + REROLE, node, "R")
                    kept = KEPT.get(code.lower(), {}).get(state)
                    if kept is not None:
                        offer(after, kept, stays, node, "K")
            best = after
        ways += [(first, last, cost, trails.spell(node)) for last, (cost, node) in best.items()]
    return ways


def join_stretches(stretches: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """Least cost of a whole conversation, and the first state and edits of each of its stretches."""
    ahead = [{state: INSERT * len(inserts) for state, inserts in ENDING.items()}]
    for ways in reversed(stretches):
        costs: dict[int, int] = {}
        for first, last, cost, _ in ways:
            costs[first] = min(costs.get(first, cost + ahead[-1][last]), cost + ahead[-1][last])
        ahead.append(costs)
    ahead.reverse()
    state, chosen = NOTHING, []
    for i, ways in enumerate(stretches):
        ending = ENDING if i == len(stretches) - 1 else dict.fromkeys(ENDING, "")
        options = [(edits + ending[last], last) for first, last, cost, edits in ways if first == state and cost + ahead[i + 1][last] == ahead[i][state]]
        edits, last = min(options)
        chosen.append((state, edits))
        state = last
    return ahead[0][NOTHING], chosen


def _stretches(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, stretch, rows, codes, initials) with the turns of each stretch in order.

    Equal rows of one turn are held once, with their number.
    """
    filled = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    equal = filled.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").cast("int").alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    visible = F.rtrim("text", F.lit(WHITE))
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    whole = F.right(visible, F.lit(1)).isin(".", "!", "?")
    again = F.expr("repeat('d', copies - 1)")
    codes = (
        F.when(visible == "", F.expr("repeat('b', copies)"))
        .when(earlier, F.expr("repeat('d', copies)"))
        .otherwise(F.concat(F.when(whole, letter).otherwise(F.upper(letter)), again))
    )
    first = -(1 << 62)
    row = F.struct("turn", "role", "text", "copies", "codes", "initial")
    grouped = (
        equal.withColumn("codes", codes)
        .withColumn("initial", initial)
        .groupBy("conv_id", F.coalesce(F.expr(f"turn div {STRETCH}"), F.lit(first)).alias("stretch"))
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
    )
    return grouped.withColumns(
        {
            "codes": F.expr("array_join(transform(rows, r -> r.codes), '')"),
            "initials": F.expr("array_join(transform(rows, r -> repeat(r.initial, r.copies)), '')"),
        }
    )


def _plans(stretches: DataFrame) -> DataFrame:
    """One report per conversation, with the edits of each stretch in ``parts``."""
    way = "struct<first: int, last: int, cost: long, edits: string>"
    part = "struct<stretch: long, first: int, edits: string>"
    fields = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["first", "last", "cost", "edits"]
        kind = pa.list_(pa.struct(list(zip(names, (pa.int32(), pa.int32(), pa.int64(), pa.string())))))
        for batch in batches:
            ways = [[dict(zip(names, w)) for w in cheapest_edits(codes)] for codes in batch.column("codes").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, kind)], [*batch.schema.names, "ways"])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts_kind = pa.list_(pa.struct([("stretch", pa.int64()), ("first", pa.int32()), ("edits", pa.string())]))
        columns = [f.split()[0] for f in fields.split(", ")]
        for batch in batches:
            found, parts = [], []
            for held in batch.column("held").to_pylist():
                cost, chosen = join_stretches([[tuple(w.values()) for w in s["ways"]] for s in held])
                codes, initials = ("".join(s[c] for s in held) for c in ("codes", "initials"))
                numbered = [s for s in held if s["turns"]]
                gaps = max(s["high"] for s in numbered) - min(s["low"] for s in numbered) + 1 - sum(s["turns"] for s in numbered) if numbered else 0
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                truncated = sum(c.isupper() for c in codes)
                audit = "".join(edits for _, edits in chosen)
                found.append((gaps, codes.count("b"), codes.count("d"), truncated, illegal, cost, audit))
                parts.append([{"stretch": s["stretch"], "first": first, "edits": edits} for s, (first, edits) in zip(held, chosen)])
            made = [pa.array(list(c), pa.string() if name == "audit" else pa.int64()) for name, c in zip(columns, zip(*found))]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *made, pa.array(parts, parts_kind)], ["conv_id", *columns, "parts"])

    numbers = F.expr("array_distinct(transform(filter(rows, r -> r.turn is not null), r -> r.turn))")
    short = stretches.select("conv_id", "stretch", "codes", "initials", numbers.alias("numbers")).select(
        "conv_id", "stretch", "codes", "initials", F.array_min("numbers").alias("low"), F.array_max("numbers").alias("high"), F.size("numbers").alias("turns")
    )
    conv = short.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {conv}, stretch long, codes string, initials string, low long, high long, turns int"
    solved = short.mapInArrow(solve, f"{columns}, ways array<{way}>")
    held = F.struct("stretch", "codes", "initials", "low", "high", "turns", "ways")
    whole = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(held)).alias("held"))
    return whole.mapInArrow(report, f"conv_id {conv}, {fields}, parts array<{part}>")


def _edited(stretches: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that remain or are new, with their place in the stretch and the edit that made them."""

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = {name: batch.column(name)[i].as_py() for name in ("rows", "first", "edits")}
                turns = (row for row in one["rows"] for _ in range(row["copies"]))
                state, out = one["first"], []
                for place, letter in enumerate(one["edits"]):
                    row = {"turn": None, "role": "", "text": ""} if letter == "I" else next(turns)
                    if letter == "D":
                        continue
                    state = KEPT[row["role"][0]][state] if letter == "K" else DUE[state]
                    role = row["role"] if letter == "K" else ROLES[state]
                    out.append((place, row["turn"], role, row["text"], letter))
                if out:
                    same = [batch.column(c).take(pa.array([i] * len(out))) for c in ("conv_id", "stretch")]
                    kinds = (pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string())
                    made = [pa.array(list(column), kind) for column, kind in zip(zip(*out), kinds)]
                    yield pa.RecordBatch.from_arrays([*same, *made], ["conv_id", "stretch", "place", "turn", "role", "text", "edit"])

    conv = stretches.schema["conv_id"].dataType.simpleString()
    parts = plans.select(F.col("conv_id").alias("_conv"), F.explode("parts").alias("part")).select("_conv", "part.*")
    parts = parts.withColumnRenamed("stretch", "_stretch")
    met = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("stretch") == F.col("_stretch"))
    joined = stretches.join(parts, met).select("conv_id", "stretch", "rows", "first", "edits")
    return joined.mapInArrow(edit, f"conv_id {conv}, stretch long, place int, turn long, role string, text string, edit string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``turns`` (conv_id, turn, role, text): a report per conversation, and the repaired turns.

    The report holds gaps in the turn numbers, turns by their first fault (blank, duplicate,
    truncated), neighbours that must not follow each other (illegal), and the cost and
    letters (audit) of the edits. The repaired turns are in order of (stretch, place);
    ``edit`` is K, R or I. A null role or text counts as one space. Null turn numbers come
    first; rows of the same turn are ordered by role and text, and equal rows are
    duplicates. Other columns are left out, and an empty table gives empty results.
    """
    stretches = stored(_stretches(turns), "conversation-stretches")
    plans = stored(_plans(stretches), "conversation-plans")
    return plans.drop("parts"), _edited(stretches, plans)


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with ``repaired_sha256``, the digest of each repaired conversation.

    The digest is that of its turns as ``role:text``, joined by line breaks.
    """
    report, repaired = repair_conversations(turns)
    line = F.struct("stretch", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = repaired.groupBy(F.col("conv_id").alias("_conv")).agg(F.sort_array(F.collect_list(line)).alias("lines"))
    digests = ordered.select("_conv", F.sha2(F.expr("array_join(transform(lines, l -> l.line), '\n')"), 256).alias("digest"))
    joined = report.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    return joined.select(report["*"], F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
