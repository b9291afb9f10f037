"""Conversation structure repair: the cheapest edits that make turns alternate again.

A conversation's rows become a signature, one letter a row for its role and fault. What
it costs to repair the rest of a signature depends only on that rest and on the turn that
is due, so equal endings share their answers: signatures are sorted by their last letters
first, and each ending is a node of an automaton that is built and solved once for all
conversations that end so. Texts never enter it.
"""

import hashlib
from dataclasses import dataclass
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge import session

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
WHITE = " \t\n\x0b\x0c\r"

# Where a conversation stands after its last turn, and the turns that may follow by initial:
# an optional system turn, then user and assistant in pairs. It may end at START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ENDS = (START, ASSISTANT)

# Signature letters: a role's initial (o: any other role), in capitals for a truncated row;
# x for a row that has to go.
MUST_GO = "x"


@dataclass(frozen=True, slots=True)
class Best:
    """Cheapest way to finish from one node in one state: the next edit and what follows it."""
    cost: int
    edit: str
    then: "Best | None"


def _turn_due(state: int) -> int:
    """The state after a turn that was given the role that is due."""
    return ASSISTANT if state == USER else USER


def _node(letter: str, rest: list[Best] | None) -> list[Best]:
    """Best finish in each state of an ending: `letter`, then the ending `rest`. None: the end itself.

    Of equally cheap audits the least in ASCII order wins. Edits that can follow one state
    have different letters, so the first letter decides.
    """
    found: list[Best | None] = [None] * 4
    for state in range(4):
        ways = []
        if rest is None:
            ways = [Best(0, "", None)] if state in ENDS else []
        else:
            ways.append(Best(COSTS[DELETE] + rest[state].cost, DELETE, rest[state]))
            if letter != MUST_GO:
                extra = TRUNCATED_COST if letter.isupper() else 0
                kept = NEXT[state].get(letter.lower())
                if kept is not None:
                    ways.append(Best(COSTS[KEEP] + extra + rest[kept].cost, KEEP, rest[kept]))
                due = rest[_turn_due(state)]
                ways.append(Best(COSTS[REROLE] + extra + due.cost, REROLE, due))
        found[state] = min(ways, key=lambda b: (b.cost, b.edit), default=None)
    for state in (USER, ASSISTANT, START, SYSTEM):  # an insertion stays at the node
        due = found[_turn_due(state)]
        if due is not None:
            way = Best(COSTS[INSERT] + due.cost, INSERT, due)
            found[state] = min((b for b in (found[state], way) if b), key=lambda b: (b.cost, b.edit))
    return found


_END = _node("", None)


def solve(signatures):
    """(signature, cost, audit) of each signature; neighbours with equal endings share nodes.

    Only the nodes of the latest signature are held.
    """
    nodes, before = [_END], ""
    for signature in signatures:
        turned, shared = signature[::-1], 0
        while shared < min(len(before), len(turned)) and before[shared] == turned[shared]:
            shared += 1
        del nodes[shared + 1:]
        for letter in turned[shared:]:
            nodes.append(_node(letter, nodes[-1]))
        before, best, audit = turned, nodes[-1][START], []
        cost = best.cost
        while best is not None:
            audit.append(best.edit)
            best = best.then
        yield signature, cost, "".join(audit)


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) of every distinct signature; each task solves one range of endings."""
    turned = F.reverse("signature")
    ordered = signatures.select("signature").distinct().repartitionByRange(turned).sortWithinPartitions(turned)

    def each(frames):
        solved = solve(s for frame in frames for s in frame["signature"])
        while rows := list(islice(solved, 1000)):
            yield pd.DataFrame(rows, columns=["signature", "cost", "audit"])

    return ordered.mapInPandas(each, "signature string, cost long, audit string")


def _rows_with_faults(messages: DataFrame) -> DataFrame:
    """One row for equal rows (`copies` of them), with its place in the conversation and its letters.

    Counting equal rows first keeps a message that was repeated countless times out of the shuffles.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = messages.groupBy("conv_id", "turn", role.alias("role"), text.alias("text")).agg(F.count("*").alias("copies"))
    turn = F.col("turn").asc_nulls_first()
    order = Window.partitionBy("conv_id").orderBy(turn, "role", "text")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(turn)) > 1
    rows = rows.withColumn("seen", seen)  # before the order, whose partitions hold whole conversations
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    more = F.col("copies") - 1
    blank, truncated = end == "", ~end.isin(".", "!", "?")
    legal = F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au")

    def count(flag: Column) -> Column:
        return flag.cast("long")

    return rows.select(
        "conv_id", "turn", "role", "copies", F.row_number().over(order).alias("place"),
        F.when(~blank & ~F.col("seen"), F.col("text")).alias("text"),
        F.concat(F.when(blank | F.col("seen"), MUST_GO).when(truncated, F.upper(letter)).otherwise(letter),
                 F.repeat(F.lit(MUST_GO), more.cast("int"))).alias("letters"),
        F.when(blank, F.col("copies")).otherwise(0).alias("blank"),
        F.when(blank, 0).otherwise(count(F.col("seen")) + more).alias("duplicate"),
        count(~blank & ~F.col("seen") & truncated).alias("truncated"),
        (F.coalesce(count(~legal), F.lit(0)) + more).alias("illegal"),
        count(F.coalesce(F.col("turn") != F.lag("turn").over(order), F.col("turn").isNotNull())).alias("new_turn"))


def _reports(rows: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Faults, signature and cheapest edits of each conversation."""
    placed = rows.drop("text", "role", "copies")
    if conversations is not None:
        placed = placed.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    letters = F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "letters"))))
    faults = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.sum("new_turn"), F.lit(0)).alias("gaps"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
        F.array_join(F.transform(letters, lambda x: x["letters"]), "").alias("signature"))
    return faults.join(cheapest_edits(faults), "signature").drop("signature")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = "report struct<" + ",".join(f"{c}:long" for c in COUNTS) + ",audit:string>"
TURN_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()),
    ("report", pa.struct([(c, pa.int64()) for c in COUNTS] + [("audit", pa.string())]))])


class Edits:
    """Applies a conversation's audit to its rows as they come, and gives the turns that result."""

    NAMES = {USER: "user", ASSISTANT: "assistant"}

    def __init__(self, head: dict):
        self.conv_id, self.audit = head["conv_id"], head["report"]["audit"]
        self.at, self.position, self.state = 0, 0, START

    def _turn(self, text: str, role: str | None = None) -> dict:
        """The next turn; without a role it takes the one that is due."""
        self.state = NEXT[self.state][role[0]] if role else _turn_due(self.state)
        self.position += 1
        return {"conv_id": self.conv_id, "position": self.position, "role": role or self.NAMES[self.state], "text": text}

    def insert(self):
        while self.audit[self.at:self.at + 1] == INSERT:
            self.at += 1
            yield self._turn("")

    def apply(self, row: dict):
        for _ in range(row["copies"]):
            yield from self.insert()
            edit = self.audit[self.at]
            self.at += 1
            if edit != DELETE:
                yield self._turn(row["text"], row["role"] if edit == KEEP else None)


def _repaired(rows):
    edits = None
    for row in rows:
        if row["report"] is None:
            yield from edits.apply(row)
            continue
        if edits is not None:
            yield from edits.insert()
        edits = Edits(row)
        yield {"conv_id": row["conv_id"], "position": 0, "report": row["report"]}
    if edits is not None:
        yield from edits.insert()


def _stream(batches, step, schema: pa.Schema):
    """Run a generator over rows that may span batches."""
    out = step(row for batch in batches for row in batch.to_pylist())
    while rows := list(islice(out, 1000)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def repair(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair messages (conv_id, turn, role, text) so that turns alternate.

    Returns conv_id, position, role, text and report. Each conversation starts with a row at
    position 0 that holds its report: gaps in the turn numbers, rows by first fault (blank,
    duplicate, truncated), illegal neighbours, and cost and audit of the edits. Its repaired
    turns follow from position 1. Rows come conversation by conversation, in order.

    Messages go by turn, null ones first, then by role and text. Null roles and texts are empty,
    repeated rows are duplicates, and rows without a conv_id form one conversation. Those that
    only `conversations` (conv_id) names have no rows and an empty audit. Other columns play no
    part. A conversation's letters meet in one task; its texts pass through one at a time.
    """
    rows = session.land(messages.sparkSession, _rows_with_faults(messages), "conversation_rows")
    heads = _reports(rows, conversations).select(
        "conv_id", F.lit(0).alias("place"), F.struct(*COUNTS, "audit").alias("report"))
    return (rows.select("conv_id", "place", "role", "text", "copies").unionByName(heads, allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(lambda batches: _stream(batches, _repaired, TURN_SCHEMA),
                        f"conv_id long, position long, role string, text string, {REPORT}"))


def digests(repaired: DataFrame) -> DataFrame:
    """One row a conversation: its report and the digest of its repaired turns, from rows as `repair` gives them."""
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def each(rows):
        head, sha = None, None
        for row in rows:
            if row["position"]:
                line = f"{row['role']}:{row['text']}".encode(errors="surrogatepass")
                sha.update(line if row["position"] == 1 else b"\n" + line)
                continue
            if head:
                yield {**head, "repaired_sha256": sha.hexdigest()}
            head, sha = {"conv_id": row["conv_id"], **row["report"]}, hashlib.sha256()
        if head:
            yield {**head, "repaired_sha256": sha.hexdigest()}

    return repaired.mapInArrow(
        lambda batches: _stream(batches, each, schema),
        "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string")
