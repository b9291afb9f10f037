import heapq
import itertools
import re

from barforge.llm import conversation_repair as R

ROWS = "conv_id long, turn long, role string, text string, report string, place int"


def cheapest(signature):
    """Cost and audit by trying every sequence of edits, cheapest and least first."""
    legal = re.compile(r"(s?(ua)+)?\Z")
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(signature) and legal.match(roles):
            return cost, audit
        if not any(legal.match(roles + end) for end in ("", "ua", "a")):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role))
        if at == len(signature):
            continue
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
        if signature[at] != "x":
            more = 5 if signature[at].isupper() else 0
            heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + signature[at].lower()))
            for role in "ua":
                heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, roles + role))


def test_edits_equal_trying_all(spark):
    every = ["".join(s) for n in range(5) for s in itertools.product("suaoUAx", repeat=n)]
    every = every[::3] + ["uauaUuAasxu", "sUAsuauauxxua", "aaaaaaa", "uuuuuu", "UAUAUAUA", "suaUauaAu"]
    for signature, cost, audit in R.solve(sorted(every, key=lambda s: s[::-1])):
        assert (cost, audit) == cheapest(signature), signature
    table = spark.createDataFrame([(s,) for s in every * 2], "signature string")
    assert {(r.signature, r.cost, r.audit) for r in R.cheapest_edits(table).collect()} == set(R.solve(sorted(every)))


def test_odd_conversations(spark):
    # made-up chats: faults of every kind, null fields, one row repeated often, and a conversation without rows
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 3, "user", " \t\n"), (1, 3, "user", "cut off"),
        (2, None, "system", "Be kind."), (2, 5, "user", "Why?"), (2, 9, "assistant", "So. \n"), (2, 9, "assistant", "So. \n"),
        (3, 0, None, None), (None, 1, "user", "No id."), (None, 2, "assistant", "Fine."), (5, 2, "assistant", "ü–日本 🎉."),
        (6, 0, "user", "long " * 50_000 + "."), (6, 1, "assistant", "Yes.")] + [(4, 7, "user", "Again.")] * 500
    table = spark.createDataFrame([(*r, "mine", 1) for r in rows], ROWS)
    out = R.repair(table, spark.createDataFrame([(1,), (7,)], "conv_id long")).collect()
    reports = {r.conv_id: tuple(r.report) for r in out if r.position == 0}
    turns = {}
    for r in out:
        if r.position:
            turns.setdefault(r.conv_id, []).append((r.role, r.text))
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert reports == {
        1: (1, 1, 0, 1, 1, 4, "KKDD"), 2: (3, 0, 1, 0, 1, 2, "KKKD"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK"),
        4: (0, 0, 499, 0, 499, 1000, "D" * 500), 5: (0, 0, 0, 0, 0, 2, "D"), 6: (0, 0, 0, 0, 0, 0, "KK"), 7: (0, 0, 0, 0, 0, 0, "")}
    assert turns == {
        1: [("user", "Hello."), ("assistant", "Hi!")], None: [("user", "No id."), ("assistant", "Fine.")],
        2: [("system", "Be kind."), ("user", "Why?"), ("assistant", "So. \n")],
        6: [("user", "long " * 50_000 + "."), ("assistant", "Yes.")]}
    assert R.repair(table.limit(0)).collect() == []


def test_repaired_turns_alternate(spark):
    made = [(c, t, ("user", "assistant", "system", "tool")[(c * 7 + t * t) % 4], f"{c} {t % 3}" + "."[:(c + t) % 4]) for c in range(60)
            for t in range(c % 9)]
    table = spark.createDataFrame([(*r, "", 0) for r in made], ROWS)
    roles = {}
    for r in R.repair(table).collect():
        if r.position:
            roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert len(roles) > 20 and all(re.fullmatch(r"s?(ua)+", found) for found in roles.values())
