"""Conversation repair against an exhaustive search, over turns made up for these tests."""

import heapq
import random
import re
from collections import defaultdict

import pytest

from quoteflow.llm import repair

SPACE = " \t\n\x0b\x0c\r"


def faults_of(turns):
    """The first fault of every (turn, role, text), in order."""
    seen, out = set(), []
    for _, role, text in turns:
        kind = None
        if not text.strip(SPACE):
            kind = "blank"
        elif (role, text) in seen:
            kind = "duplicate"
        elif text.rstrip(SPACE)[-1] not in ".!?":
            kind = "truncated"
        seen.add((role, text))
        out.append(kind)
    return out


def search(initials, faults):
    """The least (cost, audit) and the roles it gives, trying all edits in order of cost and audit."""
    heap, most = [(0, "", 0, "")], 3 * len(initials)
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        steps = [(2, "I", at, roles + r) for r in "ua"]
        if at < len(initials):
            steps.append((3, "D", at + 1, roles))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                steps += [(extra, "K", at + 1, roles + (initials[at] or "?")), *((2 + extra, "R", at + 1, roles + r) for r in "ua")]
        for more, edit, place, after in steps:
            if cost + more <= most and re.fullmatch("s?(ua)*u?", after):
                heapq.heappush(heap, (cost + more, audit + edit, place, after))


def test_parser_finds_the_cheapest_edits():
    rng = random.Random(4)
    for _ in range(600):
        initials = [rng.choice(["s", "u", "u", "a", "a", "", "x"]) for _ in range(rng.randrange(6))]
        faults = [rng.choice([None, None, "blank", "duplicate", "truncated"]) for _ in initials]
        parser = repair.Parser()
        for initial, fault in zip(initials, faults, strict=True):
            parser.read(initial, fault)
        assert parser.finish() == search(initials, faults)[:2], (initials, faults)


def test_tables_match_the_search(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No", "", " \n", "Why?  ", "Well!", "Ok, then", None, "End. "]
    rows = [(c, rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["system", "user", "assistant", "assistant", None, "tool"]), rng.choice(texts))
            for c in [*range(60), None] for _ in range(rng.randrange(1, 7))]
    rows += [(900, k, "user", "word " * 40_000 + f"{k}.") for k in range(4)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as place", "'x' as fault")
    report, repaired = repair.repair_conversations(turns.repartition(5))
    found, after = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}, defaultdict(list)
    for r in repaired.orderBy("conv_id", "position").collect():
        after[r["conv_id"]].append((r["role"], r["text"]))
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn, role or "", text or ""))
    assert found.keys() == own.keys()
    for conv, said in own.items():
        said.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        faults, initials = faults_of(said), [role[:1] for _, role, _ in said]
        numbers = {turn for turn, _, _ in said if turn is not None}
        cost, audit, roles = search(initials, faults)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert found[conv] == (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit)
        kept, left = iter(said), []
        for edit in audit:
            text = "" if edit == "I" else next(kept)[2]
            if edit != "D":
                left.append(text)
        names = {"s": "system", "u": "user", "a": "assistant"}
        assert after[conv] == list(zip([names[r] for r in roles], left, strict=True))


def test_long_conversations_and_empty_tables(spark):
    one = spark.range(20_000).selectExpr("1L as conv_id", "id as turn", "'user' as role", "concat('Turn ', id, '.') as text")
    report, repaired = repair.repair_conversations(one)
    row = report.first()
    assert row["cost"] == 20_000 and set(row["audit"]) == {"K", "R"} and repaired.count() == 20_000
    report, repaired = repair.repair_conversations(one.limit(0))
    assert report.count() == repaired.count() == repair.repaired_digests(repaired).count() == 0


@pytest.mark.parametrize("audit, roles", [("KKK", "sua"), ("IK", "ua"), ("DRK", "ua"), ("", "")])
def test_roles_follow_from_the_edits(audit, roles):
    turns = {"KKK": "sua", "IK": "a", "DRK": "xxa", "": ""}[audit]
    assert "".join(role[0] for role, _, _ in repair._apply(audit, iter([(t, "") for t in turns]))) == roles
