"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import itertools
import random
import re

from faultline.llm import conversation_repair
from faultline.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, conv string, present boolean"


def _cheapest(rows):
    """Cost, letters and text of the cheapest repair, by trying edits in order of cost and letters."""
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, letters, at, turns = heapq.heappop(queue)
        roles = "".join(x[0] for x in turns)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, "\n".join(turns)
        if (at, roles[-1:]) in done and (at, roles[-1:], cost) not in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done |= {(at, roles[-1:]), (at, roles[-1:], cost)}
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, letters + "I", at, (*turns, f"{role}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, turns))
            if fault not in ("blank", "duplicate"):
                more = cost + 3 * (fault == "truncated")
                heapq.heappush(queue, (more, letters + "K", at + 1, (*turns, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (more + 3, letters + "R", at + 1, (*turns, f"{new}:{text}")))
    raise AssertionError("no repair")


def _expected(rows):
    rows = sorted(((turn, role or " ", " " if text is None else text) for _, turn, role, text, _, there in rows if there),
                  key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    seen, judged, faults = set(), [], []
    for _, role, text in rows:
        body = text.rstrip("\t\n\v\f\r ")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        judged.append((role, text, fault))
    turns = {x[0] for x in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, letters, text = _cheapest(judged)
    return (gaps, *[faults.count(x) for x in ("blank", "duplicate", "truncated")], illegal, cost, letters,
            hashlib.sha256(text.encode()).hexdigest())


def _made_up_turns():
    """Made-up chat turns with every kind of fault."""
    pick, rows = random.Random(3), []
    for conv in [*range(150), None]:
        for turn in range(pick.randrange(9)):
            role = pick.choice(["user", "assistant"]) if pick.random() < 0.4 else ("user", "assistant")[turn % 2]
            role = pick.choice([role] * 9 + ["system", "tool", None])
            text = pick.choice(["Yes.", "No!", "Why?", "and then", "", " \n", None, f"Turn {turn}.", f"Turn {turn}.", "Ends. "])
            number = None if pick.random() < 0.05 else turn + pick.choice([0, 0, 0, 1])
            rows += [(conv, number, role, text, "own", pick.random() > 0.1)] * pick.choice([1, 1, 1, 1, 2])
    return rows


def test_repairs_match_a_search_over_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "HELD_ROWS", 3)  # parts of long conversations are written out
    rows = _made_up_turns()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    conversations = {}
    for row in rows:
        conversations.setdefault(row[0], []).append(row)
    found = {x[0]: tuple(x[1:]) for x in repair_conversations(table, present=table.present).collect()}
    assert found == {conv: _expected(own) for conv, own in conversations.items()}
    assert repair_conversations(table.limit(0)).count() == 0
