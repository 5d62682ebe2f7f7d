"""All turns are made up, with faults put in on purpose."""

import heapq
import random
import re
from hashlib import sha256

from nftlens.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, position int, cost string"


def plain_faults(rows):
    seen, out = set(), []
    for role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return out


def plain_repair(rows):
    """Tries edit strings in order of cost, then alphabet, until the roles fit."""
    faults = plain_faults(rows)
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, at, roles, kept = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in kept)
        options = [(2, "I", at, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            late = faults[at] == "truncated"
            options.append((3, "D", at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                options += [(2 + late, "R", at + 1, r, text) for r in ("user", "assistant")] + [(late, "K", at + 1, role, text)]
        for price, edit, then, role, text in options:
            after = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", after):
                heapq.heappush(heap, (cost + price, audit + edit, then, after, kept if role is None else kept + ((role, text),)))


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(7)
    table = []
    for conversation in range(250):
        turns = sorted(rng.choices(range(9), k=rng.randrange(1, 7)))
        for turn in turns:
            role = rng.choices(["user", "assistant", "system", "tool", None, "", "agent"], [8, 8, 3, 1, 1, 1, 1])[0]
            text = rng.choices(["Yes.", "No!\n", "Cut off", "", " \t", None, "Why? ", "é.", "v1.x "], [6, 6, 4, 1, 1, 1, 6, 2, 1])[0]
            table.append((conversation, None if turn == 8 else turn, role, text, 5, "x"))
    table.append((None, 1, "user", "No conversation.", 0, ""))
    df = spark.createDataFrame(table, SCHEMA).repartition(4)
    report, repaired = cv.repair(df)
    got, digests = {r.conv_id: r for r in report.collect()}, dict(map(tuple, cv.hashes(repaired).collect()))
    assert len(got) == 250
    for conversation in range(250):
        rows = sorted(((r[1] is not None, r[1] or 0), r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in table if r[0] == conversation)
        rows, turns = [r[1:] for r in rows], [r[0][1] for r in rows if r[0][0]]
        cost, audit, text = plain_repair(rows)
        r, faults = got[conversation], plain_faults(rows)
        assert (r.cost, r.audit) == (cost, audit)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert r.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert digests.get(conversation, sha256(b"").hexdigest()) == sha256(text.encode()).hexdigest()


def test_long_and_empty_conversations(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", 0, "") for i in range(20_000)]
    report, repaired = cv.repair(spark.createDataFrame(rows, SCHEMA))
    assert report.first().audit == "K" * 20_000 and repaired.count() == 20_000
    report, repaired = cv.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == cv.hashes(repaired).count() == 0
