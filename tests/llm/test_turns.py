"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from alignkit.llm import turns

WHITE = " \t\n\x0b\x0c\r"


def sound(roles: str) -> bool:
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def cheapest(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """The best edits by trying every series, shortest first: (cost, letters, checksum)."""
    found = {("", ""): (0, [])}  # roles so far and letters -> cost and turns

    def inserted(states):
        for _ in range(2):
            for (roles, letters), (cost, out) in list(states.items()):
                for name in ("user", "assistant"):
                    states.setdefault((roles + name[0], letters + "I"), (cost + 3, [*out, f"{name}:"]))
        return states

    for role, text, fault in rows:
        following = {}
        for (roles, letters), (cost, out) in inserted(found).items():
            following[roles, letters + "D"] = cost + 4, out
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                following[roles + (role[:1] or "?"), letters + "K"] = cost + extra, [*out, f"{role}:{text}"]
                for name in ("user", "assistant"):
                    following[roles + name[0], letters + "R" + name[0]] = cost + 3 + extra, [*out, f"{name}:{text}"]
        found = following
    best = min((cost, letters.replace("Ru", "R").replace("Ra", "R"), out)
               for (roles, letters), (cost, out) in inserted(found).items() if sound(roles))
    return best[0], best[1], hashlib.sha256("\n".join(best[2]).encode()).hexdigest()


def faults_of(rows: list[tuple[str, str]]) -> list[str | None]:
    found, seen = [], set()
    for role, text in rows:
        rest = text.strip(WHITE)
        found.append("blank" if not rest else "duplicate" if (role, text) in seen else None if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(4)
    # Made-up turns, some blank, repeated, cut off or of an unknown role.
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "cut", " \t", "", "Well?\n"]
    talks = {i: [(draw.choice(roles[:3] if i % 3 else roles), draw.choice(texts) if draw.random() < 0.5 else f"{draw.random()}.")
                 for _ in range(i % 4)] for i in range(80)}
    rows = [(i, n, role, text, "x") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(3)
    found = {r.conv_id: r for r in turns.summaries(turns.repair(table)).collect()}
    assert set(found) == {i for i, talk in talks.items() if talk}
    for i, row in found.items():
        faults = faults_of(talks[i])
        cost, letters, checksum = cheapest([(*turn, fault) for turn, fault in zip(talks[i], faults, strict=True)])
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, letters, checksum), talks[i]
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_long_conversation_is_repaired_piece_by_piece(spark):
    # 5,000 made-up turns without a repeat; every tenth is missing, which leaves two of one role together.
    kept = [n for n in range(5000) if n % 10 != 5]
    table = spark.createDataFrame([("a", n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in kept],
                                  "conv_id string, turn int, role string, text string")
    repaired = turns.repair(table)
    row = turns.summaries(repaired).first()
    assert (row.gaps, row.illegal, row.cost) == (500, 500, 1500)
    after = [r.role for r in repaired.collect() if r.edit != "D"]
    assert after == ["user", "assistant"] * (len(after) // 2)
    assert row.audit.count("I") + row.audit.count("R") == 500


def test_odd_rows(spark):
    kind = "conv_id long, turn long, role string, text string"
    nothing = turns.summaries(turns.repair(spark.createDataFrame([], kind)))
    assert nothing.count() == 0
    # Made up: nulls in every column, and a row repeated as it is.
    rows = [(None, None, None, None), (1, None, "user", "Late?"), (1, 3, "user", "Late?"), (1, 7, "assistant", None), (1, 9, None, "So.")]
    found = {r.conv_id: r for r in turns.summaries(turns.repair(spark.createDataFrame(rows, kind))).collect()}
    assert (found[None].blank, found[None].audit, found[None].gaps) == (1, "D", 0)
    assert (found[1].audit, found[1].duplicate, found[1].blank, found[1].gaps, found[1].illegal) == ("KDDR", 1, 1, 4, 2)


def test_costs_are_remembered_by_difference():
    costs = turns.AT_END
    for initial, fault in itertools.islice(itertools.cycle([("u", None), ("a", "truncated"), ("s", None), ("", "blank")]), 4000):
        costs = turns.relative(turns.costs_before(initial, fault, costs))
        assert max(costs) <= 2 * turns.INSERT + turns.DELETE


def test_input_may_have_other_names(spark):
    table = spark.createDataFrame([("t", 0, "user", "Hm.")], "thread string, turn int, role string, text string")
    assert turns.repair(table, "thread").select(F.col("conv_id")).first()[0] == "t"
