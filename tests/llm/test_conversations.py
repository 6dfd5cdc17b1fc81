import functools
import random
import re

from ledgerflow.llm import conversations

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def repaired_plainly(rows):
    """Cheapest edits by trying all of them: rows of (role initial, must go, truncated)."""
    @functools.lru_cache(None)
    def best(at, roles, inserted):
        options = []
        if not re.fullmatch("s?(ua)*u?", roles):  # nothing that follows makes it right
            return None
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            options.append((0, ""))
        if inserted < 3:
            options += [extended("I", 5, best(at, roles + r, inserted + 1)) for r in "ua"]
        if at < len(rows):
            initial, must_go, truncated = rows[at]
            options.append(extended("D", 2, best(at + 1, roles, 0)))
            if not must_go:
                options.append(extended("K", 5 * truncated, best(at + 1, roles + (initial or "-"), 0)))
                options += [extended("R", 1 + 5 * truncated, best(at + 1, roles + r, 0)) for r in "ua"]
        return min(filter(None, options), default=None)

    def extended(letter, cost, rest):
        return rest and (cost + rest[0], letter + rest[1])

    return best(0, "", 0)


def repaired(rows):
    repair = conversations.Repair()
    for row in rows:
        repair.add(*row)
    return repair.finish()


def random_rows(rng, n):
    return tuple((rng.choice(["s", "u", "u", "a", "a", "t", ""]), rng.random() < .2, rng.random() < .2) for _ in range(n))


def test_edits_equal_brute_force_also_across_blocks(monkeypatch):
    rng = random.Random(3)
    cases = [random_rows(rng, rng.randrange(6)) for _ in range(150)]
    want = [repaired_plainly(rows) for rows in cases]
    assert [repaired(rows) for rows in cases] == want
    longer = [random_rows(rng, 200) for _ in range(5)]
    in_blocks = [repaired(rows) for rows in longer]
    monkeypatch.setattr(conversations, "BLOCK", 2)
    assert [repaired(rows) for rows in cases] == want
    monkeypatch.setattr(conversations, "BLOCK", 300)
    monkeypatch.setattr(conversations, "WIDTH", 1300)
    assert [repaired(rows) for rows in longer] == in_blocks


def test_faults_and_repaired_messages(spark):
    # chat turns made up for this test
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi there!"), (1, 1, "assistant", "Hi there!"), (1, 4, "user", "And now?"),
            (2, None, "system", "Be kind."), (2, 0, "user", " \n"), (2, 1, "assistant", "no end"), (3, None, None, None),
            (4, 0, "user", "x" * 100_000 + "."), (4, 1, "user", "Yes."), (None, 0, "user", "Lost.")]
    table = spark.createDataFrame([(*r, "a", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, place int")
    plans = conversations.plan_repairs(table)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (2, 0, 1, 0, 1, 2 + 2, "KKDD"), 2: (0, 1, 0, 1, 0, 2 + 2 + 2, "DDD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                     4: (0, 0, 0, 0, 1, 1, "KR"), None: (0, 0, 0, 0, 0, 2, "D")}
    messages = [(r.conv_id, r.place, r.edit, r.role, len(r.text)) for r in conversations.repaired_messages(table, plans).collect()]
    assert sorted(messages) == [(1, 0, "K", "user", 6), (1, 1, "K", "assistant", 9), (4, 0, "K", "user", 100_001), (4, 1, "R", "assistant", 4)]
    assert conversations.plan_repairs(table.limit(0)).count() == 0
