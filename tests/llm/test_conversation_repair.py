"""Repaired conversations against every possible way of editing them. The
conversations are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from marketfold.llm.conversation_repair import Repair, audit_repairs, repair_conversations

SPACE = " \t\n\x0b\x0c\r"


def _faults(messages):
    seen, found = set(), []
    for _, role, text in messages:
        if not text.strip(SPACE):
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append(None if text.strip(SPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _best_by_trying_all(messages, faults):
    """(cost, audit, repaired messages), over all edits with up to two messages
    inserted at each place."""
    inserted = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    choices = [[(2 * len(new), "I" * len(new), [(r, "") for r in new]) for new in inserted]]
    for (_, role, text), fault in zip(messages, faults, strict=True):
        ways = [(3, "D", [])]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            ways.append((extra, "K", [(role, text)]))
            ways += [(2 + extra, "R", [(new, text)]) for new in ("user", "assistant")]
        choices += [ways, choices[0]]
    best = None
    for ways in itertools.product(*choices):
        weight = sum(w[0] for w in ways), "".join(w[1] for w in ways)
        if best and weight >= best[:2]:
            continue
        made = [message for w in ways for message in w[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in made)):
            best = *weight, made
    return best


def _conversation(rng, n):
    texts = ["Yes.", "No", "Why?", " ", "", "Go on!\n", "Fine"]
    roles = ["user", "assistant", "assistant", "user", "system", " ", "tool"]
    turns = sorted((rng.choice([None, 0, 1, 2, 5, 9]) for _ in range(n)), key=lambda t: -1 if t is None else t)
    made = [(t, rng.choice(roles), rng.choice(texts)) for t in turns]
    return sorted(made, key=lambda m: (-1 if m[0] is None else m[0], m[1], m[2]))


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(3)
    made = {i: _conversation(rng, i % 4) for i in range(1, 120)}
    rows = [(i, *message, "x", 7) for i, messages in made.items() for message in messages]
    rows = [(c, t, None if r == " " else r, None if x == " " else x, *rest) for c, t, r, x, *rest in rows]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, edit long")
    found = {r.conv_id: r for r in audit_repairs(repair_conversations(table)).collect()}
    assert set(found) == {i for i, messages in made.items() if messages}
    for i, row in found.items():
        messages, faults = made[i], _faults(made[i])
        cost, audit, repaired = _best_by_trying_all(messages, faults)
        assert (row.cost, row.audit) == (cost, audit), messages
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert row.repaired_sha256 == digest
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [r[:1] for _, r, _ in messages]
        pairs = [a + b for a, b in itertools.pairwise(initials)]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        turns = {t for t, _, _ in messages if t is not None}
        assert row.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
    assert repair_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("window", [1, 2, 7])
def test_a_stream_is_repaired_as_the_whole(window):
    rng = random.Random(window)
    for n in range(80):
        made = _conversation(rng, n)
        messages = [(*message, fault) for message, fault in zip(made, _faults(made), strict=True)]
        whole, stream = Repair(10_000), Repair(window)
        wanted = [e for m in messages for e in whole.add(m)] + list(whole.finish())
        assert [e for m in messages for e in stream.add(m)] + list(stream.finish()) == wanted


def test_long_conversations_are_settled_on_the_way():
    repair = Repair()
    held = 0
    for turn in range(20_000):
        list(repair.add((turn, "user" if turn % 3 else "assistant", f"{turn}.", None)))
        held = max(held, len(repair._open))
    assert held < 300


def test_rows_without_a_conversation_and_repeated_rows(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (4, 1, "user", "Hi."), (4, 1, "user", "Hi.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.audit, r.cost, r.duplicate) for r in audit_repairs(repair_conversations(table)).collect()}
    assert found == {None: ("KK", 0, 0), 4: ("KDI", 5, 1)}
