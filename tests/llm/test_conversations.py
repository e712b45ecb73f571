"""Conversation repair against all possible edits of short conversations, and on odd rows."""

import hashlib
import itertools
import random
import re

from starload.llm import conversations
from starload.llm.conversations import cheapest_edits, content_hashes, repair

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, place string, edit string"


def brute_force(turns):
    """The best of all edits with at most two new turns in one place."""
    found = []
    new = ["", "u", "a", "ua", "au"]
    for before in itertools.product(new, repeat=len(turns) + 1):
        for edits in itertools.product("DKua", repeat=len(turns)):
            cost, audit, roles = 0, "", ""
            for code, inserted, edit in zip(turns, before, edits, strict=False):
                cost, audit, roles = cost + 3 * len(inserted), audit + "I" * len(inserted), roles + inserted
                if edit == "D":
                    cost, audit = cost + 4, audit + "D"
                elif code == "-":
                    break
                else:
                    cost += (3 if edit != "K" else 0) + (3 if code.isupper() else 0)
                    audit, roles = audit + ("K" if edit == "K" else "R"), roles + (code.lower() if edit == "K" else edit)
            else:
                cost, audit, roles = cost + 3 * len(before[-1]), audit + "I" * len(before[-1]), roles + before[-1]
                if SOUND.fullmatch(roles):
                    found.append((cost, audit))
    return min(found)


def test_edits_are_the_cheapest_of_all():
    for n in (0, 1, 2):
        for turns in itertools.product("suaxSUA-", repeat=n):
            assert cheapest_edits("".join(turns)) == brute_force(turns), turns
    draw = random.Random(5)
    for _ in range(25):
        turns = "".join(draw.choices("suaxUA-", k=3))
        assert cheapest_edits(turns) == brute_force(turns), turns


def test_stretches_do_not_change_the_result(monkeypatch):
    draw = random.Random(6)
    cases = ["".join(draw.choices("suaxSUA-", k=draw.randint(5, 40))) for _ in range(60)]
    whole = [cheapest_edits.__wrapped__(c) for c in cases]
    monkeypatch.setattr(conversations, "STRETCH", 2)
    assert [cheapest_edits.__wrapped__(c) for c in cases] == whole


def test_long_conversations_end_soon():
    draw = random.Random(7)
    assert cheapest_edits("ua" * 5000) == (0, "K" * 10000)
    for turns in ("u" * 3000, "".join(draw.choices("suaxSUA-", k=3000))):
        cost, audit = cheapest_edits(turns)
        assert len(audit.replace("I", "")) == 3000 and cost <= 4 * 3000


def conversation(conv_id, *turns):
    """Invented chat turns."""
    return [(conv_id, k, role, text, "extra", "extra") for k, role, text in turns]


def test_conversations_are_measured_and_mended(spark):
    rows = [
        *conversation(1, (0, "user", "Hi."), (1, "assistant", "Hello!"), (4, "user", "And"), (4, "user", "And")),
        *conversation(2, (None, "system", "Be kind."), (3, "user", " \t"), (5, "assistant", "Yes. \n")),
        *conversation(3, (0, None, None), (1, "user", "")),
        *conversation(None, (0, "user", "Who?"), (1, "assistant", "Me.")),
    ]
    found, turns = repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns[:3] == ["conversation", "gaps", "blank"] and turns.columns == ["conversation", "place", "role", "text", "edit"]
    got = {r.conversation: tuple(r)[1:] for r in found.collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 8, "KKDD"),
        2: (1, 1, 0, 0, 0, 7, "KDIK"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    mended = sorted((str(r.conversation), r.place, r.role, r.text) for r in turns.collect())
    assert mended == [
        ("1", 0, "user", "Hi."),
        ("1", 1, "assistant", "Hello!"),
        ("2", 0, "system", "Be kind."),
        ("2", 1, "user", ""),
        ("2", 2, "assistant", "Yes. \n"),
        ("None", 0, "user", "Who?"),
        ("None", 1, "assistant", "Me."),
    ]
    hashes = {r.conversation: r.content_sha256 for r in content_hashes(turns).collect()}
    assert set(hashes) == {1, 2, None}
    assert hashes[2] == hashlib.sha256(b"system:Be kind.\nuser:\nassistant:Yes. \n").hexdigest()


def test_no_conversations(spark):
    found, turns = repair(spark.createDataFrame([], SCHEMA))
    assert found.count() == turns.count() == content_hashes(turns).count() == 0
