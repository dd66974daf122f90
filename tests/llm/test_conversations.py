"""Formatting and repair of conversations; all turns are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from doorcount.llm import chat_format, conversation_repair
from doorcount.llm.conversation_repair import cheapest_repair

SCHEMA = "conv_id long, turn long, role string, text string, id string, place int"

CONTROLS = ["<", "[", "\\", "|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|end|>", "<|start|>", "s>", "INST]", "é", " "]


def talk(conv: int | None, *turns: tuple) -> list[tuple]:
    return [(conv, turn, role, text, "clash", -1) for turn, role, text in turns]


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(5)
    long = [(i, "user" if i % 2 else "assistant", " ".join(["word."] * draw.randint(1, 70))) for i in range(1, 60)]
    data = [
        *talk(1, (0, "system", "Be brief."), (1, "user", "Hi?"), (2, "assistant", "Hello.")),
        *talk(2, (0, "system", "Rules. " * 20), *long),
        *talk(3, (None, None, None), (3, "user", ""), (3, "user", ""), (1, "", "x")),
        *talk(4, (0, "user", "word " * 3000), (1, "assistant", "end")),
        *talk(None, (0, "user", "no key"), (1, "assistant", "none")),
        *[t for c in range(10, 40) for t in talk(c, *((i, draw.choice(["user", "assistant", "<|x|>"]), "".join(draw.choices(CONTROLS, k=12)))
                                                      for i in range(draw.randint(1, 5))))],
    ]
    return spark.createDataFrame(data, SCHEMA).repartition(4).cache()


def ordered(rows, blank: str) -> dict:
    found: dict = {}
    for r in rows.collect():
        found.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, blank if r.role is None else r.role, blank if r.text is None else r.text))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items()}


def test_formatted_conversations_read_back(rows):
    budget, history = 200, 60
    windows = chat_format.format_conversations(rows, budget, history).cache()
    read = {(r.conv_id, r.window): r for r in chat_format.read_conversations(windows).collect()}
    for conv, turns in ordered(rows, "").items():
        parts = [read[key] for key in sorted((k for k in read if k[0] == conv), key=str if conv is None else None)]
        assert [p.window for p in parts] == list(range(len(parts)))
        assert [tuple(t) for p in parts for t in p.turns] == turns
        assert [x for p in parts for x in p.learnt] == [text for role, text in turns if role == "assistant"]
    # Windows keep to the budget, open with the system turn and repeat some history.
    text = {r.window: r for r in windows.where("conv_id = 2").collect()}
    assert len(text) > 5 and all(r.formatted.startswith("<|start|>system<|message|>Rules.") for r in text.values())
    size = F.regexp_count("t.text", F.lit(chat_format.TOKENS)) + chat_format.MARKS
    sizes = windows.where("conv_id = 2").select("window", F.explode(chat_format.formatted_turns(F.col("formatted"))).alias("t")).groupBy("window").agg(
        F.sum(size).alias("n"), F.max(size).alias("most")).collect()
    assert all(r.n <= budget for r in sizes)
    assert sum(r.n_repeated > 1 for r in text.values()) > 2


def test_formatted_texts_hold_no_foreign_controls(rows):
    for r in chat_format.format_conversations(rows).collect():
        bare = r.formatted.replace("<|start|>", "").replace("<|message|>", "").replace("<|end|>", "")
        assert not any(x in bare for x in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_formatting_is_native(rows):
    plan = chat_format.conversation_digests(chat_format.format_conversations(rows))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat_format.conversation_digests(chat_format.format_conversations(none)).count() == 0
    report, turns = conversation_repair.repair_conversations(none)
    assert report.count() == turns.count() == 0


def plain_repair(codes: str) -> tuple[int, str]:
    """The cheapest edits by dynamic programming over all suffixes."""
    kept = {"": "su", "s": "u", "u": "a", "a": "u"}
    behind = {"": (0, ""), "s": (10, "II"), "u": (5, "I"), "a": (0, "")}
    for code in reversed(codes):
        here = {}
        for last in kept:
            ways = [(2 + behind[last][0], "D" + behind[last][1])]
            if code != "x":
                extra, own = 5 * (code.isupper() or code == "_"), code.lower()
                new = "a" if last == "u" else "u"
                ways.append((1 + extra + behind[new][0], "R" + behind[new][1]))
                if own in kept[last] and own not in "_-":
                    ways.append((extra + behind[own][0], "K" + behind[own][1]))
            here[last] = min(ways)
        for _ in range(3):
            for last in kept:
                new = "a" if last == "u" else "u"
                here[last] = min(here[last], (5 + here[new][0], "I" + here[new][1]))
        behind = here
    return behind[""]


def test_auctions_find_the_first_of_the_cheapest_repairs():
    draw = random.Random(11)
    cases = ["".join(draw.choices("sua-SUA_x", k=draw.randint(1, 12))) for _ in range(3000)]
    cases += ["".join(draw.choices("uuua-Ax", k=700)), "u" * 500, "x" * 100, "ua" * 300, "-" * 77, "A" * 200]
    for codes in cases:
        cost, edits, results = cheapest_repair(codes)
        assert (cost, edits) == plain_repair(codes), codes
        assert len(results) == len(codes)


def test_faults_and_repairs(rows, spark):
    damaged = talk(50, (0, "system", "Help."), (1, "user", "A?"), (2, "user", "B. \n"), (4, "assistant", "cut"), (5, "user", " \t"),
                   (6, "user", "A?"), (7, "assistant", "Yes."))
    report, turns = conversation_repair.repair_conversations(rows.unionByName(spark.createDataFrame(damaged, SCHEMA)))
    found = {r.conv_id: r for r in report.collect()}
    texts = {}
    for r in turns.orderBy("conv_id", "place", "step").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    r = found[50]
    # The second question becomes the answer, the cut turn and the repeats go, and the last answer finds no question: one is inserted.
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (1, 1, 1, 1, 2)
    assert (r.cost, r.audit) == plain_repair("suuAxxa")
    for conv, own in ordered(rows, " ").items():
        if conv is None:
            assert conv not in found
            continue
        codes, seen = "", set()
        for role, text in own:
            bare = text.strip(" \t\n\v\f\r")
            code = role[:1] if role[:1] in tuple("sua") else "-"
            codes += "x" if not bare or (role, text) in seen else code if bare[-1] in ".!?" else code.upper().replace("-", "_")
            seen.add((role, text))
        assert (found[conv].cost, found[conv].audit) == plain_repair(codes), conv
        roles = [role for role, _ in texts.get(conv, [])]
        assert roles[roles[:1] == ["system"]:] == ["user", "assistant"] * (len(roles) // 2)
        kept = [text for (_, text), edit in zip(own, found[conv].audit.replace("I", "")) if edit != "D"]
        assert [text for _, text in texts.get(conv, []) if text] == [text for text in kept if text]
