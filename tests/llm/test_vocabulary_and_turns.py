"""Spelling variants, repeated passages and repaired conversations against plain versions of them.

All words, texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ferry.llm import repeated_passages, spelling, turn_repair

SCHEMA = "doc_id BIGINT, text STRING, word STRING, n BIGINT, doc BIGINT, content STRING"


def near(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_variants_equal_a_comparison_of_all_words(spark):
    chance = np.random.default_rng(1)
    stems = ["".join(chance.choice(list("abé"), chance.integers(6, 12))) for _ in range(60)]
    used = [*stems * 12, *("".join(c for c in w if chance.random() > 0.06) for w in stems * 12), "Übermut", "übermuts", "a" * 3_000]
    # A variant of a variant, which is two edits from the last form.
    used += ["wandernd"] * 80 + ["wandernt"] * 12 + ["wanderst"] * 2
    chance.shuffle(used)
    docs = [(i, ", ".join(used[i::40]), "x", 1, 1, "x") for i in range(40)] + [(None, None, *[None] * 4), (7, "", "", 0, 0, "")]
    docs += docs[:3]
    counts = Counter(w for _, text, *_ in docs for w in re.findall("[a-zA-Zà-ÿÀ-ß]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    close = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(own, key=lambda v: (-words[v], v)) for w, own in close.items() if own}
    form = {w: v for w, v in best.items() if words[v] >= 3 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    found = {tuple(r) for r in spelling.variants(spark.createDataFrame(docs, SCHEMA).repartition(3), 3).collect()}
    assert found == {(w, form.get(w), root(w), n, len(close[w]), words.get(form.get(w))) for w, n in words.items()}
    assert len(form) > 20 and any(form[w] in form for w in form)
    assert spelling.variants(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("largest_block", [1, 2_000])
def test_repeated_passages_equal_a_search_for_every_window(spark, monkeypatch, largest_block):
    monkeypatch.setattr(repeated_passages, "LARGEST_BLOCK", largest_block)
    chance = np.random.default_rng(2)
    shared = [" ".join(chance.choice(list("abcdefgh"), n)) for n in (49, 50, 51, 130, 400)]
    docs = [(int(i), "  ".join([" ".join(chance.choice(list("uvwxyz"), chance.integers(0, 60))), shared[i % 5], "\n",
                                shared[(i * 3 + i // 5) % 5][:200], "end"])) for i in range(30)]
    docs += [(40, "b " * 500), (41, "b " * 60), (42, None), (43, " \x0b"), (44, docs[3][1]), (44, docs[3][1]), (None, docs[4][1]), (None, "a b " * 40)]
    rows = [(i, text, "x", 1, 0, "x") for i, text in docs]
    first: dict[tuple, float] = {}
    named = sorted(((float("inf") if i is None else i, i, (text or "").split()) for i, text in docs), key=lambda d: d[0])
    for place, _, words in named:
        for s in range(len(words) - 49):
            first.setdefault(tuple(words[s:s + 50]), place)
    expected = []
    for place, i, words in named:
        gone = {w for s in range(len(words) - 49) if first[tuple(words[s:s + 50])] < place for w in range(s, s + 50)}
        expected.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert sum(n > 0 for _, _, n, _ in expected) > 15
    assert repeated_passages.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Tries edits in the order of their cost, then of their initials, until the turns are in order."""
    heap, done = [(0, "", 0, "", [])], set()
    while True:
        cost, edits, at, roles, out = heapq.heappop(heap)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, out
        ways = [(5, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            ways.append((2, "D", at + 1, "", ""))
            if text.strip() and (role, text) not in turns[:at]:
                cut = 0 if text.strip()[-1] in ".!?" else 5
                ways += [(cut, "K", at + 1, role, text)] + [(cut + 1, "R", at + 1, r, text) for r in ("user", "assistant")]
        for price, edit, then, role, text in ways:
            if edit == "D" or role and re.fullmatch("s?(ua)*u?", roles + role[0]):
                heapq.heappush(heap, (cost + price, edits + edit, then, roles + role[:1], out + [(role, text)] * (edit != "D")))


def test_repairs_equal_a_search_for_the_cheapest_edits(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "TURNS_AT_ONCE", 50)
    chance = np.random.default_rng(3)
    texts = ["Fine.", "Is it?", "cut off", " \t", "Yes!", "And this.", "", "So it is. "]
    rows = [(int(i), int(t), str(chance.choice(["system", "user", "assistant", "user", "assistant", "tool"])),
             str(chance.choice(texts)) + ("" if chance.random() < 0.5 else f" {t}.")) for i in range(150) for t in range(i % 12)]
    rows += [(500, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(300)] + [(501, None, None, None), (501, 4, "user", "Hi.")]
    conversations = defaultdict(list)
    for i, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] if r[1] is not None else -1)):
        conversations[i].append((role or " ", text or (" " if text is None else "")))
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id BIGINT, turn INT, role STRING, text STRING, cost STRING").repartition(4)
    audits = {r.conv_id: r for r in turn_repair.audit(frame).collect()}
    repaired = defaultdict(list)
    for r in turn_repair.repair(frame).orderBy("conv_id", "place").collect():
        repaired[r.conv_id].append((r.role, r.text))
    assert set(audits) == set(conversations)
    for i, turns in conversations.items():
        assert (audits[i].cost, audits[i].audit, repaired[i]) == cheapest_repair(turns)
    assert (audits[501].gaps, audits[501].blank, audits[501].illegal) == (0, 1, 1)
    assert turn_repair.audit(frame.limit(0)).collect() == turn_repair.repair(frame.limit(0)).collect() == []
