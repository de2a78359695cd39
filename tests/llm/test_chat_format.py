"""Formatted conversations come back turn by turn, with each answer learned once."""

from __future__ import annotations

import hashlib

from cohortscan.llm import chat_format

# Made up: texts with control strings, escapes, odd roles and no text.
ODD = [(1, 0, "system", "be <s>brief</s> ~1 ~0 <~1s>"), (1, 1, "user", "</s></s>~"), (1, 2, "assistant", "<"), (1, 3, "assistant", "a\nb\n"),
       (2, None, None, None), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (3, 0, "odd\nrole~2", "😀 x"), (3, 1, "assistant", "😀</s>"),
       (None, 0, "user", "no id")]


def conversations(rows):
    found = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def long_rows():
    return [(9, i, ("user", "assistant")[i % 2] if i else "system", f"turn {i} " * (1 + 7 * i % 40)) for i in range(60)]


def test_round_trip_and_loss(spark, small_tables):
    table = [tuple(r) for r in spark.read.parquet(f"{small_tables}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    rows = ODD + long_rows() + [(r[0] + 1000, *r[1:]) for r in table]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id bigint, turn bigint, role string, text string, window string")
    for budget, history in ((1024, 256), (60, 40), (1, 0)):
        got = chat_format.read_windows(chat_format.format_windows(frame, budget, history)).collect()
        want = conversations(rows)
        assert len(got) == len(want)
        for r in got:
            assert [tuple(t) for t in r.turns] == want[r.conv_id]
            assert r.learned == [text for role, text in want[r.conv_id] if role == "assistant"]


def test_windows_repeat_little(spark):
    frame = spark.createDataFrame(long_rows(), "conv_id bigint, turn bigint, role string, text string")
    windows = chat_format.format_windows(frame, budget=200, history=60).orderBy("window").collect()
    assert len(windows) > 5 and windows[0].n_repeated == 0
    assert all(w.formatted.startswith("<s>system\nturn 0") for w in windows)
    assert any(w.n_repeated > 1 for w in windows)


def test_digests(spark):
    frame = spark.createDataFrame(ODD[:4], "conv_id bigint, turn bigint, role string, text string")
    r = chat_format.digests(frame).first()
    turns = "".join(f"{role}\n{text}\n" for _, _, role, text in ODD[:4])
    assert (r.n_turns, r.turns_sha256) == (4, hashlib.sha256(turns.encode()).hexdigest())
    assert (r.loss_chars, r.loss_sha256) == (5, hashlib.sha256(b"<a\nb\n").hexdigest())
    assert chat_format.digests(frame.limit(0)).count() == 0


def plain_windows(sizes, has_system, budget, history):
    """Turn numbers of each window, new and repeated, by a loop over the turns."""
    windows, held = [], budget
    for i, size in enumerate(sizes):
        if held + size > budget:
            first = i
            while first > 0 and sum(sizes[first - 1:i]) <= history:
                first -= 1
            lead = sizes[0] if has_system and i else 0
            recent = sum(sizes[first:i])
            if lead + recent + size > budget:
                first, recent = i, 0
            old = [j for j in range(first, i) if j in windows[-1][1]]
            windows.append((sorted({*old, *([0] if lead else [])}), []))
            held = lead + recent
        windows[-1][1].append(i)
        held += size
    return windows


def test_windows_keep_to_the_budget(spark):
    rows = long_rows() + [(c, i, "user" if i % 2 == 0 else "assistant", "word " * n) for c, sizes in
                          ((10, [300] * 9), (11, [5, 2000, 5, 90, 1020, 1021, 3]), (12, [1020])) for i, n in enumerate(sizes)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    for budget, history in ((1024, 256), (200, 60), (90, 85)):
        found = {}
        for w in chat_format.format_windows(frame, budget, history).orderBy("conv_id", "window").collect():
            found.setdefault(w.conv_id, []).append(w)
        for conv, windows in found.items():
            turns = [r for r in rows if r[0] == conv]
            sizes = [len(r[3].split()) + 4 for r in turns]
            plain = plain_windows(sizes, turns[0][2] == "system", budget, history)
            assert [w.n_repeated for w in windows] == [len(old) for old, _ in plain]
            assert [w.formatted for w in windows] == [
                "".join(f"<s>{turns[i][2]}\n{turns[i][3]}</s>" for i in old + new) for old, new in plain]
            for old, new in plain:
                assert sum(sizes[i] for i in old + new) <= budget or len(new) == 1 and set(old) <= {0}
