"""Fill-in-the-middle texts against plain slicing, and their exact round trip."""

import hashlib

import pytest

from stridekit.llm import infill
from stridekit.llm.infill import digests, fill_in_middle, output_texts, restored, store_frames

TEXTS = [None, "", "a", "é😀" * 400, "has <S> inside", "one two three " * 300, "x" * 999, "x" * 999] + [f"text {i} " * i for i in range(60)]


def expected(doc_id, text, seed):
    text = text or ""
    drawn = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return "plain", None, None, text
    if order % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("frame_chars", [infill.FRAME_CHARS, 7])
def test_outputs_match_slices_and_restore_the_text(spark, monkeypatch, frame_chars):
    monkeypatch.setattr(infill, "FRAME_CHARS", frame_chars)
    table = spark.createDataFrame([(i, t, b"", 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, frames binary, n int")
    stored = store_frames(table)
    assert max(len(r.frames) for r in stored.collect()) == (1 if frame_chars > 7 else 600)
    for seed in (1, 2):
        filled = fill_in_middle(stored, seed)
        outputs = {r.doc_id: (r.form, r.text) for r in output_texts(filled).collect()}
        rows = {r.doc_id: r for r in digests(filled).collect()}
        for i, text in enumerate(TEXTS):
            form, prefix, middle, output = expected(i, text, seed)
            assert outputs[i] == (form, output)
            assert tuple(rows[i])[1:] == (len(text or ""), form, prefix, middle, hashlib.sha256(output.encode()).hexdigest(),
                                          hashlib.sha256((text or "").encode()).hexdigest())
        assert {"plain", "psm", "spm"} == {form for form, _ in outputs.values()}


def test_frames_outside_a_cut_move_unopened(monkeypatch):
    text = "".join(map(chr, range(97, 117)))
    frames = [infill.pack(text[i:i + 5]) for i in range(0, 20, 5)]
    opened = []
    monkeypatch.setattr(infill, "unpack", lambda frame, real=infill.unpack: opened.append(frame) or real(frame))
    part = infill.section([5, 10, 15, 20], frames, 3, 20)
    assert opened == frames[:1] and part[1:] == frames[1:]
    assert b"".join(restored("plain", part)).decode() == text[3:]


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "no id"), (5, "same row"), (5, "same row")], "doc_id bigint, text string")
    rows = digests(fill_in_middle(store_frames(table))).collect()
    assert len(rows) == 3 and len(set(rows)) == 2
    assert digests(fill_in_middle(store_frames(table.limit(0)))).count() == 0
