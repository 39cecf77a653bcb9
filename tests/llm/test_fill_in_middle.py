"""Fill-in-the-middle examples: exact round trips through frames of any size."""

import hashlib
import random

from floorpace.llm import fill_in_middle as fim

DOCS = "doc_id long, text string, n long, form string, ends string"


def text_of(draw, n):
    return "".join(draw.choices("ab<>PSM é漢\U0001f600\n", k=n))


def framed(text, frame_chars):
    writer = fim.FrameWriter(frame_chars)
    writer.add(text)
    return writer.finish()


def test_parts_of_a_framed_text():
    draw = random.Random(1)
    for _ in range(300):
        text, size = text_of(draw, draw.randint(0, 60)), draw.randint(1, 20)
        frames = framed(text, size)
        a, b = sorted(draw.choices(range(len(text) + 1), k=2))
        assert len(frames) == len(text) and "".join(frames.read(a, b)) == text[a:b]


def test_every_cut_can_be_turned_back():
    draw = random.Random(2)
    for _ in range(500):
        text = text_of(draw, draw.randint(1, 80))
        if any(mark in text for mark in (fim.PREFIX, fim.SUFFIX, fim.MIDDLE)):
            continue
        a, b = sorted(draw.choices(range(len(text) + 1), k=2))
        writer = fim.FrameWriter(draw.randint(1, 30))
        frames = framed(text, writer.frame_chars)
        for form, expected in (("psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"), ("spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"),
                               ("plain", text)):
            example = fim.infill(frames, form, a, b, writer)
            assert "".join(example.read()) == expected
            assert "".join(fim.restore(example, form)) == text


def test_whole_frames_are_copied():
    frames = framed("abcdefghij" * 10, 10)
    example = fim.infill(frames, "psm", 35, 72, fim.FrameWriter(10))
    assert len(set(frames.frames) & set(example.frames)) == 1 and frames.frames[0] in example.frames
