"""Fingerprints, decontamination, line dedup and near-duplicates against brute force on small rows."""

import random
import textwrap

import pyarrow as pa
import pytest

from floorpace.llm import fingerprints, line_dedup, near_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(n)]


def shingle_set(text):
    words = [w for w in "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_lines(texts):
    """Texts by id; equal windows beyond the first go, but for the lines of an overlapping first one."""
    first, gone = {}, {}
    for i, t in sorted(texts.items()):
        lines = [x.strip(" ") for x in t.split("\n")]
        for at in range(len(lines) - 2):
            w = tuple(lines[at:at + 3])
            if not any(w):
                continue
            if w not in first:
                first[w] = (i, at)
            else:
                j, p = first[w]
                gone.setdefault(i, set()).update(range(max(at, p + 3) if i == j else at, at + 3))
    return {i: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone.get(i, ())) for i, t in texts.items()}


def test_windows_of_a_text_do_not_depend_on_the_texts_around_it():
    text = " ".join(prose(1, 200))
    windows = lambda texts: line_dedup.Layout(pa.array(texts)).windows(3)
    alone = set(windows([text]).window)
    for k in range(20):
        among = windows([" ".join(prose(100 + k, 60)), text, " ".join(prose(200 + k, 60))])
        assert set(among.window[among.row == 1]) == alone


@pytest.mark.parametrize("words", range(8, 13))
def test_short_texts_with_a_word_more_share_a_sketch(words):
    for seed in range(300):
        text = prose(seed, words + 1)
        a, b, c = (near_dedup.labelled_shingles(" ".join(t)) for t in (text, text[1:], text[:-1]))
        assert near_dedup.similarity(a, b) >= near_dedup.SIMILARITY
        assert set(near_dedup.sketches(a)) & set(near_dedup.sketches(b))
        assert set(near_dedup.sketches(a)) & set(near_dedup.sketches(c))


def test_similarity_is_that_of_the_best_alignment():
    words = prose(9, 300)
    a = near_dedup.labelled_shingles(" ".join(words))
    b = near_dedup.labelled_shingles(" ".join(words[:100] + ["new"] + words[101:]))
    assert near_dedup.similarity(a, b) == pytest.approx(291 / 301)
    assert near_dedup.similarity(a, a) == 1.0
    assert near_dedup.similarity(a, near_dedup.labelled_shingles(" ".join(prose(10, 300)))) == 0.0
