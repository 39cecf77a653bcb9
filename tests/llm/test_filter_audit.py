"""The filter audit against SQL, and its tries and word counts against plain Python."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from floorpace.llm import text_tries, words

DOCS = "doc_id long, text string, lang string, failed string, copy boolean"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_are_counted_as_a_regular_expression_finds_them():
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab \t\n\v\f\r\x1c\x85\xa0é漢\U0001f600", k=draw.randint(0, 40))) for _ in range(500)] + ["", "  "]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = list(words.slices([batch], "text", most=200))
    assert [t for p in parts for t in p["text"].to_pylist()] == texts and len(parts) > 20
    for part in parts:
        found = [WORD.findall(t) for t in part["text"].to_pylist()]
        own = words.Words(part["text"])
        assert own.count().tolist() == [len(f) for f in found]
        assert own.count_distinct().tolist() == [len(set(f)) for f in found]
        assert words.count_characters(part["text"], b"ab").tolist() == [t.count("a") + t.count("b") for t in part["text"].to_pylist()]


def test_repeated_runs_count_each_word_once():
    draw = random.Random(2)
    texts = [" ".join(draw.choices("abc", k=draw.randint(0, 20))) for _ in range(500)]
    expected = []
    for t in texts:
        runs = list(zip(t.split(), t.split()[1:], t.split()[2:]))
        often = Counter(runs)
        expected.append(len({i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}))
    assert words.Words(pa.array(texts)).count_repeated().tolist() == expected


def test_a_trie_keeps_the_smallest_key_of_each_text():
    draw = random.Random(3)
    trie, least = text_tries.TextTrie(), {}
    rows = [("".join(draw.choices("ab", k=draw.randint(0, 7))), draw.randint(0, 999)) for _ in range(2000)]
    ends = [(t, trie.insert(t, k)) for t, k in rows]
    for t, k in rows:
        least[t] = min(k, least.get(t, k))
    assert all(end.least == least[t] for t, end in ends)
    assert trie.insert("never given", None).least is None
