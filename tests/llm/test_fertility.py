"""Tokenizer figures against plain counts, and verdicts on texts that fit their vocabularies or don't."""

import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from floorpace.llm import fertility
from floorpace.llm.vocabularies import load
from floorpace.llm.words import Words

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")

DOCS = "doc_id long, text string, lang string, language string, kept string"
PROSE = ("the people of this town have always known that water comes down from the hills in spring and that every house "
         "near the old bridge should keep its doors closed until summer because nobody can say how high the river will rise").split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(PROSE, k=n))


@pytest.mark.parametrize("name", fertility.VOCABULARIES.values())
def test_figures_equal_plain_counts(name):
    vocabulary = load(FOLDER, (name,))[0]
    texts = ["", prose(1, 200), "x \U0001f9ff 漢字 x", "one"]
    tokens, broken, entropy = vocabulary.measure(Words(pa.array(texts)))
    for i, text in enumerate(texts):
        each = [t for word in vocabulary.encode(text.split()) for t in word]
        shares = [n / len(each) for n in Counter(each).values()]
        assert (tokens[i], broken[i]) == (len(each), sum(bool(vocabulary.broken[t]) for t in each))
        assert entropy[i] == pytest.approx(-sum(s * math.log2(s) for s in shares))
    assert broken[2] > 0 and broken[1] == 0
