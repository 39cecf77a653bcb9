"""Archives, shards, mixtures, chat examples and the two classifiers, with odd rows."""

import random
from collections import Counter
from fractions import Fraction
from itertools import islice

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from floorpace.llm import chat, mixing, sharding, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, position long, shard string"


def test_records_of_any_length_are_read_alone():
    """Random bytes don't compress, so the frames end before, at and after the reader's pieces."""
    r = random.Random(3)
    records = [r.randbytes(n) for n in (0, 1, 700, warc.PIECE_BYTES - 12, warc.PIECE_BYTES, 3 * warc.PIECE_BYTES, 5)]
    dictionary = warc.build_dictionary(records)
    writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    archive = warc.DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary
    archive += b"".join(writer.compress(x) + warc.EMPTY_FRAME for x in records)
    assert list(warc.frames(archive)) == records
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.frames(archive[:-12]))


@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=60))
def test_differencing_loses_nothing(sizes):
    ways = sharding.difference([[s, 0, 0, 0] for s in sizes])
    assert all(sorted(w) == [0, 1, 2, 3] for w in ways)
    sums = Counter()
    for s, w in zip(sizes, ways, strict=True):
        sums[w[0]] += s
    assert max(sums.values()) - min(sums[k] for k in range(4)) <= max(sizes)


@pytest.mark.parametrize("weights", [[1, 1, 1], [0.9, 0.0999, 0.0001], [5.5, 3, 1, 0.01], [2**0.5, 3**0.5, 7], [1]])
def test_sources_stay_within_a_block_of_their_exact_weights(weights):
    weight = dict(enumerate(weights))
    share = {s: Fraction(w) / sum(map(Fraction, weights)) for s, w in weight.items()}
    done = Counter()
    slots = islice(mixing.schedule(dict.fromkeys(weight, 10**9), weight), 100_000)
    for slot, source in enumerate(slots, 1):
        done[source] += 1
        assert abs(done[source] - share[source] * slot) < 1
        if slot % 997 == 0:
            assert all(abs(done[s] - share[s] * slot) < 1 for s in weight)


def test_sources_that_run_out_leave_their_place_to_the_others():
    got = list(mixing.schedule({"a": 5, "b": 40, "c": 0, "d": 45}, {"a": 1, "b": 1, "c": 1, "d": 2}))
    assert Counter(got) == {"a": 5, "b": 40, "d": 45}
    rest = got[max(i for i, s in enumerate(got) if s == "a") + 1:]
    assert abs(Counter(rest[:30])["d"] - 20) < 1


@given(st.text(st.sampled_from("\\<|>/s[]INSTY \n"), max_size=40))
def test_escaping_is_reversible(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in chat.CONTROL)
    assert list(chat.parse_turns(chat.format_turn(text, text)[0])) == [(text, text)]


def words(r, letters):
    return " ".join("".join(r.choices(letters, k=r.randint(2, 6))) for _ in range(40))


@pytest.mark.parametrize("text, found", [("Zorro zo", {"zorro", "zo", "zor*", "zorr*"}), (None, set()), ("4 _", set())])
def test_terms(text, found):
    assert toxicity.terms(text) == found
