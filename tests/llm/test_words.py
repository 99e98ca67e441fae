import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words_of
from tillworks.llm.arrays import BLOCK_BYTES, iter_block_slices
from tillworks.llm.minhash import compute_shingle_sets
from tillworks.llm.words import tokenize_words, tokenize_on_whitespace

TEXTS = st.lists(st.none() | st.text("aAb\x00é🙂 \n\x0c", max_size=60), max_size=6)
examples = settings(deadline=None, database=None, derandomize=True)


@examples
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize_on_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    pairs = set(zip(expected, words.hashes().tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(words.hashes()))
    assert list(words.offsets[1:] - words.offsets[:-1]) == [
        len(words_of(text)) for text in texts
    ]


@examples
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_match_reference_sizes_and_overlaps(texts, size):
    hashes, offsets = compute_shingle_sets(pa.array(texts, pa.string()), size)
    expected = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    assert list(offsets[1:] - offsets[:-1]) == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


def test_tokenize_words_ignores_case_and_punctuation_and_uses_code_point_offsets():
    texts = ["İ “ÉTÉ”—東京。x-1 z", "été"]
    words = tokenize_words(pa.array(texts))
    starts, ends = words.spans(*[range(6)] * 2)
    assert [texts[0][start:end] for start, end in zip(starts, ends)] == [
        "İ",
        "ÉTÉ",
        "東京",
        "x",
        "1",
        "z",
    ]
    assert words.hashes()[1] == words.hashes()[6]


def test_block_slices_cover_each_row_once_and_isolate_oversized_rows():
    texts = pa.array(["a", None, "b" * 2 * BLOCK_BYTES, "c"])
    assert list(iter_block_slices(texts)) == [slice(0, 2), slice(2, 3), slice(3, 4)]
