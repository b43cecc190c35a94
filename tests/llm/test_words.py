import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from coinwake.llm.words import hash_words, extract_letter_words, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x00éA1-\u0301 中", max_size=90), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_and_hashes_match_builtin_split(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    tokens = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    tokens_by_text = [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert tokens_by_text == [(text or "").encode().split() for text in texts]
    hashes = hash_words(words).tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    variants = [
        f"{'a' * pos}b{'a' * (length - pos)}"
        for length in range(70)
        for pos in range(length + 1)
    ]
    assert len(set(hash_words(split_words(pa.array(variants))).tolist())) == len(
        variants
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_letter_words_match_reference_regex(texts):
    texts = [text or "" for text in texts]
    vocabulary, indices, offsets = extract_letter_words(pa.array(texts, pa.string()))
    tokens = vocabulary.take(indices).to_pylist()
    matches_by_text = [regex.findall(r"[\p{L}\p{M}]+", text.lower()) for text in texts]
    expected = [
        [token for token in matches if regex.search(r"\p{L}", token)]
        for matches in matches_by_text
    ]
    assert [tokens[start:end] for start, end in zip(offsets, offsets[1:])] == expected
