import json
import random
from functools import cache, partial
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coinwake.llm import bpe
from coinwake.llm.arrays import strings_to_buffers, buffers_to_strings
from coinwake.llm.bpe import (
    find_chunk_boundaries,
    decode_tokens,
    encode_texts,
    encode_shared_chunks,
)
from coinwake.llm.queries import BPE_FILE, token_round_trip, resolve_tokenizer_path
from coinwake.llm.word_encoder import encode_words, load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    join_with_random_whitespace,
    with_conflicting_columns,
)

TOKENIZER_FILES = [BPE_FILE, "byte_bpe_50k.json"]
FRAGMENTS = [
    "the",
    "Th",
    "ing",
    "'s",
    "'ll",
    "'",
    ".",
    ",",
    "...",
    "12",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
]
FRAGMENTS += [
    "\N{NO-BREAK SPACE}",
    "\N{EN QUAD}",
    "\N{OGHAM SPACE MARK}",
    "\N{IDEOGRAPHIC SPACE}",
    "é",
    "İ",
    "ΟΣ",
]
FRAGMENTS += [
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING CEDILLA}",
    "\N{COMBINING LONG SOLIDUS OVERLAY}",
    "😀",
    "中",
]
FRAGMENTS += [
    "\N{HANGUL CHOSEONG KIYEOK}",
    "\N{HANGUL JUNGSEONG A}",
    "<|endoftext|>",
    "<|end",
]


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=80).map(
            "".join
        ),
        max_size=5,
    ),
    chunk_bytes=st.sampled_from([1, 4, 30]),
)
@settings(deadline=None, max_examples=200)
def test_chunked_encoding_matches_full_text_encoding(name, texts, chunk_bytes):
    texts = [text * 3 for text in texts]
    empty_shared_ids = pa.array([], pa.list_(pa.list_(pa.int32())))
    token_ids = bpe._encode(
        pa.array(texts, pa.string()),
        partial(encode_words, library(name), {}),
        {},
        empty_shared_ids,
        chunk_bytes,
    )
    assert token_ids.to_pylist() == [reference_token_ids(name, text) for text in texts]


def test_shared_chunks_are_independent_of_passage_offset(spark):
    rng = random.Random(9)
    passage = join_with_random_whitespace(rng, generate_words(rng, 2000))
    texts = [
        join_with_random_whitespace(rng, generate_words(rng, length)) + passage
        for length in (0, 33, 500)
    ]
    data, offsets = strings_to_buffers(pa.array([passage]))
    chunks = buffers_to_strings(
        data, find_chunk_boundaries(data, offsets, 64)
    ).to_pylist()
    encoder = spark.sparkContext.broadcast((library(BPE_FILE), {}))

    shared_chunks = [
        bytes(row.chunk)
        for row in encode_shared_chunks(
            create_documents_df(spark, texts), encoder, 64, 1 << 20
        ).collect()
    ]
    assert (
        len(chunks) > 50
        and set(chunks[2:]) <= set(shared_chunks)
        and len(shared_chunks) == len(set(shared_chunks))
    )
    assert (
        0
        < sum(
            len(row.chunk)
            for row in encode_shared_chunks(
                create_documents_df(spark, texts), encoder, 64, 2000
            ).collect()
        )
        <= 2000
    )


@pytest.mark.parametrize(
    ("name", "shared_bytes"),
    [(TOKENIZER_FILES[0], 1 << 20), (TOKENIZER_FILES[1], 3000)],
)
def test_encoding_and_decoding_match_reference_tokenizer(spark, name, shared_bytes):
    rng = random.Random(10)
    passage = "".join(rng.choices(FRAGMENTS, k=3000))
    texts = EDGE_CASE_TEXTS * 2 + [
        join_with_random_whitespace(rng, generate_words(rng, 40_000)),
        "".join(rng.choices("abc", k=30_000)),
    ]
    texts += [
        join_with_random_whitespace(rng, generate_words(rng, 30))
        + passage[rng.randrange(900) :]
        for _ in range(20)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None, 1, 1, *range(3, len(texts))])
    )
    rows = decode_tokens(
        encode_texts(docs_df, resolve_tokenizer_path(name), 48, shared_bytes),
        resolve_tokenizer_path(name),
    ).collect()
    assert len(rows) == len(texts) and rows[0].words == "words"
    for row in rows:
        assert row.token_ids == reference_token_ids(name, row.text)
        assert row.decoded == library(name).decode(
            row.token_ids, skip_special_tokens=False
        )
        assert name == BPE_FILE or row.decoded == (row.text or "")


def test_handles_invalid_token_ids_and_empty_input(spark):
    tokenizer_path = resolve_tokenizer_path(BPE_FILE)
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([320, None, -1, 10**6, 49407],)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in decode_tokens(token_ids_df, tokenizer_path).collect()
    ] == ["", "", "a</w> <|endoftext|>"]
    assert (
        decode_tokens(
            encode_texts(create_documents_df(spark, []), tokenizer_path), tokenizer_path
        ).collect()
        == []
    )


def test_rejects_tokenizer_without_pre_tokenizer(tmp_path):
    config = json.loads(library(BPE_FILE).to_str()) | {"pre_tokenizer": None}
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="start afresh"):
        load_tokenizer(str(tmp_path / "unsplit.json"))


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    expected = []
    for doc in sample_rows("documents"):
        token_ids = reference_token_ids(BPE_FILE, doc["text"])
        texts = " ".join(map(str, token_ids)), library(BPE_FILE).decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc["doc_id"],
                len(token_ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert sorted(token_round_trip(spark, sample_dir).collect()) == sorted(expected)
