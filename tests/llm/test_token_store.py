from __future__ import annotations

import json
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketloom.errors import MarketloomError
from marketloom.llm import queries
from marketloom.llm.token_store import (
    read_document,
    read_token_store,
    write_token_store,
)
from marketloom.llm.tokenizing import Encoder, encoder_for, tokenizer_definition
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

FRAGMENTS = [
    *" \n\t\r.,'!aZ9éΣİ日\u0085  　̸́\x1c\x00",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "😀",
]
cached_tokenizer_definition = cache(tokenizer_definition)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(cached_tokenizer_definition(name))


def encode_with_library(
    text: str | None, name: str = queries.STORE_TOKENIZER, end_id: int = 0
) -> np.ndarray:
    return np.array(
        [
            *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
            end_id,
        ],
        "<u4",
    )


@pytest.mark.parametrize("name", [queries.STORE_TOKENIZER, queries.PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = encoder_for(cached_tokenizer_definition(name))
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    assert encoder.cuts_words
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_with_library(text, name, 7).tolist() for text in texts]


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(cached_tokenizer_definition(queries.STORE_TOKENIZER))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(tokenizer_config))
    assert not encoder.cuts_words
    assert encoder.encode(pa.array(["a, b.\nc"]), 0)[0].tolist() == [
        *encoder.tokenizer.encode("a, b.\nc").ids,
        0,
    ]


def test_round_trip_over_several_shards(spark, tmp_path, many_partitions):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(300, 0, -2)),
        *make_edge_case_rows(),
    ]
    rows += [(500, generate_text(seed, 120_000)) for seed in "aaa"]
    store_dir = tmp_path / "a store"
    docs_df = create_documents_df(spark, rows, "ids", "start", "file")
    write_token_store(
        docs_df,
        str(store_dir),
        cached_tokenizer_definition(queries.STORE_TOKENIZER),
        shard_bytes=1000,
    )
    # Simulate a partial shard left behind by a task whose executor was lost.
    (store_dir / "shard-0000000-00000-abandoned.tok").write_bytes(b"half a shard")

    stored_rows = read_token_store(spark, str(store_dir)).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, bytes(row.ids)) for row in stored_rows
    ) == to_multiset((i, encode_with_library(t).tobytes()) for i, t in rows)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()
    assert list(store_dir.glob("shard-*-00001-*.tok"))
    assert (
        read_document(spark, str(store_dir), 38).tolist()
        == encode_with_library(generate_text(38, 38)).tolist()
    )
    with pytest.raises(KeyError):
        read_document(spark, str(store_dir), 39)


def test_store_rejects_overwrite_and_dictionary_mismatch(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, "one short text")])
    tokenizer = cached_tokenizer_definition(queries.STORE_TOKENIZER)
    write_token_store(docs_df, str(tmp_path), tokenizer, end_id=70_000)
    assert read_document(spark, str(tmp_path), 1)[-1] == 70_000
    with pytest.raises(MarketloomError, match="not empty"):
        write_token_store(docs_df, str(tmp_path), tokenizer)
    (tmp_path / "dictionary.zstd").write_bytes(b"made up to differ")
    with pytest.raises(MarketloomError, match="another dictionary"):
        read_document(spark, str(tmp_path), 1)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, []),
        str(tmp_path),
        cached_tokenizer_definition(queries.STORE_TOKENIZER),
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_sample_corpus_is_compressed_with_trained_dictionary(
    spark, sample_dir, tmp_path
):
    expected = []
    start = 0
    size_without_dictionary = 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        token_ids = encode_with_library(text)
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
        size_without_dictionary += len(zstandard.compress(token_ids.astype("<u2")))
    assert to_multiset(
        queries.stored_token_ids(spark, sample_dir, str(tmp_path))
    ) == to_multiset(expected)
    assert (
        zstandard.ZstdCompressionDict(
            (tmp_path / "dictionary.zstd").read_bytes()
        ).dict_id()
        != 0
    )
    assert (
        sum(shard.stat().st_size for shard in tmp_path.glob("*.tok"))
        < 0.9 * size_without_dictionary
    )
