"""Test that token shards round-trip the exact tokenizer output for each text."""

import io
import zlib
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from stockflow.llm import token_shards
from stockflow.llm.plane_files import PlaneReader, PlaneWriter
from stockflow.llm.queries import load_word_vocabulary
from stockflow.llm.token_shards import TokenShards
from stockflow.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpora import (
    documents,
    numbered,
    generate_prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\xa0\x01\0'sΣİ́é😀.7",
    "<|endoftext|>",
    "<|",
    "word",
    "'ll",
]


@pytest.fixture(scope="module")
def encoders():
    vocabulary = load_word_vocabulary()
    return Encoder(vocabulary), Encoder(replace(vocabulary, ignores_spaces=False))


def write_to_stream(chunks, block_ids=8, plane_bits=8):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, block_ids, plane_bits)
    for chunk in chunks:
        writer.append(np.array(chunk, np.uint32))
    writer.finish()
    return stream


@settings(max_examples=150)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1))),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
)
def test_range_reads_return_written_ids(chunks, block_ids, plane_bits):
    ids = sum(chunks, [])
    reader = PlaneReader(write_to_stream(chunks, block_ids, plane_bits))
    assert reader.read(0, len(ids)).tolist() == ids
    for start in range(len(ids) - 3, 0, -5):
        assert reader.read(start, 3).tolist() == ids[start : start + 3]
    with pytest.raises(IndexError):
        reader.read(len(ids), 1)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_high_bits_add_negligible_storage(plane_bits):
    ids = np.random.default_rng(0).integers(1 << 12, size=200_000)
    assert len(write_to_stream([ids], 1 << 16, plane_bits).getvalue()) < 1.53 * len(ids)


def test_corrupt_file_raises():
    # Simulate corruption by truncating the file and by overwriting a byte.
    content = write_to_stream([range(50, 58)]).getvalue()
    with pytest.raises(ValueError, match="Not a complete"):
        PlaneReader(io.BytesIO(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(content.replace(bytes([52, 53]), bytes([52, 0])))).read(
            0, 1
        )


@settings(max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    by_word, by_text = (
        encoder.encode(pa.array(texts, pa.string())) for encoder in encoders
    )
    assert [part.tolist() for part in by_word] == [part.tolist() for part in by_text]


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr("stockflow.llm.tokenizing.REMEMBERED_IDS", 30)
    for seed in range(4):
        by_word, by_text = (
            encoder.encode(pa.array([generate_prose(seed, 300)]))[0]
            for encoder in encoders
        )
        assert by_word.tolist() == by_text.tolist()


@pytest.mark.parametrize("by_bytes", [False, True])
def test_shards_contain_all_documents_in_order(spark, scattered, tmp_path, by_bytes):
    vocabulary = (
        Vocabulary.from_file("byte_bpe_50k.json", 50256)
        if by_bytes
        else load_word_vocabulary()
    )
    rows = [(-5, None), (0, ""), *((n, generate_prose(n, 7 * n)) for n in range(1, 40))]
    rows += [
        (40, "twice"),
        (40, "twice"),
        (2**40, generate_prose("long", 20_000)),
        (None, "no id"),
    ]
    input_df = with_conflicting_columns(documents(spark, *rows)).repartition(4)
    folder = str(tmp_path / "new folder")
    plane_bits = 1 if by_bytes else 8
    TokenShards(spark, folder).write(
        input_df, vocabulary, block_ids=500, plane_bits=plane_bits
    )

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    shards = TokenShards(spark, folder)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    ids = [[*encoding.ids, vocabulary.end_id] for encoding in encodings]
    actual_rows = shards.read().select("start", "doc_id", "ids", "shard").collect()
    offsets = accumulate(map(len, ids), initial=0)
    assert sorted(row[:3] for row in actual_rows) == [
        *zip(offsets, (key for key, _ in rows), ids)
    ]
    assert len({row.shard for row in actual_rows}) > 4
    checksums = sorted(shards.checksums()["start", "ids_crc32"].collect())
    assert [crc for _, crc in checksums] == [
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids
    ]
    assert shards.read(shards.documents().filter("doc_id = 9")).first().ids == ids[10]
    with pytest.raises(FileExistsError):
        shards.write(input_df, vocabulary)


def test_task_retry_does_not_lose_or_duplicate_documents(
    spark, scattered, tmp_path, monkeypatch
):
    write_shard = token_shards._write_shard

    def fail_first_attempt(*args):
        for batch in write_shard(*args):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor was lost")

    def write_and_get_checksums(name):
        shards = TokenShards(spark, str(tmp_path / name)).write(
            df, load_word_vocabulary()
        )
        return sorted(shards.checksums()["doc_id", "start", "ids_crc32"].collect())

    df = numbered(spark, [generate_prose(n, 20) for n in range(4)])
    baseline = write_and_get_checksums("calm")
    monkeypatch.setattr(token_shards, "_write_shard", fail_first_attempt)
    assert write_and_get_checksums("retried") == baseline
