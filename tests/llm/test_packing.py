from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shipledger.llm.packing import split_into_power_of_two_pieces, pack_documents
from shipledger.llm.queries import packed_sequences, tokenizer_file
from shipledger.llm.tokens import TokenEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_document_texts,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_splits_lengths_into_powers_of_two():
    doc_indices, piece_lengths = split_into_power_of_two_pieces(
        np.array([1, 8, 21, 7]), max_length=8
    )
    assert list(zip(doc_indices, piece_lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 1),
        (3, 4),
        (3, 2),
        (3, 1),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(draw, name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    fragments = [*"  \n\t\xa0\u2003\x85\x1c", *"aéя字'7!", "the", "'s", "<|endoftext|>"]
    texts = [
        "".join(draw.choices(fragments, k=draw.randrange(25))) for _ in range(2_000)
    ]
    token_ids, offsets = TokenEncoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("max_tasks", [2, 100])
def test_packing_round_trips_documents_and_fills_batches(
    split_spark, draw, ids_of, max_tasks
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(draw, 20_000),
        *(generate_text(draw, draw.randrange(60)) for _ in range(300)),
    ]
    options = {"max_length": 64, "batch_tokens": 128, "max_tasks": max_tasks}
    packed_df = pack_documents(
        documents(split_spark, texts), tokenizer_file(), end_id=1, **options
    )
    pieces = packed_df.orderBy("doc_id", "start").collect()
    reconstructed = [[] for _ in texts]
    for piece in pieces:
        assert (
            piece.start == len(reconstructed[piece.doc_id])
            and len(piece.token_ids) == 4 * piece.length
        )
        reconstructed[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert reconstructed == [ids_of(text) for text in texts]

    assert sorted(piece.sequence_id for piece in pieces) == list(range(len(pieces)))
    batch_sizes = Counter((piece.length, piece.batch) for piece in pieces)
    assert {length for length, _ in batch_sizes} == {1, 2, 4, 8, 16, 32, 64}
    for (length, batch), count in batch_sizes.items():
        assert count * length == 128 or (length, batch + 1) not in batch_sizes


def test_report_includes_checksum_for_each_piece(spark, sample_source, ids_of):
    token_ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in read_document_texts(sample_source).items()
    }
    pieces = packed_sequences(spark, sample_source).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
        assert piece.offset == 0 and 2048 % piece.length == 0


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            documents(spark, []), tokenizer_file(), end_id=1, max_length=1_000
        )
