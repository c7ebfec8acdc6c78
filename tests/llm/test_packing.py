import os
import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hitwatch.llm import queries, tokenising
from hitwatch.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    make_docs,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    read_sample_rows,
    collect_tuples,
)

TEXT_FRAGMENTS = [
    *"a Word it 's 'll 12 é àí × ſж 漢 \U0001f600 . ,, ' <|endoftext|> <| |>".split(),
    *"  \n\t\u00a0\x00",
]


def get_vocabulary_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def decode_token_ids(token_bytes):
    return np.frombuffer(token_bytes, "<u4").tolist()


@pytest.fixture(scope="module")
def whole_ids():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize(
    "name, memory",
    [("byte_bpe_50k.json", 10**8), ("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 0)],
)
def test_fragment_encoding_matches_full_text_encoding(monkeypatch, name, memory):
    monkeypatch.setattr(tokenising, "MAX_REMEMBERED_BYTES", memory)
    vocabulary = tokenising.load_vocabulary(get_vocabulary_path(name))
    rng = random.Random(3)
    for _ in range(3):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(500)
        ]
        token_ids, offsets = tokenising.encode(vocabulary, pa.array(texts))
        expected = [
            vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_documents_round_trip_through_packed_sequences(spark, whole_ids):
    rows = [*((i, generate_text(i, i)) for i in range(60)), *make_edge_case_rows()]
    segments = pack_documents(make_docs(spark, rows), get_vocabulary_path(), length=64)
    sequences = sorted(
        collect_tuples(assemble_sequences(segments, length=64, pad_id=7))
    )
    assert [row[0] for row in sequences] == list(range(len(sequences)))
    assert {row[1] for row in sequences[:-1]} == {64}

    reconstructed = []
    for _, n_tokens, token_bytes, boundaries in sequences:
        assert decode_token_ids(token_bytes)[n_tokens:] == [7] * (64 - n_tokens)
        for offset, length, doc_id, start in boundaries:
            if start == 0:
                reconstructed.append((doc_id, []))
            assert (doc_id, start) == (reconstructed[-1][0], len(reconstructed[-1][1]))
            reconstructed[-1][1].extend(
                decode_token_ids(token_bytes)[offset : offset + length]
            )
    assert_same_rows(
        reconstructed, [(doc_id, whole_ids(text)) for doc_id, text in rows]
    )
    assert_same_rows(
        collect_tuples(
            pack_documents(
                make_docs(spark, rows[::-1]).coalesce(1),
                get_vocabulary_path(),
                length=64,
            )
        ),
        collect_tuples(segments),
    )


def test_empty_table(spark):
    assert (
        assemble_sequences(
            pack_documents(make_docs(spark, []), get_vocabulary_path())
        ).count()
        == 0
    )


def test_sample_segments_match_reference_across_range_partitions(
    spark, data_root, whole_ids, uncoalesced
):
    data_dir = data_root / "sf0.001"
    docs = [
        (doc_id, whole_ids(text))
        for doc_id, text in sorted(
            read_sample_rows(data_dir, "documents", "doc_id", "text")
        )
    ]
    token_stream = [
        (doc_id, start, token, len(token_ids))
        for doc_id, token_ids in docs
        for start, token in enumerate(token_ids)
    ]
    expected = []
    for (sequence_id, doc_id), segment in groupby(
        enumerate(token_stream), lambda token: (token[0] // 1024, token[1][0])
    ):
        positions, tokens = zip(*segment)
        checksum = zlib.crc32(np.array([token[2] for token in tokens], "<u4"))
        expected.append(
            (
                doc_id,
                tokens[0][1],
                len(tokens),
                checksum,
                tokens[0][3],
                sequence_id,
                positions[0] % 1024,
            )
        )
    assert_same_rows(
        collect_tuples(queries.sequence_packing(spark, str(data_dir))), expected
    )
