import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitwatch.llm import queries, varints
from hitwatch.llm.batches import lengths_to_offsets
from hitwatch.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    make_docs,
    make_edge_case_rows,
    plain_words,
    generate_text,
    read_sample_rows,
    collect_tuples,
)


def count_ngrams(texts, order):
    """Count n-grams up to the given order. The empty n-gram holds the total word count."""
    return Counter(
        tuple(words[end - size : end])
        for words in map(plain_words, texts)
        for end in range(1, len(words) + 1)
        for size in range(min(end, order) + 1)
    )


def assert_scores_match_reference(result, rows, corpus=None, order=3):
    counts = count_ngrams(
        [text for _, text in (rows if corpus is None else corpus)], order
    )
    expected = []
    for doc_id, text in rows:
        held_out_counts = count_ngrams([text] if corpus is None else [], order)
        words = plain_words(text)
        score, backoffs, unseen = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while ngram and counts[ngram] == held_out_counts[ngram]:
                ngram, backoffs = ngram[1:], backoffs + 1
            unseen += not ngram
            ngram_count = counts[ngram] - held_out_counts[ngram] if ngram else 1
            score += math.log10(
                ngram_count / max(counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
            )
        expected.append(
            (doc_id, len(words), backoffs, unseen, score + backoffs * math.log10(0.4))
        )
    actual = sorted(collect_tuples(result.drop("perplexity")), key=repr)
    expected.sort(key=repr)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx([row[4] for row in expected])


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_varint_round_trip(sorted_lists):
    values = np.array(sum(sorted_lists, []), np.uint64)
    offsets = lengths_to_offsets(np.array(list(map(len, sorted_lists))))
    for pack, unpack in (
        (varints.pack, varints.unpack),
        (varints.pack_rising, varints.unpack_rising),
    ):
        decoded = unpack(pa.chunked_array([pack(values, offsets)]))
        assert [part.tolist() for part in decoded] == [
            values.tolist(),
            offsets.tolist(),
        ]


@pytest.mark.parametrize("order, block_bytes", [(3, 2000), (1, 10**6), (5, 1)])
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    rows = [
        *((doc_id, generate_text(doc_id, 80, 30)) for doc_id in range(20)),
        *make_edge_case_rows(),
        (50, "ka " * 5000),
    ]
    result = score_documents(
        make_docs(spark, rows), order=order, block_bytes=block_bytes
    )
    assert_scores_match_reference(result, rows, order=order)


def test_training_corpus_word_order_has_lower_perplexity(spark):
    sentence = generate_text(7, 200).split()
    corpus = [(1, " ".join(sentence)), (2, generate_text(8, 500))]
    shuffled = random.Random(1).sample(sentence, 50)
    rows = [
        (1, " ".join(sentence[50:100])),
        (2, " ".join(shuffled)),
        (3, "never seen"),
        (4, None),
    ]
    result = score_documents(make_docs(spark, rows), make_docs(spark, corpus))
    assert_scores_match_reference(result, rows, corpus)
    perplexity = dict(collect_tuples(result, "doc_id", "perplexity"))
    assert perplexity[1] < 2 < perplexity[2] < perplexity[3] and perplexity[4] is None


def test_empty_tables(spark):
    assert score_documents(make_docs(spark, [])).count() == 0
    rows = [(1, "a b")]
    assert_scores_match_reference(
        score_documents(make_docs(spark, rows), make_docs(spark, [])), rows, []
    )


def test_sample_scores_match_reference(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    assert_scores_match_reference(queries.backoff_scores(spark, str(data_dir)), rows)
