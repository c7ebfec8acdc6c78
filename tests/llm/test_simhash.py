import random

import numpy as np
import pytest
import xxhash

from hitwatch.llm import queries, simhash
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    assert_other_columns_untouched,
    make_docs,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    read_sample_rows,
    split_on_whitespace,
    collect_tuples,
)
from tests.support import make_dataframe


def reference_simhash(text):
    words = split_on_whitespace((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_bits=4):
    """Return the minimum doc_id in the connected component of each `(doc_id, fingerprint)` row."""
    values = np.array([value for _, value in fingerprints], np.uint64)
    component_ids = np.array([doc_id for doc_id, _ in fingerprints])
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_bits
    while (
        (
            propagated_ids := np.where(
                adjacency, component_ids, component_ids.max()
            ).min(axis=1)
        )
        != component_ids
    ).any():
        component_ids = propagated_ids
    return component_ids.tolist()


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_edge_case_fingerprints_match_reference(spark):
    rows = [*make_edge_case_rows(), (1, "A b c"), (2, "a b c d"), (3, "a b c d e")]
    assert_same_rows(
        collect_tuples(simhash.compute_fingerprints(make_docs(spark, rows))),
        [(row[0], to_signed_int64(reference_simhash(row[1]))) for row in rows],
    )


@pytest.mark.parametrize(
    "mean_shard, block, max_bits",
    [
        (10**6, 10**6, 4),
        (64, 40, 4),
        (1, 5, 4),
        (10**6, 60, 4),
        (0, 40, 4),
        (0, 200, 7),
    ],
)
def test_clusters_match_brute_force_regardless_of_sharding(
    spark, monkeypatch, mean_shard, block, max_bits
):
    monkeypatch.setattr(simhash, "MEAN_SHARD_SIZE", mean_shard)
    rng, values = random.Random(8), []
    for _ in range(250):
        # Flip bits in distinct bytes to minimize matching bytes. Flipping max_bits + 1 breaks the near-duplicate chain.
        values.append(rng.getrandbits(64))
        for n_flips in rng.choices([max_bits, max_bits + 1], k=3):
            bits = [
                8 * byte + rng.randrange(8) for byte in rng.sample(range(8), n_flips)
            ]
            values.append(values[-1] ^ sum(1 << bit for bit in bits))
    values += [
        values[0] ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(400)
    ]
    fingerprints = list(zip(rng.sample(range(-5000, 5000), len(values)), values))
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints]
    fingerprints_df = make_dataframe(spark, rows, "doc_id bigint, fingerprint bigint")
    actual = collect_tuples(
        simhash.cluster_fingerprints(fingerprints_df, max_bits, block),
        "doc_id",
        "component_id",
    )
    assert_same_rows(
        actual,
        [
            (row[0], component_id)
            for row, component_id in zip(
                fingerprints, brute_force_clusters(fingerprints, max_bits)
            )
        ],
    )


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(9, 3000)
    duplicate_rows = [
        (5, f"{text} more"),
        (6, text),
        (7, text.replace("ka", "KA")),
        (2, "x y"),
        (2, "x y"),
    ]
    docs = make_docs(
        spark,
        [
            *duplicate_rows,
            (3, None),
            (4, " "),
            (None, text),
            (8, generate_text(10, 50)),
        ],
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert_same_rows(
        collect_tuples(deduplicated, "doc_id"), [(5,), (2,), (3,), (None,), (8,)]
    )
    assert_other_columns_untouched(deduplicated, docs)


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(make_docs(spark, [])).count() == 0


def test_sample_clusters_match_brute_force(spark, sample):
    fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    expected = [
        (row[0], f"{row[1]:016x}", component_id)
        for row, component_id in zip(fingerprints, brute_force_clusters(fingerprints))
    ]
    assert (
        len({row[2] for row in expected})
        < len({row[1] for row in expected})
        < len(expected)
    )
    assert_same_rows(
        collect_tuples(queries.simhash_groups(spark, str(sample))), expected
    )
