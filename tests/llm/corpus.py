"""Small synthetic corpora and shared helpers for the tests."""

import random
import re
import string

import pyarrow.parquet as pq

from tests.support import make_dataframe

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "found",
    "copy",
    "words",
    "start",
    "spans",
    "part",
    "site",
    "line",
    "_salt",
    "score",
    "Fingerprint",
)


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocab_size=400):
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    syllables = "ka lo mi né ru st thu wy".split()
    words = [
        "".join(syllables[int(digit)] for digit in f"{i:o}") for i in range(vocab_size)
    ]
    return " ".join(
        random.Random(seed).choices(
            words, [1 / (rank + 3) for rank in range(vocab_size)], k=n_words
        )
    )


def make_edge_case_rows(first_id=9000):
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a reused ID and a null ID."""
    texts = [
        None,
        "",
        " \n\t\r\n",
        "?!",
        "solo",
        "\x00\U0001f600 É\u00a0é\u2028x",
        generate_text(1, 30_000),
        "y" * 60_000,
    ]
    duplicate_row = (first_id - 1, generate_text(2, 40))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], generate_text(3, 40)),
        (None, generate_text(4, 40)),
    ]


def make_docs(spark, rows, schema="doc_id bigint, text string"):
    """Build a multi-partition DataFrame with extra columns that expose column name collisions."""
    extra_schema = "".join(f", {name} string" for name in CONFLICTING_COLUMNS)
    return make_dataframe(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema + extra_schema
    ).repartition(3)


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as tuples."""
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_rows(actual, expected):
    """Assert that two lists hold the same rows, in any order."""
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def collect_tuples(df, *columns):
    """Collect a DataFrame as tuples, converting nested structs to tuples too."""

    def structs_to_tuples(value):
        if isinstance(value, dict):
            return tuple(map(structs_to_tuples, value.values()))
        return list(map(structs_to_tuples, value)) if isinstance(value, list) else value

    return structs_to_tuples(
        (df.select(*columns) if columns else df).toArrow().to_pylist()
    )


def assert_other_columns_untouched(result, docs):
    assert result.columns == docs.columns
    assert set(collect_tuples(result, *CONFLICTING_COLUMNS)) <= {CONFLICTING_COLUMNS}
