"""Tokenising batches of texts inside tasks, with a vocabulary file of the `tokenizers` library.

A byte-level tokenizer starts afresh at every word, and most words of a corpus are repeats. So texts are cut into
fragments at such places, and a worker passes each fragment to the tokenizer only the first time it meets it.
The ids are those of the whole text. Other kinds of tokenizer get the texts as they are.
"""

from __future__ import annotations

import json
import string
from itertools import chain, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hitwatch.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)

# A worker stops remembering further fragments when they and their ids take this much memory.
MAX_REMEMBERED_BYTES = 32 << 20
# A fragment of this form is one word to a byte-level tokenizer, so it can go straight to the merges.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſА-я]+$"
# Such a tokenizer spells a visible byte as itself, and these others as the characters from U+0100 on.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def load_vocabulary(path: str) -> SimpleNamespace:
    """What `encode` needs. Broadcast it, so that the tasks of a worker share what it remembers."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = json.loads(tokenizer.to_str())
    added = [token["content"].encode() for token in definition["added_tokens"]]
    return SimpleNamespace(
        tokenizer=tokenizer,
        cuts=(
            _build_safe_split_table(added)
            if _supports_word_splitting(definition)
            else None
        ),
        fragments=pa.array([], pa.large_binary()),
        fragment_ids=pa.array([], pa.large_list(pa.uint32())),
    )


def encode(
    vocabulary: SimpleNamespace, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some texts without nulls, one after the other, and their offsets. No special ids are added."""
    if vocabulary.cuts is None:
        ids = [
            vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.array(list(map(len, ids)))
        )

    data, offsets = flatten_binary_array(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = vocabulary.cuts[data[:-1], data[1:]]
    # No character of two bytes from U+00C0 on is white space, so a space after one starts afresh too.
    is_cut[2:-1] |= (data[2:] == ord(" ")) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    fragments = build_binary_array(data, cuts).dictionary_encode()
    ids = _tokenise_cached(vocabulary, fragments.dictionary).take(fragments.indices)
    return ids.values.to_numpy(), ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)]


def _supports_word_splitting(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
        and not definition["normalizer"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
        and not any(" " in token["content"] for token in definition["added_tokens"])
    )


def _build_safe_split_table(added_tokens: list[bytes]) -> np.ndarray:
    """For each two bytes, whether no token spans them: a word's end before white space or punctuation."""
    alphanumeric = string.ascii_letters + string.digits
    punctuation = string.punctuation
    safe = np.zeros((256, 256), bool)
    for before, after in (
        (alphanumeric + punctuation, " \n"),
        (alphanumeric, punctuation),
    ):
        safe[np.ix_(list(before.encode()), list(after.encode()))] = True
    for pair in chain.from_iterable(map(pairwise, added_tokens)):
        safe[pair] = False
    return safe


def _tokenise_cached(vocabulary: SimpleNamespace, fragments: pa.Array) -> pa.Array:
    """The ids of distinct fragments, from memory where possible."""
    # Arrow builds a hash table of the second argument at every call, so that must be the smaller one.
    wanted = pc.index_in(vocabulary.fragments, fragments).fill_null(-1).to_numpy()
    places = np.full(len(fragments), -1)
    places[wanted[wanted >= 0]] = np.flatnonzero(wanted >= 0)
    new = fragments.filter(places < 0)
    places[places < 0] = len(vocabulary.fragments) + np.arange(len(new))
    ids = pa.concat_arrays(
        [vocabulary.fragment_ids, _tokenise(vocabulary.tokenizer, new)]
    )
    if ids.nbytes + vocabulary.fragments.nbytes + new.nbytes <= MAX_REMEMBERED_BYTES:
        vocabulary.fragments, vocabulary.fragment_ids = (
            pa.concat_arrays([vocabulary.fragments, new]),
            ids,
        )
    return ids.take(places)


def _tokenise(tokenizer: Tokenizer, fragments: pa.Array) -> pa.Array:
    """The ids of each fragment."""
    is_word = pc.match_substring_regex(
        fragments.cast(pa.large_string()), _SINGLE_WORD_PATTERN
    )
    merge = tokenizer.model.tokenize
    ids = []
    offsets = [0]
    for fragment, plain in zip(
        fragments.to_numpy(zero_copy_only=False), is_word.to_numpy(zero_copy_only=False)
    ):
        if plain:
            ids += [
                token.id
                for token in merge(
                    fragment.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        else:
            ids += tokenizer.encode(fragment.decode(), add_special_tokens=False).ids
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(offsets, np.array(ids, np.uint32))
