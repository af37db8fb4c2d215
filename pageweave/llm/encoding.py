"""Turning Arrow columns of text into token ids with a `tokenizers` file, within one task.

Most tokenizers cut a text into words before they look at their vocabulary. For those, each distinct
word goes through the tokenizer once, and all its further uses are copied from a cache. A word
of plain letters is already what the pre-tokenizer would make it, and goes straight to the model.
"""

from __future__ import annotations

import os
import re
import string
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pageweave.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary

CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 4096
# What may start a new word, and examples of what may come after it.
_BOUNDARY_CHARS = " \n,."
_PROBE_SUFFIXES = ("", "b", "B", "2", " b", "  ", "\n", ".", "'s", "é", "́", "\xa0b")
# The last bytes of white space characters, after which a text is never cut.
_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
# The last bytes of each kind of word, with examples of that kind.
_PROBE_ENDINGS = (
    (string.ascii_letters.encode(), ("a", "x Ab", "it's")),
    (string.digits.encode(), ("1", "x 1234")),
    (string.punctuation.encode(), (".", "a,", "x (", "a'")),
    (
        sorted(set(range(0x80, 0xC0)) - _WHITESPACE_LAST_BYTES),
        ("ü", "ΟΣ", "—", "中", "😎", "ẹ"),
    ),
)
_PLAIN_WORD_PATTERN = "^ [A-Za-z][a-z]*$"
_PLAIN_WORD_EXAMPLES = tuple(
    f" {first}{rest}"
    for first, rest in product(
        string.ascii_letters, ("", "s", string.ascii_lowercase * 10)
    )
)


def _normalize_text(tokenizer: Tokenizer, text: str) -> str:
    return tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text


def _words(tokenizer: Tokenizer, text: str) -> list[str]:
    """The pieces of a text as the tokenizer's model gets them."""
    text = _normalize_text(tokenizer, text)
    if not tokenizer.pre_tokenizer:
        return [text]
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _plain_prefix(tokenizer: Tokenizer) -> str | None:
    """What becomes of the space before a plain word, or None if more than that may happen to it."""
    added = tokenizer.get_added_tokens_decoder().values()
    contents = [
        form
        for t in added
        for form in (t.content, _normalize_text(tokenizer, t.content))
    ]
    if any(re.fullmatch("[ A-Za-z]*", content) for content in contents):
        return None
    prefix = "".join(_words(tokenizer, " a"))[:-1]
    agree = all(
        _words(tokenizer, word) == [prefix + _normalize_text(tokenizer, word)[1:]]
        for word in _PLAIN_WORD_EXAMPLES
    )
    return prefix if agree else None


def _find_safe_split_points(tokenizer: Tokenizer) -> np.ndarray:
    """For each pair of bytes, whether the tokenizer reads what is before and after them apart.

    This is found by trying its normalizer and pre-tokenizer on examples, whole and cut.
    """
    words = partial(_words, tokenizer)
    is_safe = np.zeros((256, 256), bool)
    added = tokenizer.get_added_tokens_decoder().values()
    if any(token.lstrip or token.rstrip for token in added):
        return is_safe
    openers = [
        c for c in _BOUNDARY_CHARS if not any(c in token.content for token in added)
    ]
    for (last_bytes, examples), opener in product(_PROBE_ENDINGS, openers):
        trials = product(examples, (opener + sequel for sequel in _PROBE_SUFFIXES))
        agree = all(
            words(left + right) == words(left) + words(right) for left, right in trials
        )
        is_safe[list(last_bytes), ord(opener)] = agree
    return is_safe


class CachingEncoder:
    """Encodes like the tokenizer whose JSON `definition` is given, without added special tokens.

    It never truncates or pads, and it remembers about `cache_bytes` of words and their ids.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_safe_cut = _find_safe_split_points(self._tokenizer)
        self._cache_bytes = cache_bytes
        self._plain_prefix = _plain_prefix(self._tokenizer)
        self._cache = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and how many each has; null has none."""
        data, sizes = unpack_binary(texts)
        openers = np.flatnonzero(data <= ord(max(_BOUNDARY_CHARS)))
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[openers] = self._is_safe_cut[data[openers - 1], data[openers]]
        is_cut[lengths_to_offsets(sizes)] = True
        cuts = np.flatnonzero(is_cut)
        words = pack_binary(data, np.diff(cuts)).dictionary_encode()
        ids, counts = unpack_binary(
            self._packed_ids(words.dictionary).take(words.indices), np.int32
        )
        return ids, np.diff(
            lengths_to_offsets(counts)[np.searchsorted(cuts, lengths_to_offsets(sizes))]
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each of some distinct words, from the cache or else from the tokenizer."""
        asked = pc.index_in(self._cache["word"], words)
        known = asked.drop_null().to_numpy()
        remembered = self._cache["ids"].filter(asked.is_valid())
        new = np.delete(np.arange(len(words)), known)
        unknown = words.take(new)
        starts = range(0, len(new) + 1, _WORDS_PER_CALL)
        ids = pa.concat_arrays(
            [self._tokenize(unknown[at:][:_WORDS_PER_CALL]) for at in starts]
        )
        # The words that were met first are on the whole the most frequent ones, so they stay.
        if len(new) and self._cache.get_total_buffer_size() < self._cache_bytes:
            self._cache = pa.concat_tables(
                [self._cache, pa.table({"word": unknown, "ids": ids})]
            )
        places = np.empty(len(words), np.int64)
        places[np.append(known, new)] = np.arange(len(words))
        return pa.concat_arrays([*remembered.chunks, ids]).take(places)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        others = self._ids_of_any(words.filter(pc.invert(is_plain)))
        ids = pa.array(
            others + self._ids_of_plain(words.filter(is_plain)), pa.list_(pa.int32())
        )
        packed = pack_binary(ids.values.to_numpy(), ids.value_lengths().to_numpy())
        return packed.take(np.argsort(pc.sort_indices(is_plain)))

    def _ids_of_any(self, words: pa.Array) -> list[list[int]]:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _ids_of_plain(self, words: pa.Array) -> list[list[int]]:
        """The words are normalized together. If that changes more than case, they go one by one."""
        if self._plain_prefix is None:
            return self._ids_of_any(words)
        text = unpack_binary(words)[0].tobytes().decode()
        normalized = _normalize_text(self._tokenizer, text)
        if normalized not in (text, text.lower()):
            return self._ids_of_any(words)
        prefix = self._plain_prefix
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(prefix + word)]
            for word in normalized.split()
        ]
