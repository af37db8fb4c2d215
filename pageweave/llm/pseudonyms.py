"""Replace PII with format-preserving pseudonyms.

Each value is validated and then mapped to another valid value of the same format by a keyed
permutation. Equal values get the same pseudonym on every executor and distinct values never
collide, with no lookup table or shuffle. The same secret key restores the original values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from pageweave.llm.feistel import FeistelCipher
from pageweave.llm.personal_values import PREFILTER_PATTERN, FORMATS
from pageweave.llm.tables import with_struct_fields
from pageweave.llm.words import map_slices

MIN_KEY_BYTES = 16

_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_TYPE = pa.struct({"text": pa.string(), "findings": _FINDINGS_TYPE})


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<!\w)(?:{pattern})(?=T\d|\W|$)", re.ASCII)


_PATTERNS = [_compile_with_boundaries(fmt.pattern) for fmt in FORMATS]
_CANDIDATE_PATTERN = _compile_with_boundaries("|".join(fmt.pattern for fmt in FORMATS))


def _iter_candidate_matches(
    pattern: re.Pattern, text: str, start: int, end: int
) -> Iterator[str]:
    """Yield the match at `start`, then successively shorter matches with trailing groups dropped."""
    while end > start and (match := pattern.match(text, start, end)):
        yield match[0]
        end = max(text.rfind(separator, start, match.end()) for separator in " -")


def _match_value_at(
    text: str, start: int, end: int, cipher: FeistelCipher
) -> tuple[str, str, str] | None:
    """Return (kind, value, pseudonym) for the first valid match at `start`, or None."""
    for fmt, pattern in zip(FORMATS, _PATTERNS):
        candidates = _iter_candidate_matches(pattern, text, start, end)
        for value in sorted(candidates, key=len) if fmt.shortest_first else candidates:
            if pseudonym := fmt.replace(value, cipher):
                return fmt.kind, value, pseudonym
    return None


def _find_valid_values(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, pseudonym) for each valid PII value.

    An invalid candidate may overlap a valid one, for example when a year precedes a card number.
    """
    line_end = 0
    while prefilter_match := re.compile(PREFILTER_PATTERN).search(text, line_end):
        position = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) % (len(text) + 1)
        while candidate := _CANDIDATE_PATTERN.search(text, position, line_end):
            start = candidate.start()
            position = candidate.start() + 1
            if valid_match := _match_value_at(text, start, line_end, cipher):
                kind, value, pseudonym = valid_match
                position = start + len(value)
                yield kind, start, position, pseudonym


def rewrite_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with PII values permuted, plus each value's kind and span in the new text."""
    segments = []
    findings = []
    prev_end = 0
    offset = 0
    for kind, start, end, pseudonym in _find_valid_values(text, cipher):
        segments += [text[prev_end:start], pseudonym]
        findings.append((kind, start + offset, start + offset + len(pseudonym)))
        prev_end = end
        offset = offset + len(pseudonym) - (end - start)
    return "".join([*segments, text[prev_end:]]), findings


def _apply_cipher(docs: DataFrame, key: bytes, inverse: bool) -> DataFrame:
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")
    cipher = FeistelCipher(key, inverse)

    def rewrite_slice(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        rows = zip(texts.to_pylist(), prefilter_mask)
        return pa.array(
            [
                rewrite_text(text, cipher) if is_candidate else (text, [])
                for text, is_candidate in rows
            ],
            _RESULT_TYPE,
        )

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def rewrite_texts(texts: pa.Array) -> pa.Array:
        return map_slices(rewrite_slice, texts)

    return with_struct_fields(docs, rewrite_texts.asNondeterministic()("text"))


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize all PII in `text` and add `findings`: each pseudonym's `kind`, `start` and `end`.

    | Kind | Validation | Preserved |
    |---|---|---|
    | `card` | Luhn check digit | first digit and grouping |
    | `iban` | IBAN check digits | country code and grouping |
    | `ssn` | issued number ranges | hyphens |
    | `phone` | layout and length | country code and layout |
    | `ip_address` | IPv4 or IPv6 syntax | length of each group, and zeros in IPv6 |
    | `date` | valid calendar date | layout, 200-year era, and whether the day exceeds 12 |
    | `email` | syntax, in any script | domain, and positions of letters, capitals and digits |
    | `secret` | known prefix, or a name like `token =` | name, alphabet and punctuation |

    A value maps to the same pseudonym in every layout, and pseudonyms also pass validation. Invalid
    values are left unchanged. As with any permutation, a value may occasionally map to itself.
    Secrets and email local parts are replaced in full, regardless of length. Ambiguous dates are
    parsed month-first if slash-separated and day-first otherwise, falling back to the other order
    if that is the only valid one.

    An existing `findings` column is overwritten; other columns and duplicate rows are preserved.
    Null and empty texts are returned unchanged with no findings. Empty input yields empty output.
    """
    return _apply_cipher(docs, key, inverse=False)


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` using the same key.

    A card number or IBAN does not round-trip if its pseudonym happens to pass validation together
    with an adjacent group of characters: one before a card number, or one after an IBAN.
    """
    return _apply_cipher(docs, key, inverse=True)
