"""Title tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    collate,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    when,
)

# The 19 characters that separate the words of a title: space, tab and punctuation.
DEFAULT_DELIMITERS = " \t,;.?!-:@[](){}_*/"


def _escaped(delimiters: str) -> str:
    """Escape the delimiters for use as literals inside a regex character class."""
    return "".join(
        f"\\x{{{ord(character):x}}}" for character in sorted(set(delimiters))
    )


def all_tokens(line: Column, delimiters: str = DEFAULT_DELIMITERS) -> Column:
    """Split on each delimiter, keeping leading and inner empty tokens but dropping trailing ones.

    An empty line yields one empty token. A null or delimiter-only line yields null.
    """
    if not delimiters:
        return when(line.isNotNull(), array(line))
    trimmed = rtrim(line, lit(delimiters))
    # Avoid `split`, which would recompile its pattern for every row.
    terminated = concat(trimmed, lit(delimiters[0]))
    escaped = _escaped(delimiters)
    tokens = regexp_extract_all(terminated, lit(f"([^{escaped}]*+)[{escaped}]"), 1)
    return when((line == "") | (trimmed != ""), tokens)


def nonempty_tokens(line: Column, delimiters: str = DEFAULT_DELIMITERS) -> Column:
    """Extract the maximal runs of non-delimiter characters."""
    pattern = f"[^{_escaped(delimiters)}]+" if delimiters else "(?s).+"
    return regexp_extract_all(line, lit(pattern), 0)


def token_pattern(delimiters: Column) -> Column:
    """Build the `nonempty_tokens` regex from a column of delimiters rather than a constant."""
    escaped = regexp_replace(delimiters, r"\p{Punct}", r"\\$0")
    return when(delimiters == "", "(?s).+").otherwise(
        concat(lit("[^"), escaped, lit("]+"))
    )


def lowercase(token: Column) -> Column:
    """Convert to lowercase using Unicode case mapping.

    The root collation makes this independent of executor locale. The result uses binary collation.
    """
    return collate(lower(collate(token, "UNICODE")), "UTF8_BINARY")


def tokenize_lowercase(line: Column) -> Column:
    """Split on the default delimiters and return an array of non-empty lowercase tokens.

    A space never affects the case mapping of adjacent characters, so the tokens are joined and
    lowercased in one call. Unlike `transform`, this supports whole-stage codegen.
    """
    return array_remove(
        split(lowercase(array_join(nonempty_tokens(line), " ")), " "), ""
    )
