"""Text helpers for titles and names: percent-decoding, unescaping and match key normalization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    decode,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    try_url_decode,
    unhex,
    when,
)

_HEX = "[0-9A-Fa-f]"
_NO_SURROGATE = f"(?![Dd][89A-Fa-f]){_HEX}{{4}}"
_CODE_POINT_ESCAPE_PATTERN = (
    rf"\\(?:u|U0000){_NO_SURROGATE}|\\U00(?:0[1-9A-Fa-f]|10){_HEX}{{4}}"
)
_ESCAPE_TOKEN_PATTERN = rf"""[^\\]+|\\[tbnrf"'\\]|{_CODE_POINT_ESCAPE_PATTERN}|\\"""


def has_invalid_percent_escape(text: Column) -> Column:
    """Check for a `%` not followed by two hex digits. Java's decoder alone would accept `%+1`."""
    return text.rlike(f"%(?!{_HEX}{{2}})")


def percent_decode(text: Column, plus_as_space: bool) -> Column:
    """Decode `%XX` escapes as UTF-8 in a single pass. Return null if any escape is invalid."""
    escaped = text if plus_as_space else replace(text, lit("+"), lit("%2B"))
    return when(~has_invalid_percent_escape(text), try_url_decode(escaped))


def decode_title(text: Column, plus_as_space: bool = True) -> Column:
    """Decode a title into a TSV-safe string. Return null if decoding fails."""
    return translate(percent_decode(text, plus_as_space), "\t\r\n", "   ")


def category_name(uri: Column) -> Column:
    """Extract the text after the first `Category:`, or an empty string if there is no match."""
    return regexp_extract(uri, "(?s)Category:(.*)", 1)


def class_name(uri: Column) -> Column:
    """Extract the text after the last `/` or `#`, or an empty string if there is no match."""
    return regexp_extract(uri, r"[/#]([^/#]*+)\z", 1)


def title_from_name(name: Column, plus_as_space: bool = True) -> Column:
    """Convert a URI's local name to a readable title, or an empty string if decoding fails."""
    return coalesce(decode_title(translate(name, "_", " "), plus_as_space), lit(""))


def resolve_escapes(text: Column) -> Column:
    """Decode N-Triples backslash escapes in a single pass, preserving unknown or invalid ones."""

    def unescape_token(token: Column) -> Column:
        # Prepend a byte order mark so that an escaped U+FEFF is not interpreted as one.
        utf32 = unhex(concat(lit("0000FEFF"), lpad(substring(token, 3, 8), 8, "0")))
        unescaped_char = translate(substring(token, 2, 1), "tbnrf", "\t\b\n\r\f")
        return (
            when(~token.startswith("\\") | (token == "\\"), token)
            .when(length(token) == 2, unescaped_char)
            .otherwise(decode(utf32, "UTF-32"))
        )

    tokens = regexp_extract_all(text, lit(_ESCAPE_TOKEN_PATTERN), 0)
    unescaped = array_join(transform(tokens, unescape_token), "")
    return when(text.contains("\\"), unescaped).otherwise(text)


def normalize_resource_name(uri: Column, namespace: str) -> Column:
    """Return the normalized resource name, or null if the URI is outside `namespace`.

    Strips the fragment, decodes percent escapes, normalizes spacing and lowercases ASCII letters.
    """
    name = substring_index(substr(uri, lit(len(namespace) + 1)), "#", 1)
    decoded = coalesce(percent_decode(name, plus_as_space=False), name)
    trimmed = trim(regexp_replace(decoded, "[_ ]+", " "))
    lowercased = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return when(uri.startswith(namespace), lowercased)


def base_name(title: Column) -> Column:
    """Lowercase a title and strip its trailing qualifier: `Mercury (planet)` becomes `mercury`."""
    return lower(regexp_replace(trim(title), r" \([^()]*+\)\z", ""))
