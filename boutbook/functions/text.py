"""String column expressions."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    concat,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    translate,
    xxhash64,
)

# All Unicode whitespace characters. Spark's trim() removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Punctuation that varies between spellings of a name: "st. john", "st john", "o'neil", "oneil".
NAME_PUNCTUATION = " .,-'"


def quoted(name: str) -> str:
    """Quote a column name so a header such as ``notes.1`` resolves as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def normalize_header(header: str) -> str:
    """Trim and lowercase a header, replacing spaces with underscores."""
    return header.strip(WHITESPACE).lower().replace(" ", "_")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def clean_text(text: Column | str) -> Column:
    """Lowercase and trim text. Whitespace-only strings become empty; nulls are preserved."""
    return strip(lower(text))


def name_key(first_name: Column | str, last_name: Column | str) -> Column:
    """Build a ``first|last`` key, or null if either part is null. Empty strings are allowed."""
    return concat(first_name, lit("|"), last_name)


def remove_punctuation(name: Column | str) -> Column:
    """Remove spaces, periods, commas, hyphens and apostrophes."""
    return translate(name, NAME_PUNCTUATION, "")


def strip_accents(text: Column) -> Column:
    """Remove accents from Latin, Greek and Cyrillic letters in composed or decomposed form."""
    chars = map(chr, (*range(0xC0, 0x500), *range(0x1E00, 0x1F00)))
    base_chars = {char: unicodedata.normalize("NFD", char)[0] for char in chars}
    accented = "".join(
        char for char, base in base_chars.items() if base != char and base.isalpha()
    )
    translated = translate(text, accented, "".join(map(base_chars.get, accented)))
    return regexp_replace(translated, r"[\u0300-\u036F]", "")


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams, or an empty array for fewer than three code points."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def one_edit_keys(text: Column) -> Column:
    """Build blocking keys by hashing the text and each of its single-character deletions.

    Two strings that differ by one insertion, deletion or substitution always share a key.
    """
    positions = sequence(lit(1), length(text) + 1)
    return array_distinct(
        transform(
            positions, lambda position: xxhash64(overlay(text, lit(""), position, 1))
        )
    )
