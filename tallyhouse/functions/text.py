"""String functions. Spark comparisons are case-sensitive, so case-insensitive variants are named explicitly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    collect_set,
    create_map,
    instr,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    translate,
    trim,
    try_element_at,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

LIST_SEPARATOR = ", "


def equals_ignore_case(text: ColumnOrName, *options: str) -> Column:
    """Check whether the string equals any of the options, ignoring case but not whitespace or accents."""
    return lower(text).isin([option.lower() for option in options])


def like_ignore_case(text: ColumnOrName, pattern: str) -> Column:
    """Match a LIKE pattern with `%` and `_` wildcards, ignoring case for ASCII letters only."""
    wildcards = {"%": ".*", "_": "."}
    regex = "".join(
        wildcards.get(character, rf"\Q{character}\E") for character in pattern
    )
    return as_column(text).rlike(rf"(?is)\A{regex}\z")


def position_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Return the 1-based position of the first occurrence of `substring`, ignoring ASCII case, or 0 if not found."""
    letters = "".join(
        sorted(
            {
                letter.lower()
                for letter in substring
                if letter.isascii() and letter.isalpha()
            }
        )
    )
    lowercase_substring = substring.translate(str.maketrans(letters.upper(), letters))
    return instr(translate(text, letters.upper(), letters), lowercase_substring)


def decode_ignore_case(
    code: ColumnOrName, labels: Mapping[str, str], default: Column | str
) -> Column:
    """Map a code to its label, ignoring case. Return `default` for null or unknown codes."""
    lookup_map = create_map(
        *[lit(text) for key, label in labels.items() for text in (key.lower(), label)]
    )
    return coalesce(try_element_at(lookup_map, lower(code)), lit(default))


def label_index_ignore_case(text: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the string's 1-based index in `labels`, ignoring case, or 0 if not found. Useful as a custom sort key."""
    position = array_position(lit([label.lower() for label in labels]), lower(text))
    return coalesce(position, lit(0)).cast("int")


def remove_carriage_returns(text: ColumnOrName) -> Column:
    """Remove all carriage returns, which CRLF files leave in their last column, and then trim spaces."""
    return trim(replace(text, lit("\r")))


def trim_around_hyphens(text: ColumnOrName) -> Column:
    """Remove the ASCII whitespace directly before and after each hyphen."""
    return regexp_replace(text, r"\s*-\s*", "-")


def every_nth_character(text: ColumnOrName, step: int) -> Column:
    """Return the characters at positions 1, 1 + step, 1 + 2 * step and so on."""
    return regexp_replace(text, rf"(?s)(.).{{0,{step - 1}}}", "$1")


def count_vowels(text: ColumnOrName) -> Column:
    """Count occurrences of a, e, i, o and u, ignoring case."""
    return regexp_count(text, lit("(?i)[aeiou]"))


def count_consonants(text: ColumnOrName) -> Column:
    """Count the ASCII letters that are not vowels."""
    return regexp_count(text, lit("(?i)[b-df-hj-np-tv-z]"))


def compare(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return -1, 0 or 1 if `left` is less than, equal to or greater than `right`, or null if either is null."""
    left, right = as_column(left), as_column(right)
    return (left > right).cast("int") - (left < right).cast("int")


def concat_distinct(text: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Aggregate distinct non-null values into a delimited string in code point order, or null if there are none.

    Intended for low-cardinality columns. Use `operators.aggregates.ordered_list_agg` for long lists.
    """
    values = sort_array(collect_set(text))
    return when(size(values) > 0, array_join(values, separator))
