"""Text cleaning: trimming, upper case and title case of labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that, like white space, start a new word in title case.
# The apostrophe is deliberately absent: "mayor's office" -> "Mayor's Office".
WORD_DELIMITERS = "!?@\"^#$&~_,.:;+-*%/|\\[](){}<>"


def _char_class(chars: str) -> str:
    """A Java regex character class holding white space and ``chars``."""
    escaped = "".join("\\" + c if c in "\\[]^-" else c for c in chars)
    return "[\\s" + escaped + "]"


# Characters after which a new word starts, other than the space ``initcap``
# already honours: the delimiters and the other white space characters.
_BREAK_CLASS = _char_class(WORD_DELIMITERS).replace("[\\s", "[\\t\\n\\x0B\\f\\r", 1)
# Inserted after each break character so ``initcap`` sees a word start, then removed.
_MARK = "\u0001 "


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces only (tabs and other blanks stay)."""
    return F.trim(c, F.lit(" "))


def clean_text(c: Column) -> Column:
    """Trim spaces, keeping case and empty strings."""
    return trim_spaces(c)


def clean_upper(c: Column) -> Column:
    """Trim spaces and upper-case."""
    return F.upper(trim_spaces(c))


def clean_title(c: Column) -> Column:
    """Trim, lower-case, then upper-case each letter that starts a word.

    A word starts at the beginning of the text or after white space or one of
    ``WORD_DELIMITERS``. ``initcap`` only starts words after a space, so a
    marker and a space are inserted after every other break character, the
    text is title-cased, and the markers are removed again. Every step is a
    native string function, so the expression stays in generated code.
    """
    marked = F.regexp_replace(F.lower(trim_spaces(c)), _BREAK_CLASS, "$0" + _MARK)
    return F.replace(F.initcap(marked), F.lit(_MARK), F.lit(""))
