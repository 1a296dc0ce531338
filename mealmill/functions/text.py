"""Unicode-aware trimming and casing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"

# The title-case mapping of U+0149, the only one that does not start with a cased letter.
_APOSTROPHE_N = "\u02bcN"

# Fast path: most names are already title-cased, and checking is much cheaper than converting.
_TITLE_CASE_ASCII = r"\A[A-Z][a-z]*+(?:[ -@]++[A-Z][a-z]*+)*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def first_word(text: Column) -> Column:
    """Return the first whitespace-delimited word, or an empty string for blank text."""
    return F.regexp_extract(text, r"\P{IsWhite_Space}+", 0)


def lower_case(text: Column) -> Column:
    """Trim and lowercase the text."""
    return F.lower(strip(text))


def title_case(text: Column) -> Column:
    """Trim the text and capitalise each run of cased letters, as in ``O'Neil9X``.

    ``initcap`` treats only spaces as word boundaries, so each run gets a temporary leading space.
    """
    spaced = F.regexp_replace(strip(text), f"{_CASED_LETTER}+", " $0")
    titled = F.regexp_replace(
        F.initcap(spaced), f" (?={_CASED_LETTER}|{_APOSTROPHE_N})", ""
    )
    return F.when(text.rlike(_TITLE_CASE_ASCII), text).otherwise(titled)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, comma-separated in input order; never null."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
