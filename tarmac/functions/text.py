"""Text standardization as Spark Column expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: the Unicode White_Space set plus the ASCII
# information separators U+001C..U+001F. Spark's trim() removes only the ASCII space.
_WS_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
OUTER_WHITESPACE = f"^{_WS_CLASS}+|{_WS_CLASS}+$"

# Whole values that mean "missing" in the text columns once stripped; the match is case-sensitive,
# so ' NaN' survives as 'NaN' and is upper-cased to 'NAN' afterwards.
NULL_SENTINELS: tuple[str, ...] = ("nan", "NAN")

# A run of letters or a run of non-letters; title-casing works piece by piece.
_LETTER_RUNS = r"\p{L}+|\P{L}+"

# Names of ASCII words with one space between them: there initcap equals title-casing, at a third of the time.
_PLAIN_NAME = r"\A[A-Za-z]++(?:[,.]? [A-Za-z]++)*+\z"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; an all-blank value becomes ''."""
    return F.regexp_replace(c, OUTER_WHITESPACE, "")


def null_sentinels(c: Column, sentinels: tuple[str, ...] = NULL_SENTINELS) -> Column:
    """Null out values that are exactly one of the sentinel texts."""
    return F.when(~c.isin(*sentinels), c)


def title_case(c: Column) -> Column:
    """Upper-case every letter that follows a non-letter (or starts the text), lower-case the rest.

    Unlike initcap, which only treats spaces as word breaks, any non-letter starts a new word:
    'dallas/fort worth, TX' becomes 'Dallas/Fort Worth, Tx' and "o'hare" becomes "O'Hare".
    """
    pieces = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 0)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(p.substr(F.lit(1), F.lit(1))), F.lower(p.substr(F.lit(2), F.length(p)))),
        ).otherwise(p),
    )
    return F.array_join(cased, "")


def standardize_code(c: Column) -> Column:
    """Strip, null the sentinels, upper-case: carriers, states, cancellation and diversion codes."""
    return F.upper(null_sentinels(strip_whitespace(c)))


def standardize_city(c: Column) -> Column:
    """Strip, null the sentinels, title-case: 'City, ST' names."""
    plain = c.rlike(_PLAIN_NAME) & ~c.isin(*NULL_SENTINELS)
    return F.when(plain, F.initcap(c)).otherwise(title_case(null_sentinels(strip_whitespace(c))))
