"""String and array Column functions for search text.

All of these compile to JVM expressions (``regexp_replace``, ``transform``,
``filter``, ``aggregate``), so they run inside Spark's generated code with
no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words dropped before stemming and TF-IDF, as the catalog text uses them.
STOP_WORDS = (
    "a", "an", "and", "the", "of", "for", "with", "in", "on", "to", "by", "or", "is",
    "it", "this", "that", "from", "at", "as", "be", "are", "not", "all", "can", "will",
    "your",
)

# Word spellings of the ten digits.
NUMBER_WORDS = (
    ("zero", "0"), ("one", "1"), ("two", "2"), ("three", "3"), ("four", "4"),
    ("five", "5"), ("six", "6"), ("seven", "7"), ("eight", "8"), ("nine", "9"),
)

# Any Unicode word character: letters, numbers and the underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_if_null(c) -> Column:
    return F.coalesce(col_(c), F.lit(""))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def ws_tokens(c, lower: bool = True) -> Column:
    """Maximal runs of non-white-space characters; null gives an empty list."""
    s = empty_if_null(c)
    if lower:
        s = F.lower(s)
    return F.filter(F.split(s, r"\s+"), lambda x: x != "")


def search_key(c) -> Column:
    """Grouping key for a search phrase: lower case, trimmed, inner white
    space collapsed to one space; null when nothing is left."""
    s = strip_ws(F.regexp_replace(F.lower(col_(c)), r"\s+", " "))
    return F.when(s != "", s)


def join_tokens(tokens, sep: str = " ") -> Column:
    return F.array_join(col_(tokens), sep)


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def ngrams(tokens, n: int, sep: str = "_") -> Column:
    """Contiguous n-grams in position order, repeats kept.

    A list shorter than ``n`` backs off to the single gram of the whole list;
    an empty list gives an empty list.
    """
    arr = col_(tokens)
    k = F.size(arr)
    if n == 1:
        return arr
    runs = F.transform(F.sequence(F.lit(0), k - n), lambda i: F.array_join(F.slice(arr, i + 1, n), sep))
    return F.when(k >= n, runs).when(k > 0, F.array(F.array_join(arr, sep))).otherwise(_empty_strings())


def _pair_grams(arr: Column, k: Column, max_step: int | None, sep: str) -> Column:
    """Ordered pairs i < j (with j - i <= max_step when given), joined."""

    def partners(i):
        hi = k - 1 if max_step is None else F.least(i + max_step, k - 1)
        return F.filter(F.sequence(i + 1, i + max_step if max_step else k), lambda j: j <= hi)

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.greatest(k - 1, F.lit(0))),
            lambda i: F.transform(
                partners(i),
                lambda j: F.concat(F.element_at(arr, i + 1), F.lit(sep), F.element_at(arr, j + 1)),
            ),
        )
    )


def _triple_grams(arr: Column, k: Column, max_step: int | None, sep: str) -> Column:
    def nxt(i):
        hi = k - 1 if max_step is None else F.least(i + max_step, k - 1)
        return F.filter(F.sequence(i + 1, i + max_step if max_step else k), lambda j: j <= hi)

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.greatest(k - 1, F.lit(0))),
            lambda i: F.flatten(
                F.transform(
                    nxt(i),
                    lambda j: F.transform(
                        nxt(j),
                        lambda m: F.concat_ws(
                            sep, F.element_at(arr, i + 1), F.element_at(arr, j + 1), F.element_at(arr, m + 1)
                        ),
                    ),
                )
            ),
        )
    )


def skip_bigrams(tokens, skip: int = 1, sep: str = "_") -> Column:
    """Pairs i < j with j - i <= skip + 1; one token gives itself."""
    arr = col_(tokens)
    k = F.size(arr)
    return (
        F.when(k >= 2, _pair_grams(arr, k, skip + 1, sep))
        .when(k == 1, arr)
        .otherwise(_empty_strings())
    )


def skip_trigrams(tokens, skip: int = 1, sep: str = "_") -> Column:
    """Triples i < j < l with each step at most skip + 1; two tokens give
    their skip bigrams, one token gives itself."""
    arr = col_(tokens)
    k = F.size(arr)
    return (
        F.when(k >= 3, _triple_grams(arr, k, skip + 1, sep))
        .when(k == 2, _pair_grams(arr, k, skip + 1, sep))
        .when(k == 1, arr)
        .otherwise(_empty_strings())
    )


def biterms(tokens, sep: str = "_") -> Column:
    """All order-preserving pairs; one token gives itself."""
    arr = col_(tokens)
    k = F.size(arr)
    return F.when(k >= 2, _pair_grams(arr, k, None, sep)).when(k == 1, arr).otherwise(_empty_strings())


def triterms(tokens, sep: str = "_") -> Column:
    """All order-preserving triples; two tokens give their pair, one itself."""
    arr = col_(tokens)
    k = F.size(arr)
    return (
        F.when(k >= 3, _triple_grams(arr, k, None, sep))
        .when(k == 2, _pair_grams(arr, k, None, sep))
        .when(k == 1, arr)
        .otherwise(_empty_strings())
    )


def count_in(a, b) -> Column:
    """Positions of list ``a`` whose entry occurs anywhere in list ``b``."""
    bb = col_(b)
    return F.size(F.filter(col_(a), lambda x: F.array_contains(bb, x)))


def safe_ratio(num, den) -> Column:
    """num / den as a double, 0 when the divisor is 0 or null."""
    return F.coalesce(F.try_divide(col_(num).cast("double"), col_(den).cast("double")), F.lit(0.0))


def substring_count(needle, hay) -> Column:
    """Non-overlapping occurrences of ``needle`` in ``hay``, scanning left to
    right; 0 when either is empty."""
    n, h = col_(needle), col_(hay)
    hits = F.floor((F.length(h) - F.length(F.replace(h, n, F.lit("")))) / F.length(n)).cast("int")
    return F.when((F.length(n) > 0) & (F.length(h) > 0), hits).otherwise(F.lit(0))


def remove_words(tokens, words=STOP_WORDS) -> Column:
    """Tokens not in ``words``, order and repeats kept."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(col_(tokens), lambda x: ~F.array_contains(stop, x))


def is_digits(x: Column) -> Column:
    return x.rlike(r"^[0-9]+$")


# Ordered rewrites that normalise case, punctuation, digit/letter boundaries
# and dimension markers.  Each entry is (kind, pattern, replacement), kind
# 're' for a regular expression, 'lit' for a literal, 'lower' for case.
NORMALIZE_RULES = (
    ("re", r"([\p{L}\p{N}_])\.([A-Z])", "$1 $2"),
    ("lower", None, None),
    ("lit", "  ", " "),
    ("lit", ",", ""),
    ("lit", "$", " "),
    ("lit", "?", " "),
    ("lit", "-", " "),
    ("lit", "//", "/"),
    ("lit", "..", "."),
    ("lit", " / ", " "),
    ("lit", " \\ ", " "),
    ("lit", ".", " . "),
    ("re", r"^\.|/", ""),
    ("re", r"[./]$", ""),
    ("re", r"([0-9])([a-z])", "$1 $2"),
    ("re", r"([a-z])([0-9])", "$1 $2"),
    ("lit", " x ", " xbi "),
    ("re", r"([a-z]) *\. *([a-z])", "$1 $2"),
    ("re", r"([a-z]) */ *([a-z])", "$1 $2"),
    ("lit", "*", " xbi "),
    ("lit", " by ", " xbi "),
    ("re", r"([0-9]) *\. *([0-9])", "$1.$2"),
)


def apply_rules(c, rules) -> Column:
    s = col_(c)
    for kind, pat, rep in rules:
        if kind == "lower":
            s = F.lower(s)
        elif kind == "lit":
            s = F.replace(s, F.lit(pat), F.lit(rep))
        else:
            s = F.regexp_replace(s, pat, rep)
    return s


def normalize_text(c) -> Column:
    """Case, punctuation, digit/letter and dimension rewrites, in order."""
    return apply_rules(empty_if_null(c), NORMALIZE_RULES)


# Unit spellings, in the order the rewrites run: (unit, spellings).  Longer
# spellings come before their prefixes.
UNIT_SPELLINGS = (
    ("in", ("inches", "inch", "in", "'")),
    ("ft", ("foot", "feet", "ft", "''")),
    ("lb", ("pounds", "pound", "lbs", "lb")),
    ("sq.ft", None),
    ("cu.ft", None),
    ("gal", ("gallons", "gallon", "gal")),
    ("oz", ("ounces", "ounce", "oz")),
    ("cm", ("centimeters", "cm")),
    ("mm", ("millimeters", "milimeters", "mm")),
    ("deg", ("degrees", "degree")),
    ("volt", ("volts", "volt")),
    ("watt", ("watts", "watt")),
    ("amp", ("amperes", "ampere", "amps", "amp")),
)

# Area and volume prefixes, followed by a length spelling.
AREA_PREFIXES = {"sq.ft": ("square", "sq"), "cu.ft": ("cubic", "cu")}
LENGTH_SPELLINGS = ("feet", "foot", "ft")


def _alt(words) -> str:
    import re

    return "(?:" + "|".join(re.escape(w) for w in words) + ")"


def unit_rules(word_boundary: bool = True):
    """The ordered (pattern, replacement) list behind :func:`normalize_units`."""
    tail = r"(?!\p{L})" if word_boundary else ""
    rules = []
    for unit, spellings in UNIT_SPELLINGS:
        if unit == "deg":
            rules.append(("lit", "°", " degrees "))
        if unit == "volt":
            rules.append(("lit", " v ", " volts "))
        if spellings is None:
            spelling = _alt(AREA_PREFIXES[unit]) + r" ?\.?" + _alt(LENGTH_SPELLINGS)
        else:
            spelling = _alt(spellings)
        rules.append(("re", r"([0-9]+) *" + spelling + tail + r"\.?", "$1" + unit + ". "))
    rules.append(("lit", "  ", " "))
    rules.append(("lit", " . ", " "))
    return tuple(rules)


def normalize_units(c, word_boundary: bool = True) -> Column:
    """Rewrite a number and a unit spelling to ``<n><unit>. ``.

    With ``word_boundary`` the spelling may not run on into a letter, so
    ``2 inserts`` keeps its word.
    """
    return apply_rules(empty_if_null(c), unit_rules(word_boundary))


def number_words(c) -> Column:
    """Space-separated pieces equal to zero..nine become their digit."""
    pieces = F.split(empty_if_null(c), " ")

    def swap(x):
        out = None
        for word, digit in NUMBER_WORDS:
            out = (F if out is None else out).when(x == word, F.lit(digit))
        return out.otherwise(x)

    return F.array_join(F.transform(pieces, swap), " ")
