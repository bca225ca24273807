"""Spans of secrets in text: passwords, tokens and keys.

Fixed patterns find secrets in their usual form.  Strings in a sensitive context
that no pattern covers, such as a token after "Bearer", are judged by novelty: how
many bytes they add to the zstandard-compressed text around them.  The compressor
knows common identifiers beforehand, from a short list and from the corpus, so
that names made of words add little, while a random string adds its full length.

A null or empty text has no span.  Equal strings are judged each in their place.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

#: Names after which a secret may stand, in lower case.
SENSITIVE = ("passw", "passphrase", "pwd", "secret", "token", "apikey", "api_key", "api key", "api-key", "private key",
             "access key", "credential", "authorization", "bearer")
NAME = re.compile("|".join(SENSITIVE), re.IGNORECASE | re.ASCII)
#: How far after the name a candidate may begin, in characters.
REACH = 40
RUN = re.compile(r"[A-Za-z0-9+/_.~-]+")
SHORTEST = 12
#: Digits, small letters and capitals after the first character; a candidate has two of them.
CLASSES = [re.compile(p) for p in ("[0-9]", "[a-z]", "(?<=[A-Za-z0-9+/_.~-])[A-Z]")]
#: Characters before and after a candidate that it is compared with.
AROUND = 400
#: Share of its length that a secret adds to the compressed text, at least.
NOVELTY = 0.8
LEVEL = 12

#: Words that identifiers in source code and settings are often made of.
IDENTIFIER_WORDS = """
access account address admin application argument array attribute authentication authorization base buffer cache
callback class client code collection column command config configuration connection constructor container content
context controller count create credential current data database default delete description device directory
document domain element encoding endpoint environment error event example exception expires factory field file
filter format function generate global group handler header host identifier image implementation index input
instance integer interface key language length library list listener local location login manager maximum message
metadata method minimum model module name namespace network node notification number object operation option output
package page parameter parser password path permission plugin policy private process profile project property
protocol provider proxy public query queue reader record refresh register release remote request require resource
response result return sample schema script search secret section select server service session setting signature
size source state status storage string style system table target task template test text timeout timestamp token
transaction type unique update upload user username valid value variable version view window worker your
"""
#: Identifier parts that are taken from the corpus, at most.
LEARNED_WORDS = 2000
PART = r"(?<![a-z])[A-Za-z]?[a-z]{3,30}+(?=[_A-Z])"

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings that begin shortly after a sensitive name, on its line."""
    low = text.lower()
    if not any(name in low for name in SENSITIVE):
        return
    done = 0
    for name in NAME.finditer(text):
        rest = RUN.match(text, name.end())  # the name may go on: token_name
        begin = max(done, rest.end() if rest else name.end())
        line = text.find("\n", begin, begin + REACH)
        for found in RUN.finditer(text, begin, line if line >= 0 else begin + REACH):
            start, done = found.start(), RUN.match(text, found.start()).end()
            if done - start >= SHORTEST and sum(bool(c.search(text, start, done)) for c in CLASSES) >= 2:
                yield start, done


@lru_cache(maxsize=2)
def _compressor(words: str) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(words.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known)


def novelty(text: str, start: int, end: int, words: str) -> float:
    """Bytes that text[start:end] adds to the compressed text around it, for each
    of its own.  Its other occurrences there don't count as known."""
    own = text[start:end]
    around = (text[max(0, start - AROUND) : start] + text[end : end + AROUND]).replace(own, "")
    before, added = around.lower().encode("utf-8", "replace"), own.lower().encode()
    size = lambda data: len(_compressor(words).compress(data))
    return (size(before + b" " + added) - size(before + b" ")) / len(added)


def added_spans(text: str, spans: list[Span], words: str) -> list[Span]:
    """Candidates that touch no given span and that the text around doesn't explain."""
    starts, ends = [s[1] for s in spans], list(accumulate((s[2] for s in spans), max, initial=0))
    free = lambda start, end: ends[bisect_left(starts, end)] <= start
    return [("assign", *c) for c in candidates(text) if free(*c) and novelty(text, *c, words) >= NOVELTY]


def identifier_words(docs: DataFrame) -> str:
    """The listed words and the most frequent identifier parts of all documents."""
    parts = docs.select(F.explode(F.regexp_extract_all("text", F.lit(PART), F.lit(0))).alias("part"))
    counts = parts.groupBy(F.lower("part").alias("part")).count()
    top = counts.orderBy(F.desc("count"), "part").limit(LEARNED_WORDS).collect()
    return " ".join([*(r["part"] for r in reversed(top)), *IDENTIFIER_WORDS.split()])


def secret_spans(text: Column, words: str) -> Column:
    """A struct for each whole text: n_assign, n_access and n_hex count the pattern
    matches, ``base`` lists them as kind:start:end, and ``spans`` lists them with the
    novel strings, whose kind is "assign": a value after a sensitive name.  Positions
    are in characters.  words: from identifier_words."""
    names = [f"n_{kind}" for kind in KINDS]

    def find(column: pa.Array) -> pa.Array:
        counts, lists = [[] for _ in KINDS], ([], [])
        for value in column:
            whole = value.as_py() or ""
            base = pattern_spans(whole)
            for kind, count in zip(KINDS, counts):
                count.append(sum(s[0] == kind for s in base))
            lists[0].append(written(base))
            lists[1].append(written(in_order(base + added_spans(whole, base, words))))
        columns = [*(pa.array(c, pa.int64()) for c in counts), *(pa.array(s, pa.string()) for s in lists)]
        return pa.StructArray.from_arrays(columns, names=[*names, "base", "spans"])

    kind = "struct<" + ", ".join(f"{n}: long" for n in names) + ", base: string, spans: string>"
    return F.arrow_udf(find, kind).asNondeterministic()(text)
