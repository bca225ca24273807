"""Spans of personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns with their checks find the well-formed ones.  A linear-chain
conditional random field adds spans that are written in another way, such as a
phone number without its plus sign.  It sees only the shapes of a word and its
neighbours, and learns them from EXAMPLES, a small labelled table.

Only words with a digit or "@" can be personal data here, so the chain runs over
those and the words around them.  A null or empty text has no span.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from relevo.llm.chains import Chain, fit_chain

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+$")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Words on each side of a word with a digit or "@" that the chain sees.
AROUND = 2
#: Probability that the chain needs to add a span.
SURE = 0.6
TELLING = re.compile(r"[0-9@]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: What a word may look like, by patterns that read it once or a few times, and by
#: its number of digits; each is a feature of it and of its neighbours.
BEGINNINGS = [
    re.compile(p)
    for p in (r"[0-9]+$", r"[^A-Za-z]+$", r"\+", r"\(?[0-9]{1,4}\)?[.,;]?$", r"([0-9]{1,3}\.){3}[0-9]{1,3}\D*$")
]
PARTS = [re.compile(p) for p in (r"[A-Za-z]", r"[0-9][.-][0-9]", r"[#$%&*=\"]", r"[0-9]{9}")]
DIGITS = (5, 9, 12, 16, 20)
N_SHAPES = 2 + len(BEGINNINGS) + len(PARTS) + len(DIGITS)

#: Invented lines with marked spans: spellings that the patterns know, others, and
#: numbers that are not personal data.
EXAMPLES = """
write to [email ann.lee@mail.example.com] today
her address is [email tom_baker@example.org], not the old one
mail [email o'neil@example.com] or [email j.doe@localhost] about it
send it to [email <kim@intranet>] before noon
contact [email sales@example] for a quote
reply to [email ann.lee @ example.com] please
forward it to [email lee@office3] and wait
ask [email desk@library] or come by
follow @annlee and @tom_b for news
tickets cost 5 @ 12.50 each
the host [ip 10.20.30.40] did not answer
connect to [ip 192.168.1.20:8080] first
requests from [ip 172.16.254.1] were blocked
packets reach [ip 2001:db8:85a3::8a2e:370:7334] as well
the router is [ip fe80::1ff:fe23:4567:890a] on this link
version 1.20.3 fixes it
upgrade from 10.4.2 to 10.5.0 now
section 3.2.1 on page 14 explains this
she paid with [card 4111 1111 1111 1111] yesterday
card number [card 5500-0000-0000-0004] was declined
charge [card 4111.1111.1111.1111] again
use [card 3400/000000/00009] for the deposit
the account [card 6011_0000_0000_0004] is closed
serial number 1234567890123456 is on the label
batch 9876543210987654 passed the test
record 4245100581169930 was archived in the index
call [phone +1 (555) 010-2345] after nine
call [phone 1 (555) 010-9876] today
phone [phone (555) 010-4455] for details
ring [phone 555-010-7788] or leave a note
my number is [phone 555.010.4321] at work
dial [phone 0049 30 5550 1234] from abroad
the office, [phone 030 / 5550 4321], is open
fax: [phone 001-555-010-6677] only
reach me at [phone 5550104477] tonight
text [phone 07700 900 123] when you arrive
his number is [phone 555 010 4477] at home
call [phone 555 010 8811] or write
the desk has [phone 020 5550 0018] for calls
from abroad dial [phone 0033 1 5550 2218] instead
office hours are 9 to 17 on weekdays
the meeting on 2024-01-15 was moved to 2024-02-01
it starts at 10:30 and ends at 12:45
born on 12.03.1987 in the north
see pages 120-135 and 210 to 245
the total of 1,234.56 was paid in 3 parts
about 250000 people live there
order 100234 shipped with 12 items
invoice 2024-000187 is due in 30 days
the book has ISBN 978-3-16-148410-0 on its back
from 1999 to 2004 there were 17 of them
population 1 250 000 in 1990 and 1 310 000 in 2000
the code 7f3a9c2e41d8b6050a1b2c3d4e5f6071 is a digest
checksum 04dbebab91ab85687d33eeaaf9ac699e1188f962 matches
key = "a4a14da4dc9b206c0209041b0961df015c66b4f9" in the settings
id: "5f367f08b1a810c7777ad785b0be42018bfcbf49" was seen
hash = "0cf1bbc67ab39b2ddebadc809bed189ed8c6ac4d" of the file
latitude 52.5200 and longitude 13.4050
the ratio fell from 0.8513 to 0.7922
a 2x4 board of 96 inches
room 12b on floor 3
about 15% of 400 answers
3 of 4 tests passed in 12.5 seconds
"""

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    """Matches of local part, "@" and domain, found from the "@" signs: looking
    for the local part first would read every word many times."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > end and LOCAL.match(text, begin - 1, begin):
            begin -= 1
        domain = DOMAIN.match(text, at) if begin < at else None
        if domain:
            end = domain.end()
            found.append(("email", begin, end))
        at = text.find("@", max(at + 1, end))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and then kind."""
    found = _emails(text)
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or "0") < 256 for p in m[0].split("."))]
        cards = [(m, _digits(m[0])) for m in CARD.finditer(text)]
        found += [("card", *m.span()) for m, d in cards if 12 <= len(d) <= 19 and _luhn(d)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _sequences(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words around those with a digit or "@", as bounds in the text."""
    if not TELLING.search(text):
        return []
    runs: list[list[tuple[int, int]]] = []
    before: list[tuple[int, int]] = []
    wanted = 0
    for line in re.finditer(r"[^\n]+", text):
        if not TELLING.search(line[0]):
            continue
        before, wanted = [], 0
        for word in WORD.finditer(text, *line.span()):
            if TELLING.search(word[0]):
                if not wanted:
                    runs.append(before)
                runs[-1].append(word.span())
                wanted, before = AROUND, []
            elif wanted:
                runs[-1].append(word.span())
                wanted -= 1
            else:
                before = [*before[1 - AROUND :], word.span()]
    return runs


def _shapes(word: str) -> list[bool]:
    """Shapes of the whole word, however long: each scan is linear in its length."""
    at, digits = word.find("@"), len(_digits(word))
    signs = [at >= 0, 0 <= at < word.rfind(".")]
    begins, holds = [bool(p.match(word)) for p in BEGINNINGS], [bool(p.search(word)) for p in PARTS]
    return [*signs, *begins, *holds, *(digits >= n for n in DIGITS)]


def _features(words: list[str], lengths: np.ndarray) -> np.ndarray:
    """Shapes of each word, of the one before and of the one after."""
    known = {w: _shapes(w) for w in set(words)}
    own = np.array([known[w] for w in words], dtype=float)
    ends = np.cumsum(lengths)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[ends - lengths], after[ends - 1] = 0, 0
    return np.column_stack([own, before, after, np.ones(len(own))])


def marked(line: str) -> tuple[str, list[Span]]:
    """A line of the labelled table as plain text and its spans."""
    text, spans = "", []
    for plain, kind, inside in re.findall(r"([^\[]*)(?:\[(\w+) ([^\]]*)\])?", line):
        text += plain
        if kind:
            spans.append((kind, len(text), len(text) + len(inside)))
            text += inside
    return text, spans


def train(lines: list[str]) -> Chain:
    """A chain that tells the kinds apart by shape, from lines of a labelled table."""
    words, states, lengths = [], [], []
    for text, spans in map(marked, lines):
        for run in _sequences(text):
            words += [text[a:b] for a, b in run]
            states += [next((KINDS.index(k) + 1 for k, a, b in spans if a < end and start < b), 0) for start, end in run]
            lengths.append(len(run))
    sizes = np.array(lengths)
    return fit_chain(_features(words, sizes), np.array(states), sizes, len(KINDS) + 1, rounds=300)


@cache
def shape_chain() -> Chain:
    """The chain trained on EXAMPLES."""
    return train(EXAMPLES.strip().split("\n"))


def added_spans(texts: list[str], spans: list[list[Span]], chain: Chain) -> list[list[Span]]:
    """Spans that the chain finds and that touch none of the given ones."""
    runs = [(i, run) for i, text in enumerate(texts) for run in _sequences(text)]
    out: list[list[Span]] = [[] for _ in texts]
    if not runs:
        return out
    lengths = np.array([len(run) for _, run in runs])
    features = _features([texts[i][a:b] for i, run in runs for a, b in run], lengths)
    states, sure = chain.decode(features, lengths), chain.marginals(features, lengths)
    begin = 0
    for i, run in runs:
        path, chance = states[begin : begin + len(run)], sure[begin : begin + len(run)]
        begin += len(run)
        cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(run)]
        for first, last in pairwise(cuts):
            state, start, end = int(path[first]), run[first][0], run[last - 1][1]
            if state and chance[first:last, state].min() >= SURE and TELLING.search(texts[i], start, end):
                if not any(a < end and start < b for _, a, b in spans[i]):
                    out[i].append((KINDS[state - 1], start, end))
    return out


def private_spans(text: Column, chain: Chain) -> Column:
    """A struct for each whole text: n_email, n_ip, n_card and n_phone count the
    pattern matches, ``base`` lists them as kind:start:end, and ``spans`` lists
    them with those that the chain adds.  Positions are in characters."""
    names = [f"n_{kind}" for kind in KINDS]

    def find(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        base = [pattern_spans(t) for t in texts]
        more = added_spans(texts, base, chain)
        counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS]
        lists = [pa.array(map(written, base), pa.string()), pa.array([written(in_order(a + b)) for a, b in zip(base, more)], pa.string())]
        return pa.StructArray.from_arrays([*counts, *lists], names=[*names, "base", "spans"])

    kind = "struct<" + ", ".join(f"{n}: long" for n in names) + ", base: string, spans: string>"
    return F.arrow_udf(find, kind).asNondeterministic()(text)
