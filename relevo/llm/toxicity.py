"""Toxicity by a weighted grammar over clauses.

Five small transducers read the words of a clause.  One writes a mark for each
insult, one for each threat: a verb of harm together with the person it is aimed
at.  Three remember whether a person is meant at all, whether there is a negation
and whether speech is reported.  Composed, they are one machine.  Where they stand
at the end of the clause is the context of all its marks, so words that follow an
insult count like those before it.  A document's score is a logistic function of its
marks, so "they said you idiot" can weigh less than "you idiot".

Function words are listed here.  Which words insult is learned from labelled
documents as word beginnings, so that inflected forms match, and so are the
weights.  A null or empty text has no clause and gets the score of no mark.  If
no document has a label, no text is predicted toxic.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relevo.llm.chains import fit_logistic, logistic
from relevo.llm.labels import labelled_sample
from relevo.llm.words import chunks, encoded, find_words

#: Words by class, in English, German, French and Spanish.
CLASSES = {
    "subject": "he she they er il elle ils él ella",
    "person": "you your you're him her them sie ihn euch toi usted ustedes ti",
    "before": "du dich dir ihr te tu tú vous",
    "negation": "not no never don't isn't aren't nicht kein keine nie ne pas jamais nunca jamás",
    "reported": "said says say called calls quote wrote claims sagte sagt schrieb dit disait écrit dijo dice escribió",
    "threat": "kill hurt destroy punish beat töten vernichten schlagen tuer frapper détruire matar golpear destruir",
}
#: What the context of a mark is made of, and the classes that bring each about.
CONTEXTS = {"target": ("subject", "person", "before"), "negation": ("negation",), "reported": ("reported",)}
SYMBOLS = ("other", *CLASSES, "insult")
MARKS = [(kind, *flags) for kind in ("insult", "threat") for flags in product((0, 1), repeat=len(CONTEXTS))]

#: Lower case for A-Z; a newline for punctuation that ends a clause and a space
#: for other punctuation, but for the apostrophe.
FOLD = bytes(
    10 if chr(b) in ".!?;:" else 32 if chr(b) in "\"#$%&()*+,-/<=>@[\\]^_`{|}~" else b + 32 if 65 <= b <= 90 else b
    for b in range(256)
)
#: Word beginnings have SHORT to LONG bytes.
SHORT, LONG = 4, 12
#: Toxic texts, copies not counted, that a learned beginning must occur in.
SUPPORT = 6
#: How much likelier it must be in toxic texts than in others.
RATIO = 20
#: Log odds of every text if no label is known.
UNKNOWN = -4.0

#: By state and symbol, the next state and what is written.
Machine = dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], tuple[str, ...]]]


def remember(symbols: tuple[str, ...]) -> Machine:
    """Remembers whether one of the symbols has come up."""
    return {((state,), s): ((1 if s in symbols else state,), ()) for state in (0, 1) for s in SYMBOLS}


def insults() -> Machine:
    """Writes a mark for each insult."""
    return {((), s): ((), ("insult",) if s == "insult" else ()) for s in SYMBOLS}


def threats() -> Machine:
    """Writes a mark for a verb of harm and the person after it ("kill you"), or
    before it where the language puts it there ("dich töten")."""
    idle, verb, person = (0,), (1,), (2,)
    machine: Machine = {(state, s): (state, ()) for state in (idle, verb, person) for s in SYMBOLS}
    machine[idle, "threat"] = verb, ()
    machine[idle, "before"] = person, ()
    machine[verb, "person"] = machine[verb, "before"] = machine[person, "threat"] = idle, ("threat",)
    return machine


def compose(one: Machine, other: Machine) -> Machine:
    """Both transducers side by side on the same words."""
    return {
        ((*a, *b), s): ((*one[a, s][0], *other[b, s][0]), one[a, s][1] + other[b, s][1])
        for (a, s) in one
        for (b, t) in other
        if s == t
    }


def grammar() -> Machine:
    """The composed machine; its state begins with the context."""
    return reduce(compose, [*map(remember, CONTEXTS.values()), insults(), threats()])


def _beginnings(texts: list[bytes], labels: np.ndarray) -> list[bytes]:
    """Word beginnings that mark toxic texts.  Copies of a text count once, by
    the smallest hash of their word triples."""
    begun = lambda words: {w[:k] for w in words for k in range(SHORT, min(len(w), LONG) + 1)}
    toxic = [text.translate(FOLD).split() for text, label in zip(texts, labels) if label]
    times: Counter = Counter()
    for words in toxic:
        times.update(begun(set(words)))
    frequent = {start for start, n in times.items() if n >= SUPPORT}
    families: dict[bytes, set[int]] = defaultdict(set)
    n_toxic, n_clean, clean = set(), len(texts) - len(toxic), Counter()
    for words in toxic:
        family = min((crc32(b" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))), default=0)
        n_toxic.add(family)
        for start in begun(set(words)) & frequent:
            families[start].add(family)
    for text, label in zip(texts, labels):
        if not label:
            clean.update(begun(set(text.translate(FOLD).split())) & frequent)
    rate = lambda start: (len(families[start]) / max(1, len(n_toxic))) / ((clean[start] + 0.5) / max(1, n_clean))
    strong = {s for s in families if len(families[s]) >= SUPPORT and rate(s) >= RATIO}
    chosen = []
    for start in sorted(strong, key=len):
        if not any(start[:k] in strong for k in range(SHORT, len(start))):
            while more := [s for s in strong if len(s) == len(start) + 1 and s.startswith(start) and families[s] == families[start]]:
                start = more[0]  # the longest beginning that all its words share
            chosen.append(start)
    return sorted(chosen)


@dataclass
class Grammar:
    insults: list[bytes]
    weights: np.ndarray

    def __post_init__(self):
        self.machine = grammar()
        listed = [(w.encode(), s) for s, words in CLASSES.items() for w in words.split()]
        words = find_words([w for w, _ in listed])
        self.listed = dict(zip(words.hashes().tolist(), [s for _, s in listed]))
        self.by_length: dict[int, np.ndarray] = {}
        for n in {len(s) for s in self.insults}:
            same = find_words([s for s in self.insults if len(s) == n])
            self.by_length[n] = np.sort(same.hashes())

    def marks(self, texts: list[bytes]) -> np.ndarray:
        """How often each of MARKS is written in each text."""
        return np.concatenate([np.zeros((0, len(MARKS))), *[self._marks(group) for _, group in chunks(texts)]])

    def _marks(self, texts: list[bytes]) -> np.ndarray:
        words = find_words(texts, FOLD)
        hashes, length = words.hashes(), words.ends - words.starts
        insult = np.zeros(len(hashes), dtype=bool)
        for n, known in self.by_length.items():
            long = np.flatnonzero(length >= n)
            insult[long] = insult[long] | np.isin(words.hashes_between(words.starts[long], words.starts[long] + n), known)
        threats = np.array([h for h, s in self.listed.items() if s == "threat"], dtype=np.uint64)
        hits = np.flatnonzero(insult | np.isin(hashes, threats))
        clause = np.cumsum(words.data == 10)[words.starts]
        owner, out, done = words.owner, np.zeros((len(texts), len(MARKS))), -1
        for hit in hits.tolist():
            if hit <= done:
                continue
            first, last = np.searchsorted(clause, clause[hit]), np.searchsorted(clause, clause[hit], side="right")
            state, written = (0,) * (len(CONTEXTS) + 1), []
            for at in range(first, last):
                symbol = "insult" if insult[at] else self.listed.get(int(hashes[at]), "other")
                state, marks = self.machine[state, symbol]
                written += marks
            for kind in written:
                out[owner[hit], MARKS.index((kind, *state[: len(CONTEXTS)]))] += 1
            done = last - 1
        return out

    def fit_weights(self, texts: list[bytes], labels: np.ndarray) -> None:
        self.weights = fit_logistic(_evidence(self.marks(texts)), labels, penalty=0.1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return logistic(_evidence(self.marks(texts)), self.weights)


def _evidence(marks: np.ndarray) -> np.ndarray:
    """Whether there is any insult or threat, and how many in each context."""
    half = len(MARKS) // 2
    some = [marks[:, :half].any(axis=1), marks[:, half:].any(axis=1)]
    return np.column_stack([*some, np.minimum(marks, 3) / 3]).astype(float)


def fit_grammar(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learn insults and weights from a bounded sample of documents with a label
    ``toxic`` of 0 or 1."""
    rows = labelled_sample(docs, labels, "toxic").toArrow()
    return learn(encoded(rows.column("text").combine_chunks()), rows.column("label").to_numpy())


def learn(texts: list[bytes], labels: np.ndarray) -> Grammar:
    model = Grammar(_beginnings(texts, labels), np.array([0.0] * (len(MARKS) + 2) + [UNKNOWN]))
    if len(labels):
        model.fit_weights(texts, labels)
    return model


def toxicity_score(text: Column, model: Grammar) -> Column:
    """0 to 1 for each whole text, higher for likelier toxic ones."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(encoded(column)), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)
