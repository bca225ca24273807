"""Learned quality rules: an ordered list of threshold rules over text statistics.

``text_statistics`` measures whole texts.  ``learn_rules`` grows rules of the
form "symbol_share > 0.12 and words_per_line <= 40" by sequential covering: a
rule is grown one threshold at a time on two thirds of the remaining rows,
pruned on the other third, and the rows it covers are set aside before the
next rule is grown.  ``rule_expression`` turns the list into one ordered Spark
conditional expression, so applying it needs no Python.

A null or empty text has zero for every statistic and fails the fixed limits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from relevo.llm.labels import labelled_sample
from relevo.llm.words import Words, chunks, encoded, find_words, mix, run_hashes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What rules may test; shares are of characters in words or of words.
SHARES = ("symbol_share", "upper_share", "digit_share", "punct_share", "mean_word", "distinct_share", "words_per_line",
          "dup_line_share", "repeat_share")
STATISTICS = StructType(
    [StructField(c, LongType()) for c in COUNTS] + [StructField(c, DoubleType()) for c in SHARES]
)


def _bytes_in(words: Words, members: bytes) -> np.ndarray:
    """How many bytes of each text are among ``members``."""
    table = np.zeros(256, dtype=np.int64)
    table[list(members)] = 1
    return np.add.reduceat(table[words.data], words.offsets[:-1])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """True for each key that occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered_words(repeated: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """True for each word inside a marked run of ``size`` words."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0


def _measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = find_words(texts)
    n, owner, hashes = len(texts), words.owner, words.hashes()
    per_text = lambda flags: np.bincount(owner[flags], minlength=n)
    letters = (words.data & 0xC0) != 0x80  # one for each character
    chars = np.add.reduceat(letters.astype(np.int64), words.offsets[:-1])
    white = _bytes_in(words, b" \t\n\x0b\x0c\r")
    counts, word_chars = words.counts, chars - white

    begins, ends, line_owner = words.lines()
    lines = words.hashes_between(begins, ends)
    salted = lambda h, who: mix(h + who.astype(np.uint64))
    distinct = lambda h, who: np.bincount(who[np.unique(salted(h, who), return_index=True)[1]], minlength=n)
    n_lines = np.bincount(line_owner, minlength=n)
    dup_lines = n_lines - distinct(lines, line_owner)

    runs = run_hashes(hashes, REPEAT_WINDOW)
    whole = words.whole_runs(REPEAT_WINDOW)
    repeated = np.zeros(len(runs), dtype=bool)
    repeated[whole] = _repeats(salted(runs[whole], owner[: len(runs)][whole]))
    repeat_words = per_text(covered_words(repeated, REPEAT_WINDOW, len(hashes)))

    size, some, rows = np.maximum(word_chars, 1), np.maximum(counts, 1), np.maximum(n_lines, 1)
    symbols = _bytes_in(words, SYMBOLS)
    return {
        "n_words": counts, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words, "symbol_share": symbols / size,
        "upper_share": _bytes_in(words, bytes(range(65, 91))) / size,
        "digit_share": _bytes_in(words, b"0123456789") / size, "punct_share": _bytes_in(words, b".,;:!?'\"()-") / size,
        "mean_word": word_chars / some, "distinct_share": distinct(hashes, owner) / some, "words_per_line": counts / rows,
        "dup_line_share": dup_lines / rows, "repeat_share": repeat_words / some,
    }


def _statistics(column: pa.Array) -> pa.Array:
    parts = [_measure(group) for _, group in chunks(encoded(column))]
    fields = [
        pa.array(np.concatenate([p[f.name] for p in parts]) if parts else [], pa.int64() if f.name in COUNTS else pa.float64())
        for f in STATISTICS
    ]
    return pa.StructArray.from_arrays(fields, names=STATISTICS.names)


def text_statistics(text: Column) -> Column:
    """A struct of STATISTICS of each whole text."""
    return F.arrow_udf(_statistics, STATISTICS).asNondeterministic()(text)  # so that filters on the result don't measure again


@dataclass(frozen=True)
class Threshold:
    name: str
    above: bool
    value: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.name] > self.value if self.above else table[self.name] <= self.value


Rule = tuple[Threshold, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    found = np.ones(len(next(iter(table.values()))), dtype=bool)
    for part in rule:
        found &= part.holds(table)
    return found


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    """Add the threshold with the most information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < longest and (inside & ~bad).any() and (inside & bad).any():
        before, best = np.log2((inside & bad).sum() / inside.sum()), (1e-9, None)
        for name in SHARES:
            values = table[name][inside]
            for value in np.unique(np.quantile(values, np.linspace(0.01, 0.99, 50))):
                high = values > value
                for above, chosen in ((True, high), (False, ~high)):
                    hits = (bad[inside] & chosen).sum()
                    if hits:
                        gain = hits * (np.log2(hits / chosen.sum()) - before)
                        if gain > best[0]:
                            best = (gain, Threshold(name, above, float(value)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(table)
    return rule


def _worth(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, int]:
    found = _covers(rule, table)
    hits = int((found & bad).sum())
    return (hits + 1) / (found.sum() + 2), hits


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most: int = 12, longest: int = 4
) -> list[Rule]:
    """Rules that find ``bad`` rows, in order.  A rule is kept only if, on rows
    that it wasn't grown on, at least ``precision`` of what it covers is bad."""
    left, rules = np.arange(len(bad)), []
    turn = np.random.default_rng(0).permutation(len(bad)) % 3
    for _ in range(2 * most):
        if len(rules) == most or not bad[left].any():
            break
        of = lambda rows: ({k: v[rows] for k, v in table.items()}, bad[rows])
        grown, held = of(left[turn[left] > 0]), of(left[turn[left] == 0])
        rule = _grow(*grown, longest)
        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: _worth(r, *held)[0])
        share, hits = _worth(rule, *held)
        found = _covers(rule, of(left)[0])
        if share >= precision and hits >= 3:
            rules.append(rule)
            left = left[~found]
        else:  # set them aside and look for rules of the other bad rows
            left = left[~(found & bad[left])]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules for low quality, from a bounded sample of labelled documents."""
    sample = labelled_sample(docs, labels, "quality")
    rows = sample.select(text_statistics(F.col("text")).alias("s"), "label").select("s.*", "label").toPandas()
    table = {name: rows[name].to_numpy(dtype=float) for name in SHARES}
    return learn_rules(table, rows["label"].to_numpy() == 0) if len(rows) else []


def base_failed(at: str = "") -> Column:
    """Too short, or too many words inside repeated runs of eight words."""
    words, repeated = F.col(f"{at}n_words"), F.col(f"{at}n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def rule_expression(rules: list[Rule], at: str = "") -> Column:
    """True for texts to keep: the first rule that holds rejects.  at: prefix
    of the statistics' columns, such as "stats."."""
    verdict = F.when(base_failed(at), F.lit(False))
    for rule in rules:
        holds = F.lit(True)
        for part in rule:
            column = F.col(at + part.name)
            holds = holds & (column > part.value if part.above else column <= part.value)
        verdict = verdict.when(holds, F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """doc_id, every statistic, base_failed and kept for each document."""
    measured = docs.select("doc_id", text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    return measured.withColumns({"base_failed": base_failed(), "kept": rule_expression(rules)})


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents, with all their columns, that no limit or rule rejects."""
    return (
        docs.select(F.struct("*").alias("doc"), text_statistics(F.col("text")).alias("stats"))
        .where(rule_expression(rules, "stats."))
        .select("doc.*")
    )
