"""Small invented documents with odd rows, shared by the tests here."""

import random

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew ash beech".split()


def prose(seed: int, n_words: int) -> str:
    """Invented text: words, some punctuation and lines of different length."""
    rng, out = random.Random(seed), []
    for _ in range(n_words):
        word = rng.choice(WORDS) + rng.choice(WORDS) * (rng.random() < 0.5)
        out.append(word + rng.choice(["", "", "", ",", ".", ".\n"]))
    return " ".join(out)


ODD = [None, "", " ", "\n\n\n", "one", "two words", "é ü ñ \t\x0b\x0c\r end", "same " * 300, "x" * 50_000, "a\n\nb\n\n\nc\n"]


def table(spark, texts, first_id=1):
    """Documents with columns whose names the operators use inside."""
    rows = [(first_id + i, t, "en", "here", 7, 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length string, row long, stats double")
