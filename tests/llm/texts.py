"""Made-up texts for the tests: prose, near copies and odd rows."""

import random

WORDS = "river stone lamp quiet garden paper cloud winter copper bridge letter harbour seven orange mirror field".split()


def prose(seed: int, words: int) -> str:
    """Random words with a number in each, so that texts of different seeds share little."""
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(WORDS)}{pick.randrange(50)}" for _ in range(words))


#: Null, empty, blank, one word, control characters, other scripts, repeated and very long words.
ODD = [None, "", " \n\t ", "word", "a\x00b \x1c c", "Été 北京 naïve 🙂", "the the the the", "x" * 70_000, "Don't 've  \r\n  it's"]


def documents(spark, texts):
    """A documents table whose other columns have names that operators use inside."""
    rows = [(i, t, "none", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, set_id string, n_tokens int")
