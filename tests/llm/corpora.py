"""Small document tables made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

WORDS = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "ge", "ha", "li", "mo", "nu", "pe") for b in ("r", "s", "nt", "lo", "rim", "tak", "zon", "vel")]

#: Columns whose names the operators also use inside.
CLASHING = "id long, key string, n int, size string, part double, words array<string>, place int, run long, row string, lang_pred string"

#: Null, empty, blank, one word, no letter, and characters of two to four bytes.
ODD_TEXTS = [None, "", " \t\n ", "word", "123 456 !?", "größe 東京 タワー 😀😀", "Ünï cödé " * 9, "a" * 5000, " leading and trailing "]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def documents(spark, texts, sources=None, langs=None):
    """Documents 0, 1, ... with the given texts, and columns with clashing names."""
    rows = [(k, text, (sources or ["web"])[k % len(sources or "1")], (langs or [None])[k % len(langs or "1")], -k, None, k, "x", 0.5, ["y"], 1, 2, "z", None)
            for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, lang string, {CLASHING}").repartition(5)


def smallest_reachable(ids, links):
    """Smallest id that each id reaches by links."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}
