"""Licence notices in texts, by a positional index of rare words.

The templates below are indexed by word and position. One pass over all texts counts in how
many of them each template word occurs. A second pass looks up only the rarest word of each key
phrase; where it stands, the template's other words are compared at their places relative to
it. An alignment counts if enough words agree and one of the template's key phrases stands
complete at its place, so none is missed whatever other words changed. Words are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.shared import by_bytes, documents, text_buffer, text_or_empty, tidy
from starledger.llm.words import ALPHANUMERIC, WordScanner, hash_words

#: Phrases whose every place is counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, words of the public licence notice, and key phrases of which one must be complete.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     ("permission is hereby granted free of charge", "this software and associated documentation files")),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
     ("apache license version 2 0", "you may not use this file except in compliance with the license")),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
     ("under the terms of the gnu general public license",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
     ("redistribution and use in source and binary forms",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     ("permission to use copy modify and or distribute this software",)),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", ("mozilla public license",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license", ("attribution noncommercial",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license", ("attribution sharealike",)),
    ("cc-by", "creative commons attribution 4 0 international license", ("commons attribution 4 0",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    ("proprietary", "all rights reserved unauthorized copying of this file is strictly prohibited", ("unauthorized copying of this file",)),
)


class Template:
    """A notice as word hashes, with the places of its key phrases and of the rarest word of each."""

    def __init__(self, label: str, text: str, keys: tuple[str, ...], spread: dict[int, int]):
        self.label, self.words = label, hash_words(text, ALPHANUMERIC)
        self.keys = []
        for phrase in keys:
            size, at = len(phrase.split()), text[:text.index(phrase)].count(" ")
            self.keys.append(slice(at, at + size))
        self.anchors = [min(range(k.start, k.stop), key=lambda at: (spread.get(int(self.words[at]), 0), at)) for k in self.keys]


def _vocabulary() -> np.ndarray:
    return np.unique(np.concatenate([hash_words(t, ALPHANUMERIC) for t in [*PHRASES, *(n[1] for n in NOTICES)]]))


class Lookup:
    """Finds the places of a few words among many."""

    def __init__(self, words: np.ndarray):
        self.words = np.unique(words)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.words & np.uint64(0xFFFF)).astype(np.int64)] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places that hold one of the words, and the number of that word."""
        at = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        which = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        same = self.words[which] == hashes[at]
        return at[same], which[same]


def word_spread(texts: DataFrame) -> dict[int, int]:
    """Number of texts that hold each word of the templates, over all texts (one row per template word)."""
    vocabulary = _vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, lookup, totals = WordScanner(ALPHANUMERIC), Lookup(vocabulary), np.zeros(len(vocabulary), np.int64)
        for whole in batches:
            for batch in by_bytes(whole, "text", 1 << 22):
                hashes, _, first = scanner.scan(*text_buffer(batch.column(1)))
                at, which = lookup.places(hashes)
                row = np.searchsorted(first, at, side="right")
                totals += np.bincount(np.unique(row * len(vocabulary) + which) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(totals)], ["word", "n"])

    rows = texts.mapInArrow(tidy(count), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {row["word"] % (1 << 64): row["n"] for row in rows}


def licence_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", agreement: float = 0.8) -> DataFrame:
    """Licence notices in every text.

    Words are runs of ASCII letters and digits and of anything outside ASCII, A-Z taken as
    a-z. Returns one row per input row: ``id_col``, ``n_words``, ``n_base`` (places of the
    PHRASES), ``first_word`` and ``last_word`` (smallest and largest start of such a place,
    words counted from 0; null without one), ``base_labels`` and ``labels`` (of the phrases;
    of phrases and notices; distinct, sorted, comma-joined) and ``score`` (largest share of
    agreeing words of a notice or phrase found, else 0). A notice needs ``agreement`` of its
    words and a complete key phrase. Null texts count as empty; repeated rows are scanned each;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    spread = word_spread(texts)
    phrases = [Template(label, phrase, (phrase,), spread) for phrase, label in PHRASES.items()]
    notices = [Template(*notice, spread) for notice in NOTICES]
    templates = [*phrases, *notices]
    rare = np.array(sorted({int(t.words[a]) for t in templates for a in t.anchors}), np.uint64)

    def alignments(t: Template, hashes: np.ndarray, first: np.ndarray, found: dict[int, np.ndarray]):
        """Starts of the template's alignments, their rows and shares of agreeing words."""
        starts, rows = [], []
        for a in t.anchors:
            at = found.get(int(t.words[a]), np.zeros(0, np.int64))
            row = np.searchsorted(first, at, side="right") - 1
            inside = at - a >= first[row]
            starts.append((at - a)[inside])
            rows.append(row[inside])
        starts, index = np.unique(np.concatenate(starts), return_index=True)
        rows = np.concatenate(rows)[index]
        places = starts[:, None] + np.arange(len(t.words))
        inside = places < first[rows + 1][:, None]
        same = inside & (hashes[np.minimum(places, max(len(hashes) - 1, 0))] == t.words)
        share = same.mean(1)
        good = np.logical_or.reduce([same[:, k].all(1) for k in t.keys]) & (share >= agreement)
        return starts[good], rows[good], share[good]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, lookup = WordScanner(ALPHANUMERIC), Lookup(rare)
        for whole in batches:
            for batch in by_bytes(whole, "text", 1 << 22):
                n = batch.num_rows
                hashes, _, first = scanner.scan(*text_buffer(batch.column(1)))
                at, which = lookup.places(hashes)
                found = {int(w): at[which == k] for k, w in enumerate(lookup.words)}
                n_base, low, high = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
                score, labels, base = np.zeros(n), [set() for _ in range(n)], [set() for _ in range(n)]
                for k, t in enumerate(templates):
                    starts, rows, share = alignments(t, hashes, first, found)
                    np.maximum.at(score, rows, share)
                    for row in np.unique(rows):
                        labels[row].add(t.label)
                    if k < len(phrases):
                        np.add.at(n_base, rows, 1)
                        np.minimum.at(low, rows, starts - first[rows])
                        np.maximum.at(high, rows, starts - first[rows])
                        for row in np.unique(rows):
                            base[row].add(t.label)
                none = n_base == 0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(np.diff(first)), pa.array(n_base), pa.array(low, mask=none), pa.array(high, mask=none),
                    pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x)) for x in labels]), pa.array(score),
                ], ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
    return texts.mapInArrow(tidy(scan), schema).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licence_scan(documents(spark, folder))
