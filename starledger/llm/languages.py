"""Language of each text, decided in two steps: first its family, then the language within it.

Every decision is made by one-versus-one linear support vector machines on hashed byte
trigrams of the letters. Training uses a bounded sample of labelled texts; prediction reads
every whole text and needs one sum of weights per machine, whatever the text's length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.shared import by_bytes, documents, text_buffer, text_or_empty, tidy

#: ISO 639-1 codes by family; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nb nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indic": "as bn gu hi mr ne or pa si ur",
    "semitic": "am ar he mt",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BINS = 4096
UNDETERMINED = "und"
LETTER = r"\p{L}"

_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
_FOLD = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)
_FOLD[65:91] = np.arange(97, 123)


def trigram_bins(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bin of the trigram around each byte, texts' ends as spaces; BINS where the byte is no letter."""
    middle = _FOLD[raw]
    left, right = np.empty_like(middle), np.empty_like(middle)
    left[1:], right[:-1] = middle[:-1], middle[1:]
    cuts = np.unique(bounds)
    left[cuts[cuts < len(raw)]] = 32
    right[cuts[cuts > 0] - 1] = 32
    with np.errstate(over="ignore"):
        bins = ((left << np.uint32(16) | middle << np.uint32(8) | right) * np.uint32(2654435761)) >> np.uint32(20)
    return np.where(middle == 32, np.uint32(BINS), bins)


def fit_machine(features: np.ndarray, signs: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, accelerated gradient steps).

    Rows are scaled to length 1 and both sides weigh the same. There is no intercept, so that
    a text's decision does not depend on its length.
    """
    x = features / np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1e-9)
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slack = np.maximum(0, 1 - signs * (x @ ahead))
        new = ahead - 0.5 * (penalty * ahead - 2 * x.T @ (share * signs * slack))
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def _sampled_features(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text", 1 << 22):
                raw, bounds = text_buffer(batch.column(1))
                bins = trigram_bins(raw, bounds)
                rows = [np.bincount(bins[a:b], minlength=BINS + 1)[:BINS] for a, b in zip(bounds, bounds[1:])]
                used = [np.flatnonzero(r) for r in rows]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([u.astype(np.int32) for u in used], pa.list_(pa.int32())),
                    pa.array([r[u].astype(np.float32) for r, u in zip(rows, used)], pa.list_(pa.float32())),
                ], ["lang", "bins", "counts"])

    return texts.mapInArrow(tidy(count), "lang string, bins array<int>, counts array<float>")


def train(labelled: DataFrame, text_col: str, lang_col: str, key: Column, sample_per_language: int = 1000) -> tuple[list[tuple[str, str, str]], np.ndarray]:
    """Fit all machines: their decisions (family or "", side above 0, side below 0) and weights.

    About ``sample_per_language`` texts of each language are used, picked by a hash of ``key``.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), text_or_empty(text_col).alias("text"), F.pmod(F.xxhash64(key), F.lit(1_000_000)).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    family = {lang: FAMILY.get(lang, lang) for lang in sizes}
    members = Counter(family.values())
    family = {lang: f if members[f] > 1 else lang for lang, f in family.items()}
    decisions = [("", a, b) for a, b in combinations(sorted(set(family.values())), 2)]
    decisions += [(f, a, b) for f in sorted(set(family.values())) for a, b in combinations(sorted(x for x in sizes if family[x] == f), 2)]
    if not decisions:
        return [("", lang, lang) for lang in sizes], np.zeros((len(sizes), BINS))
    sides = [(k, lang, 1 if lang == a or (not f and family[lang] == a) else -1) for k, (f, a, b) in enumerate(decisions)
             for lang in sizes if (family[lang] in (a, b) if not f else lang in (a, b))]
    quota = spark.createDataFrame([(lang, int(1_000_000 * sample_per_language / n)) for lang, n in sizes.items()], "lang string, quota int")
    sample = _sampled_features(rows.join(F.broadcast(quota), "lang").where("draw < quota").select("lang", "text"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros((len(group), BINS), np.float32)
        for row, (bins, counts) in enumerate(zip(group["bins"], group["counts"])):
            x[row, bins] = counts
        return pd.DataFrame({"machine": [group["machine"].iloc[0]], "weights": [fit_machine(x, group["side"].to_numpy())]})

    machines = spark.createDataFrame(sides, "machine int, lang string, side int")
    fitted = sample.join(F.broadcast(machines), "lang").groupBy("machine").applyInPandas(fit, "machine int, weights array<double>").collect()
    weights = np.zeros((len(decisions), BINS))
    for row in fitted:
        weights[row["machine"]] = row["weights"]
    return decisions, weights


def predict(texts: DataFrame, decisions: list[tuple[str, str, str]], weights: np.ndarray) -> DataFrame:
    """Language and score of each row's ``text``; the other column, ``row``, is passed on."""
    tables = np.hstack([weights, np.zeros((len(weights), 1))]).astype(np.float32)
    levels: dict[str, list[int]] = {}
    for k, (level, _, _) in enumerate(decisions):
        levels.setdefault(level, []).append(k)

    def elect(level: str, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winner of most machines of a level, margins breaking ties, and its weakest win."""
        machines = levels[level]
        names = sorted({x for k in machines for x in decisions[k][1:]})
        votes = np.zeros((len(margins), len(names)))
        weakest = np.full(votes.shape, np.inf)
        for k in machines:
            a, b = (names.index(x) for x in decisions[k][1:])
            m = margins[:, k]
            votes[:, a] += (m >= 0) + np.tanh(m) * 1e-3
            votes[:, b] += (m < 0) - np.tanh(m) * 1e-3
            weakest[:, a], weakest[:, b] = np.minimum(weakest[:, a], m), np.minimum(weakest[:, b], -m if a != b else m)
        best = votes.argmax(1)
        return np.array(names, object)[best], weakest[np.arange(len(best)), best]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text", 1 << 21):
                raw, bounds = text_buffer(batch.column(1))
                bins = trigram_bins(raw, bounds)
                full = np.flatnonzero(np.diff(bounds))
                margins = np.zeros((batch.num_rows, len(decisions)))
                letters = np.ones(batch.num_rows)
                if len(full):
                    for k, table in enumerate(tables):
                        margins[full, k] = np.add.reduceat(table[bins], bounds[full])
                    letters[full] = np.maximum(1, np.add.reduceat((bins < BINS).astype(np.int64), bounds[full]))
                margins /= np.sqrt(letters)[:, None]
                if "" in levels:
                    families, sure = elect("", margins)
                else:
                    families, sure = np.full(batch.num_rows, next(iter(levels)), object), np.full(batch.num_rows, np.inf)
                names = families.copy()
                for family, own in [(x, families == x) for x in levels if x]:
                    names[own], within = elect(family, margins[own])
                    sure[own] = np.minimum(sure[own], within)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(1 / (1 + np.exp(-np.clip(sure, -30, 30))))], ["row", "lang_pred", "score"])

    return texts.mapInArrow(tidy(label), f"row {texts.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       sample_per_language: int = 1000) -> DataFrame:
    """Predict the language of every text of ``docs`` from what ``labelled`` teaches.

    Returns ``id_col``, ``lang_pred`` (a label of ``labelled``) and ``score`` (0 to 1, from the
    least certain machine that the answer won). Texts that are null or hold no letter get
    ``und`` and score 0, as does every text if nothing is labelled. Only texts are inputs of a
    prediction. Repeated rows are predicted each; other columns are ignored.
    """
    text = text_or_empty(text_col)
    lettered = text.rlike(LETTER)
    decisions, weights = train(labelled.where(lettered), text_col, lang_col, F.col(id_col), sample_per_language)
    if not decisions:
        return docs.select(id_col, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), lettered.alias("lettered")).alias("row"), text.alias("text"))
    return predict(rows, decisions, weights).select(
        F.col("row.id").alias(id_col),
        F.when(F.col("row.lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("row.lettered"), F.col("score")).otherwise(0.0).alias("score"))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the ids, kept from training to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, folder)
    return identify_languages(docs, docs.where(~held_out())).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def with_language(docs: DataFrame) -> DataFrame:
    """The documents with any letter, with their own columns; where ``lang`` is null, the predicted language stands, if one can be told."""
    lettered = docs.where(text_or_empty("text").rlike(LETTER))
    rows = lettered.select(F.struct(*docs.columns).alias("doc"), "text", "lang")
    told = F.coalesce("doc.lang", F.nullif("lang_pred", F.lit(UNDETERMINED)))
    return identify_languages(rows, rows, "doc").select(*(told.alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))
