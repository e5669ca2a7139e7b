"""Text quality learned from preferences between texts, by a Bradley-Terry model.

Of two texts the better one wins with a probability that is the logistic function of the
difference of their scores. A score is linear in how a text is written: its shares of each byte,
of each step from one kind of character to the next, and of words that only say the word before again. So the model is a logistic regression
on feature differences of pairs, each of a good and a bad text. Scores have no natural zero;
it is put at the quantile that parts as large a share of texts as are labelled bad.

Short texts show little of how they are written, so their features are drawn towards the average.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.shared import by_bytes, documents, scratch, text_buffer, text_or_empty, tidy, written
from starledger.llm.words import NOT_SPACE, WordScanner

#: ASCII bytes have a share each, all others one together.
BYTES = 129
_BYTE = np.minimum(np.arange(256), BYTES - 1).astype(np.uint8)
#: Kinds of characters: 0 control, 1 space, 2 line feed, 3 digit, 4 upper case, 5 lower case or beyond ASCII, 6 punctuation, 7 other symbols.
KINDS = 8
_KIND = np.array([5 if b > 127 else 4 if chr(b).isupper() else 5 if chr(b).islower() else 3 if chr(b).isdigit() else
                  2 if b == 10 else 1 if b == 32 else 6 if chr(b) in ".,;:!?'\"()-" else 7 if 32 < b < 127 else 0 for b in range(256)], np.uint8)
FEATURES = BYTES + KINDS * KINDS + 1
#: A text of so many bytes counts half as much as a very long one.
SHORT = 50
#: Labelled texts that meet in one group, and how many of either kind it should have at least.
GROUP, RARE = 4000, 50
#: Tasks that add up losses: each sends the driver 0.3 MB.
SUMS = 64


def count_styles(scanner: WordScanner, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What ``styles`` is made of, a row for each of the texts laid end to end: numbers of bytes, of steps and of
    words said again, then of words and of all bytes. Most are 0, so they take far less room than the texts."""
    hashes, _, first = scanner.scan(raw, bounds)
    again = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]]))]) if len(hashes) else np.zeros(1)
    out = np.zeros((len(bounds) - 1, FEATURES + 2), np.int32)
    for row in np.flatnonzero(np.diff(bounds)):
        text, words = raw[bounds[row]:bounds[row + 1]], first[row + 1] - first[row]
        kinds = _KIND[text]
        out[row, :BYTES] = np.bincount(_BYTE[text], minlength=BYTES)
        out[row, BYTES:FEATURES - 1] = np.bincount(kinds[:-1] * np.uint8(KINDS) + kinds[1:], minlength=KINDS * KINDS)
        out[row, FEATURES - 1:] = again[first[row + 1]] - again[min(first[row] + 1, first[row + 1])], words, len(text)
    return out


def styles(counts: np.ndarray) -> np.ndarray:
    """Features of texts from their counts: square roots of shares, so that rare characters count too.

    The last column says how much of its style a text shows, from 0 (empty) to 1.
    """
    out, words, size = counts[:, :FEATURES + 1].astype(np.float64), counts[:, FEATURES:FEATURES + 1], counts[:, FEATURES + 1:]
    out[:, :BYTES] /= np.maximum(1, size)
    out[:, BYTES:FEATURES - 1] /= np.maximum(1, size - 1)
    out[:, FEATURES - 1:FEATURES] /= np.maximum(1, words - 1)
    out[:, FEATURES:] = size / (size + SHORT)
    out[:, :FEATURES] **= 0.5
    return out


def _drawn_in(found: np.ndarray, usual: np.ndarray) -> np.ndarray:
    return usual + (found[:, :FEATURES] - usual) * found[:, FEATURES:]


def differences(features: np.ndarray, good: np.ndarray, rounds: int = 4) -> np.ndarray:
    """What good rows have over bad ones: each row meets ``rounds`` of the other kind."""
    draw, better, worse = np.random.default_rng(17), np.flatnonzero(good), np.flatnonzero(~good)
    n = max(len(better), len(worse))
    pairs = [(np.resize(draw.permutation(better), n), np.resize(draw.permutation(worse), n)) for _ in range(rounds)]
    return np.concatenate([features[a] - features[b] for a, b in pairs])


def _losses(pairs: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Number of pairs, slope and curvature of their logistic loss, summed and laid end to end."""
    lost = 1 / (1 + np.exp(np.clip(pairs @ w, -30, 30)))
    return np.concatenate([[len(pairs)], -pairs.T @ lost, ((pairs * (lost * (1 - lost))[:, None]).T @ pairs).ravel()])


def _newton(losses: Callable[[np.ndarray], np.ndarray], size: int, penalty: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights with the least mean loss, by Newton steps."""
    w = np.zeros(size)
    for _ in range(steps):
        found = losses(w)
        slope, curve = found[1:size + 1] / found[0], found[size + 1:].reshape(size, size) / found[0]
        step = np.linalg.solve(curve + penalty * np.eye(size), slope + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_pairs(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights under which good rows win against bad ones."""
    pairs = differences(features, good)
    return _newton(lambda w: _losses(pairs, w), features.shape[1])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64, copy=False)


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over all rows of a table of one column of equally long lists: a few tasks add up, the driver adds their sums."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return np.sum([np.frombuffer(r["total"]) for r in rows.coalesce(SUMS).mapInArrow(tidy(add), "total binary").collect()], axis=0)


def _fit(taught: DataFrame, kinds: dict[bool, int]) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights, usual features and threshold, from all rows of ``taught`` (good, draw, counts); ``kinds`` counts good and bad ones.

    Rows meet within groups of bounded size. Where one kind is rare, its rows take part in several groups.
    """
    n, rare = sum(kinds.values()), min(kinds, key=kinds.get)
    usual = _summed(taught.select("counts"), lambda x: styles(x)[:, :FEATURES].sum(axis=0)) / n
    groups = -(-n // GROUP)
    copies = min(groups, -(-groups * RARE // kinds[rare]))
    spread = F.explode(F.sequence(F.lit(0), F.when(F.col("good") == rare, copies - 1).otherwise(0)))
    grouped = taught.select("*", spread.alias("copy")).withColumn("group", F.pmod(F.pmod("draw", F.lit(groups)) + F.col("copy"), F.lit(groups)))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["draw", "good"], kind="stable")
        good = group["good"].to_numpy(bool)
        met = differences(_drawn_in(styles(np.stack(group["counts"])), usual), good) if 0 < good.sum() < len(good) else []
        return pd.DataFrame({"difference": list(np.asarray(met, np.float32))})

    pairs = written(grouped.groupBy("group").applyInPandas(meet, "difference array<float>"), "quality-pairs")
    weights = _newton(lambda w: _summed(pairs, lambda x: _losses(x, w)), FEATURES)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_drawn_in(styles(_matrix(batch.column(0))), usual) @ weights)], ["score"])

    scores = written(taught.select("counts").mapInArrow(tidy(rate), "score double"), "quality-scores")
    low = scores.agg(F.percentile_approx("score", (kinds[False] - 0.5) / n, 100_000)).first()[0]
    above = scores.where(F.col("score") > low).agg(F.min("score")).first()[0]
    return weights, usual, low if above is None else (low + above) / 2


def _counted(rows: DataFrame, schema: str, finish: Callable[[np.ndarray], pa.Array]) -> DataFrame:
    """The first column of ``rows`` with what ``finish`` makes of the counts of their ``text``, the second."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(NOT_SPACE)
        for whole in batches:
            for batch in by_bytes(whole, "text", 1 << 22):
                yield pa.RecordBatch.from_arrays([batch.column(0), finish(count_styles(scanner, *text_buffer(batch.column(1))))], ["row", "out"])

    return rows.mapInArrow(tidy(run), f"row {rows.schema[0].dataType.simpleString()}, out {schema}")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score the quality of every text of ``docs`` as ``labels`` marks it (1 good, 0 bad).

    The model is fitted on all labelled texts. Returns one row per
    input row: ``id_col`` and ``score``, from 0 to 1 and at least 0.5 for what passes as good. Texts that are null or
    empty get 0. If not both kinds are labelled, nothing can be ranked, and every other text gets
    the one label there is, or 0.5 without any. Repeated rows are scored each; a repeated label
    counts each time. Labels other than 0 and 1 and other columns are ignored.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label IN (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    # Labels find the counts of texts, not the texts, which a join of large tables would move.
    counted = _counted(texts.where("text <> ''"), "array<int>", lambda x: pa.array(list(x), pa.list_(pa.int32())))
    labelled = counted.select(F.col("row").alias("id"), F.col("out").alias("counts")).join(known, "id")
    with scratch(docs.sparkSession):
        taught = written(labelled.select((F.col("label") == 1).alias("good"), F.xxhash64("id").alias("draw"), "counts"), "quality-styles")
        kinds = {r["good"]: r["count"] for r in taught.groupBy("good").count().collect()}
        if len(kinds) < 2:
            return texts.select(F.col("id").alias(id_col), F.when(F.col("text") == "", 0.0).otherwise(F.lit(float(*kinds) if kinds else 0.5)).alias("score"))
        weights, usual, threshold = _fit(taught, kinds)

    def finish(counts: np.ndarray) -> pa.Array:
        found = styles(counts)
        scores = 1 / (1 + np.exp(-np.clip(_drawn_in(found, usual) @ weights - threshold, -30, 30)))
        return pa.array(np.where(found[:, FEATURES] > 0, scores, 0.0))

    return _counted(texts, "double", finish).select(F.col("row").alias(id_col), F.col("out").alias("score"))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the ids, kept from training to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = score_quality(documents(spark, folder), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
