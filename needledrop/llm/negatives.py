"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Anchors and rows meet in square tiles: each tile holds a bounded number of both, so one task never
sees more, and each tile hands on only the best few rows per anchor.

Inside a tile, vectors are cut into segments, and of each segment the mean and the deviation are
kept.  For two segments of n components, n times the product of the means, plus or minus n times the
product of the deviations, bounds their part of the inner product.  Pairs whose bounds miss what is
asked for are dropped, segments are made shorter, and what is left after the shortest is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

#: Rows and anchors in a tile, on average.
TILE = 8192
#: Rows compared with a tile's anchors at a time.
STEP = 256
#: Components in a segment, from the first bound to the last.
SEGMENTS = (64, 16, 4, 2)
FOUND = "anchor_id bigint, band int, vec_id bigint, score bigint"


@dataclass
class Vectors:
    """Vectors with the scaled means and deviations of their segments, by segment length."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> Vectors:
        summaries = []
        for length in SEGMENTS:
            parts = np.pad(values, ((0, 0), (0, -values.shape[1] % length))).reshape(len(values), -1, length)
            summaries.append((parts.mean(2) * length**0.5, parts.std(2) * length**0.5))
        return cls(ids, labels, values, summaries)

    def take(self, rows: np.ndarray | slice) -> Vectors:
        picked = [(mean[rows], spread[rows]) for mean, spread in self.summaries]
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows], picked)


def possible_pairs(anchors: Vectors, rows: Vectors, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Of the pairs `wanted` (anchors by rows), those whose scores may lie between `low` and `high` of the anchor."""
    # Room for the rounding of the bounds themselves.
    room = 1e-9 * (1 + np.abs(anchors.values).max(initial=0) * np.abs(rows.values).max(initial=0) * anchors.values.shape[1])
    for (mean, spread), (row_mean, row_spread) in zip(anchors.summaries, rows.summaries):
        a, r = np.flatnonzero(wanted.any(1)), np.flatnonzero(wanted.any(0))
        middle, reach = mean[a] @ row_mean[r].T, spread[a] @ row_spread[r].T + room
        wanted[np.ix_(a, r)] &= (middle + reach >= low[a, None]) & (middle - reach <= high[a, None])
    return wanted


def best_rows(anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool, most: int) -> pd.DataFrame:
    """The first `most` rows per anchor and band, by falling score and rising id.

    `low` and `high` (anchors by bands) bound the scores of each band; a band with `low` above
    `high` is empty.  An anchor never finds its own id.
    """
    rows = rows.take(np.argsort(rows.ids, kind="stable"))
    bands = low.shape[1]
    kept = [np.empty((3, 0)) for _ in range(bands)]
    kept_ids = [np.empty(0, np.int64) for _ in range(bands)]
    low = low.astype(float)
    for start in range(0, len(rows.ids), STEP):
        part = rows.take(slice(start, start + STEP))
        wanted = (anchors.labels[:, None] == part.labels) == same_label
        wanted &= anchors.ids[:, None] != part.ids
        wanted = possible_pairs(anchors, part, wanted, low.min(1), high.max(1))
        a, r = np.nonzero(wanted)
        if 8 * len(a) > wanted.size:
            scores = (anchors.values @ part.values.T)[a, r]
        else:
            scores = np.einsum("ij,ij->i", anchors.values[a], part.values[r])
        for band in range(bands):
            fits = (scores >= low[a, band]) & (scores <= high[a, band])
            if not fits.any():
                continue
            anchor = np.append(kept[band][0], a[fits]).astype(np.int64)
            score, ids = np.append(kept[band][1], scores[fits]), np.append(kept_ids[band], part.ids[r[fits]])
            order = np.lexsort((ids, -score, anchor))
            anchor, score, ids = anchor[order], score[order], ids[order]
            place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
            # Later rows have larger ids, so an anchor with enough rows only wants higher scores.
            full = place == most - 1
            low[anchor[full], band] = np.nextafter(score[full], np.inf)
            first = place < most
            kept[band], kept_ids[band] = np.stack([anchor[first], score[first]]), ids[first]
    limit = float(2**63 - 1024)
    return pd.concat(
        pd.DataFrame({
            "anchor_id": anchors.ids[kept[band][0].astype(np.int64)], "band": np.int32(band),
            "vec_id": kept_ids[band], "score": np.clip(kept[band][1], -limit, limit).astype(np.int64),
        })
        for band in range(bands)
    )


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of unlike lengths are filled up with zeros."""
    lengths = np.asarray(lists.combine_chunks().value_lengths())
    filled = np.zeros((len(lengths), width))
    filled[np.arange(width) < lengths[:, None]] = np.asarray(lists.combine_chunks().flatten())
    return filled


def _tiled(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """`best_rows` for all anchors and all rows; anchors carry arrays `low` and `high` of their bands."""
    across, down = (max(1, -(-df.count() // TILE)) for df in (anchors, rows))

    def tiles(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own)
        every = F.transform(F.sequence(F.lit(0), F.lit(other_count - 1)), lambda i: i.cast("bigint"))
        # Both sides may come from one table; fresh names tell their columns apart.
        return df.select(*(F.col(name).alias(name) for name in df.columns), place, F.explode(every).alias(other))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.Table.from_pandas(pd.DataFrame({"anchor_id": [], "band": [], "vec_id": [], "score": []}), schema=schema)
        width = max(1, *(int(np.max(t["vector"].combine_chunks().value_lengths())) for t in (left, right)))
        # Labels of any type become numbers that both sides share.
        labels = pd.factorize(np.concatenate([t["label"].to_pandas().to_numpy() for t in (left, right)]))[0]
        one, two = (
            Vectors.of(np.asarray(t["vec_id"]), own, _matrix(t["vector"], width))
            for t, own in ((left, labels[: len(left)]), (right, labels[len(left) :]))
        )
        low, high = (np.stack(left[name].to_pandas().to_numpy()).astype(float) for name in ("low", "high"))
        return pa.Table.from_pandas(best_rows(one, two, low, high, same_label, most), schema=schema, preserve_index=False)

    schema = pa.schema([("anchor_id", pa.int64()), ("band", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
    left = tiles(anchors, "across", across, "down", down).groupBy("across", "down")
    right = tiles(rows, "down", down, "across", across).groupBy("across", "down")
    found = left.cogroup(right).applyInArrow(meet, FOUND)
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `embeddings` has vec_id, label and a vector `embedding`; a component x counts as floor(scale x), a
    score is the inner product.  An anchor's positives are its `positives` best other rows of the same
    label.  For each of them, the best `negatives` rows of other labels are returned that score from
    `low` to `high` percent of the positive.  Equal scores go by vec_id.

    Rows without id, label or vector take no part, nor do vectors with null, NaN or infinite components.
    Of rows that repeat a vec_id the one with the least label and vector counts.  Shorter vectors are
    filled up with zeros.  Scores are exact up to 53 bits and rounded beyond.
    """
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", value.alias("vector"), is_anchor.alias("is_anchor"))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("vec_id", "row.*")
    )
    rows = saved(rows, "vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    anywhere = F.lit(float("inf"))
    open_ended = anchors.withColumn("low", F.array(-anywhere)).withColumn("high", F.array(anywhere))
    near = saved(_tiled(open_ended, rows, True, positives), "positives")

    # The bounds of a band are whole numbers, so that scores are compared exactly.
    band = F.struct(
        "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(F.col("score").cast("decimal(19,0)") * low / 100).cast("double").alias("low"),
        F.floor(F.col("score").cast("decimal(19,0)") * high / 100).cast("double").alias("high"),
    )
    bands = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(band)).alias("bands"))

    def padded(name: str, fill: float) -> Column:
        return F.slice(F.concat(F.col(f"bands.{name}"), F.array_repeat(F.lit(fill), positives)), 1, positives).alias(name)

    asking = anchors.join(bands, anchors["vec_id"] == bands["anchor_id"]).select(
        "vec_id", "label", "vector", padded("low", float("inf")), padded("high", -float("inf"))
    )
    found = _tiled(asking, rows, False, negatives)
    named = near.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
