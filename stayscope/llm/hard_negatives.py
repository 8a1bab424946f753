"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Scoring every anchor against every vector is avoided by angles.  Each vector is stored
with its length and its angles to a few perpendicular reference directions.  What two
vectors have along these directions multiplies out exactly; the rest of their cosine
lies between minus and plus the product of the sines of what is left.  For one
direction this is the triangle inequality of angles.  Times both lengths, and widened
by more than floating-point numbers can err, it bounds the integer score.

Only pairs whose bounds reach into the wanted range of scores are scored.  The
directions are fitted on a bounded sample of vectors; they decide how many pairs are
scored, never which are found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.tables import written
from stayscope.llm.vector_blocks import (first_of_each, integer_vectors, into_blocks, matrix, products, search_blocks,
                                         search_result)
from stayscope.sources.storage import run_folder

SAMPLE_ROWS = 10_000
#: Reference directions hold at least this share of the sampled vectors' squared length.
SHARE = 0.85
INDEX = "ids binary, labels binary, vectors binary, lengths binary, angles binary"
POSITIVES = "anchor_id long, positive_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


def reference_directions(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Perpendicular unit vectors, one a column, along which a sample of ``vectors`` is longest."""
    sample = matrix(vectors.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toArrow().column("vector"))
    size, directions = np.linalg.eigh(sample.astype(float).T @ sample.astype(float))
    size, directions = np.maximum(size[::-1], 0), directions[:, ::-1]
    needed = np.searchsorted(np.cumsum(size), SHARE * size.sum()) + 1 if len(size) else 0
    return directions[:, :needed]


def lengths_and_angles(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of each vector and its angle to each direction (a right angle for a vector of zeros)."""
    values = vectors.astype(float)
    lengths = np.sqrt((values ** 2).sum(axis=1))
    width = min(vectors.shape[1], len(directions))
    along = values[:, :width] @ directions[:width]
    return lengths, np.arccos(np.clip(along / np.maximum(lengths, 1)[:, None], -1, 1))


def score_bounds(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible integer score of every pair, from both sides' lengths and angles."""
    cos_a, cos_b = np.cos(a[1]), np.cos(b[1])
    sin_a, sin_b = (np.sqrt(np.maximum(1 - (c ** 2).sum(axis=1), 0) + 1e-9) for c in (cos_a, cos_b))
    size = np.outer(a[0], b[0])
    middle, reach = size * (cos_a @ cos_b.T), size * np.outer(sin_a, sin_b) + size * 1e-9
    return np.floor(middle - reach), np.ceil(middle + reach)


def _build(directions: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        vectors = matrix(table.column("vector"))
        lengths, angles = lengths_and_angles(vectors, directions)
        parts = {"ids": table.column("id").to_numpy(), "labels": table.column("label").to_numpy(), "vectors": vectors,
                 "lengths": lengths, "angles": angles}
        return pa.table({"block": table.column("block")[:1]} | {k: [v.tobytes()] for k, v in parts.items()})

    return run


def _stored(block: pa.Table) -> tuple[np.ndarray, ...]:
    row = block.to_pylist()[0]
    ids, labels = (np.frombuffer(row[k], np.int64) for k in ("ids", "labels"))
    vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
    return ids, labels, vectors, np.frombuffer(row["lengths"]), np.frombuffer(row["angles"]).reshape(len(ids), -1)


def _positives(directions: np.ndarray, k: int):
    def run(block: pa.Table, batch: pa.Table) -> pa.Table:
        ids, labels, vectors, lengths, angles = _stored(block)
        anchor_ids, anchor_labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        anchors = matrix(batch.column("vector"))
        found = []
        for label in np.intersect1d(labels, anchor_labels):
            asked, rows = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
            low, high = score_bounds(lengths_and_angles(anchors[asked], directions), (lengths[rows], angles[rows]))
            own = anchor_ids[asked, None] == ids[rows]
            low[own] = high[own] = -np.inf
            least = np.partition(low, -k, axis=1)[:, -k, None] if len(rows) > k else -np.inf
            anchor, row = np.nonzero((high >= least) & ~own)
            anchor, row = asked[anchor], rows[row]
            score = products(anchors, vectors, anchor, row)
            best = first_of_each(anchor, score, ids[row], k)
            found.append((anchor_ids[anchor[best]], ids[row[best]], score[best]))
        return search_result(POSITIVES, *map(np.concatenate, zip(*found)))

    return run


def _negatives(directions: np.ndarray, k: int, lowest: int, highest: int):
    def run(block: pa.Table, batch: pa.Table) -> pa.Table:
        ids, labels, vectors, lengths, angles = _stored(block)
        anchor_ids, anchor_labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        anchors, lists = matrix(batch.column("vector")), batch.column("positives").to_pylist()
        width = max(map(len, lists))
        positive_ids, scores = np.zeros((2, len(lists), width), np.int64) - 1
        for i, positives in enumerate(lists):
            positive_ids[i, :len(positives)] = [p["positive_id"] for p in positives]
            scores[i, :len(positives)] = [p["score"] for p in positives]
        low, high = score_bounds(lengths_and_angles(anchors, directions), (lengths, angles))
        usable = scores >= 0  # below zero the range is empty
        floor = np.where(usable, scores, np.iinfo(np.int64).max // 128).min(axis=1, keepdims=True)
        top = np.where(usable, scores, -1).max(axis=1, keepdims=True)
        anchor, row = np.nonzero((100 * high >= lowest * floor) & (100 * low <= highest * top)
                                 & (anchor_labels[:, None] != labels))
        score = products(anchors, vectors, anchor, row)
        found = []
        for i in range(width):
            positive = scores[anchor, i]
            inside = np.flatnonzero((positive >= 0) & (lowest * positive <= 100 * score) & (100 * score <= highest * positive))
            best = inside[first_of_each(anchor[inside], score[inside], ids[row[inside]], k)]
            found.append((anchor_ids[anchor[best]], positive_ids[anchor[best], i], ids[row[best]], positive[best], score[best]))
        return search_result(NEGATIVES, *map(np.concatenate, zip(*found)))

    return run


def hard_negatives(rows: DataFrame, asked, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
                   scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive, best first.

    Anchors are the rows that ``asked``, a condition on ``id``, names.  An anchor's
    positives are the ``positives`` other rows of its label with the highest integer inner
    product.  For each of them, rows of other labels that score from ``lowest`` to
    ``highest`` percent of the positive's score are ranked by score, and the first
    ``negatives`` are returned.  Ties go to the smaller id.  A positive below zero has no
    negatives.  See :func:`integer_vectors` for the integers and for rows that take no part.
    """
    folder = run_folder(rows.sparkSession, "hard-negatives")
    vectors = written(integer_vectors(rows, id_col, vector_col, scale, label_col), folder, "vectors")
    directions = reference_directions(vectors)
    index = written(into_blocks(vectors, _build(directions), INDEX), folder, "index")
    anchors = vectors.where(asked)

    near = search_blocks(index, anchors, _positives(directions, positives), POSITIVES)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = (near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
            .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives")))
    judged = written(anchors.join(near, "id"), folder, "anchors")

    hard = search_blocks(index, judged, _negatives(directions, negatives, lowest, highest), NEGATIVES)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
