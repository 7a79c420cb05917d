"""Quality classifier learned from trusted positives and unlabelled web text.

A linear model minimises the non-negative unbiased risk of positive-unlabelled learning:
the unlabelled texts stand for the negatives once the share that the class prior assigns
to positives is taken out, and that difference is kept from falling below zero. With the
squared loss this risk depends on the unlabelled texts only through the mean products of
their features, so one pass over the whole table gives all that the fit needs, however
many texts there are. The prior is estimated from the labelled rows, which also calibrate
the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.llm.common import ASCII_LOWER, BATCH_ROWS, DOCUMENTS, id_and_text, map_texts, read_table, small_batches

#: Most labelled texts that a model is fitted on, chosen by a hash of the id.
LABELLED = 6_000
#: Weight of the squared model weights in the risk.
RIDGE = 1e-3
#: Tasks that add up the feature products of all others; the driver adds up theirs.
MERGERS = 16
KEEP_SCORE = 0.7


def features_of(text: str) -> list[float]:
    """How a text is written: its bytes, and how often words, lines and marks repeat."""
    data = text.encode()
    words = data.translate(ASCII_LOWER).split()
    n, lines = max(1, len(words)), [line for line in data.split(b"\n") if line]
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256).astype(np.float32)
    repeated = sum(map(bytes.__eq__, words, words[1:])) if words else 0
    distinct = len(set(words))
    return [
        *np.sqrt(counts / max(1, len(data))).tolist(),
        np.log1p(len(words)),
        distinct / n**0.9,
        repeated / n,
        len(data) / n / 10,
        sum(map((3).__ge__, map(len, words))) / n,
        len(set(lines)) / max(1, len(lines)),
        float(not words),
    ]


def features_table(texts: list[str]) -> np.ndarray:
    return np.array([features_of(t) for t in texts], dtype=np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def feature_products(texts: list[str]) -> np.ndarray:
    """Sum over texts of the products of any two features, the last of which is always 1.

    The last row therefore holds the sums of the features and the number of texts.
    """
    features = np.ones((len(texts), len(features_of("")) + 1))
    if texts:
        features[:, :-1] = features_table(texts)
    return features.T @ features


def products_of_all(texts: DataFrame) -> np.ndarray:
    """`feature_products` of a whole `id, text` table: one matrix a task, added up in two steps."""
    size = len(features_of("")) + 1

    def total(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        added = sum(matrices, np.zeros((size, size)))
        yield pa.RecordBatch.from_pydict({"products": pa.array([added.tobytes()], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (whole.column(0).slice(at, BATCH_ROWS) for whole in batches for at in range(0, whole.num_rows, BATCH_ROWS))
        return total(feature_products(part.to_pylist()) for part in parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(matrix_of(row.as_py()) for batch in batches for row in batch.column(0))

    def matrix_of(data: bytes) -> np.ndarray:
        return np.frombuffer(data).reshape(size, size)

    merged = texts.select("text").mapInArrow(count, "products binary").repartition(MERGERS).mapInArrow(merge, "products binary")
    with small_batches(texts.sparkSession):
        return sum((matrix_of(r["products"]) for r in merged.collect()), np.zeros((size, size)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights (the last one is the intercept) that minimise the non-negative risk.

    Both classes are given by their mean feature products. The risk is that of positives
    plus that of negatives, or plus nothing where the latter is estimated below zero. If
    that happens at the minimum of the plain sum, the minimum lies where the estimate is
    just zero: the weight of the negatives is lowered until it is reached.
    """
    ridge = RIDGE * np.eye(len(positive))
    ridge[-1, -1] = 1e-9

    def minimum(share: float) -> np.ndarray:
        curve = prior * (1 - share) * positive + share * unlabelled + ridge
        return np.linalg.solve(curve, prior * (1 + share) * positive[-1] - share * unlabelled[-1])

    def negative_risk(weights: np.ndarray) -> float:
        as_negative = lambda products: (1 + 2 * weights @ products[-1] + weights @ products @ weights) / 4
        return as_negative(unlabelled) - prior * as_negative(positive)

    if negative_risk(minimum(1.0)) >= 0:
        return minimum(1.0)
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (low, middle) if negative_risk(minimum(middle)) < 0 else (middle, high)
    return minimum(low)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1."""
    slope, offset = 1.0, 0.0
    for _ in range(200):
        p = sigmoid(slope * margins + offset)
        w, error = p * (1 - p) + 1e-6, p - labels
        a, b, c = (w * margins**2).sum() + 1e-3, (w * margins).sum(), w.sum() + 1e-3
        g, h = (error * margins).sum() + 1e-3 * (slope - 1), error.sum()
        det = a * c - b * b
        slope, offset = slope - (c * g - b * h) / det, offset - (a * h - b * g) / det
    return float(slope), float(offset)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_labelled: int = LABELLED) -> dict:
    """Fit a model on all texts, unlabelled, and on at most `most_labelled` labelled ones.

    Null labels and labels of unknown documents are left out. Without positives, as in an
    empty table, the model scores every text 0.5. The model is a small dictionary of arrays.
    """
    marked = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropDuplicates(["id"])
    chosen = docs.select(docs[id_col].alias("id")).join(marked, "id").orderBy(F.xxhash64("id"), "id").limit(most_labelled)
    texts = id_and_text(docs, id_col, text_col)
    # The chosen ids are few by their bound, so they can go to every task.
    labelled = texts.join(F.broadcast(chosen), "id").select(F.col("label").alias("id"), "text")
    features = map_texts(labelled, lambda ids, texts: {"id": ids, "features": [row.tobytes() for row in features_table(texts)]}, "features binary")
    with small_batches(docs.sparkSession):
        rows = features.collect()
    y = np.array([r["id"] for r in rows], dtype=np.float64)
    if not (y == 1).any():
        return {"center": np.zeros(1), "scale": np.ones(1), "weights": np.zeros(2), "slope": 0.0, "offset": 0.0}
    x = np.array([np.frombuffer(r["features"], dtype=np.float32) for r in rows], dtype=np.float64)
    products = products_of_all(texts)
    products /= products[-1, -1]
    center = products[-1, :-1]
    scale = np.sqrt(np.maximum(0, products.diagonal()[:-1] - center**2)) + 0.01
    to_standard = np.diag(np.append(1 / scale, 1.0))
    to_standard[:-1, -1] = -center / scale
    standard = (x - center) / scale
    positive = np.column_stack([standard, np.ones(len(x))])[y == 1]
    weights = fit_positive_unlabelled(positive.T @ positive / len(positive), to_standard @ products @ to_standard.T, prior=float(y.mean()))
    slope, offset = calibrate(standard @ weights[:-1] + weights[-1], y)
    return {"center": center, "scale": scale, "weights": weights, "slope": slope, "offset": offset}


def is_trained(model: dict) -> bool:
    """Whether there was a text of label 1 to learn from; if not, every score is 0.5."""
    return len(model["weights"]) > 2


def score(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id, score` for every row: the probability that the text is of high quality.

    Null and empty texts are scored as texts without words.
    """
    texts = id_and_text(docs, id_col, text_col)

    def scores(ids: list, texts: list[str]) -> dict[str, list]:
        if not is_trained(model):
            return {"id": ids, "score": [0.5] * len(ids)}
        if not texts:
            return {"id": [], "score": []}
        margins = (features_table(texts) - model["center"]) / model["scale"] @ model["weights"][:-1] + model["weights"][-1]
        return {"id": ids, "score": sigmoid(model["slope"] * margins + model["offset"]).tolist()}

    return map_texts(texts, scores, "score double")


def held_out(id_col: Column) -> Column:
    """Rows kept from training, to measure the model on; a null id is never one of them."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels held out."""
    docs = read_table(spark, source_dir, DOCUMENTS)
    model = train(docs, read_table(spark, source_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
