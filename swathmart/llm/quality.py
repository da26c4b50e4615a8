"""Document quality classifier: an SVM with Naive Bayes features (Wang and Manning, ACL 2012).

Each binary n-gram feature is scaled by its log-count ratio between high-quality and low-quality
documents. A linear model with hinge loss is then trained by dual coordinate descent (Hsieh et al.,
ICML 2008).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.llm.arrays import runs_to_binary, flat_bytes
from swathmart.llm.corpus import select_id_and_text, text_or_empty
from swathmart.llm.ngram_features import (
    NUM_FEATURES,
    SparseBinaryMatrix,
    extract_ngram_features,
)
from swathmart.llm.workers import (
    Batches,
    block_slices,
    map_batches,
    initialize_workers,
    iter_text_blocks,
)
from swathmart.operators.joins import lookup_join
from swathmart.sources.scratch import Scratch

SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 32 << 20

# Each word produces five n-grams, so blocks are smaller here than elsewhere.
_BLOCK_BYTES = 512 << 10

_MAX_EPOCHS = 50
_CONVERGENCE_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: a log-count ratio and a weight per n-gram feature, plus the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's margin mapped to [0, 1], with the decision boundary at 0.5."""
        features = extract_ngram_features(texts)
        terms = features.scaled(self.ratios) * self.weights[features.columns]
        return (
            1 + np.tanh(np.bincount(features.rows, terms, len(texts)) + self.bias)
        ) / 2


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    cost: float = 1.0,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id` and `label` columns).

    Log-count ratios use all labelled texts. Weights are fitted on a hash-based sample of whole
    texts, which stops at `sample_rows` distinct texts or once it reaches `sample_bytes`. `cost` is
    the SVM's C parameter, which weights the hinge loss against the regularization term.

    Features come from the text only. Labels that are null, lack a doc_id, are not 0 or 1, or
    conflict are ignored, and duplicate labels count once. With no labels, every score is 0.5. With
    a single class, every text is predicted as that class.
    """
    valid = labels.where(F.col(label).cast("int").isin(0, 1))
    by_doc = valid.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    by_doc = by_doc.agg(F.avg(F.col(label).cast("int")).alias("label")).where(
        "label IN (0, 1)"
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_labels = scratch.table(
            by_doc.selectExpr("doc_id", "int(label) AS label"), "labels"
        )
        labelled = lookup_join(
            select_id_and_text(docs), doc_labels, ["doc_id"], spread_by=["text"]
        )
        labelled = labelled.selectExpr(
            "text", "label", "xxhash64(text) AS draw", "octet_length(text) AS bytes"
        )
        labelled = scratch.table(labelled, "labelled")
        ratios = _compute_log_count_ratios(labelled, scratch)
        weights, bias = _fit_sample(
            _sample_training_data(labelled, sample_rows, sample_bytes), ratios, cost
        )
    pa.default_memory_pool().release_unused()
    return QualityModel(ratios, weights, bias)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` in [0, 1] and a `predicted` label, which is 1 if `score` >= 0.5 and else 0.

    Null texts and texts without words are scored by the bias alone. Equal texts get equal scores.
    All rows and columns are preserved, but existing `score` and `predicted` are overwritten.
    """
    scored = docs.withColumn("score", _build_scorer(docs, model)(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `score` would predict as 1, with the input schema unchanged."""
    return docs.where(_build_scorer(docs, model)(text_or_empty()) >= 0.5)


def dual_coordinate_descent(
    indices: list[np.ndarray],
    values: list[np.ndarray],
    targets: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss model to sparse rows labelled 1 or -1, and return its weights and bias."""
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals = np.zeros(len(targets))
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(targets)).tolist():
            gradient = targets[i] * (weights[indices[i]] @ values[i] + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[indices[i]] += np.float32(step * targets[i]) * values[i]
                bias += step * targets[i]
                max_step = max(max_step, abs(step) * hessian_diag[i])
        if max_step < _CONVERGENCE_TOLERANCE:
            break
    return weights, float(bias)


def _build_scorer(docs: DataFrame, model: QualityModel):
    """Broadcast the model and return a scoring UDF. The model size is fixed by `NUM_FEATURES`."""
    initialize_workers(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        blocks = (
            model_bc.value.scores(texts[rows])
            for rows in block_slices(texts, _BLOCK_BYTES)
        )
        return pa.array(np.concatenate([np.empty(0), *blocks]))

    return F.arrow_udf(score_texts, "double")


def _compute_log_count_ratios(labelled: DataFrame, scratch: Scratch) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in positive vs. negative texts."""
    texts = labelled.select("text", "label")
    partial_counts = map_batches(
        texts, _count_features_by_label, "column int, bad long, good long"
    )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("bad", "good")]
    counts = scratch.table(partial_counts.groupBy("column").agg(*sums), "counts")
    totals = {
        name: total + 1 for name, total in counts.agg(*sums).first().asDict().items()
    }
    # Smooth in proportion to class size so that unseen n-grams don't affect the score.
    bad, good = (
        F.col(name) / total + 2 / sum(totals.values()) for name, total in totals.items()
    )
    ratios_df = counts.select("column", F.log(good / bad).cast("float").alias("ratio"))
    ratios = np.zeros(NUM_FEATURES, np.float32)
    for batch in ratios_df.toArrow().to_batches():
        ratios[batch["column"].to_numpy()] = batch["ratio"].to_numpy()
    return ratios


def _count_features_by_label(batches: Batches) -> Batches:
    counts = np.zeros(2 * NUM_FEATURES, np.int64)
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        features = extract_ngram_features(block["text"])
        np.add.at(
            counts,
            block["label"].to_numpy()[features.rows] * NUM_FEATURES + features.columns,
            1,
        )
    bad, good = counts.reshape(2, NUM_FEATURES)
    indices = np.flatnonzero(np.logical_or(bad, good)).astype(np.int32)
    yield pa.record_batch(
        {"column": indices, "bad": bad[indices], "good": good[indices]}
    )


def _sample_training_data(
    labelled: DataFrame, sample_rows: int, sample_bytes: int
) -> DataFrame:
    distinct = labelled.select("draw", "label", "bytes").distinct()
    candidates = distinct.orderBy("draw").limit(sample_rows).toArrow()
    sizes = candidates["bytes"].to_numpy().astype(np.int64)
    hashes = candidates["draw"].to_numpy()[sizes.cumsum() - sizes < sample_bytes]
    sample = labelled.where(
        F.col("draw") <= int(hashes.max(initial=np.iinfo(np.int64).min))
    )
    return sample.dropDuplicates(["draw", "label"])


def _fit_sample(
    sample: DataFrame, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias on a sample, keeping only one copy of its features in memory.

    Rows are views into a few large buffers. With many small arrays, the process would retain the
    memory after training, leaving less for subsequent jobs.
    """
    examples = map_batches(
        sample, _featurize_batches, "label int, columns binary, draw long"
    ).toArrow()
    labels = examples["label"].to_numpy()
    order = np.lexsort((labels, examples["draw"].to_numpy()))
    targets = 2.0 * labels[order] - 1
    if len(set(targets)) < 2:
        return np.zeros_like(ratios), float(targets[:1].sum())

    rows = []
    for data, offsets in map(flat_bytes, examples["columns"].chunks):
        rows += (data[start:stop].view(np.int32) for start, stop in pairwise(offsets))
    indices = [rows[i] for i in order]
    ends = np.cumsum([len(row) for row in indices])
    values = np.split(
        np.frombuffer(pa.allocate_buffer(4 * ends[-1]), np.float32), ends[:-1]
    )
    for row, scaled in zip(indices, values, strict=True):
        scaled[:] = SparseBinaryMatrix(np.zeros_like(row), row).scaled(ratios)
    return dual_coordinate_descent(indices, values, targets, cost)


def _featurize_batches(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        features = extract_ngram_features(block["text"])
        starts = np.searchsorted(features.rows, np.arange(len(block)))
        indices = runs_to_binary(features.columns.astype(np.int32)[:, None], starts)
        yield pa.record_batch(
            {"label": block["label"], "columns": indices, "draw": block["draw"]}
        )
