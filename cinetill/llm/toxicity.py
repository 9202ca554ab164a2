"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration.

The lexicon is learned from the labelled data, so it covers the same languages. To avoid target
leakage, each training document's features use an out-of-fold lexicon. One fold is held out from
tree training and used to calibrate the predictions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.llm import arrays, corpus, toxic_features
from cinetill.llm.labels import HoldOut, training_sample
from cinetill.llm.toxic_features import TIER_THRESHOLDS, Lexicon
from cinetill.plans.joins import union_all
from cinetill.plans.lineage import materialize, temporary_results

NUM_FOLDS = 5

_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the toxicity probability ``score`` for every input row.

        The score depends only on the text, so identical texts and duplicate rows score the same.
        Null text is treated as empty and has an all-zero feature vector.
        """
        features_df = documents.select(corpus.doc_id(), _feature_vector(self.lexicon))
        return self.calibration.transform(self.trees.transform(features_df)).select(
            "doc_id", "score"
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    hold_out: HoldOut,
    max_rows: int = 50_000,
    trees: int = 25,
) -> ToxicityModel:
    """Fit a model for ``labels.toxic`` on at most ``max_rows`` documents; see ``training_sample``.

    The lexicon contains every term overrepresented in the sample's toxic texts. With single-class
    labels, all texts get the same score, on that class's side of 0.5. With no labels, all texts
    are scored as non-toxic.
    """
    spark = documents.sparkSession
    with temporary_results(spark):
        sample_df = materialize(
            training_sample(documents, labels, "toxic", hold_out, max_rows)
        )
        if sample_df.isEmpty():
            sample_df = spark.sql("select '' as text, 0 as label")
        sample_df = sample_df.withColumn(
            "fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS))
        )
        counts = _TermCounts(sample_df)
        features_df = union_all(
            sample_df.filter(f"fold = {fold}").select(
                _feature_vector(counts.lexicon(fold)), "label", "fold"
            )
            for fold in range(NUM_FOLDS)
        )
        # The sample is bounded, so write one sorted file to make the model independent of partitioning.
        features_df = materialize(
            features_df.repartition(1).sortWithinPartitions(features_df.columns)
        )
        train_df, calibration_df = features_df.filter("fold > 0"), features_df.filter(
            "fold = 0"
        )
        if train_df.isEmpty():
            train_df = calibration_df
        gbt = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.2, maxBins=64, seed=0)
        gbt_model = gbt.setCheckpointInterval(-1).fit(train_df)
        return ToxicityModel(
            counts.lexicon(), gbt_model, _calibrate(gbt_model.transform(calibration_df))
        )


class _TermCounts:
    """Occurrence counts of candidate lexicon terms, by fold and label.

    A term's lift is ``toxic_count / (expected_count + 1)``, where the expected count is estimated
    from its occurrences in non-toxic texts.
    """

    def __init__(self, sample_df: DataFrame):
        chars_by_label = dict(
            sample_df.groupBy("label").agg(F.sum(F.length("text"))).collect()
        )
        self._expected = chars_by_label.get(1, 0) / (chars_by_label.get(0) or 1)
        texts_df = sample_df.select(
            "text", (2 * F.col("fold") + F.col("label")).alias("cell")
        )
        partial_counts_df = texts_df.mapInArrow(
            _count_terms, "term string, cell long, uses long"
        )
        cell, count = F.col("cell"), F.col("uses")
        non_toxic_count, toxic_count = (
            F.sum(F.when(cell % 2 == n, count).otherwise(0)) for n in (0, 1)
        )
        cell_counts = [
            F.sum(F.when(cell == n, count).otherwise(0)) for n in range(2 * NUM_FOLDS)
        ]
        terms_df = partial_counts_df.groupBy("term").agg(
            F.array(cell_counts).alias("cells"),
            self._lift(non_toxic_count, toxic_count).alias("lift"),
        )
        candidates = (
            terms_df.filter(F.col("lift") >= TIER_THRESHOLDS[0] / 2)
            .toArrow()
            .sort_by("term")
        )
        self._terms = candidates["term"].combine_chunks()
        self._cells = (
            candidates["cells"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_FOLDS, 2)
        )

    def lexicon(self, exclude_fold: int | None = None) -> Lexicon:
        counts = self._cells[:, np.arange(NUM_FOLDS) != exclude_fold].sum(axis=1)
        tiers = np.searchsorted(TIER_THRESHOLDS, self._lift(*counts.T), "right")
        return Lexicon(self._terms.filter(tiers > 0), tiers[tiers > 0])

    def _lift[T: (Column, np.ndarray)](self, non_toxic_count: T, toxic_count: T) -> T:
        return toxic_count / (non_toxic_count * self._expected + 1)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["cell"].to_numpy()
        for cell in np.unique(cells):
            texts = batch["text"].filter(cells == cell)
            for chunk in arrays.chunk_by_bytes(texts, _CHUNK_BYTES):
                terms, counts = toxic_features.count_term_occurrences(texts[chunk])
                yield pa.record_batch(
                    {"term": terms, "cell": np.full_like(counts, cell), "uses": counts}
                )


def _feature_vector(lexicon: Lexicon) -> Column:
    extract_features = partial(toxic_features.features, lexicon)
    values = arrays.map_texts(
        extract_features, "array<double>", corpus.text(), size=_CHUNK_BYTES
    )
    return array_to_vector(values).alias("features")


def _calibrate(predictions: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression to the predictions, anchored at 0 and 1 to handle small samples."""
    anchors_df = predictions.sparkSession.createDataFrame(
        [(Vectors.dense(1, 0), 0), (Vectors.dense(0, 1), 1)], ["probability", "label"]
    )
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return calibrator.fit(predictions.select(anchors_df.columns).union(anchors_df))
