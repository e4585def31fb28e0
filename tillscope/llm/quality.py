"""Document quality classifier trained with weak supervision.

Overlapping heuristic labelling functions vote on every document. A :class:`LabelModel` estimates their
accuracies from the votes, and its posterior labels train a :class:`LinearScorer` on hashed features. Only
the scorer is used for inference, so documents on which every labelling function abstained are scored too.

One scorer is trained per quality dimension, and a document is kept only if it passes all of them.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.arrays import Batches, list_array, slice_batches
from tillscope.llm.documents import select_texts, exclude_documents
from tillscope.llm.label_model import LabelModel, Votes, vote
from tillscope.llm.linear_scorer import Features, LinearScorer, train_scorer
from tillscope.llm.text_signals import (
    SIGNALS,
    SMOOTHING_WORDS,
    shape_features,
    compute_signals,
    term_features,
)
from tillscope.skew import skew_join, repartition_small_scan
from tillscope.storage import staging

Featurizer = Callable[[pa.Array], Features]

# Number of manual labels in the sample at which an inferred label gets half the weight of a manual one.
_HALVING_LABELS = 50
# Texts too long for this many to fit in the sample's byte budget are excluded from training but still scored.
_MIN_SAMPLE_TEXTS = 50
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class QualityDimension:
    """An independently scored dimension of document quality.

    Attributes:
        labellers: Returns the labelling functions as expressions over the ``text_signals.SIGNALS`` columns.
        features: Extracts the scorer's input features.
    """

    name: str
    labellers: Callable[[], Votes]
    features: Featurizer


def prose_labellers() -> Votes:
    """Return labelling functions that separate prose from menus, tables, all caps, symbol spam and keyword stuffing."""
    n_words = F.col("n_words") + SMOOTHING_WORDS
    n_chars = F.col("n_characters") + SMOOTHING_WORDS * _BYTES_PER_WORD
    symbol_rate, upper_rate, digit_rate = (
        F.col(name) / n_chars for name in ("n_symbols", "n_capitals", "n_digits")
    )
    odd_rate, short_rate, sentence_rate = (
        F.col(name) / n_words
        for name in ("n_odd_words", "n_short_words", "n_sentence_ends")
    )
    dup_word_rate = F.col("n_echoes") / n_words
    dup_bigram_rate = F.col("n_repeated_pairs") / n_words
    is_long = F.col("n_words") >= 50
    return {
        "symbols": vote(bad=symbol_rate > 0.06),
        "odd_words": vote(bad=odd_rate > 0.2),
        "few_letters": vote(bad=symbol_rate + digit_rate > 0.4),
        "shouting": vote(bad=upper_rate > 0.35),
        "echoes": vote(bad=dup_word_rate > 0.25),
        "repetition": vote(bad=dup_bigram_rate > 0.45),
        "no_function_words": vote(bad=is_long & (short_rate < 0.04)),
        "no_sentences": vote(bad=is_long & (sentence_rate < 0.005)),
        # Passing a single check is weak evidence, so each positive vote combines several signals.
        "plain_words": vote(
            good=(odd_rate < 0.05) & (upper_rate < 0.15) & (dup_word_rate < 0.1)
        ),
        "running_text": vote(
            good=short_rate.between(0.15, 0.6)
            & sentence_rate.between(0.03, 0.3)
            & (dup_bigram_rate < 0.3)
        ),
    }


def civility_labellers() -> Votes:
    """Return labelling functions for abuse. A single abusive term, or a few in a very long text, is not flagged."""
    n_abusive_terms = F.col("n_insults") + F.col("n_contempt")
    density = n_abusive_terms / (F.col("n_words") + SMOOTHING_WORDS)
    exceeds_threshold = density > 0.002
    return {
        "insults": vote(bad=exceeds_threshold & (F.col("n_insults") > 1)),
        "contempt": vote(bad=exceeds_threshold & (F.col("n_contempt") > 1)),
        "persistence": vote(
            good=~exceeds_threshold, bad=exceeds_threshold & (n_abusive_terms > 1)
        ),
    }


QUALITY_DIMENSIONS = (
    QualityDimension("prose", prose_labellers, shape_features),
    QualityDimension("civility", civility_labellers, term_features),
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and scorer for each quality dimension."""

    aspects: Sequence[QualityDimension]
    label_models: dict[str, LabelModel]
    scorers: dict[str, LinearScorer]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        manual_labels: DataFrame | None = None,
        dimensions: Sequence[QualityDimension] = QUALITY_DIMENSIONS,
        sample_rows: int = 20_000,
        sample_bytes: int = 1 << 24,
    ) -> "QualityClassifier":
        """Fit the label models on all documents and the scorers on a bounded sample.

        Args:
            manual_labels: Human labels for any number of texts, from :func:`key_labels_by_text`.
            sample_rows, sample_bytes: Maximum number of distinct texts and of non-whitespace bytes in
                the scorers' training sample. Texts are sampled by hash, manually labelled ones first.
        """
        texts = repartition_small_scan(select_texts(docs), "doc_id").withColumn(
            "text_hash", F.xxhash64("text")
        )
        schema = ", ".join(
            f"{name} BIGINT" for name in ("doc_id", "text_hash", *SIGNALS)
        )
        with staging(docs.sparkSession) as stage:
            signals = stage(
                _with_known_labels(
                    texts.mapInArrow(_compute_batch_signals, schema),
                    manual_labels,
                    dimensions,
                )
            )
            label_models = {
                dim.name: LabelModel.fit(signals, dim.labellers(), F.col(dim.name))
                for dim in dimensions
            }
            posteriors = {
                f"{dim.name}_guess": label_models[dim.name].posterior(dim.labellers())
                for dim in dimensions
            }
            sample_labels = _choose_sample(
                signals.withColumns(posteriors),
                list(label_models),
                sample_rows,
                sample_bytes,
            )
            sample = stage(
                texts.join(
                    F.broadcast(sample_labels), ["doc_id", "text_hash"]
                ).dropDuplicates(["text_hash"])
            )
            scorers = {
                dim.name: train_scorer(
                    stage(_build_training_examples(sample, dim)), stage
                )
                for dim in dimensions
            }
        return cls(dimensions, label_models, scorers)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, probability of good quality per dimension, ``score`` and ``kept``.

        ``score`` is the minimum of the probabilities, and ``kept`` is true if it is at least ``threshold``.
        A text with no words scores zero.
        """
        scorers = {
            dim.name: (dim.features, self.scorers[dim.name]) for dim in self.aspects
        }
        schema = ", ".join(["doc_id BIGINT", *(f"{name} DOUBLE" for name in scorers)])
        scored = repartition_small_scan(select_texts(docs), "doc_id").mapInArrow(
            partial(_score_batches, scorers=scorers), schema
        )
        score = F.array_min(F.array(*scorers))
        return scored.withColumns({"score": score, "kept": score >= threshold})

    def drop_rejected(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Drop all rows whose ``doc_id`` has any text scoring below ``threshold``."""
        return exclude_documents(
            docs, self.score(docs, threshold).filter(~F.col("kept"))
        )


def key_labels_by_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Key labels by text hash, so that they apply to duplicates and stay valid when document ids change.

    ``labels`` has a ``doc_id`` column covering a subset of ``docs``, plus boolean columns (true for good)
    named after any of the quality dimensions. Conflicting labels for the same text resolve to false.
    """
    hashes = select_texts(docs).select("doc_id", F.xxhash64("text").alias("text_hash"))
    label_aggs = [
        F.bool_and(name).alias(name) for name in labels.columns if name != "doc_id"
    ]
    return hashes.join(labels, "doc_id").groupBy("text_hash").agg(*label_aggs)


def _compute_batch_signals(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                **compute_signals(batch["text"]),
            }
        )


def _with_known_labels(
    df: DataFrame,
    manual_labels: DataFrame | None,
    dimensions: Sequence[QualityDimension],
) -> DataFrame:
    """Add a column per dimension holding the manual label, or null if there is none."""
    if manual_labels is not None:
        df = skew_join(df, manual_labels, ["text_hash"])
    return df.withColumns(
        {dim.name: vote() for dim in dimensions if dim.name not in df.columns}
    )


def _choose_sample(
    df: DataFrame, label_cols: list[str], max_rows: int, max_bytes: int
) -> DataFrame:
    """Select the training sample, deduplicated by text hash so that repeated texts count once."""
    is_unlabelled = F.coalesce(*label_cols).isNull().alias("unknown")
    row_struct = F.struct(
        is_unlabelled,
        "doc_id",
        "n_characters",
        *label_cols,
        *[f"{name}_guess" for name in label_cols],
    )
    eligible = df.filter(
        F.col("n_characters").between(1, max_bytes // _MIN_SAMPLE_TEXTS)
    )
    deduplicated = eligible.groupBy("text_hash").agg(F.min(row_struct).alias("row"))
    ranked = (
        deduplicated.select("text_hash", "row.*")
        .orderBy("unknown", "text_hash")
        .limit(max_rows)
    )
    sample = ranked.toArrow()
    sample = sample.filter(sample["n_characters"].to_numpy().cumsum() <= max_bytes)
    return df.sparkSession.createDataFrame(sample, ranked.schema)


def _build_training_examples(
    sample: DataFrame, dimension: QualityDimension
) -> DataFrame:
    """Convert the sample into weighted, featurized training examples for one dimension's scorer."""
    manual_label = F.col(dimension.name)
    inferred_weight = _HALVING_LABELS / (
        _HALVING_LABELS + sample.filter(manual_label.isNotNull()).count()
    )
    labelled = sample.select(
        F.col("text_hash").alias("key"),
        F.coalesce(manual_label.cast("double"), f"{dimension.name}_guess").alias(
            "label"
        ),
        F.when(manual_label.isNotNull(), 1.0).otherwise(inferred_weight).alias("trust"),
        "text",
    )
    schema = "key BIGINT, label DOUBLE, trust DOUBLE, buckets ARRAY<INT>, values ARRAY<FLOAT>"
    return labelled.mapInArrow(
        partial(_featurize, featurizer=dimension.features), schema
    )


def _featurize(batches: Batches, featurizer: Featurizer) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features = featurizer(batch["text"])
        offsets = np.searchsorted(features.rows, np.arange(features.size + 1))
        buckets = list_array(features.buckets.astype(np.int32), offsets)
        values = list_array(features.values.astype(np.float32), offsets)
        yield batch.drop_columns("text").append_column(
            "buckets", buckets
        ).append_column("values", values)


def _score_batches(
    batches: Batches, scorers: dict[str, tuple[Featurizer, LinearScorer]]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = batch["text"]
        has_words = np.asarray(pc.binary_length(pc.ascii_ltrim_whitespace(texts))) > 0
        scores = {
            name: has_words * scorer.probabilities(featurizer(texts))
            for name, (featurizer, scorer) in scorers.items()
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **scores})
