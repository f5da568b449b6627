"""A quality classifier trained on graded ratings, using ordinal regression on hashed word features."""

from dataclasses import dataclass, replace
from functools import partial
from string import punctuation
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, lit, size, xxhash64

from tickloom.llm.columns import whole_text, with_arrow_columns
from tickloom.llm.ordinal import FeatureSets, compute_g_statistics, fit_cumulative_link
from tickloom.llm.spans import (
    to_list_array,
    counts_to_offsets,
    to_byte_buffer,
    differs_from_previous,
    is_space,
    positions_within_groups,
    find_runs,
    mix64,
    sum_segments,
)
from tickloom.llm.staging import materialise

_IS_PUNCTUATION = np.isin(np.arange(256), list(punctuation.encode()))
_STEM_LENGTHS = (5, 7)
_REPETITION_BINS = 10

# A stem is frequent in a text if it occurs at least once per this many words.
_WORDS_PER_FREQUENT_STEM = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for :class:`GradeModel`, which is fitted on a size-limited random sample of rated documents."""

    max_documents: int = 20_000
    """Maximum number of documents in the sample."""
    max_features: int = 7_000_000
    """Maximum total number of features in the sample, which bounds training memory regardless of text length."""
    hash_bits: int = 20
    min_evidence: float = 10.0
    """Minimum G statistic per threshold for a feature to be selected. Weaker features would only fit noise."""
    penalty: float = 0.1
    max_steps: int = 200
    seed: int = 0


@dataclass(frozen=True)
class GradeModel:
    """An ordinal model with one weight per hashed feature, shared by all grades, and increasing grade thresholds."""

    weights: np.ndarray
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        n_grades: int,
        training: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Fit a model on ``ratings``, which map a ``doc_id`` to an integer ``grade`` from 0 (worst) to ``n_grades - 1``.

        Ratings with a null id, a null or out-of-range grade, or no matching document are ignored. A document with
        several ratings gets their rounded mean, and duplicate rows in ``docs`` count once. If there are no valid
        ratings, all weights are zero and every text gets the same grade.
        """
        if n_grades < 2:
            raise ValueError("There are at least two grades.")
        sample = _sample_training_data(
            docs, ratings.filter(col("grade").between(0, n_grades - 1)), training
        )
        feature_lists = sample["features"].combine_chunks()
        grades = sample["grade"].to_numpy()
        features = feature_lists.flatten().to_numpy()
        examples = FeatureSets(
            features, counts_to_offsets(feature_lists.value_lengths().to_numpy())
        )
        weights = np.zeros(2**training.hash_bits, np.float32)

        is_informative = (
            compute_g_statistics(examples, grades, len(weights))
            >= training.min_evidence * (n_grades - 1)
        )[features]
        selected_features, feature_indices = np.unique(
            features[is_informative], return_inverse=True
        )
        filtered_examples = FeatureSets(
            feature_indices,
            counts_to_offsets(sum_segments(is_informative, examples.bounds)),
        )
        weights[selected_features], thresholds = fit_cumulative_link(
            filtered_examples,
            grades,
            n_grades,
            len(selected_features),
            training.penalty,
            training.max_steps,
        )
        return cls(weights, tuple(thresholds.tolist()))

    def grade(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Score the full text of each row in ``docs`` and add the prediction columns. Requires no shuffle.

        * ``score``: the latent score, on the same scale as the thresholds;
        * ``expected_grade``: the mean of the predicted grade distribution;
        * ``tail_probability``: the probability of ``min_grade`` (by default the highest grade) or better;
        * ``kept``: whether that probability is at least ``min_probability``.

        A null, empty or blank text scores zero and is never kept. Rows are graded independently, regardless of id.
        """
        min_grade = len(self.thresholds) if min_grade is None else min_grade
        if not 0 < min_grade <= len(self.thresholds):
            raise ValueError(
                f"The grade to select lies between 1 and {len(self.thresholds)}."
            )
        scored = with_arrow_columns(
            docs,
            partial(_score, self.weights),
            "score double, kept boolean",
            whole_text(),
        )
        tail_probs = [
            1 / (1 + exp(threshold - col("score"))) for threshold in self.thresholds
        ]
        tail_prob = tail_probs[min_grade - 1]
        return scored.withColumns(
            {
                "expected_grade": sum(tail_probs),
                "tail_probability": tail_prob,
                "kept": col("kept") & (tail_prob >= min_probability),
            }
        )


def hash_features(texts: pa.Array, bits: int) -> FeatureSets:
    """Extract the features of each text as hashes of ``bits`` bits.

    The features are lower-cased words, their stems, runs of punctuation, and one repetition feature for each 10% of
    words that repeat an earlier word, since a set would otherwise not capture repetition. A stem that is frequent in
    the text adds a second feature, since a long text contains nearly every stem at least once.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    is_punctuation = _IS_PUNCTUATION[data]
    punctuation_runs, words = (
        find_runs(data, offsets, mask)
        for mask in (is_punctuation, ~(is_punctuation | is_space(data)))
    )
    text_keys = np.arange(len(texts) + 1) << bits

    def pack_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return text_keys[text_indices] | (hashes >> 64 - bits).view(np.int64)

    def merge_distinct(*keys: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(np.concatenate(keys))
        return sorted_keys[differs_from_previous(sorted_keys)]

    def build_stem_keys(stem_length: int) -> np.ndarray:
        stems = replace(words, ends=np.minimum(words.ends, words.starts + stem_length))
        keys, counts = np.unique(
            pack_keys(words.owners, stems.hashes()), return_counts=True
        )
        frequent_keys = keys[
            counts * _WORDS_PER_FREQUENT_STEM >= words.counts[keys >> bits]
        ]
        return np.append(
            keys,
            pack_keys(
                frequent_keys >> bits, mix64(~(frequent_keys % 2**bits).view(np.uint64))
            ),
        )

    word_keys = merge_distinct(pack_keys(words.owners, words.hashes()))
    repeat_counts = words.counts - np.diff(np.searchsorted(word_keys, text_keys))
    repetition_bins = _REPETITION_BINS * repeat_counts // np.maximum(words.counts, 1)
    repetition_keys = pack_keys(
        np.repeat(np.arange(len(texts)), repetition_bins),
        mix64(positions_within_groups(repetition_bins).view(np.uint64)),
    )
    keys = merge_distinct(
        word_keys,
        repetition_keys,
        pack_keys(punctuation_runs.owners, punctuation_runs.hashes()),
        *map(build_stem_keys, _STEM_LENGTHS),
    )
    return FeatureSets(keys & 2**bits - 1, np.searchsorted(keys, text_keys))


def _score(weights: np.ndarray, texts: pa.Array) -> list[np.ndarray]:
    examples = hash_features(texts, len(weights).bit_length() - 1)
    return [examples.scores(weights), examples.sizes > 0]


def _extract_feature_lists(bits: int, texts: pa.Array) -> list[pa.Array]:
    examples = hash_features(texts, bits)
    return [to_list_array(examples.features.astype(np.int32), examples.bounds)]


def _sample_training_data(
    docs: DataFrame, ratings: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Sample rated documents by lowest seeded hash and return their ``features`` and ``grade`` in deterministic order."""
    mean_grades = ratings.groupBy("doc_id").agg(
        F.round(avg("grade")).cast("int").alias("grade")
    )
    matched_grades = mean_grades.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_grades = matched_grades.orderBy(
        xxhash64(lit(training.seed), "doc_id")
    ).limit(training.max_documents)
    texts = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(broadcast(sampled_grades), "doc_id")
        .distinct()
    )
    examples = with_arrow_columns(
        texts,
        partial(_extract_feature_lists, training.hash_bits),
        "features array<int>",
        col("text"),
    )
    sample_key = xxhash64(lit(training.seed), "doc_id", "text").alias("draw")
    examples = materialise(
        examples.select(
            sample_key, "grade", "features", size("features").alias("size")
        ),
        "examples",
    )

    sizes = (
        examples.select("draw", "size")
        .orderBy("draw")
        .limit(training.max_documents)
        .toArrow()
    )
    selected_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= training.max_features
    ]
    within_limits = (
        col("draw") <= int(selected_keys[-1]) if len(selected_keys) else lit(False)
    )
    return examples.filter(within_limits).toArrow().sort_by("draw")
