"""A toxicity classifier: gradient-boosted trees over a few dense features, with isotonic calibration.

Both models use MLlib. Scoring is a single pass over the corpus with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultloom.llm.corpus import boxed, unpack_rows
from faultloom.llm.labelled import (
    SampleLimits,
    sample_labelled_documents,
    fit_on_sample,
)
from faultloom.llm.lexicon import INSULTS, Lexicon, LexiconLearner, normalise_words
from faultloom.llm.words import Words, slice_by_bytes, lengths_to_offsets
from faultloom.llm.workspace import configure_arrow_batch_size
from faultloom.runtime import create_small_table

FEATURES = (
    "abusive_words",
    "abuse_density",
    "insult_density",
    "learned_density",
    "second_person_rate",
    "addressed_share",
    "capitals_rate",
    "exclamation_rate",
    "symbol_rate",
    "obfuscation_rate",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "you're",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)
# An abusive word counts as addressed to the reader if a second-person pronoun occurs within this many words.
_SECOND_PERSON_WINDOW = 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. One of the ``folds`` is held out for calibration and the rest train the trees."""

    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.2
    min_leaf_docs: int = 3
    folds: int = 5
    sample: SampleLimits = SampleLimits()
    seed: int = 42


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. A text with no words gets all zeros."""
    features = np.zeros((len(texts), len(FEATURES)))
    for batch_slice in slice_by_bytes(texts):
        features[batch_slice] = np.column_stack(
            _compute_word_features(Words.of(texts[batch_slice]), lexicon)
        )
    return features


def _compute_word_features(words: Words, lexicon: Lexicon) -> list[np.ndarray]:
    def to_word_mask(vocabulary_mask) -> np.ndarray:
        return np.asarray(vocabulary_mask, bool)[words.codes]

    def rate(mask: np.ndarray) -> np.ndarray:
        return words.sum_by_text(mask) / np.maximum(words.lengths, 1)

    normalised, is_obfuscated = normalise_words(words.vocabulary)
    is_insult = to_word_mask(
        pc.is_in(
            normalised,
            pa.array([*INSULTS, *(word + "s" for word in INSULTS)], normalised.type),
        )
    )
    in_lexicon = to_word_mask(lexicon.matches(normalised))
    is_second_person = to_word_mask(
        pc.is_in(normalised, pa.array(SECOND_PERSON, normalised.type))
    )
    is_abusive = is_insult | in_lexicon

    abusive_positions = np.flatnonzero(is_abusive)
    text_indices = np.searchsorted(words.offsets, abusive_positions, "right") - 1
    pronoun_cumsum = lengths_to_offsets(is_second_person)
    window_start = np.maximum(
        abusive_positions - _SECOND_PERSON_WINDOW, words.offsets[text_indices]
    )
    window_end = np.minimum(
        abusive_positions + _SECOND_PERSON_WINDOW + 1, words.offsets[text_indices + 1]
    )
    addressed_counts = np.bincount(
        text_indices,
        pronoun_cumsum[window_end] > pronoun_cumsum[window_start],
        len(words.lengths),
    )

    abusive_counts = words.sum_by_text(is_abusive)
    return [
        abusive_counts,
        rate(is_abusive),
        rate(is_insult),
        rate(in_lexicon),
        rate(is_second_person),
        addressed_counts / np.maximum(abusive_counts, 1),
        rate(
            to_word_mask(
                pc.and_(
                    pc.utf8_is_upper(words.vocabulary),
                    pc.greater(pc.utf8_length(normalised), 1),
                )
            )
        ),
        rate(to_word_mask(pc.match_substring_regex(words.vocabulary, "[!?]"))),
        rate(to_word_mask(pc.match_substring_regex(words.vocabulary, "[#*$%&@]"))),
        rate(to_word_mask(is_obfuscated)),
    ]


def _featurize_sample(
    texts: pa.Array, marks: np.ndarray, fold_count: int
) -> tuple[float, tuple[str, ...], list[tuple]]:
    """Return the toxic base rate, the learned lexicon terms and a (features, label, calibration flag) row per text.

    Features are computed out-of-fold: each fold uses a lexicon learned from the other folds, so the training data
    reflects how the lexicon performs on unseen texts.
    """
    base_rate = float(marks.sum() / max(len(marks), 1))
    if base_rate in (0, 1):
        return base_rate, (), []
    folds = np.empty_like(marks)
    folds[np.argsort(-marks, kind="stable")] = np.arange(len(marks)) % fold_count
    learner = LexiconLearner(texts, marks)
    features = np.zeros((len(marks), len(FEATURES)))
    for fold in range(fold_count):
        features[folds == fold] = extract_dense_features(
            texts.filter(folds == fold), learner.learn(folds != fold)
        )
    rows = zip(
        features.tolist(),
        marks.tolist(),
        (folds == fold_count - 1).tolist(),
        strict=True,
    )
    return base_rate, learner.learn(np.ones(len(marks), bool)).terms, list(rows)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A learned lexicon, tree ensemble and calibrator. Predicts ``base_rate`` if the training labels lacked a class."""

    base_rate: float
    lexicon: Lexicon = Lexicon()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityClassifier":
        """Fit on a sample of ``labels`` (``doc_id``, ``label``: 1 if toxic), capped by ``settings.sample``."""
        sample = sample_labelled_documents(docs, labels, settings.sample, settings.seed)
        base_rate, terms, rows = fit_on_sample(
            sample, partial(_featurize_sample, fold_count=settings.folds)
        )
        if not rows:
            return cls(base_rate)

        spark = docs.sparkSession
        sample = create_small_table(
            spark, rows, "features array<double>, label double, calibrates boolean"
        ).coalesce(1)
        sample = sample.withColumn("features", array_to_vector("features"))
        gbt_model = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            minInstancesPerNode=settings.min_leaf_docs,
            maxBins=256,
            seed=settings.seed,
        ).fit(sample.filter("not calibrates"))
        # Anchor points at 0 and 1 keep the calibration defined when its fold is small or lacks a class.
        anchors_df = create_small_table(
            spark, [(0.0, 0.0), (1.0, 1.0)], "raw double, label double"
        )
        holdout_df = _with_raw_score(sample.filter("calibrates"), gbt_model).select(
            "raw", "label"
        )
        calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
            holdout_df.union(anchors_df)
        )
        return cls(base_rate, Lexicon(terms), gbt_model, calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability as ``score``, replacing any existing column of that name.

        The score depends only on the full text, so identical texts get the same score. Null is treated as empty.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.base_rate))
        configure_arrow_batch_size(docs.sparkSession)
        lexicon = self.lexicon

        @F.arrow_udf("array<double>")
        def toxicity_features(texts: pa.Array) -> pa.Array:
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
            return pa.ListArray.from_arrays(
                offsets, extract_dense_features(texts, lexicon).ravel()
            )

        features_df = boxed(
            docs, features=array_to_vector(toxicity_features(F.make_valid_utf8("text")))
        )
        return unpack_rows(
            self.calibration.transform(_with_raw_score(features_df, self.trees)),
            "score",
        )


def _with_raw_score(
    features_df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )
