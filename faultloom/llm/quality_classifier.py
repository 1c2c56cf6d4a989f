"""A quality classifier based on learned subword embeddings.

Each text is represented as a bag of hashed features: word unigrams, word bigrams and per-word character n-grams.
The feature embeddings are averaged and a softmax layer converts the average to class probabilities (Joulin et al.,
"Bag of Tricks for Efficient Text Classification", 2017). Scoring is one pass over the corpus without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.llm.labelled import (
    SampleLimits,
    sample_labelled_documents,
    fit_on_sample,
)
from faultloom.llm.words import (
    Words,
    as_bytes,
    ngram_hashes,
    slice_by_bytes,
    expand_ranges,
    lengths_to_offsets,
)
from faultloom.llm.workspace import configure_arrow_batch_size

# Two buckets are reserved: one for the end of a text, and one for all bigrams that repeat a word, so that
# repetition is detected even for words not seen in training.
_END_OF_TEXT, _DOUBLED_WORD, _RESERVED = 0, 1, 2


@dataclass(frozen=True)
class EmbeddingSettings:
    """Model and training hyperparameters. Training runs ``steps`` single-document updates."""

    buckets: int = 2**18
    dimensions: int = 16
    gram_sizes: tuple[int, ...] = (3, 4)
    steps: int = 10_000
    learning_rate: float = 2.0
    sample: SampleLimits = SampleLimits()
    seed: int = 42


class FeatureBags:
    """Hashed features for a batch of texts. Character n-grams are computed once per distinct word."""

    def __init__(self, texts: pa.Array, settings: EmbeddingSettings):
        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return (hashes % (settings.buckets - _RESERVED) + _RESERVED).astype(
                np.int32
            )

        self.words = Words.of(texts)
        hashes = self.words.hashes()
        self.singles = to_buckets(hashes)
        self.pairs = np.empty_like(self.singles)
        self.pairs[:-1] = np.where(
            hashes[:-1] == hashes[1:],
            _DOUBLED_WORD,
            to_buckets(ngram_hashes(hashes, 2)),
        )
        self.pairs[self.words.offsets[1:][self.words.lengths > 0] - 1] = _END_OF_TEXT

        # Mark the start of each word with a tab and the end with a newline; neither can occur inside a word.
        delimited = b"".join(
            b"\t%b\n" % word for word in as_bytes(self.words.vocabulary)
        ).decode(errors="replace")
        code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        word_indices = np.cumsum(code_points == ord("\t")) - 1
        ngrams, ngram_word_indices = [], []
        for size in settings.gram_sizes:
            char_ngram_hashes = ngram_hashes(code_points, size)
            within_word = (
                word_indices[: len(char_ngram_hashes)] == word_indices[size - 1 :]
            )
            ngrams.append(to_buckets(char_ngram_hashes[within_word]))
            ngram_word_indices.append(
                word_indices[: len(char_ngram_hashes)][within_word]
            )
        self.grams = np.concatenate(ngrams)
        self.gram_words = np.concatenate(ngram_word_indices)
        self.grams_per_word = np.bincount(
            self.gram_words, minlength=len(self.words.vocabulary)
        )

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``weights`` over each text's features. Texts without words get 0."""
        words = self.words
        ngram_sums = np.bincount(
            self.gram_words, weights[self.grams], len(words.vocabulary)
        )
        sums = words.sum_by_text(
            ngram_sums[words.codes] + weights[self.singles] + weights[self.pairs]
        )
        return sums / np.maximum(
            words.sum_by_text(self.grams_per_word[words.codes] + 2), 1
        )

    def counted(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their counts."""
        ngrams = self.grams[np.argsort(self.gram_words, kind="stable")]
        ngram_offsets = lengths_to_offsets(self.grams_per_word)
        for start, stop in zip(
            self.words.offsets[:-1], self.words.offsets[1:], strict=True
        ):
            codes = self.words.codes[start:stop]
            text_ngrams = ngrams[
                expand_ranges(ngram_offsets[codes], self.grams_per_word[codes])
            ]
            features = np.concatenate(
                [text_ngrams, self.singles[start:stop], self.pairs[start:stop]]
            )
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def train_embeddings(
    texts: pa.Array, labels: np.ndarray, settings: EmbeddingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy by stochastic gradient descent, with a learning rate that decays linearly to 0."""
    bags = [
        bag
        for chunk in slice_by_bytes(texts)
        for bag in FeatureBags(texts[chunk], settings).counted()
    ]
    rng = np.random.default_rng(settings.seed)
    embeddings = rng.random((settings.buckets, settings.dimensions), np.float32)
    embeddings -= 0.5
    embeddings /= settings.dimensions
    output_weights = np.zeros((2, settings.dimensions), np.float32)
    for step, index in enumerate(
        rng.integers(len(bags), size=settings.steps) if bags else ()
    ):
        buckets, counts = bags[index]
        frequencies = counts / np.float32(max(counts.sum(), 1))
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        logits = output_weights @ mean_embedding
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[index]] -= 1
        error *= settings.learning_rate * (1 - step / settings.steps)
        vectors -= np.outer(frequencies, error @ output_weights)
        embeddings[buckets] = vectors
        output_weights -= np.outer(error, mean_embedding)
    return embeddings, output_weights


def train_log_odds(
    texts: pa.Array, labels: np.ndarray, settings: EmbeddingSettings
) -> np.ndarray:
    """Train the model and return each bucket's log-odds of high quality.

    The logits are linear in the mean embedding, so the output layer only needs to be applied once.
    """
    embeddings, output_weights = train_embeddings(texts, labels, settings)
    return embeddings @ (output_weights[1] - output_weights[0])


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier that scores from per-bucket log-odds alone, so the embeddings stay local to the training task."""

    log_odds: np.ndarray
    settings: EmbeddingSettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: EmbeddingSettings = EmbeddingSettings(),
    ) -> "QualityClassifier":
        """Train on ``labels`` (``doc_id``, ``label``: 1 for high quality), sampling up to ``settings.sample``.

        If there are no usable labels, every text that contains words scores 0.5.
        """
        sample = sample_labelled_documents(docs, labels, settings.sample, settings.seed)
        return cls(
            fit_on_sample(sample, partial(train_log_odds, settings=settings)), settings
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that a document is high quality.

        The score depends only on the full text, so identical texts score the same. Null or wordless texts score 0.
        """
        return docs.withColumn("score", self._probability(docs.sparkSession))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score at least ``threshold``, with their columns unchanged."""
        return docs.filter(self._probability(docs.sparkSession) >= threshold)

    def _probability(self, spark: SparkSession) -> Column:
        configure_arrow_batch_size(spark)
        log_odds = spark.sparkContext.broadcast(self.log_odds)
        settings = self.settings

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk in slice_by_bytes(texts):
                bags = FeatureBags(texts[chunk], settings)
                scores[chunk] = np.where(
                    bags.words.lengths > 0,
                    (1 + np.tanh(bags.means(log_odds.value) / 2)) / 2,
                    0,
                )
            return pa.array(scores)

        return predict_quality("text")
