"""A fastText-style text quality classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is the mean
of its embeddings, and a softmax over that mean gives the two class probabilities (Joulin, Grave,
Bojanowski and Mikolov, "Bag of tricks for efficient text classification", 2017). Each n-gram type is
averaged separately, so the few words carry as much weight as the many character n-grams.

Training uses stochastic gradient descent (SGD) in numpy. The examples are hash-partitioned into shards,
each shard is trained from the same starting model, and the models are averaged after every epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm import arrays
from tillstone.llm.frames import bounded_sample, sanitized_text
from tillstone.runtime.scratch import materialize
from tillstone.runtime.sizing import repartition_for_parallelism

# An untrained model gives every text this score, so that it rejects nothing.
UNTRAINED_SCORE = 0.9

_MAX_CHAR_NGRAM = 3
# Smooth every mean with this many zero vectors, so a very short text is not scored on a word or two alone.
_PADDING = 8
_SHARD_ROWS = 1000
# Each embedding contributes little to a mean, so it needs a much higher learning rate than the output layer.
_EMBEDDING_LEARNING_RATE = 2.0
_OUTPUT_LEARNING_RATE = 0.01

# Tab, line feed, vertical tab, form feed, carriage return and space.
_WHITESPACE_CODES = np.array([9, 10, 11, 12, 13, 32], np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """An embedding table (`vectors`, one row per hash bucket) and a softmax layer. Class 1 is high-quality text."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, num_buckets: int, dimensions: int, seed: int) -> "QualityModel":
        """Initialize a model with zero embeddings, so n-grams unseen in training have no effect."""
        output = np.random.default_rng(seed).normal(
            scale=(2 * dimensions) ** -0.5, size=(dimensions, 2)
        )
        bias = np.log([1 - UNTRAINED_SCORE, UNTRAINED_SCORE])
        return cls(
            np.zeros((num_buckets, dimensions), np.float32),
            output.astype(np.float32),
            bias.astype(np.float32),
        )

    def flattened(self) -> np.ndarray:
        """Return a copy of all parameters as one flat array."""
        return np.concatenate([self.vectors.ravel(), self.output.ravel(), self.bias])

    def with_parameters(self, parameters: np.ndarray) -> "QualityModel":
        """Return a model of the same shape backed by views into the flat `parameters` array."""
        vectors, output, bias = np.split(
            parameters, [self.vectors.size, self.vectors.size + self.output.size]
        )
        return QualityModel(
            vectors.reshape(self.vectors.shape), output.reshape(self.output.shape), bias
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    passes: int = 3,
    num_buckets: int = 2**16,
    dimensions: int = 8,
    seed: int = 1,
) -> QualityModel:
    """Train on the full `text` of at most `max_examples` documents, joined on `doc_id` to `quality` in `labels`.

    Text is the only model input, and the result does not depend on partitioning. Labels that are not
    0 or 1, or have no matching document, are ignored. Duplicate ids use their mean label and smallest
    text. If there are no examples, the untrained model is returned.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = F.broadcast(
        bounded_sample(matched_labels, "doc_id", max_examples, seed)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )

    model = QualityModel.untrained(num_buckets, dimensions, seed)
    num_shards = math.ceil(examples.count() / _SHARD_ROWS)
    for epoch in range(passes if num_shards else 0):
        model = _train_averaged_epoch(model, examples, num_shards, epoch, passes, seed)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that each row's `text` is high quality.

    Texts are never truncated. A null or empty text is scored from the model's bias alone.
    All rows are kept, including duplicates, and an existing `score` column is overwritten.
    """
    # The output layer is linear with two classes, so it can be applied once per embedding, before averaging.
    bucket_logits = model.vectors @ (model.output[:, 1] - model.output[:, 0]).astype(
        np.float64
    )
    bias = float(model.bias[1] - model.bias[0])

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in arrays.iter_text_slices(batch):
                margins = np.full(len(texts), bias)
                for text_indices, buckets, text_weights in _hashed_ngram_features(
                    texts, len(bucket_logits)
                ):
                    margins += text_weights * np.bincount(
                        text_indices, bucket_logits[buckets], len(texts)
                    )
                yield pa.array((1 + np.tanh(margins / 2)) / 2)

    # Mark the UDF nondeterministic so it runs once; Spark would otherwise duplicate it into a downstream filter.
    return repartition_for_parallelism(docs).withColumn(
        "score", score.asNondeterministic()(sanitized_text())
    )


def _hashed_ngram_features(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram type, yield every n-gram's text index and hash bucket, and each text's averaging weight."""
    for ngram_type, (text_indices, hashes) in enumerate(_extract_ngrams(texts)):
        high_bits = arrays.mix_hash_bits(hashes + np.uint64(ngram_type << 60)) >> 32
        buckets = (high_bits * np.uint64(num_buckets) >> 32).view(np.int64)
        yield text_indices, buckets, 1 / (
            np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1))) + _PADDING
        )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for words, word bigrams and the character n-grams of each length."""
    codes, offsets = arrays.code_points(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))

    in_word = ~np.isin(codes, _WHITESPACE_CODES, kind="sort")
    continues_word = np.zeros(len(codes) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_text_indices = text_indices[starts]
    word_hashes = arrays.SubstringHashes(codes).between(starts, ends)
    yield word_text_indices, word_hashes

    # Hash a bigram as the difference of its word hashes, so all repeated-word bigrams share one embedding.
    same_text = word_text_indices[1:] == word_text_indices[:-1]
    yield word_text_indices[1:][same_text], (word_hashes[1:] - word_hashes[:-1])[
        same_text
    ]

    ngram_hashes = codes.astype(np.uint64)
    yield text_indices, ngram_hashes
    for shift in range(1, _MAX_CHAR_NGRAM):
        ngram_hashes = ngram_hashes[:-1] * np.uint64(0x110001) + codes[shift:]
        same_text = text_indices[shift:] == text_indices[:-shift]
        yield text_indices[shift:][same_text], ngram_hashes[same_text]


def _train_averaged_epoch(
    model: QualityModel,
    examples: DataFrame,
    num_shards: int,
    epoch: int,
    passes: int,
    seed: int,
) -> QualityModel:
    """Run SGD on all shards in parallel and average the results. Only the fixed-size shard models are collected."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        features = list(
            _sparse_features(shard["text"].combine_chunks(), len(model.vectors))
        )
        labels = shard["label"].to_pylist()
        parameters = model.flattened()
        local_model = model.with_parameters(parameters)
        # Cycle through a small shard several times, so the model fits a few labels as well as it fits many.
        num_steps = max(len(features), _SHARD_ROWS)
        order = np.random.default_rng([seed, epoch]).permutation(num_steps) % len(
            features
        )
        for step, example in enumerate(order):
            _sgd_step(
                local_model,
                *features[example],
                labels[example],
                1 - (epoch + step / num_steps) / passes
            )
        return pa.table({"parameters": [parameters.tobytes()]})

    sharded_df = examples.withColumn(
        "shard",
        F.pmod(F.xxhash64(F.lit(seed), F.lit(epoch), "doc_id"), F.lit(num_shards)),
    )
    results = (
        sharded_df.groupBy("shard")
        .applyInArrow(train_shard, "parameters binary")
        .toArrow()["parameters"]
    )
    # Sort to make the summation order, and therefore the floating-point rounding, deterministic.
    models = [
        np.frombuffer(parameters, np.float32)
        for parameters in sorted(results.to_pylist())
    ]
    return model.with_parameters(sum(models) / len(models))


def _sparse_features(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their weights in its mean embedding."""
    for text_slice in arrays.iter_text_slices(texts):
        features_by_type = list(_hashed_ngram_features(text_slice, num_buckets))
        keys = np.concatenate(
            [
                text_indices * num_buckets + buckets
                for text_indices, buckets, _ in features_by_type
            ]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        weights = np.bincount(
            inverse,
            np.concatenate(
                [
                    text_weights[text_indices]
                    for text_indices, _, text_weights in features_by_type
                ]
            ),
        )
        ends = np.searchsorted(keys, np.arange(1, len(text_slice)) * num_buckets)
        yield from zip(
            np.split((keys % num_buckets).astype(np.int32), ends),
            np.split(weights.astype(np.float32), ends),
        )


def _sgd_step(
    model: QualityModel,
    buckets: np.ndarray,
    weights: np.ndarray,
    label: float,
    lr_scale: float,
) -> None:
    """Update the model in place with one gradient step on a single example's cross-entropy loss."""
    mean = weights @ model.vectors[buckets]
    logits = mean @ model.output + model.bias
    exp_logits = np.exp(logits - logits.max())
    error = (lr_scale * (exp_logits / exp_logits.sum() - (1 - label, label))).astype(
        np.float32
    )
    model.vectors[buckets] -= _EMBEDDING_LEARNING_RATE * np.outer(
        weights, model.output @ error
    )
    model.output[:] -= _OUTPUT_LEARNING_RATE * np.outer(mean, error)
    model.bias[:] -= _OUTPUT_LEARNING_RATE * error
