"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The optimizer is FTRL-Proximal (McMahan et al. 2013, "Ad Click Prediction: a View from the
Trenches"). It uses per-coordinate learning rates, and the L1 penalty keeps nearly all weights at
exactly zero. Only non-zero weights are stored, so the hash space can be large enough to make
collisions negligible while the model stays small enough to broadcast.

Training runs in rounds. Each shard of the examples starts from the shared state, and Spark
averages the shards' updates (McDonald et al. 2010, iterative parameter mixing).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from slotcast.errors import ConfigurationError
from slotcast.frames import aggregate, require_columns, select
from slotcast.llm.batches import (
    Words,
    distinct,
    mix64,
    sizes_to_offsets,
    parent_indices,
    slice_rows_by_size,
    rebatch_by_text_size,
)
from slotcast.llm.steps import (
    bounded_sample,
    broadcast_if_small,
    scratch_tables,
    repartition_if_few_files,
    select_id_and_text,
)

# Maximum number of non-zero weights to collect and broadcast, at 20 bytes each.
MAX_WEIGHTS = 2_000_000

_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_KEY_BITS = 31
_BIAS_KEY = 0
# Each word produces several features, so intermediate arrays take about 100 times the text size.
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class FeatureConfig:
    """Feature settings: n-grams of up to ``ngram`` words and skip-grams with gaps up to ``skip``.

    Words are lowercased sequences of letters and digits. Each word also produces a prefix feature
    for each length in ``stems``, so that its inflected forms share a weight. A feature's value
    rises linearly to 1 over its first ``saturation`` occurrences. Values are not normalized by text
    length, so abuse at the end of a long text still gets its full weight.
    """

    ngram: int = 2
    skip: int = 2
    stems: tuple[int, ...] = (4, 5, 6, 7)
    saturation: int = 4

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and hashed keys of all occurrences of the bias and each feature type."""
        words = Words.of(pc.utf8_lower(texts), _SEPARATOR_PATTERN)
        word_hashes = words.hashes()
        rows = parent_indices(words.offsets)
        words_left = words.left_in_text()
        templates = [
            (word_hashes, range(length)) for length in range(1, self.ngram + 1)
        ]
        templates += [(word_hashes, (0, gap + 1)) for gap in range(1, self.skip + 1)]
        templates += [
            (words.hashes(prefix_length), (0,)) for prefix_length in self.stems
        ]

        bias_rows = np.repeat(np.arange(len(texts)), self.saturation)
        yield bias_rows, np.full(len(bias_rows), _BIAS_KEY)
        for template_id, (hashes, offsets) in enumerate(templates):
            keys = np.uint64(template_id)
            for offset in offsets:
                keys = mix64(keys + np.roll(hashes, -offset))
            in_bounds = words_left > offsets[-1]
            yield rows[in_bounds], (keys[in_bounds] >> np.uint64(64 - _KEY_BITS)).view(
                np.int64
            )

    def tally(
        self, occurrences: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, ...]:
        """Aggregate occurrences into sparse ``(rows, keys, values)`` arrays, sorted by row."""
        packed = np.concatenate(
            [rows << _KEY_BITS | keys for rows, keys in occurrences]
        )
        packed, counts = np.unique(packed, return_counts=True)
        values = np.minimum(counts / self.saturation, 1).astype(np.float32)
        return (
            packed >> _KEY_BITS,
            (packed & (1 << _KEY_BITS) - 1).astype(np.int32),
            values,
        )


class FtrlState(NamedTuple):
    """Per-key FTRL accumulators: the adjusted gradient sum ``z`` and squared gradient sum ``n``."""

    keys: np.ndarray
    z: np.ndarray
    n: np.ndarray


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL learning rate, regularization and training settings.

    Training uses at most ``max_examples`` labelled documents, sampled by a seeded hash of their
    IDs. They are split into shards of about ``shard_bytes`` of text, and each of the ``rounds``
    makes ``passes`` passes over every shard.
    """

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.01
    rounds: int = 3
    passes: int = 5
    max_examples: int = 20_000
    shard_bytes: int = 6 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        counts = self.rounds, self.passes, self.max_examples, self.shard_bytes
        if min(self.alpha, self.beta, *counts) <= 0 or min(self.l1, self.l2) < 0:
            raise ConfigurationError(
                f"Only the penalties may be zero, and nothing less: {self}."
            )

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the closed-form minimizer of the regularized loss; zero where ``|z| <= l1``."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, z: np.ndarray, n: np.ndarray, values: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated ``z`` and ``n`` for the features of one example."""
        weights = self.weights(z, n)
        gradients = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradients**2
        return (
            z + gradients - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse logistic regression model that stores non-zero weights by hashed key."""

    features: FeatureConfig
    keys: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array, key_index: pd.Index) -> np.ndarray:
        """Return the toxicity probability of each text. ``key_index`` is a hash index of ``keys``."""
        matches = []
        for rows, keys in self.features.occurrences(texts):
            indices = key_index.get_indexer(keys)
            matches.append((rows[indices >= 0], indices[indices >= 0]))
        rows, indices, values = self.features.tally(matches)
        return _sigmoid(np.bincount(rows, self.weights[indices] * values, len(texts)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learner: FtrlConfig = FtrlConfig(),
    features: FeatureConfig = FeatureConfig(),
) -> ToxicityModel:
    """Train a model on the full text of documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Text is the only model input; IDs are used for sampling, sharding and shuffling. Labels that
    are null, have no ID or match no document are ignored, as are all other columns. Conflicting
    labels resolve to toxic, duplicate rows count as one example, and null text is treated as empty.
    With no examples, every score is 0.5. The model is independent of input partitioning.
    """
    require_columns(labels, ["doc_id", "toxic"], "The labels")
    valid_labels = (
        select(labels, "doc_id", toxic="int(toxic)").dropna().where("toxic IN (0, 1)")
    )
    with scratch_tables(docs.sparkSession, "toxicity") as materialize:
        doc_labels = aggregate(valid_labels, ["doc_id"], toxic="max(toxic)")
        sample = materialize(
            bounded_sample(doc_labels, "doc_id", learner.max_examples, learner.seed)
        )
        examples = materialize(
            select_id_and_text(docs)
            .join(broadcast_if_small(sample), "doc_id")
            .distinct()
        )
        total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 1
        shards = math.ceil(total_bytes / learner.shard_bytes)
        state = FtrlState(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
        for round_no in range(learner.rounds):
            state = _train_round(examples, shards, round_no, state, learner, features)
    return ToxicityModel(features, state.keys, learner.weights(state.z, state.n))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) to ``docs``.

    Existing columns with these names are replaced. A score depends only on the row's full ``text``,
    so duplicate rows and identical texts get the same score. Null or empty text is scored by the
    bias term alone, and empty input produces empty output.
    """
    require_columns(docs, ["text"], "The documents")
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.keys, model.weights)
    )
    features = model.features

    @arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = ToxicityModel(features, *broadcast_weights.value)
        key_index = pd.Index(local_model.keys)
        for texts in batches:
            for row_slice in slice_rows_by_size(pc.binary_length(texts), _SLICE_BYTES):
                yield pa.array(local_model.probabilities(texts[row_slice], key_index))

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each downstream filter.
    score_udf = predict_probability.asNondeterministic()
    scored = repartition_if_few_files(docs).withColumn(
        "score", score_udf(col("text").cast("string"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _train_round(
    examples: DataFrame,
    shards: int,
    round_no: int,
    state: FtrlState,
    learner: FtrlConfig,
    features: FeatureConfig,
) -> FtrlState:
    shuffle_key = xxhash64("doc_id", lit(learner.seed), lit(round_no))
    sharded = examples.repartitionById(
        shards, pmod(shuffle_key, lit(shards)).cast("int")
    )
    train = partial(_train_shard, start=state, learner=learner, features=features)
    shuffled = sharded.sortWithinPartitions(shuffle_key, "text")
    shard_states = shuffled.mapInArrow(train, "key long, z double, n double")

    # Sum as decimals so the result doesn't depend on the order in which shards arrive.
    mean_exprs = {
        name: f"double(sum(CAST({name} AS DECIMAL(28, 12)))) / {shards}"
        for name in "zn"
    }
    nonzero_state = aggregate(shard_states, ["key"], **mean_exprs).where(
        F.abs("z") > learner.l1
    )
    table = nonzero_state.limit(MAX_WEIGHTS + 1).toArrow().sort_by("key")
    if len(table) > MAX_WEIGHTS:
        raise ConfigurationError(
            f"More than {MAX_WEIGHTS} weights are not zero; raise l1."
        )
    return FtrlState(*(column.to_numpy() for column in table.columns))


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: FtrlState,
    learner: FtrlConfig,
    features: FeatureConfig,
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the state of keys with a non-zero initial or final weight."""
    examples = []
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        rows, keys, values = features.tally(features.occurrences(batch["text"]))
        spans = starmap(slice, pairwise(sizes_to_offsets(np.bincount(rows))))
        labels = batch["toxic"].to_pylist()
        examples += [
            (keys[span], values[span], label) for span, label in zip(spans, labels)
        ]
    # Python workers are reused across tasks, so Arrow would otherwise retain its freed buffers.
    pa.default_memory_pool().release_unused()

    # Replace keys with indices into a sorted array, which uses far less memory than a hash table.
    keys = distinct(
        np.concatenate(
            [
                start.keys.astype(np.int32),
                *(example_keys for example_keys, *_ in examples),
            ]
        )
    )
    for example_keys, *_ in examples:
        example_keys[:] = keys.searchsorted(example_keys)
    initial_indices = keys.searchsorted(start.keys.astype(np.int32))
    z, n = np.zeros(len(keys)), np.zeros(len(keys))
    z[initial_indices], n[initial_indices] = start.z, start.n
    for _ in range(learner.passes):
        for key_indices, values, label in examples:
            indices = key_indices.astype(np.intp)
            z[indices], n[indices] = learner.learn(
                z[indices], n[indices], values, label
            )

    output_mask = (z > learner.l1) | (z < -learner.l1)
    output_mask[initial_indices] = True
    final_state = FtrlState(
        keys[output_mask].astype(np.int64), z[output_mask], n[output_mask]
    )
    yield pa.record_batch(list(final_state), ["key", "z", "n"])


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
