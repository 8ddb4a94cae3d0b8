"""Language identification by sparse multinomial logistic regression.

Each text is represented by the TF-IDF weights of its hashed character n-grams. Document frequencies
come from all labelled rows. The weights are trained on a bounded sample with
follow-the-regularised-leader (FTRL-Proximal, McMahan et al. 2013) under L1 and L2 penalties: the
shards of the sample are trained in parallel, and their states are averaged after every round. Part
of the sample is held out for temperature scaling, which calibrates the scores as probabilities.

The size of all collected or broadcast data is bounded by ``FEATURES`` times ``MAX_LANGUAGES``.
"""

import functools
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigtally.functions import named
from rigtally.llm.batches import Batches
from rigtally.llm.columns import text_or_empty
from rigtally.sources.datasets import CommitLog
from rigtally.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LONGEST_NGRAM = 3
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS

_MULTIPLIER = np.uint32(0x9E3779B1)
_STRETCH = 1 << 20
_TEMPERATURES = np.geomspace(0.02, 50, 401)


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling settings and FTRL hyperparameters.

    ``sample_rows`` caps the sample size and is split equally across languages. One in
    ``calibration_every`` sampled rows is held out. ``alpha`` and ``beta`` set the per-weight
    learning rate, ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    sample_rows: int = 8_000
    calibration_every: int = 5
    shards: int = 8
    rounds: int = 4
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` is a mostly zero matrix of shape (features, languages)."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability, ``score``, for each input row.

        Predictions use the full text and nothing else. Null texts, texts without letters, and all
        texts scored by a model with no training data get ``und`` and score 0. Ties go to the first
        language in code point order. Null or duplicate ids are allowed, other columns are ignored,
        and empty input gives an empty result.
        """
        texts = docs.select(named(id_col).alias("doc_id"), _valid_utf8_text(text_col))
        broadcast_fields = docs.sparkSession.sparkContext.broadcast(vars(self))
        schema = f"{texts.drop('text').schema.toDDL()}, lang_pred string, score double"
        return texts.mapInArrow(functools.partial(_predict, broadcast_fields), schema)

    def identify(self, text: str) -> tuple[str, float]:
        """Return the most probable language of a text and its probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features, values = _tf_idf(text, self.idf)
        probabilities = _softmax(values @ self.weights[features] / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train(
    docs: DataFrame,
    training: TrainingSettings = TrainingSettings(),
    *,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train a model on the rows that have a language label and text with at least one letter.

    Duplicate texts count towards document frequencies but are deduplicated in the sample. Sampling
    uses a seeded hash of the text, so neither ids nor partitioning affect the model. If there are
    no usable rows, the model has no languages.
    """
    labelled = docs.select(
        named(lang_col).cast("string").alias("lang"), _valid_utf8_text(text_col)
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    if not sizes:
        return LanguageModel(
            (), np.ones(FEATURES, np.float32), np.zeros((FEATURES, 0), np.float32)
        )

    languages = tuple(sorted(sizes))
    idf = _compute_idf(labelled, sum(sizes.values()))
    examples = materialize(
        _sample_by_language(
            labelled, [sizes[language] for language in languages], languages, training
        ).mapInArrow(
            functools.partial(_vectorize, idf),
            "label int, held_back boolean, features array<int>, values array<float>",
        )
    )
    weights = _fit(examples.filter(~F.col("held_back")), len(languages), training)
    model = LanguageModel(languages, idf, weights)
    return replace(
        model, temperature=_calibrate_temperature(model, examples.filter("held_back"))
    )


def save_model(spark: SparkSession, model: LanguageModel, location: str) -> None:
    """Save everything needed for inference as the latest model version at ``location``."""
    offsets = np.arange(FEATURES + 1) * len(model.languages)
    weights = pa.ListArray.from_arrays(offsets, model.weights.ravel())
    features = pa.table(
        {"feature": np.arange(FEATURES), "idf": model.idf, "weights": weights}
    )
    metadata = json.dumps(
        {"languages": model.languages, "temperature": model.temperature}
    )
    with CommitLog(spark, location).writing("model") as folder:
        spark.createDataFrame(features).write.parquet(f"{folder}/features")
        single_row_df = spark.range(1, numPartitions=1)
        single_row_df.select(F.lit(metadata)).write.text(f"{folder}/description")


def load_model(spark: SparkSession, location: str) -> LanguageModel:
    """Load the latest model version at ``location``, using only the stored files."""
    folder = CommitLog(spark, location).latest().folder
    metadata = json.loads(spark.read.text(f"{folder}/description").first().value)
    features = spark.read.parquet(f"{folder}/features").toArrow().sort_by("feature")
    languages = tuple(metadata["languages"])
    flat_weights = features["weights"].combine_chunks().flatten().to_numpy()
    weights = flat_weights.reshape(FEATURES, len(languages))
    return LanguageModel(
        languages, features["idf"].to_numpy(), weights, metadata["temperature"]
    )


def _valid_utf8_text(text_col: str) -> Column:
    return F.make_valid_utf8(text_or_empty(text_col)).alias("text")


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of a text and their counts."""
    padded = f" {text.lower()} ".replace("\n", " ")
    chunk_counts = [
        np.unique(_hash_ngrams(padded, start), return_counts=True)
        for start in range(0, len(padded), _STRETCH)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    totals = np.bincount(*map(np.concatenate, zip(*chunk_counts)))
    return np.flatnonzero(totals), totals[totals > 0]


def _hash_ngrams(text: str, start: int) -> np.ndarray:
    """Return the feature index of every n-gram that begins in the chunk at ``start``."""
    chunk = text[start : start + _STRETCH + LONGEST_NGRAM - 1]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    hashes = [(code_points + 1) * _MULTIPLIER]
    for length in range(1, LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _MULTIPLIER)
    all_hashes = np.concatenate([ngram_hashes[:_STRETCH] for ngram_hashes in hashes])
    return (all_hashes >> 32 - FEATURE_BITS).view(np.int32)


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse, L2-normalised TF-IDF vector with logarithmic term frequencies."""
    features, counts = _count_ngrams(text)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, values / np.linalg.norm(values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sum_partition_arrays(
    rows: DataFrame,
    partition_fn: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's batches and sum the resulting arrays.

    Non-zero cells are aggregated in a shuffle, so the driver collects at most one array's worth.
    """

    def emit_nonzero_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        flat = partition_fn(batches).ravel()
        nonzero = np.flatnonzero(flat)
        yield pa.record_batch(
            [nonzero, flat[nonzero].astype(np.float64)], ["cell", "value"]
        )

    partial_sums = rows.mapInArrow(emit_nonzero_cells, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").sum("value").toArrow()
    total = np.zeros(shape, np.float32)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _compute_idf(labelled: DataFrame, n_documents: int) -> np.ndarray:
    def count_document_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[_count_ngrams(text.as_py())[0]] += 1
        return counts

    frequencies = _sum_partition_arrays(
        labelled.select("text"), count_document_frequencies, (FEATURES,)
    )
    return 1 + np.log((1 + n_documents) / (1 + frequencies))


def _sample_by_language(
    labelled: DataFrame,
    sizes: list[int],
    languages: tuple[str, ...],
    training: TrainingSettings,
) -> DataFrame:
    """Return a stratified sample with one shard per partition, each sorted by sampling hash."""
    label = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast("int")
    fractions = F.lit([training.sample_rows / len(sizes) / size for size in sizes])
    sample_hash = F.xxhash64(F.lit(training.seed), "text")
    shard_window = Window.partitionBy("shard").orderBy("draw", "label")
    language_window = Window.partitionBy("shard", "label").orderBy("draw")
    return (
        labelled.select("text", label.alias("label"), sample_hash.alias("draw"))
        .filter(
            F.shiftrightunsigned(F.xxhash64("draw"), 11) / 2**53
            < fractions[F.col("label")]
        )
        .dropDuplicates(["draw", "label"])
        .withColumn("shard", F.pmod("draw", F.lit(training.shards)).cast("int"))
        .repartitionById(training.shards, "shard")
        .withColumn(
            "held_back",
            F.row_number().over(language_window) % training.calibration_every == 0,
        )
        .withColumn("place", F.row_number().over(shard_window))
        .filter(
            (F.col("place") - 1) * training.shards + F.col("shard")
            < training.sample_rows
        )
        .sortWithinPartitions("shard", "draw", "label")
        .select("label", "held_back", "text")
    )


def _vectorize(idf: np.ndarray, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        features, values = zip(*[_tf_idf(text.as_py(), idf) for text in batch["text"]])
        yield (
            batch.drop_columns("text")
            .append_column("features", pa.array(features, pa.list_(pa.int32())))
            .append_column("values", pa.array(values, pa.list_(pa.float32())))
        )


def _iter_examples(batches: Batches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for label, features, values in zip(
            batch["label"], batch["features"], batch["values"]
        ):
            yield label.as_py(), features.values.to_numpy(), values.values.to_numpy()


def _compute_ftrl_weights(
    linear: np.ndarray, sum_squares: np.ndarray, training: TrainingSettings
) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss plus elastic-net penalty."""
    thresholded = np.sign(linear) * np.maximum(np.abs(linear) - training.l1, 0)
    return -thresholded / (
        (training.beta + np.sqrt(sum_squares)) / training.alpha + training.l2
    )


def _run_ftrl_pass(
    start: Broadcast, training: TrainingSettings, batches: Batches
) -> np.ndarray:
    """Run one FTRL pass over a shard and return the change in optimiser state."""
    linear, sum_squares = state = start.value.copy()
    for label, features, values in _iter_examples(batches):
        old_sums = sum_squares[features]
        weights = _compute_ftrl_weights(linear[features], old_sums, training)
        error = _softmax(values @ weights).astype(np.float32)
        error[label] -= 1
        gradient = np.outer(values, error)
        sum_squares[features] = new_sums = old_sums + gradient**2
        linear[features] += (
            gradient
            - (np.sqrt(new_sums) - np.sqrt(old_sums)) / training.alpha * weights
        )
    return state - start.value


def _fit(
    examples: DataFrame, n_languages: int, training: TrainingSettings
) -> np.ndarray:
    state = np.zeros((2, FEATURES, n_languages), np.float32)
    for _ in range(training.rounds):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
        train_shard = functools.partial(_run_ftrl_pass, broadcast_state, training)
        state = (
            state
            + _sum_partition_arrays(examples, train_shard, state.shape)
            / training.shards
        )
        broadcast_state.unpersist()
    return _compute_ftrl_weights(*state, training)


def _calibrate_temperature(model: LanguageModel, holdout_df: DataFrame) -> float:
    """Return the temperature that minimises log loss on the holdout set, or 1 if it is empty.

    As in Platt scaling, the labels are smoothed slightly. Otherwise a perfectly classified sample
    would drive the temperature to zero.
    """
    smoothing = 1 / (holdout_df.count() + 2)
    weights = holdout_df.sparkSession.sparkContext.broadcast(model.weights)

    def compute_losses(batches: Batches) -> np.ndarray:
        total = np.zeros(len(_TEMPERATURES))
        for label, features, values in _iter_examples(batches):
            logits = values @ weights.value[features] / _TEMPERATURES[:, None]
            neg_log_probs = np.logaddexp.reduce(logits, axis=1, keepdims=True) - logits
            total += (1 - smoothing) * neg_log_probs[
                :, label
            ] + smoothing * neg_log_probs.mean(axis=1)
        return total

    loss = _sum_partition_arrays(holdout_df, compute_losses, _TEMPERATURES.shape)
    return float(_TEMPERATURES[loss.argmin()]) if loss.any() else 1.0


def _predict(fields: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    model = LanguageModel(**fields.value)
    for batch in filter(len, batches):
        languages, scores = zip(
            *[model.identify(text.as_py()) for text in batch["text"]]
        )
        yield pa.record_batch(
            [batch["doc_id"], list(languages), list(scores)],
            ["doc_id", "lang_pred", "score"],
        )
