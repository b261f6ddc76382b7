"""Language identification using sparse, calibrated logistic regression on character n-gram TF-IDF features."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tallynet.llm.blocks import (
    SOURCE_ROW,
    group_bounds,
    map_blocks,
    map_groups,
    run_bounds,
    share,
    slice_batches,
    get_texts,
)
from tallynet.llm.ftrl import Ftrl, fit_temperature, softmax
from tallynet.llm.words import get_parent_indices, to_utf8_buffer
from tallynet.workspace import checkpoint, ensure_min_partitions

UNDETERMINED = "und"
FEATURE_BITS = 18
LONGEST_NGRAM = 3
_FEATURES = 1 << FEATURE_BITS
_WEIGHT_BITS = 22
_BLOCK_BYTES = 1 << 17
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has a row per active feature, and ``rows`` maps all others to a zero row."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        bounds, features, values = tf_idf(texts, self.idf)
        rows = self.rows[features]
        return np.array(
            [
                values[start:end] @ self.weights.take(rows[start:end], axis=0)
                for start, end in zip(bounds, bounds[1:])
            ],
            float,
        )


def ngram_counts(
    texts: pa.Array, bits: int = FEATURE_BITS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram counts for up to 16,384 texts as a CSR matrix (row offsets, hashed features, counts).

    Texts are lowercased and padded with a space on each side. Runs of non-letter ASCII collapse to a single space.
    """
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    code_points = np.frombuffer(
        to_utf8_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    row_prefix = (
        get_parent_indices(pc.utf8_length(padded).to_numpy()) << FEATURE_BITS
    ).astype(np.uint32)
    is_separator = (code_points < 128) & (code_points - np.uint32(ord("a")) >= 26)
    keep_mask = np.append(
        True,
        ~(is_separator[1:] & is_separator[:-1]) | (row_prefix[1:] != row_prefix[:-1]),
    )
    code_points = np.where(is_separator, np.uint32(ord(" ")), code_points)[keep_mask]
    row_prefix = row_prefix[keep_mask]

    keys = []
    hashes = np.zeros(len(code_points), np.uint32)
    for offset in range(min(LONGEST_NGRAM, len(code_points))):
        count = len(code_points) - offset
        hashes = (
            hashes[:count] ^ hashes[:count] >> np.uint32(15) ^ code_points[offset:]
        ) * np.uint32(0x9E3779B1)
        keys.append(
            (row_prefix[:count] | hashes >> np.uint32(32 - bits))[
                row_prefix[:count] == row_prefix[offset:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    key_bounds = run_bounds(keys)
    distinct_keys = keys[key_bounds[:-1]]
    return (
        run_bounds(distinct_keys >> FEATURE_BITS),
        (distinct_keys % _FEATURES).astype(np.int64),
        np.diff(key_bounds),
    )


def tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the TF-IDF matrix in CSR format, with sublinear term frequencies and L2-normalized rows."""
    bounds, features, counts = ngram_counts(texts, len(idf).bit_length() - 1)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return (
        bounds,
        features,
        values
        / np.repeat(np.sqrt(np.add.reduceat(values**2, bounds[:-1])), np.diff(bounds)),
    )


def train_language_model(
    labeled_df: DataFrame,
    max_examples: int = 12_000,
    epochs: int = 3,
    shard_examples: int = 1500,
    ftrl: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``. No other columns are read.

    Document frequencies are computed over all such rows. The classifier uses at most ``max_examples`` distinct,
    untruncated texts, sampled by hash with an equal quota per language. Of these, 20% are held out for temperature
    calibration. In each epoch, shards of about ``shard_examples`` examples run FTRL in parallel from a shared state,
    which is then replaced by the average of their states.

    Any number of languages is supported, and each gets at least one example. Above 16 languages, the hashed feature
    space shrinks proportionally, capping the state and model at about four million weights.
    """
    texts_df = ensure_min_partitions(
        labeled_df.select("text", col("lang").cast("string"))
    )
    texts_df = texts_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).withColumn("draw", xxhash64("text"))
    hashes_df = checkpoint(texts_df.select("lang", "draw").distinct())
    lang_counts = dict(hashes_df.groupBy("lang").count().orderBy("lang").collect())
    if not lang_counts:
        return LanguageModel(
            (),
            np.ones(_FEATURES, np.float32),
            np.zeros(_FEATURES, np.int32),
            np.zeros((1, 1)),
        )
    languages = tuple(lang_counts)
    quota = max(1, max_examples // len(lang_counts))

    sample_keys_df = broadcast(_sample_per_language(hashes_df, lang_counts, quota))
    sample_df = checkpoint(
        texts_df.join(sample_keys_df, ["lang", "draw"]).dropDuplicates(["lang", "draw"])
    )
    is_held_out = col("rank") % _CALIBRATION_SHARE == 0

    bits = max(1, min(FEATURE_BITS, _WEIGHT_BITS - (len(languages) - 1).bit_length()))
    idf = _inverse_document_frequencies(texts_df.select("text"), bits)
    n_shards = -(
        -sum(min(count, quota) for count in lang_counts.values()) // shard_examples
    )
    train_df = sample_df.where(~is_held_out).select(
        "text", "label", "draw", pmod("draw", lit(n_shards)).alias("shard")
    )
    model = LanguageModel(
        languages, idf, *_fit_weights(train_df, idf, len(languages), epochs, ftrl)
    )

    kernel = partial(_compute_logits, share(texts_df.sparkSession, model))
    calibration_set = map_blocks(
        sample_df.where(is_held_out),
        kernel,
        "logits ARRAY<DOUBLE>",
        ["label"],
        _BLOCK_BYTES,
    ).toArrow()
    logits = (
        pc.list_flatten(calibration_set["logits"])
        .to_numpy()
        .reshape(-1, len(languages))
    )
    return replace(
        model, temperature=fit_temperature(logits, calibration_set["label"].to_numpy())
    )


def _sample_per_language(
    hashes_df: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Return the lowest ``quota`` hashes per language, with ``label`` and ``rank``.

    A prefilter limits the sort to slightly more than ``quota`` rows per language.
    """
    fractions = lit(
        [(quota + 6 * quota**0.5 + 20) / count for count in lang_counts.values()]
    )
    labeled_df = hashes_df.withColumn(
        "label", array_position(lit(list(lang_counts)), col("lang")) - 1
    )
    candidates_df = labeled_df.where(
        col("draw") / 2.0**64 + 0.5 <= fractions[col("label")]
    )
    ranked_df = candidates_df.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked_df.where(col("rank") <= quota)


def _inverse_document_frequencies(texts_df: DataFrame, bits: int) -> np.ndarray:
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_documents, bits), "feature LONG, documents LONG"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freq = np.zeros(1 << bits)
    doc_freq[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    # Every padded text contains a space, so the maximum document frequency equals the number of texts.
    return (np.log((1 + doc_freq.max()) / (1 + doc_freq)) + 1).astype(np.float32)


def _count_documents(
    bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << bits, np.int64)
    for block in slice_batches(batches, _BLOCK_BYTES):
        np.add.at(counts, ngram_counts(get_texts(block), bits)[1], 1)
    yield pa.record_batch(
        {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
    )


def _fit_weights(
    train_df: DataFrame, idf: np.ndarray, n_classes: int, epochs: int, ftrl: Ftrl
) -> tuple[np.ndarray, ...]:
    features = np.zeros(0, np.int64)
    state = np.zeros((2, 0, n_classes), np.float32)
    for epoch in range(epochs):
        train_shard = partial(
            _train_shard,
            share(train_df.sparkSession, (idf, features, state)),
            ftrl,
            epoch,
        )
        states_df = train_df.groupBy("shard").applyInArrow(
            lambda shard: train_shard(shard), "feature LONG, state ARRAY<FLOAT>"
        )
        averaged = map_groups(
            states_df, ["feature"], _average_states, "state ARRAY<FLOAT>", ["feature"]
        ).toArrow()
        features = averaged["feature"].to_numpy()
        state = (
            pc.list_flatten(averaged["state"])
            .to_numpy()
            .reshape(-1, 2, n_classes)
            .transpose(1, 0, 2)
        )
    weights = ftrl.weights(*state)
    is_active = weights.any(axis=1)
    return _build_feature_index(features[is_active]), np.vstack(
        [weights[is_active], np.zeros(n_classes, np.float32)]
    )


def _average_states(block: pa.RecordBatch) -> dict:
    bounds = group_bounds(block, ["feature"])
    states = block["state"].flatten().to_numpy().reshape(block.num_rows, -1)
    means = np.add.reduceat(states, bounds[:-1], dtype=float) / np.diff(bounds)[:, None]
    return {SOURCE_ROW: bounds[:-1], "state": list(means.astype(np.float32))}


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Map each feature ID to its position in ``features``, or to ``len(features)`` if it is absent."""
    feature_index = np.full(_FEATURES, len(features), np.int32)
    feature_index[features] = np.arange(len(features))
    return feature_index


def _train_shard(
    common: Broadcast, ftrl: Ftrl, epoch: int, shard: pa.Table
) -> pa.Table:
    """Train one epoch on a shard and return its features' state. Example order is independent of partitioning."""
    idf, prev_features, prev_state = common.value
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    shard = shard.take(np.random.default_rng(epoch).permutation(shard.num_rows))
    examples, feature_mask = [], np.zeros(_FEATURES, bool)
    for block in slice_batches(shard.to_batches(), _BLOCK_BYTES):
        bounds, features, values = tf_idf(get_texts(block), idf)
        examples += zip(
            np.split(features, bounds[1:-1]),
            np.split(values, bounds[1:-1]),
            block["label"].to_pylist(),
        )
        feature_mask[features] = True
    features = np.flatnonzero(feature_mask)
    state = np.pad(prev_state, ((0, 0), (0, 1), (0, 0))).take(
        _build_feature_index(prev_features)[features], axis=1
    )
    feature_index = _build_feature_index(features)
    ftrl.learn(
        *state,
        (
            (feature_index[feature_ids], values, label)
            for feature_ids, values, label in examples
        ),
    )
    offsets = np.arange(len(features) + 1) * 2 * state.shape[2]
    return pa.table(
        {
            "feature": features,
            "state": pa.ListArray.from_arrays(
                offsets, state.transpose(1, 0, 2).ravel()
            ),
        }
    )


def _compute_logits(model: Broadcast, block: pa.RecordBatch) -> dict:
    return {"logits": list(model.value.logits(get_texts(block)))}


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: list[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (all by default), followed by ``lang_pred`` and its calibrated probability ``score``.

    Predictions use only the text, without truncation. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model had no training examples. Ties are broken alphabetically. Rows are scored
    independently, so duplicates and null IDs pass through. Existing columns with an output name are overwritten.
    Empty input produces empty output.
    """
    kernel = partial(_predict, share(docs.sparkSession, model))
    return map_blocks(
        ensure_min_partitions(docs),
        kernel,
        "lang_pred STRING, score DOUBLE",
        keep,
        _BLOCK_BYTES,
    )


def _predict(shared: Broadcast, block: pa.RecordBatch) -> dict:
    model, texts = shared.value, get_texts(block)
    probs = softmax(model.logits(texts) / model.temperature)
    can_classify = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(model.languages)
    return {
        "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(
            np.where(can_classify, probs.argmax(axis=1) + 1, 0)
        ),
        "score": np.where(can_classify, probs.max(axis=1), 0.0),
    }
