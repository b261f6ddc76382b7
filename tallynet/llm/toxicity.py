"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The fixed word list covers only a few languages, so a second lexicon is mined from the labelled data. Every learned
component is cross-fitted to avoid label leakage: features come from out-of-fold lexicons, and the calibration is
fitted on out-of-fold predictions.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    flatten,
    xxhash64,
)

from tallynet.llm.blocks import map_blocks, share, get_texts
from tallynet.llm.boosting import GradientBoosting, Isotonic, TreeEnsemble
from tallynet.llm.corpus import keeps_all_columns
from tallynet.llm.lexicon import MAX_HITS_PER_EXAMPLE, choose_lexicons
from tallynet.llm.toxicity_features import (
    FEATURE_NAMES,
    STEM_LENGTHS,
    Vocabulary,
    toxicity_features,
)
from tallynet.workspace import (
    Measured,
    checkpoint,
    materialize_with_metrics,
    ensure_min_partitions,
)

FOLDS = 4
_EXAMPLE_ORDER = [("draw", "ascending"), ("label", "ascending")]


@dataclass(frozen=True)
class ToxicityModel:
    """Trained toxicity classifier. Mined ``lexicon`` entries ending in a space are whole words; the rest are stems."""

    lexicon: pa.Array
    trees: TreeEnsemble
    calibration: Isotonic

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.trees.margin(toxicity_features(texts, self.lexicon))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    boosting: GradientBoosting = GradientBoosting(),
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` labelled documents, sampled by hash.

    ``labels`` has columns ``doc_id`` and ``toxic``. Labels other than 0 or 1 are ignored, and conflicting labels
    resolve to 1. Duplicate texts count as one example. With no toxic examples, the model always predicts 0.
    """
    spark = docs.sparkSession
    sample = _sample_examples(docs, labels, max_examples)
    sorted_examples = (
        sample.frame.select("draw", "label").toArrow().sort_by(_EXAMPLE_ORDER)
    )
    text_hashes = sorted_examples["draw"].to_numpy()
    y = sorted_examples["label"].to_numpy()
    fold_ids = text_hashes % FOLDS
    train_masks = [fold_ids != holdout for holdout in range(FOLDS + 1)]
    *fold_lexicons, lexicon = choose_lexicons(
        _find_candidate_terms(sample, text_hashes), y, train_masks
    )

    kernel = partial(_out_of_fold_features, share(spark, fold_lexicons))
    feature_table = map_blocks(
        sample.frame, kernel, "features ARRAY<DOUBLE>", ["draw", "label"]
    ).toArrow()
    features = (
        pc.list_flatten(feature_table.sort_by(_EXAMPLE_ORDER)["features"])
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    margins = np.zeros(len(y))
    for holdout in (fold_ids == fold for fold in range(FOLDS)):
        margins[holdout] = boosting.fit(features[~holdout], y[~holdout]).margin(
            features[holdout]
        )
    return ToxicityModel(lexicon, boosting.fit(features, y), Isotonic.fit(margins, y))


def _sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> Measured:
    """Sample ``text, draw, label`` rows. Sampling uses ids alone, so only the sampled texts are shuffled."""
    valid_labels = labels.select(
        "doc_id", col("toxic").try_cast("int").alias("label")
    ).where("label IN (0, 1)")
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    resolved_labels = matched_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sampled_labels = checkpoint(
        resolved_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    unique_docs = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = unique_docs.select(
        "text", "label", xxhash64("text").alias("draw")
    ).distinct()
    return materialize_with_metrics(examples, toxic=count_if(col("label") == 1))


def _find_candidate_terms(sample: Measured, draws: np.ndarray) -> DataFrame:
    """Return ``term, toxic, hits`` for words and stems found mostly in toxic examples, up to three hits per example."""
    schema = "term STRING, toxic LONG, clean LONG"
    counts = map_blocks(
        sample.frame, _count_terms, schema, keep=[], block_bytes=2 << 20
    )
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    min_odds = max(
        1.0, 3 * sample.metrics["toxic"] / max(sample.rows - sample.metrics["toxic"], 1)
    )
    is_mostly_toxic = (col("toxic") > 2 * MAX_HITS_PER_EXAMPLE) & (
        col("toxic") > min_odds * col("clean")
    )
    candidates = materialize_with_metrics(
        totals.where(is_mostly_toxic).select("term", "toxic")
    )
    kernel = partial(_collect_term_hits, share(sample.frame.sparkSession, draws))
    hits = map_blocks(
        sample.frame, kernel, "term STRING, hits ARRAY<INT>", keep=[]
    ).join(candidates.hinted, "term")
    return checkpoint(
        hits.groupBy("term", "toxic").agg(flatten(collect_list("hits")).alias("hits"))
    )


def _find_term_hits(block: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the block's distinct terms and the row index and term id of each hit, capped per term and example."""
    vocabulary = Vocabulary(get_texts(block))
    encoded = vocabulary.terms().dictionary_encode()
    term_ids = encoded.indices.to_numpy().reshape(
        1 + len(STEM_LENGTHS), len(vocabulary.spellings)
    )
    return encoded.dictionary, *vocabulary.hits_per_text(term_ids, MAX_HITS_PER_EXAMPLE)


def _count_terms(block: pa.RecordBatch) -> dict:
    terms, rows, term_ids = _find_term_hits(block)
    counts = np.bincount(
        2 * term_ids + block["label"].to_numpy()[rows], minlength=2 * len(terms)
    )
    return {"term": terms, "clean": counts[::2], "toxic": counts[1::2]}


def _collect_term_hits(draws: Broadcast, block: pa.RecordBatch) -> dict:
    terms, rows, term_ids = _find_term_hits(block)
    # A text with both labels yields two examples with the same hash; the clean one sorts first.
    start, end = (
        np.searchsorted(draws.value, block["draw"].to_numpy(), side)
        for side in ("left", "right")
    )
    example_ids = np.where(block["label"].to_numpy() == 1, end - 1, start)
    pairs = np.sort(term_ids << 32 | example_ids[rows])
    offsets = np.searchsorted(pairs, np.arange(len(terms) + 1) << 32)
    return {
        "term": terms,
        "hits": pa.ListArray.from_arrays(offsets, pairs & 0xFFFFFFFF),
    }


def _out_of_fold_features(lexicons: Broadcast, block: pa.RecordBatch) -> dict:
    texts = get_texts(block)
    fold_ids = block["draw"].to_numpy() % FOLDS
    features = np.zeros((block.num_rows, len(FEATURE_NAMES)))
    for fold in np.unique(fold_ids):
        features[fold_ids == fold] = toxicity_features(
            texts.filter(fold_ids == fold), lexicons.value[fold]
        )
    return {"features": list(features)}


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep: list[str] | None = None,
    name: str = "score",
) -> DataFrame:
    """Return the ``keep`` columns (all by default) followed by the toxicity probability in column ``name``.

    The score depends only on the text, which is never truncated; null is scored as an empty string. Rows are scored
    independently, so duplicates and null ids pass through. An existing column with the same name is replaced. Empty
    input returns an empty DataFrame.
    """
    return map_blocks(
        ensure_min_partitions(docs),
        partial(_score_block, share(docs.sparkSession, model), name),
        f"`{name}` DOUBLE",
        keep,
    )


def _score_block(model: Broadcast, name: str, block: pa.RecordBatch) -> dict:
    return {name: model.value.scores(get_texts(block))}


@keeps_all_columns
def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep documents that score below the threshold, preserving all input columns regardless of name.

    A score equal to the threshold counts as toxic. Null, empty and long texts are scored as in :func:`score_toxicity`.
    Each row is filtered on its text alone, including duplicates and null ids. Empty input returns an empty DataFrame.
    """
    score_col = "_tallynet_toxicity"
    return (
        score_toxicity(docs, model, name=score_col)
        .where(col(score_col) < threshold)
        .drop(score_col)
    )
