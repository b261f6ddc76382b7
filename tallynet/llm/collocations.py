"""Rank a corpus's frequent phrases by lift: observed frequency relative to that expected from their parts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, floor, lit, log2

from tallynet.llm.frequent_phrases import Mining, frequent_phrases
from tallynet.llm.language import UNDETERMINED
from tallynet.operators.joins import join_lookup
from tallynet.operators.totals import with_rank
from tallynet.workspace import Measured, materialize_with_metrics

_BANDS_PER_DOUBLING = 64


def mine_collocations(
    docs: DataFrame,
    mining_config: Mining = Mining(),
    absorb_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Return ``lang, rank, phrase, a, l, r, n, score, cut`` for the ``top`` collocations in each language.

    Candidates are the :func:`frequent_phrases` with at least two words, and ``n`` is the language's total word count.
    Splitting a phrase with count ``a`` into parts with counts ``l`` and ``r`` scores ``floor(1000 * a * n / (l * r))``,
    computed exactly. The lowest-scoring split is used, with ties going to the earliest; ``cut`` is the number of words
    before it. A candidate is dropped if a longer one contains it and has at least ``absorb_percent`` percent of its
    count. Results are ranked by score descending, then ``a`` descending, then phrase in byte order.

    A null language is treated as ``und``. Null and empty texts contribute nothing, long texts are not truncated, and
    duplicate rows are counted each time. Other columns are ignored. Empty input produces empty output.
    """
    normalized_df = docs.select(
        "doc_id",
        "text",
        coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang"),
    )
    counts = materialize_with_metrics(
        frequent_phrases(normalized_df, "lang", mining_config)
    )
    scored = materialize_with_metrics(_score_weakest_splits(counts, absorb_percent))
    ranked_df = with_rank(
        _filter_top_candidates(scored, top),
        ["lang", "band"],
        [desc("score"), desc("a"), "phrase"],
    )
    ranked_df = ranked_df.withColumn("rank", col("ahead") + col("rank"))
    return ranked_df.where(col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut"
    )


def _score_weakest_splits(counts: Measured, absorb_percent: int) -> DataFrame:
    """Return the statistics of the lowest-scoring split for each candidate not subsumed by a longer phrase."""
    splits_df = counts.frame.where("words > 1").selectExpr(
        "lang", "phrase", "words", "n AS a", "explode(sequence(1, words - 1)) AS cut"
    )
    splits_df = splits_df.selectExpr("*", "substring_index(phrase, ' ', cut) AS head")
    splits_df = splits_df.selectExpr(
        "*", "substring_index(phrase, ' ', cut - words) AS rest"
    )
    for part_col, count_col in (("head", "l"), ("rest", "r")):
        splits_df = join_lookup(
            splits_df,
            counts.select(
                "lang", col("phrase").alias(part_col), col("n").alias(count_col)
            ),
            ["lang", part_col],
        )
    splits_df = join_lookup(
        splits_df, counts.frame.where("words = 0").select("lang", "n"), ["lang"]
    )

    score_expr = "CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(18, 0)) DIV (CAST(l AS DECIMAL(17, 0)) * r) AS score"
    split_scores_df = splits_df.selectExpr(
        "lang",
        "phrase",
        f"struct({score_expr}, cut, a, l, r, n) AS figures",
        "NULL AS longer",
    )
    # Checking one-word extensions is sufficient: if any longer phrase subsumes a candidate, one of them does too.
    subphrases_expr = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"
    subphrases_df = counts.frame.where("words > 2").selectExpr(
        "lang", subphrases_expr, "NULL", "n"
    )
    weakest_split = F.min("figures").alias("figures")
    max_extension_count = F.max("longer").alias("longer")
    candidates_df = (
        split_scores_df.union(subphrases_df)
        .groupBy("lang", "phrase")
        .agg(weakest_split, max_extension_count)
    )
    filtered_df = candidates_df.where(
        f"longer IS NULL OR 100 * longer < {absorb_percent:d} * figures.a"
    )
    return filtered_df.select("lang", "phrase", "figures.*")


def _filter_top_candidates(scored: Measured, top: int) -> DataFrame:
    """Keep candidates that could rank within ``top``.

    Adds ``band``, a narrow log-scale score bucket, and ``ahead``, the language's candidate count in higher buckets.
    """
    banded_df = scored.frame.withColumn(
        "band", floor(log2(col("score") + 1) * _BANDS_PER_DOUBLING)
    )
    rank_offset = expr("sum(count) OVER (PARTITION BY lang ORDER BY band DESC) - count")
    band_offsets_df = (
        banded_df.groupBy("lang", "band").count().withColumn("ahead", rank_offset)
    )
    return join_lookup(
        banded_df,
        band_offsets_df.where(col("ahead") < top).drop("count"),
        ["lang", "band"],
    )
