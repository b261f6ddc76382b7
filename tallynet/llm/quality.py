"""Quality rules: fixed limits, then robust outliers per language and source. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
)

from tallynet.llm.expressions import bind, positions
from tallynet.llm.robust import RobustFit
from tallynet.operators.joins import join_lookup
from tallynet.workspace import scratch_table, ensure_min_partitions

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# The statistics on scales where their spread is roughly even, each with the spread that is always tolerated.
# Ten imagined plain lines keep a single repeat in a short text from looking extreme.
_FEATURE_STDDEV_FLOORS = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.07,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / (n_lines + 10))": 0.1,
    "sqrt(n_repeat_words / n_words)": 0.1,
}


def evaluate_quality(
    docs: DataFrame, tail: float = 1e-5, support: float = 0.75, prior_vectors: int = 15
) -> DataFrame:
    """``doc_id, lang, source``, the :data:`STATISTICS`, ``base_failed, distance, kept`` for every document.

    ``base_failed`` marks texts of under 10 words, or with over a fifth of their words in repeated windows. The others
    give each language and source a minimum-covariance-determinant estimate on the ``support`` share of its distinct
    statistic vectors, so copies cannot pose as the norm. A document is kept unless its Mahalanobis ``distance`` is
    one that only the ``tail`` share of a normal distribution exceeds. A source's estimate is averaged with
    its language's, and that with the corpus's; with ``prior_vectors`` vectors of its own it counts for half. The same
    rule thus judges a source of one document and one of a billion. Equal statistics in one group get the same verdict,
    and a distance exactly at the limit is kept.

    A null or empty text has zero counts and fails. A null language or source is a group like any other. Texts of any
    length are measured whole. Repeats and null ids each get their row. Other columns are ignored; no rows give none.
    """
    counted = compute_text_statistics(
        ensure_min_partitions(docs.select("doc_id", "lang", "source", "text"))
    )
    failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    measured = scratch_table(counted.withColumn("base_failed", failed))
    vector = {
        f"x{i}": expr(f"if(base_failed, NULL, {formula})")
        for i, formula in enumerate(_FEATURE_STDDEV_FLOORS)
    }
    placed = measured.withColumns(vector)

    fit = RobustFit(["lang", "source"], list(_FEATURE_STDDEV_FLOORS.values()), support)
    estimates = fit.estimates(
        placed.where("NOT base_failed").select(*fit.keys, *vector).distinct(),
        prior_vectors,
    )
    judged = join_lookup(placed, estimates, fit.keys, "left").withColumn(
        "squared", fit.squared_distance()
    )
    kept = ~col("base_failed") & (col("squared") <= fit.radius(1 - tail))
    return judged.select(
        *measured.columns, sqrt("squared").alias("distance"), kept.alias("kept")
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by the :data:`STATISTICS`. Words are separated by ASCII white space; lines hold a word."""
    text = coalesce("text", lit(""))

    def counts(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit("[#*$%&|<>]")),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
            regexp_count(text, lit(r"\p{Lu}")),
        )
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(STATISTICS, values))
        )

    words = array_remove(split(text, r"[\x20\x09-\x0D]"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    statistics = bind(words, lambda w: bind(lines, lambda each: counts(w, each)))
    return docs.drop(*STATISTICS).select("*", inline(array(statistics))).drop("text")


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text holds twice.

    Windows are first sorted as plain numbers, a hash above a position. Only those whose hash recurs are then
    compared word by word, so the count is exact and the work stays close to linear.
    """

    def hash_and_position(at: Column) -> Column:
        return (
            shiftleft(
                F.hash(*(words[at + k] for k in range(REPEAT_WINDOW))).cast("long"), 32
            )
            + at
        )

    def spelled_out(packed: Column) -> Column:
        at = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *(words[at + k] for k in range(REPEAT_WINDOW))).alias(
                "words"
            ),
            at.alias("at"),
        )

    def covered(starts: Column) -> Column:
        fresh = transform(
            starts, lambda at, i: least(get(starts, i + 1) - at, lit(REPEAT_WINDOW))
        )
        return aggregate(fresh, lit(0), lambda total, each: total + each)

    packed = transform(positions(words, REPEAT_WINDOW), hash_and_position)
    suspects = _items_with_duplicate_key(packed, lambda each: shiftright(each, 32))
    repeats = _items_with_duplicate_key(
        transform(suspects, spelled_out), lambda each: each["words"]
    )
    return bind(sort_array(repeats["at"]), covered)


def _items_with_duplicate_key(items: Column, key) -> Column:
    """The items whose key, which must follow their sort order, is also that of another item."""

    def has_twin(ordered: Column, item: Column, at: Column) -> Column:
        return (key(item) == key(get(ordered, at + 1))) | (
            key(item) == key(get(ordered, at - 1))
        )

    return bind(
        sort_array(items),
        lambda ordered: F.filter(ordered, lambda item, at: has_twin(ordered, item, at)),
    )
