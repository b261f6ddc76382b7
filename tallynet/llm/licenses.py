"""Detect licences by the Dice coefficient of word bigrams, in a single projection of built-in functions.

A licence is often only part of a document, so bigrams are hashed and located once, and only templates that share enough
bigrams with the text become candidates. Ending a window on a non-template bigram never raises its score, and adding a
template bigram never lowers it, so only windows that start and end at the boundaries of matching runs are scored.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    coalesce,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallynet.functions.constants import typed_literal
from tallynet.llm.expressions import bind, positions
from tallynet.llm.license_templates import DEFAULT_TEMPLATES
from tallynet.workspace import ensure_min_partitions

MAX_TEMPLATE_CHARACTERS = 8 << 20

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_COPYRIGHT_HOLDER_PATTERN = r"(?:copyright *+(?:\(c\)|©|\d{4})|© *+\d{4})[^\n]{0,200}?(?=all rights reserved|permission|licensed|\. |\n|$)"
_REQUIRED_PHRASE_RE = re.compile(r"\{\{(.*?)\}\}", re.DOTALL)
_TEMPLATES_SCHEMA = (
    "ARRAY<STRUCT<license: STRING, notice: BOOLEAN, bigrams: ARRAY<LONG>, required: ARRAY<LONG>, "
    "fewest: INT, foreign: INT>>"
)
_LONGEST_WINDOW = 4
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = DEFAULT_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the best ``license``, its ``dice`` coefficient, and all ``matches`` as ``(license, dice)``, best first.

    Matching ignores case, punctuation, layout, the spelling "licence" and copyright holder names. A window of
    consecutive words matches a ``(license, text)`` template if it reaches ``threshold`` and contains every phrase the
    template marks with ``{{double braces}}``, such as its name and version. Duplicate bigrams do not lower the
    coefficient, so window size is also capped: counting duplicates, a window may have twice as many non-template
    bigrams as the threshold allows, and four times the template's own. A window is suppressed if a better match covers
    most of its words. Multi-line templates rank above one-line notices; within each kind, matches are ordered by
    descending coefficient, then by licence name.

    Null, empty and unmatched texts get a null licence, a score of 0 and no matches. Texts are never truncated.
    Rows are independent, so duplicates and null ids pass through, as do columns not named like an output column.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "the templates are too large to be sent to every task; scan with a part of them at a time"
        )
    prepared = _prepare_templates(docs.sparkSession, templates, threshold)
    template_hashes, required_hashes = (
        sorted({h for entry in prepared for h in entry[field]})
        for field in ("bigrams", "required")
    )

    def match_templates(hashes: Column, hits: Column) -> Column:
        def rank_matches(candidates: Column) -> Column:
            all_windows = flatten(
                transform(
                    candidates,
                    lambda template: _windows(hashes, hits, template, threshold),
                )
            )
            radius = aggregate(
                candidates,
                lit(0),
                lambda acc, x: acc + 2 * size(x["bigrams"]) + x["foreign"],
            )
            return bind(
                sort_array(all_windows),
                lambda windows: _suppress_overlapping_matches(windows, radius),
            )

        hit_hashes = array_distinct(transform(hits, lambda i: hashes[i]))
        candidates = bind(
            hit_hashes,
            lambda x: _filter_candidate_templates(
                typed_literal(prepared, _TEMPLATES_SCHEMA), x, required_hashes
            ),
        )
        return bind(bind(candidates, rank_matches), _best_per_license)

    def find_matches(hashes: Column) -> Column:
        return bind(
            F.filter(positions(hashes), lambda i: hashes[i].isin(template_hashes)),
            lambda hits: match_templates(hashes, hits),
        )

    matches = bind(_hash_bigrams(coalesce("text", lit(""))), find_matches)
    # Emit the matches from a generator so they are evaluated once, however downstream filters and columns use them.
    scanned = (
        ensure_min_partitions(docs)
        .drop("license", "dice", "matches")
        .select("*", explode(array(matches)).alias("matches"))
    )
    best_match = get("matches", 0)
    return scanned.withColumns(
        {
            "license": best_match["license"],
            "dice": coalesce(best_match["dice"], lit(0.0)),
        }
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> list[dict]:
    """Hash each template and compute its minimum shared (``fewest``) and maximum non-template (``foreign``) bigrams."""
    texts = typed_literal(
        [[text, *_REQUIRED_PHRASE_RE.findall(text)] for _, text in templates],
        "array<array<string>>",
    )
    hashed = transform(
        texts,
        lambda parts: transform(
            parts, lambda part: array_distinct(_hash_bigrams(part))
        ),
    )
    ratio = threshold / (2 - threshold)
    return [
        {
            "license": name,
            "notice": "\n" not in text.strip(),
            "bigrams": bigrams,
            "required": [h for phrase in phrases for h in phrase],
            "fewest": math.ceil(len(bigrams) * ratio - _EPSILON),
            "foreign": 2 * math.floor(len(bigrams) / ratio - len(bigrams) + _EPSILON),
        }
        for (name, text), (bigrams, *phrases) in zip(
            templates, spark.range(0, 1, 1, 1).select(hashed).first()[0]
        )
        if bigrams
    ]


def _hash_bigrams(text: Column) -> Column:
    """Normalise the text and return a 64-bit hash of each word bigram."""
    normalised = regexp_replace(
        replace(lower(text), lit("licence"), lit("license")),
        _COPYRIGHT_HOLDER_PATTERN,
        "",
    )
    words = regexp_extract_all(normalised, lit(_WORD_PATTERN), 0)
    return bind(
        words,
        lambda tokens: transform(
            positions(tokens, 2), lambda i: xxhash64(tokens[i], tokens[i + 1])
        ),
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _has_required_bigrams(template: Column, bigrams: Column) -> Column:
    return forall(template["required"], lambda h: array_contains(bigrams, h))


def _filter_candidate_templates(
    templates: Column, hit_hashes: Column, required_hashes: Sequence[int]
) -> Column:
    """Keep templates for which the text has all required bigrams and enough overlap. Cheap checks run first."""

    def is_candidate(required_present: Column, template: Column) -> Column:
        overlap = size(array_intersect(hit_hashes, template["bigrams"]))
        return (
            (size(hit_hashes) >= template["fewest"])
            & _has_required_bigrams(template, required_present)
            & (overlap >= template["fewest"])
        )

    required_hits = F.filter(hit_hashes, lambda h: h.isin(required_hashes))
    return bind(
        required_hits,
        lambda present: F.filter(
            templates, lambda template: is_candidate(present, template)
        ),
    )


def _windows(
    hashes: Column, hits: Column, template: Column, threshold: float
) -> Column:
    """Return ``(start, end, rank)`` for the best matching window starting at each run of template bigrams."""

    def score_window(start: Column, end: Column) -> Column:
        def compute_distance(bigrams: Column) -> Column:
            overlap = size(array_intersect(bigrams, template["bigrams"]))
            dice = 2 * overlap / (size(bigrams) + size(template["bigrams"]))
            return when(_has_required_bigrams(template, bigrams), -dice).otherwise(0.0)

        window = array_distinct(F.slice(hashes, start + 1, end - start))
        return _named_struct(
            distance=bind(window, compute_distance), start=start, end=end
        )

    def find_best_window(offsets: Column, first: Column, run_ends: Column) -> Column:
        def is_within_bounds(last: Column, run_index: Column) -> Column:
            misses = offsets[last] - offsets[first] - (last - first)
            inner_hits = get(run_ends, run_index - 1) - run_ends[0]
            is_short = (run_index == 0) | (
                inner_hits <= _LONGEST_WINDOW * size(template["bigrams"])
            )
            return (
                (last - first + 1 >= template["fewest"])
                & (misses <= template["foreign"])
                & is_short
            )

        return array_min(
            transform(
                F.filter(run_ends, is_within_bounds),
                lambda last: score_window(offsets[first], offsets[last] + 1),
            )
        )

    def find_run_windows(offsets: Column) -> Column:
        def find_run_boundaries(step: int) -> Column:
            return F.filter(
                positions(offsets),
                lambda i: ~get(offsets, i + step).eqNullSafe(offsets[i] + step),
            )

        def find_best_per_run(run_ends: Column) -> Column:
            max_runs = template["foreign"] + 1
            return transform(
                find_run_boundaries(-1),
                lambda first, i: find_best_window(
                    offsets, first, F.slice(run_ends, i + 1, max_runs)
                ),
            )

        return bind(find_run_boundaries(1), find_best_per_run)

    def add_rank(window: Column) -> Column:
        rank = _named_struct(
            distance=window["distance"],
            notice=template["notice"],
            license=template["license"],
        )
        return _named_struct(start=window["start"], end=window["end"], rank=rank)

    windows = bind(
        F.filter(hits, lambda i: array_contains(template["bigrams"], hashes[i])),
        find_run_windows,
    )
    return transform(
        F.filter(windows, lambda window: window["distance"] <= -threshold), add_rank
    )


def _suppress_overlapping_matches(windows: Column, radius: Column) -> Column:
    """Drop sorted windows mostly covered by a better neighbour, and return the remaining distinct ranks, best first."""

    def should_keep(window: Column, index: Column) -> Column:
        def is_suppressed_by(other: Column) -> Column:
            overlap = least(window["end"], other["end"]) - greatest(
                window["start"], other["start"]
            )
            return (2 * overlap > window["end"] - window["start"]) & (
                other["rank"] < window["rank"]
            )

        return ~exists(
            F.slice(windows, greatest(index + 1 - radius, lit(1)), 2 * radius + 1),
            is_suppressed_by,
        )

    def to_sort_key(rank: Column) -> Column:
        return _named_struct(
            notice=rank["notice"], distance=rank["distance"], license=rank["license"]
        )

    return sort_array(
        array_distinct(transform(F.filter(windows, should_keep)["rank"], to_sort_key))
    )


def _best_per_license(ranked: Column) -> Column:
    best_matches = F.filter(
        ranked,
        lambda match, i: array_position(ranked["license"], match["license"]) == i + 1,
    )
    return transform(
        best_matches,
        lambda match: _named_struct(license=match["license"], dice=-match["distance"]),
    )
