"""Pseudonymize personal data with keyed surrogates that are unique per entity across the corpus."""

import itertools
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct, when

from tallynet.llm.blocks import SOURCE_ROW, map_blocks, get_texts
from tallynet.llm.corpus import ROW_KEY, keeps_all_columns, with_row_key
from tallynet.llm.entities import (
    IDENTIFIER_PREFILTER_PATTERN,
    PERSON_PREFILTER_PATTERN,
    Mention,
    identifiers,
    person_names,
)
from tallynet.llm.secret_rules import Rule
from tallynet.llm.secret_scan import find_secrets
from tallynet.llm.surrogates import generate_surrogate, match_mention_format
from tallynet.workspace import (
    checkpoint,
    materialize_with_metrics,
    scratch_table,
    ensure_min_partitions,
)

SECRET, REDACTED = "secret", "[REDACTED]"
_RETRIES_COLUMN = "_tallynet_retries"
_BLOCK_BYTES = 4 << 20


@keeps_all_columns
def replace_personal_data(
    docs: DataFrame, key: bytes, spans: str = "surrogates", redact: Sequence[Rule] = ()
) -> DataFrame:
    """Replace personal data in ``text`` with surrogates, recording each ``(kind, start, end)`` in the ``spans`` column.

    An entity maps to the same surrogate in all documents, formatted to match each mention. Surrogates never collide
    with each other or with a real value in the corpus. The same ``key`` gives the same surrogates across runs, except
    for the few entities that are reassigned after a collision. Detected values are written to the shared checkpoint
    directory, which must be as well protected as the input. When mentions overlap, the earliest takes precedence,
    with ties going to the longest. Secrets matched by the ``redact`` rules are replaced with :data:`REDACTED` in the
    same pass, together with any mentions they overlap.

    Texts without personal data, including null and empty ones, are unchanged. Texts of any length are scanned in full.
    Duplicate rows, null ids and other columns pass through; an existing column named by ``spans`` is overwritten.
    Empty input produces empty output.
    """
    if not key:
        raise ValueError("surrogates need a key")
    docs = ensure_min_partitions(docs).drop(spans)
    keyed_docs = with_row_key(docs)
    texts = keyed_docs.select(ROW_KEY, "text")
    entities = checkpoint(
        map_blocks(
            texts,
            _extract_entities,
            "kind STRING, value STRING",
            [ROW_KEY],
            _BLOCK_BYTES,
        )
    )
    # Tasks can recompute a first-attempt surrogate locally, so only the rare retries are joined to the documents.
    retried = materialize_with_metrics(
        assign_surrogates(entities.select("kind", "value"), key)
        .where("attempt > 0")
        .drop("surrogate")
    )
    retries_agg = collect_set(struct("kind", "value", "attempt")).alias(_RETRIES_COLUMN)
    retries_by_doc = materialize_with_metrics(
        entities.join(retried.hinted, ["kind", "value"])
        .groupBy(ROW_KEY)
        .agg(retries_agg)
    )
    schema = f"text STRING, `{spans}` ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    docs_with_retries = keyed_docs.join(retries_by_doc.hinted, ROW_KEY, "left").drop(
        ROW_KEY
    )
    rewritten = map_blocks(
        docs_with_retries,
        partial(_replace_mentions, key, redact, spans),
        schema,
        docs.columns,
        _BLOCK_BYTES,
    )
    return rewritten.select(
        *(f"`{name.replace('`', '``')}`" for name in [*docs.columns, spans])
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique surrogate to each distinct entity, returning ``kind, value, surrogate, attempt``.

    Each round generates candidates for all pending entities. A candidate is rejected if it is a real value or is
    already assigned; if entities collide, the one that sorts first gets it. The rest retry with twice as many
    candidates and take the first available one, so even a nearly exhausted format needs only a few rounds.
    """
    distinct_entities = materialize_with_metrics(
        entities.distinct().withColumn("next", lit(0)), scratch_table
    )
    pending = distinct_entities
    reserved = distinct_entities.frame.select(col("value").alias("surrogate"))
    assignments = []
    while True:
        attempts = pending.frame.withColumn(
            "attempt", expr("explode(sequence(next, greatest(2 * next - 1, 0)))")
        )
        candidates = map_blocks(
            attempts, partial(_propose_surrogates, key), "surrogate STRING"
        )
        first_available = F.min(
            when(col("is_taken").isNull(), struct("attempt", "surrogate"))
        ).alias("choice")
        flagged = candidates.join(
            reserved.withColumn("is_taken", lit(True)), "surrogate", "left"
        )
        choices = scratch_table(
            flagged.groupBy("kind", "value").agg(
                first_available, F.max("attempt").alias("last")
            )
        )
        available = choices.where("choice IS NOT NULL").select(
            "kind", "value", "choice.*"
        )
        deduplicated = available.groupBy("surrogate").agg(
            F.min(struct("kind", "value", "attempt")).alias("entity")
        )
        assigned = materialize_with_metrics(
            deduplicated.select(
                "entity.kind", "entity.value", "surrogate", "entity.attempt"
            ),
            scratch_table,
        )
        assignments.append(assigned.frame)
        if assigned.rows == pending.rows:
            return reduce(DataFrame.union, assignments)
        unassigned = choices.join(assigned.hinted, ["kind", "value"], "left_anti")
        pending = materialize_with_metrics(
            unassigned.selectExpr(
                "kind", "value", "coalesce(choice.attempt, last) + 1 next"
            ),
            scratch_table,
        )
        reserved = reserved.union(assigned.frame.select("surrogate"))


def _propose_surrogates(key: bytes, block: pa.RecordBatch) -> dict:
    return {
        "surrogate": [
            generate_surrogate(key, row["kind"], row["value"], row["attempt"])
            for row in block.to_pylist()
        ]
    }


def _iter_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and non-overlapping mentions of each text with at least one mention."""
    prefilter_masks = [
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (IDENTIFIER_PREFILTER_PATTERN, PERSON_PREFILTER_PATTERN)
    ]
    for row, flags in enumerate(zip(*prefilter_masks)):
        if not any(flags):
            continue
        text, selected = texts[row].as_py(), []
        candidates = [
            m
            for detector in itertools.compress((identifiers, person_names), flags)
            for m in detector(text)
        ]
        for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
            if not selected or mention.start >= selected[-1].end:
                selected.append(mention)
        if selected:
            yield row, text, selected


def _extract_entities(block: pa.RecordBatch) -> dict:
    entities = sorted(
        {
            (row, m.kind, m.value)
            for row, _, mentions in _iter_mentions(get_texts(block))
            for m in mentions
        }
    )
    return {
        name: [entity[i] for entity in entities]
        for i, name in enumerate((SOURCE_ROW, "kind", "value"))
    }


def _iter_mentions_with_secrets(
    rules: Sequence[Rule], texts: pa.Array
) -> Iterator[tuple[int, str, list[Mention]]]:
    mentions_by_row = {row: mentions for row, _, mentions in _iter_mentions(texts)}
    for row, match, rule in find_secrets(rules, texts):
        mentions_by_row.setdefault(row, []).append(
            Mention(*match.span(rule.group), SECRET, "")
        )
    for row, mentions in mentions_by_row.items():
        merged = []
        for mention in sorted(mentions):
            if merged and mention.start < merged[-1].end:
                merged[-1] = Mention(
                    merged[-1].start, max(merged[-1].end, mention.end), SECRET, ""
                )
            else:
                merged.append(mention)
        yield row, texts[row].as_py(), merged


def _replace_mentions(
    key: bytes, rules: Sequence[Rule], spans_name: str, block: pa.RecordBatch
) -> dict:
    rewritten = [None] * block.num_rows
    spans = [[] for _ in range(block.num_rows)]
    for row, text, mentions in _iter_mentions_with_secrets(rules, get_texts(block)):
        attempts = {
            (retry["kind"], retry["value"]): retry["attempt"]
            for retry in block[_RETRIES_COLUMN][row].as_py() or ()
        }
        parts, cursor, length_delta = [], 0, 0
        for mention in mentions:
            start, end, kind, value = mention
            surrogate = REDACTED
            if kind != SECRET:
                canonical = generate_surrogate(
                    key, kind, value, attempts.get((kind, value), 0)
                )
                surrogate = match_mention_format(canonical, mention, text[start:end])
            spans[row].append(
                (kind, start + length_delta, start + length_delta + len(surrogate))
            )
            parts += [text[cursor:start], surrogate]
            cursor = end
            length_delta = length_delta + len(surrogate) - (end - start)
        rewritten[row] = "".join([*parts, text[cursor:]])
    return {
        "text": pc.coalesce(pa.array(rewritten, block["text"].type), block["text"]),
        spans_name: spans,
    }
