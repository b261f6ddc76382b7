"""Texts that are made up for the tests."""

import random

from pyspark.sql.functions import lit

from tests.support import frame

_CONFLICTING_COLUMNS = """score matches license dice spans start end kind value blob shard salt size node root links length piece
    offset draw label rank n_words kept distance x0 n findings versions lang_pred surrogates _source c0
    _tallynet_row _tallynet_toxicity _tallynet_surrogates _tallynet_retries""".split()


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 ?!",
    "nul\x00byte no break line \x1c\x85 İ ẞ 😀 日本語 \U000e0100 \U0010ffff",
    "x" * 30_000,
    "ha " * 3000,
    generate_text("very long", 60_000),
]


def with_edge_cases(rows):
    """Return the rows plus the edge-case texts, a duplicate of the first row, a different text with its ID, and null IDs."""
    edge_case_rows = [(10**6 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        (rows[0][0], generate_text("same id", 50)),
        (None, generate_text("no id", 50)),
        (None, None),
    ]


def create_documents_df(spark, rows, schema="doc_id LONG, text STRING"):
    """Create a DataFrame with extra columns whose names collide with output and intermediate columns."""
    docs_df = frame(spark, rows, schema)
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in [*_CONFLICTING_COLUMNS, "with.dot"])
    )
