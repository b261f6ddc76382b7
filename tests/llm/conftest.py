from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """Write the 1,000-document sample corpus plus the edge-case texts, and return its directory."""
    source_dir = get_sample_data_dir("sf0.01")
    output_dir = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [
            {"doc_id": 10**6 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ]
    }
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Load each corpus table as a list of row dictionaries, keyed by table name."""
    return {
        path.stem: pq.read_table(path).to_pylist()
        for path in Path(corpus_dir).glob("*.parquet")
    }


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    return [(row["doc_id"], row["text"]) for row in corpus["documents"]]
