from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from latebell.llm.bpe import Vocabulary
from tests.llm.corpus import ODD_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> Path:
    """Copy the smallest documents and pages tables, adding each synthetic edge-case row twice with different IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for table, id_column, content_column in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ):
        source = pq.read_table(data_root / "sf0.001" / f"{table}.parquet")
        texts = [*ODD_TEXTS, source[content_column][0].as_py()] * 2
        edge_cases = [
            {id_column: (-1) ** i * (10**12 + i), content_column: text}
            for i, text in enumerate(texts)
        ]
        pq.write_table(
            pa.concat_tables([source, pa.Table.from_pylist(edge_cases, source.schema)]),
            output_dir / f"{table}.parquet",
        )
    return output_dir


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
