import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from digitlens.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.corpora import edge_case_texts, generate_text


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Directory of tables that mix edge-case texts and embeddings with regular ones."""
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("odd_corpus")
    texts = edge_case_texts(3000) + [
        generate_text(rng, rng.randint(40, 90)) for _ in range(20)
    ]
    rows = [
        {
            "doc_id": i - 3,
            "text": text,
            "lang": rng.choice(["en", None]),
            "source": None,
        }
        for i, text in enumerate(texts * 2)
    ]
    rows[-1]["source"] = "somewhere"
    pq.write_table(pa.Table.from_pylist(rows), folder / "documents.parquet")

    vectors = [
        [rng.choice([-0.5, 0.0, 0.001, 0.25]) for _ in range(3)] for _ in range(260)
    ]
    invalid_vectors = [
        None,
        [None, 1.0, 1.0],
        [float("nan"), 1.0, 1.0],
        [float("-inf"), 1.0, 1.0],
    ]
    vectors[:200:50], vectors[1:5] = invalid_vectors, invalid_vectors
    columns = {
        "vec_id": range(260),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), folder / "embeddings.parquet")
    return str(folder)
