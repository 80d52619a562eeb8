import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, lit

from tenantlens.llm.jobs import TOKENIZER_FILE
from tests.llm.texts import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA


@pytest.fixture
def docs(frame):
    """Return a factory for repartitioned DataFrames with extra columns to test name collisions."""

    def make_docs(rows, schema=DOCUMENTS_SCHEMA, partitions=3):
        df = frame(schema, rows).repartition(partitions)
        return df.withColumns(
            {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
        )

    return make_docs


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture
def held_out_accuracy(spark, sample_dir):
    """Return a function computing a scoring job's held-out recall for labels 0 and 1 on sf0.1."""

    def compute_recalls(job, label):
        data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
        labels = spark.read.parquet(f"{data_dir}/labels.parquet")
        predictions = job(spark, data_dir).filter("held_out").join(labels, "doc_id")
        is_correct = (col("predicted") == col(label)).cast("int")
        recalls = dict(predictions.groupBy(label).agg(avg(is_correct)).collect())
        return recalls[0], recalls[1]

    return compute_recalls
