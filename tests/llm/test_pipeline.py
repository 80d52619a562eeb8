import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tenantlens.cli import main
from tenantlens.llm.__main__ import COMMANDS
from tenantlens.llm.mixing import schedule_sources
from tenantlens.llm.support.frames import materialize
from tests.builders import arrow_table
from tests.llm.texts import replace_words, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(data_dir, documents, labels):
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, documents), data_dir / "documents.parquet"
    )
    pq.write_table(
        arrow_table("doc_id long, toxic int", labels), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, docs):
    clean = {n: prose(80, n, 300) for n in range(400)}
    # The insults are synthetic.
    toxic = {n: f"{prose(80, n, 300)} zorg wump zorg" for n in range(400, 460)}
    exact_dups = {500 + n: clean[n].replace(" ", "\n") for n in range(10)}
    near_dups = {600 + n: replace_words(clean[n], 1, n) for n in range(5, 15)}
    texts = (
        clean | toxic | exact_dups | near_dups | {700: None, None: prose(80, "no id")}
    )
    texts[705] = prose(100_000, "long", 300)
    rows = [
        (n, text, None, "hot" if n is None or n % 5 else None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n in toxic)) for n in range(0, 460, 2)]
    data_dir = write_corpus(tmp_path, rows, labels)

    df, doc_ids = docs(rows + rows[:3], DOCUMENTS_SCHEMA), []
    columns = df.columns
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, data_dir))
        assert (df.columns == columns) == (name != "packing")
        doc_ids.append([row.doc_id for row in df.collect()])

    assert set(doc_ids[0]) == set(texts) - set(toxic)
    assert set(doc_ids[1]) == set(doc_ids[0]) - set(exact_dups) and len(
        set(doc_ids[1])
    ) == len(doc_ids[1])
    assert set(doc_ids[2]) == set(doc_ids[1]) - set(near_dups)
    assert set(doc_ids[4]) == set(doc_ids[3]) == set(doc_ids[2]) and len(
        doc_ids[3]
    ) == len(doc_ids[2])


def test_packing_preserves_mixing_order_across_files(spark, docs):
    rows = [
        (n, prose(5 + n % 90, n), None, "hot" if n % 5 else "cold") for n in range(3000)
    ]
    df = docs(rows, DOCUMENTS_SCHEMA)
    slots = {row.doc_id: row.slot for row in schedule_sources(df).collect()}
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionNum", "3")
    mixed_df = materialize(
        corpus_pipeline.mixed(session, session.createDataFrame(df.toArrow()), "")
    )
    file_by_doc_id = dict(mixed_df.select("doc_id", "_metadata.file_name").collect())
    assert len(set(file_by_doc_id.values())) == 8

    pieces = corpus_pipeline.packed(session, mixed_df, "").collect()
    ordered_ids = [
        piece.doc_id for piece in sorted(pieces, key=lambda row: row.sequence_id)
    ]
    assert list(map(file_by_doc_id.get, ordered_ids)) == sorted(file_by_doc_id.values())
    medians = [
        np.median(chunk)
        for chunk in np.array_split(list(map(slots.get, ordered_ids)), 8)
    ]
    assert medians == sorted(medians)
    assert sum(n % 5 == 0 for n in ordered_ids[:1200]) == pytest.approx(400, rel=0.05)
    assert all(zlib.crc32(piece.token_ids) == piece.ids_crc32 for piece in pieces)
    assert corpus_pipeline.packed(spark, df, "").count() == len(rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()


def test_job_runs_from_cli(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, "a b"), (2, "ab")], [])
    output_path = str(tmp_path / "saved")
    commands = {job.__name__: job for job in COMMANDS}
    main(
        ["exact_copy_groups", "--data-dir", data_dir, "--save-as", output_path],
        commands,
    )
    assert {row.keep_id for row in spark.read.parquet(output_path).collect()} == {1}
