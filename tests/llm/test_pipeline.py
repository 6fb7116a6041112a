"""Integration tests for the corpus pipeline. All texts, insults and credentials are synthetic."""

import hashlib
import os

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterworks.llm import queries
from meterworks.session import checkpointed
from meterworks.sources.tables import table_path
from tests.frames import arrow_table, tuples
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING, kept INT"
TEXT_WITH_SECRET = f"{generate_text(500)} password=made-up-1 {generate_text(501)}"
CLEAN = {
    **{n: generate_text(n) for n in range(120)},
    500: TEXT_WITH_SECRET,
    502: generate_text(502, 9_000),
    None: generate_text(503),
}
TOXIC = {n: f"{generate_text(n)} you grubby vermin" for n in range(200, 240)}
LOW_QUALITY = {300: None, 301: "", 302: "too short", 303: "again and " * 50}
DUPLICATES = [
    (400, generate_text(1)),
    (401, generate_text(1).replace(" ", "\n")),
    (2, generate_text(2)),
]


def write_data_folder(output_dir, rows, labels):
    document_rows = [
        (doc_id, text, None, None, None, "junk", 0) for doc_id, text in rows
    ]
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, document_rows),
        table_path(str(output_dir), "documents"),
    )
    pq.write_table(
        arrow_table("doc_id BIGINT, toxic INT", labels),
        table_path(str(output_dir), "labels"),
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    labels = [(n, int(n in TOXIC)) for n in [*range(100), *range(200, 230)]]
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"),
        [*(CLEAN | TOXIC | LOW_QUALITY).items(), *DUPLICATES],
        labels,
    )


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(spark, data_dir):
    docs_df = queries.read(spark, data_dir, "documents")
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(docs_df := checkpointed(stage(spark, docs_df, data_dir)))
    assert all(df.columns == corpus_pipeline.COLUMNS for df in stage_dfs[:-1])
    ids_by_stage = [{doc_id for (doc_id,) in tuples(df, "doc_id")} for df in stage_dfs]
    assert ids_by_stage == [
        {*CLEAN, *LOW_QUALITY, 400, 401},
        {*CLEAN, 400, 401},
        set(CLEAN),
        set(CLEAN),
        set(CLEAN),
    ]
    masked = CLEAN | {500: TEXT_WITH_SECRET.replace("made-up-1", "[REDACTED]")}
    assert set(tuples(stage_dfs[3], "doc_id", "text", "n_chars")) == {
        (n, text, len(text)) for n, text in masked.items()
    }
    assert stage_dfs[2].count() == len(CLEAN) < stage_dfs[4].count()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert tuples(corpus_pipeline.run(spark, write_data_folder(tmp_path, [], []))) == []


def test_secret_spans_are_serialized_and_hashed(spark, data_dir):
    expected_span = f"assign:{TEXT_WITH_SECRET.index('password=')}:{TEXT_WITH_SECRET.index('made-up-1') + 9}"
    spans_df = (
        queries.secret_spans(spark, data_dir)
        .filter("doc_id IN (300, 500)")
        .drop("max_guess_bits")
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in ("", expected_span)
    ]
    assert tuples(spans_df) == [
        (300, 0, 0, 0, digests[0], ""),
        (500, 1, 0, 0, digests[1], expected_span),
    ]


def test_detects_toxicity_in_held_out_sample_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        tuples(scored_df.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.005
