import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from deedlake.llm import jobs
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def labelled_dir(tmp_path) -> str:
    """Return a directory with labels for doc IDs 0-99, marking every fourth as low quality."""
    labels = {"doc_id": range(100), "quality": [int(n % 4 > 0) for n in range(100)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    return str(tmp_path)


def run_pipeline_stages(spark, docs, data_dir: str) -> dict[str, list]:
    outputs, dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        outputs[name] = docs.collect()
    return outputs


def test_each_stage_transforms_corpus_with_edge_case_rows(spark, labelled_dir):
    rng = random.Random(1)
    texts = {
        n: corpus.prose(rng, 150) + "\n" + corpus.prose(rng, 150) for n in range(100)
    }
    # Deliberately corrupted texts.
    texts |= {n: texts[n].upper().replace(" ", "!! ") for n in range(0, 100, 4)}
    unique_line = corpus.prose(rng, 200)
    texts[101] = texts[1]
    texts[102] = (
        corpus.apply_random_edits(rng, texts[2].split("\n")[0], 2) + "\n" + unique_line
    )
    texts[103] = texts[3].replace("\n", " ")
    texts |= {
        104: None,
        105: "",
        106: corpus.prose(rng, 30_000),
        None: corpus.prose(rng, 99),
    }
    rows = [
        (n, t, None, ("a", "b", None)[(n or 0) % 3], len(t or ""))
        for n, t in texts.items()
    ]
    docs = corpus.table(spark, DOCUMENTS_SCHEMA, [*rows, rows[5]])
    docs = corpus.with_clashing_columns(
        docs, "score", "removed_lines", "size", "copies"
    )
    filtered, line_deduped, doc_deduped, mixed, encoded = run_pipeline_stages(
        spark, docs, labelled_dir
    ).values()

    def get_ids(rows: list) -> set:
        return {row.doc_id for row in rows}

    assert get_ids(filtered) | {104, 105} == set(texts) - set(range(0, 100, 4))
    assert get_ids(filtered) - get_ids(line_deduped) == {101}
    assert [(r.text, r.n_chars) for r in line_deduped if r.doc_id == 102] == [
        (unique_line, len(unique_line))
    ]
    assert get_ids(line_deduped) - get_ids(doc_deduped) == {103} and len(
        doc_deduped
    ) == len(get_ids(doc_deduped))
    assert (
        get_ids(mixed) <= get_ids(doc_deduped)
        and max(Counter(row.doc_id for row in mixed).values()) == 2
    )
    decode = jobs.load_piece_model().processor.decode
    assert Counter(decode(row.token_ids) for row in encoded) == Counter(
        row.text for row in mixed
    )
    assert corpus.clashing_columns_preserved(encoded)
    assert {(r.score, r.removed_lines, r.size, r.copies) for r in encoded} == {
        ("mine",) * 4
    }


def test_empty_input(spark, labelled_dir):
    outputs = run_pipeline_stages(
        spark, corpus.table(spark, DOCUMENTS_SCHEMA, []), labelled_dir
    )
    assert not any(outputs.values())


def test_removes_low_quality_and_duplicate_documents_from_sample_corpus(
    spark, sample_dir
):
    rows = corpus_pipeline.run(spark, sample_dir).select("doc_id", "n_tokens").collect()
    output_ids = {row.doc_id for row in rows}
    texts = dict(corpus.sample_rows(sample_dir, "documents", "doc_id", "text"))
    labels = corpus.sample_rows(sample_dir, "labels", "doc_id", "quality")
    low_quality_ids = {n for n, quality in labels if not quality}
    assert len({texts[n] for n in output_ids}) == len(output_ids) > len(texts) / 2
    assert len(output_ids & low_quality_ids) <= len(low_quality_ids) / 20
    assert all(row.n_tokens for row in rows)
