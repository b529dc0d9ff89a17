"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
preserve the input columns. ``run`` writes each stage's output to the shared checkpoint directory
and reads it back for the next, so losing an executor never recomputes an earlier stage.

Null ids and texts, duplicate rows, extra columns and empty tables are all supported; see
``deedlake.llm`` for the common rules and each stage's docstring for its specific behaviour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.llm import jobs, sentence_pieces
from deedlake.llm.documents import has_word, read_corpus_table
from deedlake.llm.line_dedup import remove_repeated_lines
from deedlake.llm.mixing import explode_copies
from deedlake.llm.near_dedup import drop_near_duplicates
from deedlake.operators.columns import compute_once
from deedlake.sources.scratch import create_scratch_folder, short_lived_checkpoints


def _pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs and pack the non-text columns into a ``row`` struct.

    Packing prevents the operator's output columns from overwriting the original ones.
    """
    row_struct = F.struct("*").withField("text", F.lit(""))
    return docs.select(*input_cols, "text", row_struct.alias("row"))


def _unpack_rows(packed: DataFrame) -> DataFrame:
    return packed.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, or keep all if there are no labels.

    Null text is scored as empty text, and duplicate rows are either all kept or all dropped.
    """
    scored = jobs.quality_classifier(docs, sf_dir).score(_pack_rows(docs))
    return _unpack_rows(scored.filter(F.col("score") >= jobs.MIN_QUALITY_SCORE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and drop documents left without words as a result.

    ``n_chars`` is updated to match the new text. Null and empty texts pass through unchanged.
    """
    cleaned = remove_repeated_lines(_pack_rows(docs, "doc_id"))
    is_changed = F.size("removed_lines") > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
        cleaned = cleaned.withColumn("row", F.col("row").withField("n_chars", n_chars))
    flagged = compute_once(cleaned, stays=~is_changed | has_word(F.col("text")))
    return _unpack_rows(flagged.filter("stays"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and one copy of any duplicate row.

    Documents without words are never treated as duplicates of other documents.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting zero, one or two copies of each row.

    Null is treated as a regular source, and documents without words are never sampled.
    """
    mixed = jobs.training_mix(_pack_rows(docs, "doc_id", "source"))
    return _unpack_rows(explode_copies(mixed))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, both null if the text is null."""
    encoded = sentence_pieces.encode(docs, jobs.load_piece_model())
    return encoded.drop("text").withColumn(
        "n_tokens", F.array_size("token_ids").cast("long")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mix_sources", mix_to_target_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    previous_stage_name = None
    for stage_name, stage in STAGES:
        with short_lived_checkpoints():
            stage(spark, docs, sf_dir).write.parquet((scratch_dir / stage_name).path)
        docs = spark.read.parquet((scratch_dir / stage_name).path)
        if previous_stage_name:
            scratch_dir.remove(previous_stage_name)
        previous_stage_name = stage_name
    return docs
