"""Store token ids as Parquet list columns, laid out for selective reads.

A token dataset contains ``tokens/``, with one file per range of document ids, and ``manifest/``,
with one row per file giving its offsets in the global token stream. Rows are sorted, so row group
statistics and page indexes prune a read by id or by stream position to a few pages. Metadata-only
queries never scan the token column.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.llm.batches import lengths_to_offsets, iter_slices
from deedlake.llm.documents import document_key
from deedlake.llm.text_encoder import TextEncoder
from deedlake.operators.joins import lookup_join
from deedlake.operators.ordering import with_running_total
from deedlake.session import using_settings

_ENCODED_BYTES = 8 << 20
# Each Arrow batch is copied off-heap several times on its way to Python, and Spark's default limit
# is 64 MB. A batch ends at the row that exceeds this size, so it is usually encoded in one slice.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3584k"}


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding and size settings. Dictionary encoding bit-packs ids to fit the vocabulary
    in use. Delta encoding needs no dictionary page, which suits single-document reads.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    text_bytes_per_file: int = 256 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10

    def writer_options(self) -> dict[str, str | int]:
        uses_dictionary = {"dictionary": "true", "delta": "false"}[self.encoding]
        return {
            "compression": "zstd",
            # Writer v2 delta-encodes integer columns with no dictionary, such as ids and offsets.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#doc_id": "false",
            "parquet.enable.dictionary#offset": "false",
            "parquet.enable.dictionary#token_ids.list.element": uses_dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 100,
        }


class TokenFiles:
    """Reader and writer for the token dataset at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tokens_path = f"{path}/tokens"
        self.manifest_path = f"{path}/manifest"

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        *,
        end_id: int,
        metadata: Sequence[str] = (),
        layout: ParquetLayout = ParquetLayout(),
    ) -> "TokenFiles":
        """Tokenise each document in full, append ``end_id``, and write the rows sorted by id.

        Null or empty text produces only ``end_id``. Null ids sort last, and duplicate rows are
        kept. Columns listed in ``metadata`` are stored in a struct of that name; other columns
        are ignored. The directory must not already contain token files. The manifest is written
        last, so an incomplete dataset cannot be read.
        """
        n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_files = math.ceil(n_bytes / layout.text_bytes_per_file)
        metadata_cols = [F.struct(*metadata).alias("metadata")] if metadata else []
        sort_keys = [document_key().id, document_key().text_hash]
        sorted_docs = (
            docs.select("doc_id", "text", *metadata_cols)
            .repartitionByRange(
                max(n_files, self.spark.sparkContext.defaultParallelism), *sort_keys
            )
            .sortWithinPartitions(*sort_keys)
            .withColumns(
                {"text": F.make_valid_utf8("text"), "file_no": F.spark_partition_id()}
            )
        )
        template = sorted_docs.drop("text").selectExpr(
            "*",
            "bigint(NULL) offset",
            "bigint(NULL) n_tokens",
            "array(int(NULL)) token_ids",
        )
        encoded = sorted_docs.mapInArrow(
            lambda batches: _encode_file(batches, encoder, end_id), template.schema
        )
        with using_settings(encoded.sparkSession, _SMALL_BATCH_CONF):
            encoded.write.options(**layout.writer_options()).parquet(self.tokens_path)

        file_stats = (
            self._rows()
            .groupBy("file_no")
            .agg(
                F.count("*").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
                F.max("n_tokens").alias("longest"),
            )
        )
        file_offsets = with_running_total(
            file_stats, ["file_no"], "n_tokens", "file_end"
        )
        manifest = file_offsets.withColumn(
            "file_start", F.col("file_end") - F.col("n_tokens")
        )
        manifest.hint("rebalance").write.parquet(self.manifest_path)
        return self

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(self.manifest_path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, any ``metadata``, ``n_tokens``, ``token_ids`` and ``start``, the
        document's global token offset. Id filters and column pruning are pushed down.
        """
        return self._placed(self._rows())

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the documents overlapping the token range ``[start, stop)``, trimmed to it."""
        overlapping_files = self.manifest().filter(
            f"file_start < {stop} AND file_end > {start}"
        )
        lower, upper = overlapping_files.agg(
            F.min(
                F.struct("file_no", F.expr(f"{start} - file_start - longest AS offset"))
            ),
            F.max(F.struct("file_no", F.expr(f"{stop} - file_start AS offset"))),
        ).first()
        if lower is None:
            return self.documents().limit(0)
        candidates = self._rows().filter(
            f"""(file_no > {lower.file_no} OR file_no = {lower.file_no} AND offset > {lower.offset})
            AND (file_no < {upper.file_no} OR file_no = {upper.file_no} AND offset < {upper.offset})"""
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        trimmed_cols = {"start": slice_start, "n_tokens": length, "token_ids": ids}
        return self._placed(candidates).filter(length > 0).withColumns(trimmed_cols)

    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(self.tokens_path)

    def _placed(self, df: DataFrame) -> DataFrame:
        file_starts = self.manifest().select("file_no", "file_start")
        joined = lookup_join(
            df, file_starts, ["file_no"], lookup_rows=file_starts.count()
        )
        joined = joined.withColumn("start", F.col("file_start") + F.col("offset"))
        return joined.drop("file_no", "file_start", "offset")


def _encode_file(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise one output file's rows, replacing text with token ids and file-relative offsets."""
    base_offset = 0
    for batch in batches:
        for chunk in iter_slices(batch, _ENCODED_BYTES):
            ids, bounds = encoder.encode(chunk["text"])
            lengths = np.diff(bounds) + 1
            offsets = lengths_to_offsets(lengths)
            token_ids = pa.ListArray.from_arrays(
                offsets, np.insert(ids, bounds[1:], end_id)
            )
            yield (
                chunk.drop_columns("text")
                .append_column("offset", pa.array(base_offset + offsets[:-1]))
                .append_column("n_tokens", pa.array(lengths))
                .append_column("token_ids", token_ids)
            )
            base_offset += offsets[-1]
            pa.default_memory_pool().release_unused()
