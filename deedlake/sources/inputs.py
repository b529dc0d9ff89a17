"""Readers for the input tables in a data folder, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from deedlake.errors import DeedlakeError
from deedlake.schemas import (
    MARKET_TABLE,
    MONEY,
    SOURCE_COLUMNS,
    ZONE_FIGURES,
    ZONE_TABLE,
    to_ddl,
)
from deedlake.sources.archives import archives_from_binary_files
from deedlake.sources.catalogs import catalogs_in
from deedlake.sources.files import list_folder_files, files_from_table
from deedlake.sources.storage import Folder

INPUT_SCHEMAS = {
    "mutations": {
        "line_id": "bigint",
        **dict.fromkeys(SOURCE_COLUMNS, "string"),
        "created_at": "timestamp_ntz",
    },
    "catalogs": {"dataset": "string", "payload": "string"},
    "archives": {"url": "string", "content": "binary"},
    "raw_files": {"file_path": "string", "content": "string"},
    "zone_snapshots": ZONE_TABLE.columns,
    "market_snapshots": MARKET_TABLE.columns,
    "zone_batches": {
        "record_id": "bigint",
        "run_id": "bigint",
        "produced_at": "timestamp_ntz",
        "code_postal": "string",
        "arrondissement": "int",
        "annee": "int",
        "mois": "int",
        **{
            name: "double" if dtype == MONEY else dtype
            for name, dtype in ZONE_FIGURES.items()
        },
    },
    "watchlists": {"market": "string", "code_postal": "string"},
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source lines, one per lot of a deed, with all source columns as strings."""
    return read_table(spark, data_dir, "mutations")


def find_input_folder(
    spark: SparkSession, data_dir: str, name: str, table: str
) -> Folder | None:
    """Return the folder ``name`` to read instead of ``table``, or None if it does not exist.

    Raises if both exist, since one of them would be ignored.
    """
    folder = Folder(spark, data_dir) / name
    if not folder.exists():
        return None
    if Folder(spark, table_path(data_dir, table)).exists():
        raise DeedlakeError(
            f"{data_dir} has both {name}/ and {table}.parquet; keep one of them."
        )
    return folder


def read_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read catalogs from the JSON files under ``catalogs/``, falling back to the table."""
    if folder := find_input_folder(spark, data_dir, "catalogs", "catalogs"):
        return catalogs_in(list_folder_files(folder))
    return read_table(spark, data_dir, "catalogs")


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded ZIP archives under ``archives/``, falling back to the table."""
    if folder := find_input_folder(spark, data_dir, "archives", "archives"):
        return archives_from_binary_files(
            spark.read.format("binaryFile").load(folder.path)
        )
    return read_table(spark, data_dir, "archives")


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw zone files under ``raw/``, falling back to the ``raw_files`` table."""
    if folder := find_input_folder(spark, data_dir, "raw", "raw_files"):
        return list_folder_files(folder)
    return files_from_table(read_table(spark, data_dir, "raw_files"))
