"""Case and accent folding of column names and street names."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalise_name(name: str) -> str:
    """Normalise a column name: ' Surface réelle bâti ' becomes surface_reelle_bati."""
    decomposed = unicodedata.normalize("NFD", name.strip().lower())
    accents = [
        char for char in decomposed if char > "~" and unicodedata.category(char) == "Mn"
    ]
    return decomposed.translate(str.maketrans(" ", "_", "".join(accents)))


def fold_streets(streets: pa.Array) -> pa.Array:
    """Normalise each distinct street name in a batch once. This is the Arrow kernel for ``street``."""
    encoded = streets.dictionary_encode()
    decomposed = pc.utf8_normalize(pc.utf8_lower(encoded.dictionary), "NFD")
    unaccented = pc.replace_substring_regex(decomposed, r"\p{Mn}+", "")
    trimmed = pc.utf8_trim(pc.replace_substring_regex(unaccented, " {2,}", " "), " ")
    return pc.if_else(pc.equal(trimmed, ""), None, trimmed).take(encoded.indices)


def street(text: str) -> Column:
    """Normalise a street name's case, accents and spacing, returning null if the result is empty.

    Spark has no Unicode decomposition, so this runs Arrow's vectorised kernels in a UDF.
    """
    return F.arrow_udf(fold_streets, StringType())(F.expr(f"make_valid_utf8({text})"))
