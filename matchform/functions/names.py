"""Name normalization for matching differently formatted names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr


def normalized_name_key(name: str) -> Column:
    """Normalize the case, spacing and Unicode form of a non-null name, preserving accents and punctuation.

    Spark has no Unicode normalization, so this uses a Python UDF: apply it to distinct names, not to every row.
    """

    @arrow_udf("string")
    def to_nfc_lowercase(names: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", text).lower() for text in names.to_pylist()],
            pa.string(),
        )

    return to_nfc_lowercase(expr(f"trim(regexp_replace({name}, ' +', ' '))"))
