"""Decoding federated identity attributes stored as pickled dictionaries.

The identity source keeps each login's attributes as a pickled
``str -> str`` dictionary.  Unpickling untrusted bytes can run arbitrary
code, so the decoder refuses every global lookup: plain dictionaries of
strings need none, and anything that would import a class or call a
function fails to load and decodes to NULL.  Decoding happens once, at
ingestion, as an Arrow-batched Python UDF; everything downstream works on
the resulting ``map<string,string>`` column with built-in expressions.
"""

from __future__ import annotations

import io
import pickle
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _NoGlobalsUnpickler(pickle.Unpickler):
    """An unpickler that can build only plain containers and scalars."""

    def find_class(self, module, name):
        raise pickle.UnpicklingError(f"refusing to load global {module}.{name}")

    def persistent_load(self, pid):
        raise pickle.UnpicklingError("refusing persistent ids")


def decode_attribute_blob(blob: bytes | None) -> dict[str, str] | None:
    """The text-to-text mapping in ``blob``, or None when it is anything else."""
    if blob is None:
        return None
    try:
        value = _NoGlobalsUnpickler(io.BytesIO(bytes(blob)), encoding="utf-8").load()
    except Exception:
        return None
    if not isinstance(value, dict):
        return None
    if not all(isinstance(k, str) and isinstance(v, str) for k, v in value.items()):
        return None
    try:
        "".join(x for pair in value.items() for x in pair).encode()
    except UnicodeEncodeError:  # half of a surrogate pair is not text
        return None
    return value


# Ship this module's code with the UDF itself, so executors need not have
# the package installed to run the decoder.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_decode_udf = F.udf(decode_attribute_blob, T.MapType(T.StringType(), T.StringType()), useArrow=True)


def attributes(blob: Column) -> Column:
    """Column expression decoding a pickled attribute blob to ``map<string,string>``."""
    return _decode_udf(blob)


def decode_identities(identities: DataFrame) -> DataFrame:
    """Identity rows with their attributes decoded: ``id, user_id, attributes``."""
    return identities.select("id", "user_id", attributes(F.col("shibboleth_attributes")).alias("attributes"))
