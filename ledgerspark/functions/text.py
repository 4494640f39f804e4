"""Holder-name text.

Names are compared exactly everywhere else: case, surrounding spaces and the
Unicode form (a composed "é" against "e" plus a combining accent) all make
two names differ. ``name_key`` gives the form under which such spellings of
one name coincide, for finding them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC").str.strip().str.lower()


def name_key(name: Column | str) -> Column:
    """A name in Unicode NFC form, without surrounding white space, lower-cased.

    Spark has no built-in Unicode normalisation, so this runs as an
    Arrow-batched pandas function; apply it to distinct names, not to every
    row of a large table.
    """
    return _name_key(F.col(name) if isinstance(name, str) else name)


@pandas_udf(StringType())
def _caseless(texts: pd.Series) -> pd.Series:
    return texts.str.strip(" ").str.normalize("NFD").str.casefold().str.normalize("NFC")


def caseless(text: Column | str) -> Column:
    """A text without surrounding spaces, case and Unicode form, for telling whether two mean the same.

    Unlike ``name_key``, which is meant to be shown, this also joins letters whose upper case is
    written with others ("ß" and "SS").
    """
    return _caseless(F.col(text) if isinstance(text, str) else text)
