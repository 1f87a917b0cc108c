"""Column builders that read typed fields out of a parsed JSON payload.

Raw feeds send one JSON document per row, and the same field may arrive under
several alternative keys (English or Portuguese, flat or nested).  Each builder
here takes the name of the parsed payload column (a ``VariantType`` produced
by ``try_parse_json``) and an ordered list of keys, and returns a plain Spark
``Column``.  Everything stays inside the JVM: no row crosses into Python.

Fallback rules, by field kind:

* text      -- the first key whose value is not JSON null, rendered as text;
* number    -- the first key that is *present* decides, even when its value is
               JSON null or junk; its text with every comma turned into a dot
               must be a decimal, else the field is NULL;
* date      -- the first key whose text is ``yyyy-MM-dd`` (optionally followed
               by a ``T`` or space time part), ``MM/dd/yyyy`` or
               ``dd-MMM-yyyy`` with an English month abbreviation;
* timestamp -- the first non-null of the listed keys, which must read
               ``yyyy-MM-dd`` + space or ``T`` + ``HH:mm:ss[.fraction]``;
* flag      -- true/false/1/0/on/off/yes/no in any case, anything else
               (missing included) reads as true.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL = "decimal(38,10)"

# Accepted date layouts, as regular expressions guarding a strict parse.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?\z"
_US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_MON_DATE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"

# Words a flag may take; anything else means true.
TRUE_WORDS = ("true", "1", "on", "yes")
FALSE_WORDS = ("false", "0", "off", "no")

# The builders below write Spark SQL text and turn it into one Column with
# ``F.expr``: a field with a dozen alternative keys is then a single call into
# the JVM rather than hundreds, which keeps planning fast.  ``doc`` is the
# name of the parsed-payload column, or the keys read out of it.


def json_path(key: str) -> str:
    """Turn ``a.b.c`` into the variant path ``$.a.b.c``."""
    return "$." + key


def _sql_list(words: Sequence[str]) -> str:
    return ", ".join(f"'{w}'" for w in words)


@dataclass(frozen=True)
class ReadKeys:
    """Top-level keys of ``doc`` that one pass over it put into the struct ``column``.

    Looking up a key compares it with the names in the document, so a lookup for each of
    dozens of alternative keys costs far more than one pass.  Those in ``values`` stay
    variants, which tell a JSON null from a missing key; the others are texts.  Nested
    keys are looked up in the document.
    """

    doc: str
    column: str
    texts: frozenset[str]
    values: frozenset[str]

    def read(self) -> Column:
        kinds = {**dict.fromkeys(sorted(self.texts), "string"), **dict.fromkeys(sorted(self.values), "variant")}
        schema = ", ".join(f"`{key}`: {kind}" for key, kind in kinds.items())
        return F.expr(f"try_variant_get({self.doc}, '$', 'struct<{schema}>')").alias(self.column)


def _value(doc: str | ReadKeys, key: str) -> str:
    if isinstance(doc, ReadKeys):
        return f"{doc.column}.`{key}`" if key in doc.values else _value(doc.doc, key)
    return f"try_variant_get({doc}, '{json_path(key)}', 'variant')"


def _text(doc: str | ReadKeys, key: str) -> str:
    if isinstance(doc, ReadKeys):
        if key in doc.values:
            return f"try_variant_get({_value(doc, key)}, '$', 'string')"
        return f"{doc.column}.`{key}`" if key in doc.texts else _text(doc.doc, key)
    return f"try_variant_get({doc}, '{json_path(key)}', 'string')"


def _present(doc: str, key: str) -> str:
    return f"(try_variant_get({doc}, '{json_path(key)}', 'variant') IS NOT NULL)"


def _json_null(doc: str, key: str) -> str:
    return f"coalesce(is_variant_null(try_variant_get({doc}, '{json_path(key)}', 'variant')), false)"


def _first_text(doc: str | ReadKeys, keys: Sequence[str]) -> str:
    parts = [_text(doc, k) for k in keys]
    return parts[0] if len(parts) == 1 else "coalesce(" + ", ".join(parts) + ")"


def _decimal(text: str, dtype: str) -> str:
    return f"try_cast(replace({text}, ',', '.') AS {dtype})"


def _date(text: str) -> str:
    return (
        f"CASE WHEN {text} RLIKE r'{_ISO_DATE}' THEN try_to_date(substring({text}, 1, 10), 'yyyy-MM-dd') "
        f"WHEN {text} RLIKE r'{_US_DATE}' THEN try_to_date({text}, 'MM/dd/yyyy') "
        f"WHEN {text} RLIKE r'{_MON_DATE}' THEN try_to_date({text}, 'dd-MMM-yyyy') END"
    )


def _timestamp(text: str) -> str:
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP}' THEN try_cast({text} AS timestamp_ntz) END"


def value_text(doc: str, key: str) -> Column:
    """Text of one key; NULL when the key is missing or JSON null."""
    return F.expr(_text(doc, key))


def is_present(doc: str, key: str) -> Column:
    """True when the key exists in the document, even with a JSON null value."""
    return F.expr(_present(doc, key))


def is_json_null(doc: str, key: str) -> Column:
    """True when the key exists and holds JSON null."""
    return F.expr(_json_null(doc, key))


def first_text(doc: str | ReadKeys, keys: Sequence[str]) -> Column:
    """First key whose value is not JSON null, as text."""
    return F.expr(_first_text(doc, keys))


def locale_decimal(text: Column, dtype: str = DECIMAL) -> Column:
    """Parse text as a decimal after turning every comma into a dot; NULL if it fails."""
    return F.replace(text, F.lit(","), F.lit(".")).try_cast(dtype)


def first_present_number(doc: str | ReadKeys, keys: Sequence[str], dtype: str = DECIMAL) -> Column:
    """The first *present* key decides the number, even when it holds null or junk."""
    # A JSON null is a value here, so coalesce stops at it.
    present = ", ".join(_value(doc, k) for k in keys)
    return F.expr(_decimal(f"try_variant_get(coalesce({present}), '$', 'string')", dtype))


def first_parsed_number(doc: str, keys: Sequence[str], dtype: str = DECIMAL) -> Column:
    """The first key whose value parses as a number (used by split factors)."""
    parts = [_decimal(_text(doc, k), dtype) for k in keys]
    return F.expr("coalesce(" + ", ".join(parts) + ")")


def first_date(doc: str | ReadKeys, keys: Sequence[str]) -> Column:
    """First key whose text parses as a date in an accepted layout."""
    parts = [_date(_text(doc, k)) for k in keys]
    return F.expr(parts[0] if len(parts) == 1 else "coalesce(" + ", ".join(parts) + ")")


def parse_timestamp_text(text: Column) -> Column:
    """``yyyy-MM-dd`` + space or ``T`` + ``HH:mm:ss[.fraction]`` as timestamp_ntz, else NULL."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def first_timestamp(doc: str | ReadKeys, keys: Sequence[str]) -> Column:
    """The first non-null key decides; an unparseable value gives NULL."""
    return F.expr(_timestamp(_first_text(doc, keys)))


def flag_default_true(doc: str | ReadKeys, keys: Sequence[str]) -> Column:
    """Parse a flag; missing or unrecognised values mean true."""
    text = _first_text(doc, keys)
    return F.expr(f"NOT coalesce(lower({text}) IN ({_sql_list(FALSE_WORDS)}), false)")


def flag_text_is_recognised(text: Column) -> Column:
    return F.lower(text).isin(*(TRUE_WORDS + FALSE_WORDS))


def project_once(df: DataFrame, keep: Sequence[str], columns: Sequence[Column]) -> DataFrame:
    """Select ``keep`` and ``columns``, evaluating each column exactly once per row.

    Catalyst pushes a filter below the projection that defines its columns by
    substituting their expressions, so a filter on a parsed field would parse
    the payload again.  Producing the columns through a generator (``inline``
    of a one-element array) keeps every later filter above them: the parse
    and the field extraction run once per row.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))
