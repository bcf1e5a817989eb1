"""Strict, typed reads from JSON event documents.

A document is parsed once into a VARIANT and every field is read from that
binary form. Reads are strict in the sense the bronze tables need: a missing
path or JSON null gives NULL, while a value that is present but cannot be
read as the wanted type is reported, so the row can be quarantined instead of
silently loading a NULL.

All paths are read in one generator step (``PathReader.generate``). Filters
on the extracted values cannot be pushed below a generator, so the optimizer
never copies the JSON parse into each filter conjunct: every row is parsed
exactly once however many fields a job reads or tests.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO date-time with 'T' or a space between date and time, optional fraction,
# no zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

CHECKED_KINDS = ("bigint", "double", "timestamp")

# What a number's text must look like.
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# Whole numbers as they are usually written, which need no decimal arithmetic.
PLAIN_DIGITS = r"^-?[0-9]{1,18}\z"


def whole_number(text: Column) -> Column:
    """The BIGINT that a number's text stands for, however it is written (``2``, ``2.0``, ``1e3``), else NULL."""
    number = F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("decimal(38,18)"))
    return F.when(text.rlike(PLAIN_DIGITS), text.try_cast("bigint")) \
            .otherwise(F.when(number == F.floor(number), number.try_cast("bigint")))


@dataclass(frozen=True)
class Field:
    """One column read from a document path.

    ``kind`` is ``string``, ``bigint``, ``double``, ``boolean`` or
    ``timestamp``. Numbers and timestamps are checked: present but unreadable
    values make the row bad. Booleans that do not read are NULL.
    """

    name: str
    path: str
    kind: str = "string"

    @property
    def checked(self) -> bool:
        return self.kind in CHECKED_KINDS


def parse_whole(text: Column) -> Column:
    """VARIANT of ``text`` when all of it is one JSON value, else NULL.

    The parser ignores what follows a value, so the text is read as the first
    element of an array that must go on with the text's own hash. No text can
    hold that hash, so none can close the array or add elements unnoticed.
    """
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.get(F.transform(F.array(wrapped), lambda doc: F.when(
        F.try_variant_get(doc, "$[1]", "bigint") == mark, F.try_variant_get(doc, "$[0]", "variant"))), F.lit(0))


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is a JSON object and nothing else, else NULL."""
    return F.when(text.rlike(r"^\s*\{"), parse_whole(text))


def text_at(doc: Column, path: str) -> Column:
    """The value at ``path`` as text; NULL when missing or JSON null."""
    return F.try_variant_get(doc, path, "string")


def timestamp_from_text(text: Column) -> Column:
    """Parse ISO date-time text to TIMESTAMP_NTZ; NULL when it does not parse."""
    return F.when(
        text.rlike(ISO_DATETIME),
        F.regexp_replace(text, " ", "T").try_cast("timestamp_ntz"),
    )


def _struct_type(tree: dict) -> str:
    """The type that reads a tree of keys, every leaf as text."""
    return "struct<" + ",".join(f"`{key}`:{_struct_type(below) if below else 'string'}" for key, below in tree.items()) + ">"


class PathReader:
    """Reads a fixed set of fields from a VARIANT column in one step.

    ``generate`` returns the input's ``keep`` columns, all paths as text in
    one struct, for which the document is walked through once, and one typed
    column per field that is not text. ``value``, ``text`` and ``unreadable``
    then give column expressions over that output. Paths are keys joined by
    dots, and none leads through another.
    """

    def __init__(self, fields: Iterable[Field]):
        self.fields = list(fields)
        self._tree: dict = {}
        for f in self.fields:
            below = self._tree
            for key in f.path.removeprefix("$.").split("."):
                below = below.setdefault(key, {})
        self._typed = list(dict.fromkeys((f.path, f.kind) for f in self.fields if f.kind != "string"))

    def generate(self, df: DataFrame, doc: str, keep: Iterable[str | Column] = ()) -> DataFrame:
        d = F.col(doc)
        parts: list[Column] = [F.col(k) if isinstance(k, str) else k for k in keep]
        parts.append(F.try_variant_get(d, "$", _struct_type(self._tree)).alias("_read"))
        parts += [F.try_variant_get(d, path, kind).alias(self._name(path, kind))
                  for path, kind in self._typed if kind == "boolean"]
        return df.select(F.inline(F.array(F.struct(*parts)))).withColumns(
            {self._name(path, kind): self._convert(self.text(path), kind) for path, kind in self._typed if kind != "boolean"})

    def _name(self, path: str, kind: str) -> str:
        return f"_{kind}{self._typed.index((path, kind))}"

    def _convert(self, text: Column, kind: str) -> Column:
        if kind == "timestamp":
            return timestamp_from_text(text)
        return whole_number(text) if kind == "bigint" else F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))

    def text(self, path: str) -> Column:
        return F.col("_read" + "".join(f".`{key}`" for key in path.removeprefix("$.").split(".")))

    def value(self, field: Field) -> Column:
        return self.text(field.path) if field.kind == "string" else F.col(self._name(field.path, field.kind))

    def unreadable(self, field: Field) -> Column:
        return self.text(field.path).isNotNull() & self.value(field).isNull()

    def any_unreadable(self, fields: Iterable[Field]) -> Column:
        out: Column = F.lit(False)
        for f in fields:
            if f.checked:
                out = out | self.unreadable(f)
        return out
