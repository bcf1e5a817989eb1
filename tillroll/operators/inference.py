"""Batch inference over files with caller-supplied models.

The caller passes a *factory*: a picklable, argument-free callable that
builds the model. Each Python worker calls it once and keeps the model for
every later batch (workers are reused between tasks), so a large model is
loaded once per worker, not once per row or per task. Files reach the model
in Arrow batches through ``mapInPandas``; a file that makes the model fail
gets its message in an ``error`` column and does not fail the job. Cheap
checks (empty files) run in Spark before any Python is involved.

A model object offers the methods the operator needs:

- ``complete(prompt, content, path) -> str``
- ``answer(question, content, path) -> str``
- ``judge(statement, content, path) -> bool``
- ``read_document(content, path) -> str`` (JSON text)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillroll.session import ship_package

ModelFactory = Callable[[], Any]

_MODELS: dict[Any, Any] = {}


def worker_model(factory: ModelFactory) -> Any:
    """The model built by ``factory`` in this Python process (built once)."""
    key = getattr(factory, "cache_key", None) or factory
    model = _MODELS.get(key)
    if model is None:
        model = factory()
        _MODELS[key] = model
    return model


def _non_empty(files: DataFrame) -> DataFrame:
    return files.where(F.length("content") > 0)


def _per_row(batches: Iterator[pd.DataFrame], factory: ModelFactory,
             call: Callable[[Any, bytes, str], dict]) -> Iterator[pd.DataFrame]:
    model = worker_model(factory)
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                row = call(model, bytes(content), path)
                row["error"] = None
            except Exception as exc:  # one bad file fails only its own row
                row = {"error": f"{type(exc).__name__}: {exc}"}
            row["path"] = path
            out.append(row)
        yield pd.DataFrame(out)


def model_complete(files: DataFrame, template: str, factory: ModelFactory) -> DataFrame:
    """One text answer per file to ``template`` (its ``{0}`` is the file's
    relative path); empty files get an error without a model call."""
    ship_package(files.sparkSession)

    def run(batches):
        for pdf in batches:
            names = dict(zip(pdf["path"], pdf["relative_path"]))

            def call(model, content, path):
                prompt = template.format(names.get(path) or path)
                return {"answer": model.complete(prompt, content, path)}
            for out in _per_row(iter([pdf[["path", "content"]]]), factory, call):
                yield out.reindex(columns=["path", "answer", "error"])

    answered = _non_empty(files).select("path", "relative_path", "content").mapInPandas(
        run, "path string, answer string, error string")
    empty = files.where(F.length("content") == 0).select(
        "path", F.lit(None).cast("string").alias("answer"), F.lit("empty file").alias("error"))
    return answered.unionByName(empty)


def model_extract(files: DataFrame, questions: dict[str, str], factory: ModelFactory) -> DataFrame:
    """One column per named question with the model's answer for each file."""
    ship_package(files.sparkSession)
    names = list(questions)

    def run(batches):
        def call(model, content, path):
            return {name: model.answer(questions[name], content, path) for name in names}
        for pdf in _per_row(batches, factory, call):
            yield pdf.reindex(columns=["path", *names, "error"])

    schema = ", ".join(["path string", *[f"`{n}` string" for n in names], "error string"])
    return _non_empty(files).select("path", "content").mapInPandas(run, schema)


def model_judge(files: DataFrame, statement: str, factory: ModelFactory) -> DataFrame:
    """The non-empty files with ``holds``, the model's judgement of ``statement``,
    and ``error``, the reason where the model failed on a file."""
    ship_package(files.sparkSession)

    @pandas_udf("holds boolean, error string")
    def judged(content: pd.Series, path: pd.Series) -> pd.DataFrame:
        model = worker_model(factory)
        out = []
        for c, p in zip(content, path):
            try:
                out.append((bool(model.judge(statement, bytes(c), p)), None))
            except Exception as error:  # the file is returned with the error
                out.append((None, f"{type(error).__name__}: {error}"))
        return pd.DataFrame(out, columns=["holds", "error"]).astype({"holds": object, "error": object})

    return _non_empty(files).withColumn("_judged", judged(F.col("content"), F.col("path"))) \
        .select("*", "_judged.holds", "_judged.error").drop("_judged", "content")


def model_filter(files: DataFrame, statement: str, factory: ModelFactory) -> DataFrame:
    """The non-empty files for which the model judges ``statement`` true.

    Files that the model fails on are not among them; ``model_judge`` returns
    those with their errors.
    """
    return model_judge(files, statement, factory).where("holds").drop("holds", "error")


def document_fields(files: DataFrame, factory: ModelFactory, fields: list[str]) -> DataFrame:
    """Applies a document model to each file and projects ``fields`` of its
    JSON result (NULL when absent); unparsable results set ``error``."""
    ship_package(files.sparkSession)

    def run(batches):
        def call(model, content, path):
            return {"result": model.read_document(content, path)}
        for pdf in _per_row(batches, factory, call):
            yield pdf.reindex(columns=["path", "result", "error"])

    raw = _non_empty(files).select("path", "content").mapInPandas(
        run, "path string, result string, error string")
    doc = F.try_parse_json(F.col("result"))
    error = F.coalesce(F.col("error"), F.when(F.col("result").isNotNull() & doc.isNull(),
                                              F.lit("result is not JSON")))
    return raw.select("path", *[F.try_variant_get(doc, f"$.{name}", "string").alias(name) for name in fields],
                      error.alias("error"))
