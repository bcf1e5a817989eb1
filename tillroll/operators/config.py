"""Generation configuration: typed parameters, a readable listing, edits and
validation of the six configuration tables.

Configuration tables are small and of fixed size; they are still handled as
DataFrames so the same code runs wherever the tables live.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tillroll.functions.payload import parse_whole
from tillroll.functions.times import ntz

# Key column and required (never NULL) columns of each configuration table.
CONFIG_SPECS = {
    "customer_segments": ("segment_name", ["weight", "avg_order_value", "purchase_frequency"]),
    "product_categories": ("category_name", ["seasonal_peak_months", "margin_rate", "return_rate"]),
    "marketing_channels": ("channel_name", ["cost_per_acquisition", "conversion_rate", "engagement_rate"]),
    "warehouses": ("warehouse_id", ["location_name", "capacity"]),
    "generation_parameters": ("parameter_name", ["parameter_value", "parameter_type"]),
    "customer_lifecycle": ("customer_type", ["min_customer_id_epoch", "max_customer_id_epoch",
                                             "customer_count"]),
}

DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
TRUE_WORDS = ("true", "1", "yes")


def strip_quotes(text: Column) -> Column:
    """``text`` without one pair of surrounding double quotes, if it has them."""
    return F.regexp_replace(text, r'^"(.*)"$', "$1")


def _numbers_quoted(array: Column) -> Column:
    """The JSON text of a flat array with its numbers in quotes, so that reading
    them as text keeps their spelling; nested values are left as they are."""
    outside_strings = r'\G((?:[^"\d-]|"(?:[^"\\]|\\.)*+")*+)(-?\d[\d.eE+-]*)'
    nested = r'(?s)^\s*\[(?:[^"\[{]|"(?:[^"\\]|\\.)*+")*+[\[{]'
    return F.when(array.rlike(nested), array).otherwise(F.regexp_replace(array, outside_strings, '$1"$2"'))


def peak_months(text: Column) -> Column:
    """The months of a JSON array of whole numbers from 1 to 12; NULL for any other text."""
    doc = parse_whole(text)
    months = F.try_variant_get(doc, "$", "array<bigint>")
    whole = F.schema_of_variant(doc).isin("ARRAY<BIGINT>", "ARRAY<VOID>")
    return F.when(whole & F.forall(months, lambda m: m.between(1, 12)), months)


def typed_parameters(params: DataFrame) -> DataFrame:
    """Each parameter's JSON text decoded into a column chosen by its tag.

    NUMBER: a decimal number (quotes and surrounding spaces allowed);
    BOOLEAN: true for ``true``, ``1`` or ``yes`` in any case; ARRAY: the
    elements as text; OBJECT: compact JSON text in the original key order;
    any other tag: the text
    without surrounding quotes. Tags compare exactly.
    """
    tag, value = F.col("parameter_type"), F.col("parameter_value")
    bare = strip_quotes(value)
    doc = parse_whole(value)
    number = F.when(bare.rlike(DECIMAL_NUMBER), F.trim(bare).try_cast("double"))
    known = tag.isin("NUMBER", "BOOLEAN", "ARRAY", "OBJECT")
    return params.select(
        "parameter_name", "parameter_type",
        F.when(tag == "NUMBER", number).alias("number_value"),
        F.when(tag == "BOOLEAN", F.lower(bare).isin(*TRUE_WORDS)).alias("boolean_value"),
        F.when(tag == "ARRAY", F.when(F.schema_of_variant(doc).startswith("ARRAY"),
                                      F.from_json(_numbers_quoted(value), "array<string>"))).alias("array_value"),
        F.when(tag == "OBJECT", F.when(F.schema_of_variant(doc).startswith("OBJECT"),
                                       F.get_json_object(value, "$"))).alias("object_value"),
        F.when(~known | tag.isNull(), bare).alias("string_value"))


# Section labels of the configuration listing, per table: header text and the
# label of its entry rows, with the entry's JSON fields (output name, column).
REPORT_SECTIONS = {
    "customer_segments": ("Customer Segments", "SEGMENT",
                          [("weight", "weight"), ("avg_order_value", "avg_order_value"),
                           ("purchase_frequency", "purchase_frequency")]),
    "product_categories": ("Product Categories", "CATEGORY",
                           [("seasonal_peaks", "seasonal_peak_months"), ("margin_rate", "margin_rate"),
                            ("return_rate", "return_rate")]),
    "generation_parameters": ("Generation Parameters", "PARAMETER",
                              [("type", "parameter_type"), ("value", "parameter_value")]),
    "marketing_channels": ("Marketing Channels", "CHANNEL",
                           [("cost_per_acquisition", "cost_per_acquisition"),
                            ("conversion_rate", "conversion_rate"), ("engagement_rate", "engagement_rate")]),
    "warehouses": ("Warehouses", "WAREHOUSE", [("location", "location_name"), ("capacity", "capacity")]),
    "customer_lifecycle": ("Customer Lifecycle", "LIFECYCLE",
                           [("min_epoch", "min_customer_id_epoch"), ("max_epoch", "max_customer_id_epoch"),
                            ("customer_count", "customer_count"), ("is_active", "is_active"),
                            ("churn_probability", "churn_probability")]),
}


def config_report(config: dict[str, DataFrame]) -> DataFrame:
    """Every configuration row as (section, name, JSON value, description),
    plus one header row per table; sorted by section and name."""
    parts: list[DataFrame] = []
    for table, (header, label, fields) in REPORT_SECTIONS.items():
        df = config[table]
        key = CONFIG_SPECS[table][0]
        members = []
        for out, col in fields:
            c = F.col(col)
            if table == "generation_parameters" and col == "parameter_value":
                c = F.try_parse_json(c)
            members.append(c.alias(out))
        entries = df.select(F.lit(label).alias("section"), F.col(key).alias("name"),
                            F.to_json(F.struct(*members), {"ignoreNullFields": "false"}).alias("value"), "description")
        head = df.sparkSession.range(1).select(F.lit(header).alias("section"), F.lit("").alias("name"),
                                  F.lit(None).cast("string").alias("value"), F.lit("").alias("description"))
        parts += [entries, head]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("section", "name")


def update_rows(df: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """``df`` with ``assignments`` applied on the rows matching ``where``;
    other rows and columns are unchanged. Write it as a new table version."""
    match = F.coalesce(where, F.lit(False))
    return df.withColumns({name: F.when(match, value.cast(df.schema[name].dataType)).otherwise(F.col(name))
                           for name, value in assignments.items()})


def update_segment_value(segments: DataFrame, segment: str, avg_order_value: float,
                         now: datetime) -> DataFrame:
    """Set one segment's configured order value (and its ``updated_at``)."""
    return update_rows(segments, F.col("segment_name") == segment,
                       {"avg_order_value": F.lit(avg_order_value),
                        "updated_at": ntz(now)})


def _format_problem(table: str) -> Column | None:
    if table == "product_categories":
        return F.when(peak_months(F.col("seasonal_peak_months")).isNull(), F.lit("seasonal_peak_months"))
    if table == "generation_parameters":
        return F.when(parse_whole(F.col("parameter_value")).isNull(), F.lit("parameter_value"))
    return None


def check_config_table(df: DataFrame, table: str) -> DataFrame:
    """``df`` with a ``reason`` column: NULL for rows that load, else the
    problem (NULL key, NULL required column, bad format, or repeated key).

    Among the valid rows of a repeated key exactly one loads (the one with
    the smallest JSON rendering, so the choice is deterministic).
    """
    key, required = CONFIG_SPECS[table]
    reason = F.when(F.col(key).isNull(), F.lit(key))
    for col in required:
        reason = reason.when(F.col(col).isNull(), F.lit(col))
    fmt = _format_problem(table)
    if fmt is not None:
        reason = F.coalesce(reason, fmt)
    checked = df.withColumn("reason", reason)
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.col("reason").isNotNull(),
                                    F.to_json(F.struct(*[F.col(c) for c in df.columns]))))
    return checked.withColumn("reason", F.when(F.col("reason").isNull() & (rank > 1), F.lit("duplicate_key"))
                              .otherwise(F.col("reason")))


def validate_config_tables(config: dict[str, DataFrame]) -> DataFrame:
    """Loaded and rejected row counts per configuration table."""
    parts = []
    for table in CONFIG_SPECS:
        checked = check_config_table(config[table], table)
        parts.append(checked.agg(F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
                                 F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"))
                     .select(F.lit(table).alias("table_name"), "rows_loaded", "rows_rejected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
