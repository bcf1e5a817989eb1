"""Raw envelope to typed bronze tables.

A raw row is routed by its payload's own ``event_type``: ``customer_profile``
documents become ``stg_customers`` rows, ``purchase`` documents become
``stg_purchases`` rows, other types are not loaded. Rows the bronze tables
cannot load are quarantined with one reason, so that a raw row of type
``purchase`` or ``customer_profile`` lands in exactly one of bronze and
quarantine.

``route_events`` does all three in one pass over the raw table: the JSON text
is parsed once, and one write partitioned by route produces every table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.payload import Field, PathReader, parse_object
from tillroll.functions.times import ntz

CUSTOMERS = "stg_customers"
PURCHASES = "stg_purchases"
QUARANTINE = "quarantine"

PROFILE_TYPE = "customer_profile"
PURCHASE_TYPE = "purchase"

# Columns of stg_customers and the payload path each is read from.
CUSTOMER_FIELDS = [
    Field("event_id", "$.event_id"),
    Field("customer_id", "$.customer_id"),
    Field("last_profile_update", "$.timestamp", "timestamp"),
    Field("customer_segment", "$.data.customer_segment"),
    Field("age", "$.data.age", "bigint"),
    Field("annual_income", "$.data.income", "bigint"),
    Field("state", "$.data.location.state"),
    Field("city", "$.data.location.city"),
    Field("zip_code", "$.data.location.zip_code"),
    Field("days_since_last_purchase", "$.data.behavioral_metrics.days_since_last_purchase", "bigint"),
    Field("total_orders", "$.data.behavioral_metrics.total_orders", "bigint"),
    Field("avg_order_value", "$.data.behavioral_metrics.avg_order_value", "double"),
    Field("churn_probability", "$.data.behavioral_metrics.churn_probability", "double"),
    Field("lifetime_value", "$.data.behavioral_metrics.lifetime_value", "double"),
    Field("primary_category", "$.data.preferences.primary_category"),
    Field("communication_channel", "$.data.preferences.communication_channel"),
    Field("price_sensitivity", "$.data.preferences.price_sensitivity", "double"),
]

# Columns of stg_purchases and the payload path each is read from.
# Subcategory and line total are read although producers never send them.
PURCHASE_FIELDS = [
    Field("event_id", "$.event_id"),
    Field("customer_id", "$.customer_id"),
    Field("order_id", "$.data.order_id"),
    Field("purchase_timestamp", "$.timestamp", "timestamp"),
    Field("product_id", "$.data.product_details.product_id"),
    Field("product_category", "$.data.product_details.category"),
    Field("product_subcategory", "$.data.product_details.subcategory"),
    Field("brand", "$.data.product_details.brand"),
    Field("unit_price", "$.data.product_details.unit_price", "double"),
    Field("quantity", "$.data.product_details.quantity", "bigint"),
    Field("line_total", "$.data.product_details.total_amount", "double"),
    Field("subtotal", "$.data.pricing.subtotal", "double"),
    Field("discount_amount", "$.data.pricing.discount_amount", "double"),
    Field("tax_amount", "$.data.pricing.tax_amount", "double"),
    Field("shipping_cost", "$.data.pricing.shipping_cost", "double"),
    Field("final_total", "$.data.pricing.final_total", "double"),
    Field("sales_channel", "$.data.channel.platform"),
    Field("device_type", "$.data.channel.device_type"),
    Field("payment_method", "$.data.channel.payment_method"),
    Field("warehouse_id", "$.data.fulfillment.warehouse_id"),
    Field("shipping_method", "$.data.fulfillment.shipping_method"),
    Field("estimated_delivery_date", "$.data.fulfillment.estimated_delivery", "timestamp"),
    Field("customer_segment", "$.data.ml_features.customer_segment"),
    Field("is_repeat_customer", "$.data.ml_features.is_repeat_customer", "boolean"),
    Field("cart_abandonment_risk", "$.data.ml_features.cart_abandonment_risk", "double"),
    Field("return_probability", "$.data.ml_features.return_probability", "double"),
    Field("upsell_potential", "$.data.ml_features.upsell_potential", "double"),
]

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_FIELDS] + ["created_at", "updated_at"]
PURCHASE_COLUMNS = [f.name for f in PURCHASE_FIELDS] + ["created_at", "updated_at"]
QUARANTINE_COLUMNS = ["event_id", "event_type", "created_at", "reason"]

_DOC = "_doc"
_TYPE = Field("_doc_type", "$.event_type")
_EVENT_ID = Field("_doc_event_id", "$.event_id")
_CUSTOMER_ID = Field("_doc_customer_id", "$.customer_id")
_ORDER_ID = Field("_doc_order_id", "$.data.order_id")
_ENVELOPE = ["event_id", "event_type", "created_at", "raw_data"]

CUSTOMER_READER = PathReader(CUSTOMER_FIELDS + [_TYPE])
PURCHASE_READER = PathReader(PURCHASE_FIELDS + [_TYPE])
ALL_READER = PathReader(CUSTOMER_FIELDS + PURCHASE_FIELDS + [_TYPE])


def _shred(raw: DataFrame, reader: PathReader, keep: list[str]) -> DataFrame:
    """Parse each payload once and read all of ``reader``'s paths from it."""
    parsed = raw.select(*keep, parse_object(F.col("raw_data")).alias(_DOC))
    return reader.generate(parsed, _DOC, keep=[*keep, F.col(_DOC).isNull().alias("_unparsed")])


def _may_be(raw: DataFrame, doc_type: str) -> DataFrame:
    """The rows whose payload can be of ``doc_type``, found without parsing: it holds the name in quotes or has escapes."""
    return raw.where(F.col("raw_data").contains(f'"{doc_type}"') | F.col("raw_data").contains("\\"))


def _customer_loadable(r: PathReader) -> Column:
    return r.text(_CUSTOMER_ID.path).isNotNull() & ~r.any_unreadable(CUSTOMER_FIELDS)


def _purchase_loadable(r: PathReader) -> Column:
    return (r.text(_EVENT_ID.path).isNotNull()
            & r.text(_CUSTOMER_ID.path).isNotNull()
            & r.text(_ORDER_ID.path).isNotNull()
            & ~r.any_unreadable(PURCHASE_FIELDS))


def _stamped(r: PathReader, fields: list[Field], now: datetime) -> list[Column]:
    stamp = ntz(now)
    return ([r.value(f).alias(f.name) for f in fields]
            + [stamp.alias("created_at"), stamp.alias("updated_at")])


def bronze_customers(raw: DataFrame, now: datetime) -> DataFrame:
    """One typed row per loadable ``customer_profile`` document."""
    r = CUSTOMER_READER
    rows = _shred(_may_be(raw, PROFILE_TYPE), r, [])
    return (rows.where((r.text(_TYPE.path) == PROFILE_TYPE) & _customer_loadable(r))
                .select(*_stamped(r, CUSTOMER_FIELDS, now)))


def bronze_purchases(raw: DataFrame, now: datetime) -> DataFrame:
    """One typed row per loadable ``purchase`` document."""
    r = PURCHASE_READER
    rows = _shred(_may_be(raw, PURCHASE_TYPE), r, [])
    return (rows.where((r.text(_TYPE.path) == PURCHASE_TYPE) & _purchase_loadable(r))
                .select(*_stamped(r, PURCHASE_FIELDS, now)))


def purchase_documents(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Loadable ``purchase`` documents as delivered: ``raw_data``, ``created_at`` and the named bronze columns."""
    r = PURCHASE_READER
    rows = _shred(_may_be(raw, PURCHASE_TYPE), r, ["raw_data", "created_at"])
    return rows.where((r.text(_TYPE.path) == PURCHASE_TYPE) & _purchase_loadable(r)) \
        .select("raw_data", "created_at", *[r.value(f).alias(f.name) for f in PURCHASE_FIELDS if f.name in fields])


def _reason(r: PathReader) -> Column:
    env = F.col("event_type")
    routed = env.isin(PROFILE_TYPE, PURCHASE_TYPE)
    return (F.when(F.col("_unparsed"), F.lit("unparseable_json"))
             .when(~F.equal_null(r.text(_TYPE.path), env), F.lit("type_mismatch"))
             .when(routed & r.text(_CUSTOMER_ID.path).isNull(), F.lit("missing_customer_id"))
             .when((env == PROFILE_TYPE) & ~_customer_loadable(r), F.lit("bad_value"))
             .when((env == PURCHASE_TYPE) & ~_purchase_loadable(r), F.lit("bad_value")))


def quarantine_events(raw: DataFrame) -> DataFrame:
    """Raw rows the bronze tables cannot load, each with one reason.

    Reasons, in order: the payload is not a JSON object; the payload's type
    differs from the envelope's; a purchase or profile has no customer id; a
    field the bronze tables read holds an unreadable number or time, or a
    purchase lacks its event or order id.
    """
    r = ALL_READER
    rows = _shred(raw, r, _ENVELOPE).withColumn("reason", _reason(r))
    return rows.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _bronze_route(r: PathReader) -> Column:
    doc_type = r.text(_TYPE.path)
    return (F.when((doc_type == PROFILE_TYPE) & _customer_loadable(r), F.lit(CUSTOMERS))
             .when((doc_type == PURCHASE_TYPE) & _purchase_loadable(r), F.lit(PURCHASES)))


def classify_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw row: the bronze table it loads into (NULL for none),
    its quarantine reason (NULL for none) and the payload's customer id;
    ``keep`` names further columns to carry along."""
    r = ALL_READER
    rows = _shred(raw, r, ["event_id", "event_type", "created_at", *keep])
    return rows.select("event_id", "event_type", "created_at", *keep,
                       _bronze_route(r).alias("bronze_route"), _reason(r).alias("reason"),
                       r.text(_CUSTOMER_ID.path).alias("customer_id"))


def route_events(raw: DataFrame, now: datetime, mark: bool = False) -> DataFrame:
    """Every bronze and quarantine row of ``raw`` from a single pass.

    The result has a ``route`` column (``stg_customers``, ``stg_purchases`` or
    ``quarantine``) and the union of the three tables' columns; quarantine
    rows keep the original ``raw_data`` for repair and replay. A document
    whose own type is a bronze type but differs from its envelope type is
    loaded and also quarantined, so it yields two rows. With ``mark`` bronze
    rows, too, carry the id of the raw event they come from.
    """
    r = ALL_READER
    rows = _shred(raw, r, _ENVELOPE).withColumn("reason", _reason(r))
    bronze_route = _bronze_route(r)
    quarantine_route = F.when(F.col("reason").isNotNull(), F.lit(QUARANTINE))
    routes = F.filter(F.array(bronze_route, quarantine_route), lambda x: x.isNotNull())
    # Keep only what the outputs need before the rows are multiplied by route.
    value_columns = {f"{t}:{f.name}": r.value(f) for t, fs in (("c", CUSTOMER_FIELDS), ("p", PURCHASE_FIELDS))
                     for f in fs}
    exploded = rows.select(
        F.explode(routes).alias("route"), "event_id", "event_type", "created_at", "raw_data", "reason",
        *[c.alias(k) for k, c in value_columns.items()])
    route = F.col("route")
    stamp = ntz(now)

    columns: list[Column] = [route]
    seen: set[str] = set()
    customer_names = {f.name for f in CUSTOMER_FIELDS}
    purchase_names = {f.name for f in PURCHASE_FIELDS}
    for name in [f.name for f in CUSTOMER_FIELDS] + [f.name for f in PURCHASE_FIELDS]:
        if name in seen:
            continue
        seen.add(name)
        expr = None
        if name in customer_names:
            expr = F.when(route == CUSTOMERS, F.col(f"`c:{name}`"))
        if name in purchase_names:
            p = F.col(f"`p:{name}`")
            expr = expr.when(route == PURCHASES, p) if expr is not None else F.when(route == PURCHASES, p)
        columns.append(expr.alias(name))
    quarantined = route == QUARANTINE
    columns += [
        F.when(quarantined | F.lit(mark), F.col("event_id")).alias("envelope_event_id"),
        F.when(quarantined, F.col("event_type")).alias("envelope_event_type"),
        F.when(quarantined, F.col("created_at")).alias("envelope_created_at"),
        F.when(quarantined, F.col("reason")).alias("reason"),
        F.when(quarantined, F.col("raw_data")).alias("raw_data"),
        F.when(~quarantined, stamp).alias("created_at"),
        F.when(~quarantined, stamp).alias("updated_at"),
    ]
    return exploded.select(*columns)


def routed_table(routed: DataFrame, route: str) -> DataFrame:
    """One table out of ``route_events`` output (or its written copy)."""
    rows = routed.where(F.col("route") == route)
    if route == CUSTOMERS:
        return rows.select(*CUSTOMER_COLUMNS)
    if route == PURCHASES:
        return rows.select(*PURCHASE_COLUMNS)
    return rows.select(F.col("envelope_event_id").alias("event_id"),
                       F.col("envelope_event_type").alias("event_type"),
                       F.col("envelope_created_at").alias("created_at"),
                       "reason", "raw_data")


def customer_rollup(raw: DataFrame) -> DataFrame:
    """Per customer, from one parse of the raw log and one aggregation: the
    latest loadable profile (struct ``latest``, NULL without one) and the
    customer's bronze purchase totals (``_orders``, ``_spend``, ``_last``).

    Both halves are combining aggregates keyed by customer id, so the rows of
    a very active customer are reduced inside each task before the single
    shuffle; profiles and purchases never need a join to meet.
    """
    r = ALL_READER
    rows = _shred(raw, r, [])
    doc_type = r.text(_TYPE.path)
    is_profile = (doc_type == PROFILE_TYPE) & _customer_loadable(r)
    is_purchase = (doc_type == PURCHASE_TYPE) & _purchase_loadable(r)
    values = {f.name: r.value(f) for f in CUSTOMER_FIELDS}
    order = ["last_profile_update", "event_id"]
    others = [f.name for f in CUSTOMER_FIELDS if f.name not in order and f.name != "customer_id"]
    ordering = []
    for name in order:
        ordering += [values[name].isNotNull().alias(f"_{name}_known"), values[name].alias(name)]
    profile = F.struct(*ordering, *[values[n].alias(n) for n in others])
    total = r.value(next(f for f in PURCHASE_FIELDS if f.name == "final_total"))
    when = r.value(next(f for f in PURCHASE_FIELDS if f.name == "purchase_timestamp"))
    keyed = rows.select(r.text(_CUSTOMER_ID.path).alias("customer_id"),
                        F.when(is_profile, profile).alias("_profile"),
                        is_purchase.alias("_is_purchase"),
                        F.when(is_purchase, total).alias("_total"),
                        F.when(is_purchase, when).alias("_when"))
    return (keyed.where(F.col("_profile").isNotNull() | F.col("_is_purchase"))
                 .groupBy("customer_id").agg(
                     F.max("_profile").alias("latest"),
                     F.count_if(F.col("_is_purchase")).alias("_orders"),
                     F.sum("_total").alias("_spend"),
                     F.max("_when").alias("_last")))


def rollup_profiles(rollup: DataFrame, now: datetime) -> DataFrame:
    """The latest-profile half of ``customer_rollup`` as bronze customer rows
    (customers with a profile only), carrying the purchase totals along."""
    names = [f.name for f in CUSTOMER_FIELDS if f.name != "customer_id"]
    stamp = ntz(now)
    return rollup.where(F.col("latest").isNotNull()).select(
        "customer_id", *[F.col(f"latest.{n}").alias(n) for n in names],
        stamp.alias("created_at"), stamp.alias("updated_at"), "_orders", "_spend", "_last")
