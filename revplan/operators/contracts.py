"""Plan contracts: JSON operating plans delivered per company and revision.

A contract body is one JSON object with an ``operating_plan`` object keyed by
year text and arrays of parameter records (``meta``, ``exp_noise``,
``exp_churn``, ``exp_mix``, ``exp_channel``, ``export_seas``). Bodies are
parsed once into Spark's ``variant`` type, so every lookup afterwards is a
JVM-side path extraction; no body is ever parsed in Python.

A company's plan is its highest revision whose body is a JSON object holding
an ``operating_plan`` object. Choosing it is a grouped ``max_by`` on the small
per-revision table, so it aggregates map-side and never gathers one company's
deliveries in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revplan.functions.joins import join_dimension
from revplan.functions.numbers import json_number
from revplan.sinks.tables import shared_root

# The seven plan metrics of an operating-plan year, in document order.
PLAN_METRICS = [
    "regime", "customers_end", "revenue_target", "gross_margin",
    "opex_fixed", "marketing_spend", "ev_multiple",
]

# Arrays of parameter records a contract may carry, in document order.
RECORD_SECTIONS = ["meta", "exp_noise", "exp_churn", "exp_mix", "exp_channel", "export_seas"]

# Top-level keys a contract document may hold.
CONTRACT_KEYS = ["meta", "operating_plan"] + RECORD_SECTIONS[1:] + ["regime_switch_year"]

_BODY_SCHEMA = T.StructType(
    [T.StructField("operating_plan", T.MapType(T.StringType(), T.VariantType()))]
    + [T.StructField(s, T.ArrayType(T.VariantType())) for s in RECORD_SECTIONS]
)

YEAR_KEY_PATTERN = r"^[0-9]+$"


def year_of_key(key: Column) -> Column:
    """Plan year of an ``operating_plan`` key; NULL unless it is a number from 1 to 9999."""
    year = F.when(key.rlike(YEAR_KEY_PATTERN), key.try_cast("int"))
    return F.when(year.between(1, 9999), year)


def parsed_contracts(raw: DataFrame) -> DataFrame:
    """Distinct deliveries with the parsed body and a usability verdict.

    ``problem`` is NULL for a usable body, ``invalid_json`` when the body is not
    a JSON object and ``missing_operating_plan`` when it holds no
    ``operating_plan`` object.
    """
    d = raw.select("company_id", "revision", "received_at", "body").dropDuplicates(
        ["company_id", "revision", "received_at", "body"]
    )
    v = F.try_parse_json("body")
    d = d.withColumn("doc", v)
    is_obj = F.schema_of_variant(F.col("doc")).startswith("OBJECT")
    plan = F.try_variant_get(F.col("doc"), "$.operating_plan", "variant")
    has_plan = F.coalesce(F.schema_of_variant(plan).startswith("OBJECT"), F.lit(False))
    return d.withColumn(
        "problem",
        F.when(F.col("doc").isNull() | ~F.coalesce(is_obj, F.lit(False)), F.lit("invalid_json"))
        .when(~has_plan, F.lit("missing_operating_plan")),
    )


def contract_quarantine(raw: DataFrame) -> DataFrame:
    """Deliveries that cannot be used, with company, revision and the reason.

    A usable body with a plan year that no calendar has is listed too, as
    ``impossible_year``; its other years are ingested.
    """
    keys = F.map_keys(F.from_json("body", _BODY_SCHEMA)["operating_plan"])
    impossible = F.exists(keys, lambda key: key.rlike(YEAR_KEY_PATTERN) & year_of_key(key).isNull())
    reason = F.coalesce("problem", F.when(impossible, F.lit("impossible_year")))
    return parsed_contracts(raw).withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "company_id", "revision", "received_at", "reason"
    )


def chosen_contracts(raw: DataFrame) -> DataFrame:
    """Per company the highest usable revision: company_id, revision, body, doc."""
    ok = parsed_contracts(raw).filter(F.col("problem").isNull())
    best = ok.groupBy("company_id").agg(F.max("revision").alias("revision"))
    # Copies of one revision are equal, so one row per (company, revision) remains.
    picked = ok.join(best, ["company_id", "revision"]).dropDuplicates(["company_id", "revision"])
    return picked.select("company_id", "revision", "body", F.try_parse_json("body").alias("doc"))


def plan_from_contracts(chosen: DataFrame) -> DataFrame:
    """Typed operating plan: one row per company and integer year key."""
    body = chosen.select(
        "company_id", "revision", "doc", F.from_json("body", _BODY_SCHEMA).alias("b")
    )
    years = body.select(
        "company_id",
        "revision",
        F.try_variant_get("doc", "$.regime_switch_year", "int").alias("regime_switch_year"),
        F.explode("b.operating_plan").alias("year_key", "year_doc"),
    ).withColumn("fiscal_year", year_of_key(F.col("year_key"))).filter(F.col("fiscal_year").isNotNull())
    metrics = [
        json_number(F.try_variant_get("year_doc", f"$.{m}", "variant")).alias(m) for m in PLAN_METRICS
    ]
    return years.select(
        "company_id",
        "revision",
        "fiscal_year",
        *metrics,
        "regime_switch_year",
    )


def records_from_contracts(chosen: DataFrame) -> DataFrame:
    """Parameter records of the chosen revisions, array order kept as ``pos``.

    Columns: company_id, revision, section, pos, record (variant).
    """
    return sections_from_contracts(chosen).filter(F.col("pos").isNotNull())


def sections_from_contracts(chosen: DataFrame) -> DataFrame:
    """As :func:`records_from_contracts`, with one row without ``pos`` and ``record`` for each empty section."""
    body = chosen.select("company_id", "revision", F.from_json("body", _BODY_SCHEMA).alias("b"))
    stacked = body.select(
        "company_id",
        "revision",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("section"), F.col(f"b.{s}").alias("items")) for s in RECORD_SECTIONS])
        ).alias("s"),
    ).filter(F.col("s.items").isNotNull())
    return stacked.select(
        "company_id", "revision", F.col("s.section").alias("section"),
        F.posexplode_outer("s.items").alias("pos", "record"),
    )


def contract_ingest(raw: DataFrame) -> DataFrame:
    """The operating-plan table of every company's chosen revision."""
    return plan_from_contracts(chosen_contracts(raw))


def contract_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """All ingested tables: plan, one table per record section and quarantine."""
    chosen = chosen_contracts(raw)
    shared_root(raw.sparkSession)
    # Stored, so that the documents are parsed once for all sections.
    records = records_from_contracts(chosen).withColumn("record", F.to_json("record")).checkpoint()
    out = {"plan": plan_from_contracts(chosen), "quarantine": contract_quarantine(raw)}
    for s in RECORD_SECTIONS:
        out[s] = records.filter(F.col("section") == s).select("company_id", "revision", "pos", "record")
    return out


def section_records(raw_or_records: DataFrame, section: str) -> DataFrame:
    """Records of one section of the chosen revisions: company_id, pos, record."""
    recs = records_from_contracts(chosen_contracts(raw_or_records))
    return recs.filter(F.col("section") == section).select("company_id", "pos", "record")


def _field(name: str, typ: str) -> Column:
    return F.try_variant_get("record", f"$.{name}", typ)


def previous_year_value(plan: DataFrame, col: str, alias: str) -> DataFrame:
    """Adds ``has_prev`` and ``alias``: the company's value of ``col`` in year - 1.

    A window over the company's plan rows; plans hold a handful of years.
    """
    w = Window.partitionBy("company_id").orderBy("fiscal_year")
    prev = F.lag(F.struct("fiscal_year", col)).over(w)
    has_prev = F.coalesce(prev["fiscal_year"] == F.col("fiscal_year") - 1, F.lit(False))
    return plan.withColumn("has_prev", has_prev).withColumn(alias, F.when(has_prev, prev[col]))


def budget_phasing(plan: DataFrame) -> DataFrame:
    """Twelve monthly budget rows per company and plan year.

    MRR is revenue_target / 12 and ARR revenue_target, both flat; customers
    move linearly from the previous year's close (0 without that year).
    """
    p = previous_year_value(plan, "customers_end", "_prev")
    prev = F.when(F.col("has_prev"), F.col("_prev")).otherwise(F.lit(0.0))
    months = p.select("*", prev.alias("prev_close"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
    return months.select(
        "company_id",
        F.lit(1).alias("scenario_id"),
        F.last_day(F.make_date(F.col("fiscal_year"), F.col("m"), F.lit(1))).alias("month_end"),
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        (F.col("revenue_target") / 12).alias("budget_mrr"),
        (F.col("prev_close") + (F.col("customers_end") - F.col("prev_close")) / 12 * F.col("m")).alias(
            "budget_customers"
        ),
        F.col("revenue_target").alias("budget_arr"),
        "ev_multiple",
    )


def regime_changes(plan: DataFrame) -> DataFrame:
    """Plan years whose regime steps above the previous planned regime.

    The first year with a regime compares to 1.0. The repricing date is
    1 January of that year; the target ARPU is the year's revenue per average
    customer per month.
    """
    p = previous_year_value(plan, "customers_end", "_prev")
    open_ = F.when(F.col("has_prev"), F.col("_prev")).otherwise(F.lit(0.0))
    avg = (open_ + F.col("customers_end")) / 2
    arpu = F.when(avg > 0, F.col("revenue_target") / avg / 12).when(avg.isNotNull(), F.lit(0.0))
    arpu = F.when(F.col("revenue_target").isNotNull(), arpu)
    with_regime = p.withColumn("target_arpu", arpu).filter(F.col("regime").isNotNull())
    w = Window.partitionBy("company_id").orderBy("fiscal_year")
    prev_regime = F.coalesce(F.lag("regime").over(w), F.lit(1.0))
    return with_regime.withColumn("_prev_regime", prev_regime).filter(F.col("regime") > F.col("_prev_regime")).select(
        "company_id",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        "regime",
        F.make_date(F.col("fiscal_year"), F.lit(1), F.lit(1)).alias("effective_date"),
        "target_arpu",
    )


def seasonality_weights(seas_records: DataFrame, companies: DataFrame) -> DataFrame:
    """Weight of every month 1-12 per company; last record wins, 1.0 if absent.

    ``companies`` lists the companies to cover (one column ``company_id``).
    """
    recs = seas_records.select(
        "company_id", "pos",
        _field("month", "int").alias("month"),
        _field("seasonality_weight", "double").alias("w"),
    ).filter(F.col("month").between(1, 12))
    last = recs.groupBy("company_id", "month").agg(F.max_by("w", "pos").alias("w"))
    grid = companies.select("company_id").distinct().select(
        "company_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )
    return grid.join(last, ["company_id", "month"], "left").select(
        "company_id", "month", F.coalesce("w", F.lit(1.0)).alias("weight")
    )


def seasonal_share(weights: DataFrame) -> DataFrame:
    """Each month's weight as a share of the weights of this and later months."""
    w = Window.partitionBy("company_id").orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("weight").over(w)
    return weights.select(
        "company_id", "month", "weight",
        F.when(left > 0, F.col("weight") / left).otherwise(F.lit(0.0)).alias("share"),
    )


def churn_params_by_segment(churn_records: DataFrame) -> DataFrame:
    """First record per company and normalised segment: multiplier and decay."""
    recs = churn_records.select(
        "company_id", "pos",
        F.lower(F.trim(_field("segment", "string"))).alias("seg_key"),
        _field("base_multiplier", "double").alias("base_multiplier"),
        _field("tenure_decay_beta", "double").alias("tenure_decay_beta"),
    ).filter(F.col("seg_key").isNotNull())
    first = recs.groupBy("company_id", "seg_key").agg(
        F.min_by(F.struct("base_multiplier", "tenure_decay_beta"), "pos").alias("p")
    )
    return first.select("company_id", "seg_key", "p.base_multiplier", "p.tenure_decay_beta", F.lit(True).alias("_hit"))


def segment_churn_params(customers: DataFrame, churn_records: DataFrame) -> DataFrame:
    """Each customer's churn parameters; defaults 1.0 and 0.1 without a match."""
    params = churn_params_by_segment(churn_records)
    c = customers.withColumn("seg_key", F.lower(F.trim("segment")))
    j = join_dimension(c, params, ["company_id", "seg_key"], "left")
    return j.select(
        "customer_id",
        "company_id",
        "segment",
        F.when(F.col("_hit"), F.col("base_multiplier")).otherwise(F.lit(1.0)).alias("base_multiplier"),
        F.when(F.col("_hit"), F.col("tenure_decay_beta")).otherwise(F.lit(0.1)).alias("tenure_decay_beta"),
    )


def noise_params(noise_records: DataFrame, companies: DataFrame) -> DataFrame:
    """Demand and price noise per company: last matching record, else defaults."""
    recs = noise_records.select(
        "company_id", "pos",
        _field("metric", "string").alias("metric"),
        _field("sigma", "double").alias("sigma"),
        _field("rho", "double").alias("rho"),
    )
    agg = recs.groupBy("company_id").agg(
        F.max_by(F.struct("sigma", "rho"), F.when(F.col("metric") == "new_customers", F.col("pos"))).alias("nc"),
        F.max_by("sigma", F.when(F.col("metric") == "arpu", F.col("pos"))).alias("arpu_sigma"),
    )
    return companies.select("company_id").distinct().join(agg, "company_id", "left").select(
        "company_id",
        F.coalesce(F.col("nc.sigma"), F.lit(0.1)).alias("new_customers_sigma"),
        F.coalesce(F.col("nc.rho"), F.lit(0.6)).alias("new_customers_rho"),
        F.coalesce(F.col("arpu_sigma"), F.lit(0.05)).alias("arpu_sigma"),
    )


def section_arrays(records: DataFrame, sections: list[str]) -> DataFrame:
    """Per company one column for each section: its records in ``pos`` order.

    ``records`` has company_id, section, pos and record (JSON text). A section
    whose only row has no ``pos`` is empty; one without rows is NULL, so it
    leaves no key in a JSON document.
    """
    def records_of(name: str) -> Column:
        own = F.col("section") == name
        held = F.collect_list(F.when(own & F.col("pos").isNotNull(), F.struct("pos", "record")))
        return F.when(F.max(own), F.transform(F.array_sort(held), lambda x: F.parse_json(x["record"]))).alias(name)

    return records.groupBy("company_id").agg(*[records_of(name) for name in sections])


def contract_export(plan: DataFrame, records: DataFrame) -> DataFrame:
    """One JSON contract per company from the ingested tables.

    ``records`` has company_id, section, pos and record (variant or JSON text),
    and a row without pos for each empty section. Each operating-plan year
    holds fiscal_year and its non-NULL metrics.
    """
    text = F.to_json("record") if dict(records.dtypes)["record"] == "variant" else F.col("record")
    year_doc = F.map_filter(
        F.map_from_arrays(
            F.array(*[F.lit(m) for m in ["fiscal_year"] + PLAN_METRICS]),
            F.array(F.col("fiscal_year").cast("double"), *[F.col(m) for m in PLAN_METRICS]),
        ),
        lambda k, v: v.isNotNull(),
    )
    op = plan.groupBy("company_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("fiscal_year").cast("string"), year_doc))).alias(
            "operating_plan"
        ),
        F.max("regime_switch_year").alias("regime_switch_year"),
    )
    arrays = section_arrays(records.withColumn("record", text), RECORD_SECTIONS)
    doc = op.join(arrays, "company_id", "left")
    return doc.select(
        "company_id",
        F.to_json(F.struct(*[F.col(k) for k in CONTRACT_KEYS])).alias("contract"),
    )
