"""Plan assumptions beside what was observed, and contracts that hold the observed values.

Each assumption is one number of one parameter record of a plan contract. The
observed side comes from the fitted churn hazard, the demand momentum and the
make-up of signups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revplan.functions.numbers import json_number
from revplan.functions.segments import KNOWN_SEGMENTS, normalise_segment
from revplan.operators.contracts import churn_params_by_segment, noise_params

ITEM_KEY = ["company_id", "section", "item"]
# Section, the field that names a record's item, and the fields that hold its numbers.
CALIBRATED = {
    "exp_churn": ("segment", ("base_multiplier", "tenure_decay_beta")),
    "exp_noise": ("metric", ("sigma", "rho")),
    "exp_mix": ("plan_id", ("share",)),
    "exp_channel": ("channel_id", ("base_share",)),
    "export_seas": ("month", ("seasonality_weight",)),
}


def record_items(records: DataFrame) -> DataFrame:
    """Parameter records with the ``item`` each is about; null if it is about none that can be observed."""
    def named(section: str) -> Column:
        text = F.try_variant_get("record", f"$.{CALIBRATED[section][0]}", "string")
        known = {"exp_churn": F.when(normalise_segment(text).isin(KNOWN_SEGMENTS), normalise_segment(text)),
                 "exp_noise": F.when(text == "new_customers", text),
                 "export_seas": F.when(text.try_cast("int").between(1, 12), text.try_cast("int").cast("string"))}
        return F.when(F.col("section") == section, known.get(section, F.trim(text)))

    return records.withColumn("item", F.coalesce(*map(named, CALIBRATED)))


def signup_parts(signups: DataFrame) -> DataFrame:
    """Part of each month, channel and plan in a company's signups: company_id, section, item, part."""
    items = F.array(F.struct(F.lit("export_seas").alias("section"), F.month("signup_ts").cast("string").alias("item")),
                    F.struct(F.lit("exp_channel").alias("section"), F.trim("channel_id").alias("item")),
                    F.struct(F.lit("exp_mix").alias("section"), F.trim("plan_id").alias("item")))
    seen = signups.select("company_id", "signup_id", F.inline(items)).where("item is not null")
    counts = seen.distinct().groupBy(*ITEM_KEY).agg(F.count("*").alias("signups"))
    return counts.select(*ITEM_KEY, (F.col("signups") / F.sum("signups").over(Window.partitionBy("company_id", "section"))).alias("part"))


def contract_calibration(plan: DataFrame, records: DataFrame, weights: DataFrame, hazard: DataFrame, momentum: DataFrame,
                         signups: DataFrame) -> DataFrame:
    """Planned and observed value of every assumption: company_id, section, item, parameter, planned, observed.

    ``records`` are the contracts' parameter records, ``weights`` the planned
    month weights, ``hazard`` and ``momentum`` the fitted estimates.
    """
    companies = plan.select("company_id").distinct()
    columns = [*ITEM_KEY, "parameter", "planned", "observed"]

    def stacked(rows: DataFrame, section: str, item: Column, values: dict[str, tuple[Column, Column]]) -> DataFrame:
        each = F.array(*[F.struct(F.lit(name).alias("parameter"), planned.cast("double").alias("planned"), observed.cast("double").alias("observed"))
                         for name, (planned, observed) in values.items()])
        return rows.select("company_id", F.lit(section).alias("section"), item.alias("item"), F.inline(each)).select(*columns)

    segments = companies.withColumn("segment", F.explode(F.array(*map(F.lit, KNOWN_SEGMENTS)))).withColumn("seg_key", F.lower("segment"))
    churn_records = records.where("section = 'exp_churn'")
    fitted = hazard.select("company_id", "segment", F.struct("base_multiplier", "tenure_decay_beta").alias("fit"))
    churn = segments.join(churn_params_by_segment(churn_records), ["company_id", "seg_key"], "left").join(fitted, ["company_id", "segment"], "left")

    def given(name: str, default: float) -> Column:
        return F.when(F.col("_hit"), F.col(name)).otherwise(F.lit(default))

    rows = [stacked(churn, "exp_churn", F.col("segment"), {
        "base_multiplier": (given("base_multiplier", 1.0), F.col("fit.base_multiplier")),
        "tenure_decay_beta": (given("tenure_decay_beta", 0.1), F.col("fit.tenure_decay_beta"))})]
    noise = noise_params(records.where("section = 'exp_noise'"), plan).join(momentum.select("company_id", "sigma", "rho"), "company_id", "left")
    rows.append(stacked(noise, "exp_noise", F.lit("new_customers"), {
        "sigma": (F.col("new_customers_sigma"), F.col("sigma")), "rho": (F.col("new_customers_rho"), F.col("rho"))}))

    parts = signup_parts(signups)
    counted = parts.select("company_id", "section").distinct().withColumn("counted", F.lit(0.0))
    months = weights.select("company_id", F.lit("export_seas").alias("section"), F.col("month").cast("string").alias("item"),
                            F.col("weight").alias("planned"))
    shares = record_items(records.where(F.col("section").isin("exp_channel", "exp_mix"))).where("item is not null")
    number = F.coalesce(*[F.when(F.col("section") == s, json_number(F.try_variant_get("record", f"$.{CALIBRATED[s][1][0]}", "variant")))
                          for s in ("exp_channel", "exp_mix")])
    shares = shares.groupBy(*ITEM_KEY).agg(F.min_by(F.struct(number.alias("n")), "pos")["n"].alias("planned"))
    planned = months.unionByName(shares).join(companies, "company_id", "left_semi")
    signed = parts.where("section <> 'export_seas'").join(companies, "company_id", "left_semi")
    items = planned.join(signed.select(*ITEM_KEY), ITEM_KEY, "full").join(parts, ITEM_KEY, "left").join(counted, ["company_id", "section"], "left")
    observed = F.coalesce("part", "counted") * F.when(F.col("section") == "export_seas", 12).otherwise(1)
    parameter = F.coalesce(*[F.when(F.col("section") == s, F.lit(CALIBRATED[s][1][0])) for s in ("export_seas", "exp_channel", "exp_mix")])
    rows.append(items.select(*ITEM_KEY, parameter.alias("parameter"), "planned", observed.alias("observed")))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def calibrated_records(records: DataFrame, calibration: DataFrame) -> DataFrame:
    """Parameter records with observed values in place of planned ones, planned ones where nothing was observed.

    Every item has one record, made from the one that counted before; records
    about anything else stay as they are. The result has company_id, section,
    pos and record (JSON text), as a contract is exported from.
    """
    text_map = "map<string,variant>"
    plain = record_items(records).withColumn("fields", F.from_json(F.to_json("record"), text_map))
    # Of repeated records the last counts for months and noise, the first for all others.
    order = F.when(F.col("section").isin("export_seas", "exp_noise"), -F.col("pos")).otherwise(F.col("pos"))
    counting = plain.where("item is not null").groupBy(*ITEM_KEY).agg(F.min_by(F.struct("fields", "pos"), order).alias("old"))
    value = F.coalesce("observed", "planned")
    numbers = calibration.groupBy(*ITEM_KEY).agg(F.map_from_entries(F.collect_list(F.struct("parameter", value.alias("value")))).alias("numbers"))
    name = F.coalesce(*[F.when(F.col("section") == s, F.lit(field)) for s, (field, _) in CALIBRATED.items()])
    item = F.when(F.col("section") == "export_seas", F.col("item").try_cast("int").cast("variant")).otherwise(F.col("item").cast("variant"))
    new = numbers.join(counting, ITEM_KEY, "left").select(
        "company_id", "section", F.coalesce("old.pos", F.lit(1_000_000)).alias("pos"), "item",
        F.map_concat(
            F.map_filter(F.coalesce("old.fields", F.create_map().cast(text_map)), lambda k, _: (k != name) & ~F.map_contains_key("numbers", k)),
            F.create_map(name, item),
            F.transform_values(F.map_filter("numbers", lambda _, v: v.isNotNull()), lambda _, v: v.cast("variant"))).alias("fields"))
    kept = plain.where("item is null").select("company_id", "section", "pos", "item", "fields")
    placed = Window.partitionBy("company_id", "section").orderBy("pos", "item")
    return new.unionByName(kept).select("company_id", "section", (F.row_number().over(placed) - 1).alias("pos"), F.to_json("fields").alias("record"))
