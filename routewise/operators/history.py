"""What delivered records became: why cleaning left some out, and how late ones restated past months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.columns import r2
from routewise.operators.clean import CONFLICTED, is_valid_line, parse_dates, prepare_versions, reduce_versions, trim_strings
from routewise.schema import CLEAN_NAMES


def label_records(raw: DataFrame) -> DataFrame:
    """Every delivered record, trimmed and typed, with the ``reason`` why cleaning leaves it out.

    The reason is null for the record that becomes the clean line.  It is
    ``repeat`` for all but one of equal records, ``superseded`` if a later record of
    the line exists, ``conflict`` if a different record arrived at the same time,
    and ``invalid`` without positive sales and units or without ``row_id``.
    """
    records = parse_dates(trim_strings(raw.select(*CLEAN_NAMES)))
    # One sort per line: its latest records first, equal ones side by side.
    rest = [name for name in CLEAN_NAMES if name not in ("row_id", "ingested_at")]
    order = Window.partitionBy("row_id").orderBy(F.col("ingested_at").desc_nulls_last(), *rest)
    record = F.struct(*CLEAN_NAMES)
    seen = records.select(*CLEAN_NAMES, F.lag(record).over(order).eqNullSafe(record).alias("_repeat"),
                          F.first("ingested_at").over(order).alias("_latest"))
    newest = F.when(F.col("ingested_at").eqNullSafe(F.col("_latest")), record)
    line = Window.partitionBy("row_id")
    compared = seen.withColumns({"_low": F.min(newest).over(line), "_high": F.max(newest).over(line)})
    reason = (F.when(F.col("_repeat"), "repeat")
              .when(F.col("row_id").isNull(), "invalid")
              .when(~F.col("ingested_at").eqNullSafe(F.col("_latest")), "superseded")
              .when(F.col("_low") != F.col("_high"), "conflict")
              .when(~is_valid_line(), "invalid"))
    return compared.select(*CLEAN_NAMES, reason.alias("reason"))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_name(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def monthly_restatements(raw: DataFrame) -> DataFrame:
    """Sales of every order month as known at the end of every month of delivery.

    A line's state changes only in months in which it was delivered.  Each
    state adds its amounts to its order month when it begins and takes them
    back when the next one begins; the known totals are running sums of these
    changes, so no record is paired with the months it was valid in.
    """
    arrived = F.to_utc_timestamp("ingested_at", F.current_timezone())
    states = reduce_versions(prepare_versions(raw).withColumn("_from", _month_number(arrived)), "_from")
    line = Window.partitionBy("row_id").orderBy("_from")
    states = states.withColumn("_until", F.lead("_from").over(line))
    counted = states.where(~F.col(CONFLICTED) & is_valid_line() & F.col("order_date").isNotNull())

    def amounts(month: str, sign: int) -> Column:
        # Decimals, so that what is taken back leaves nothing behind.
        money = [(F.coalesce(F.col(name), F.lit(0.0)).cast("decimal(28,6)") * sign).alias(name) for name in ("sales", "gross_profit")]
        return F.struct(F.col(month).alias("month"), F.lit(sign).alias("lines"), *money)

    changes = (counted.select(_month_number(F.col("order_date")).alias("ordered"), F.explode(F.array(amounts("_from", 1), amounts("_until", -1))).alias("x"))
               .where("x.month is not null").groupBy("ordered", "x.month")
               .agg(*[F.sum(f"x.{name}").alias(name) for name in ("lines", "sales", "gross_profit")]))
    # From here on there is one row per order month and month of delivery.
    last = raw.agg(F.max(_month_number(arrived)).alias("last"))
    months = (changes.groupBy("ordered").agg(F.min("month").alias("first")).crossJoin(F.broadcast(last))
              .select("ordered", F.explode(F.sequence("first", "last")).alias("month")))
    known = Window.partitionBy("ordered").orderBy("month")
    totals = months.join(changes, ["ordered", "month"], "left").select(
        "ordered", "month", *[F.coalesce(F.sum(name).over(known), F.lit(0)).alias(name) for name in ("lines", "sales", "gross_profit")])
    rows = totals.where("lines > 0").withColumns({"_sales": F.lag("sales").over(known), "_month": F.lag("month").over(known)})
    change = F.when(F.col("_month") == F.col("month") - 1, F.col("sales") - F.col("_sales")).otherwise(F.lit(0))
    return rows.select(_month_name(F.col("ordered")).alias("order_month"), _month_name(F.col("month")).alias("as_of_month"), F.col("lines").cast("long"),
                       *[r2(value.cast("double")).alias(name) for name, value in
                         (("sales", F.col("sales")), ("gross_profit", F.col("gross_profit")), ("sales_change", change))])


def check_lead_time_proxy(features: DataFrame) -> DataFrame:
    """Simulated against observed lead time by ship mode, over lines with a credible ship date (0 to 30 days)."""
    observed, simulated = F.datediff("ship_date", "order_date"), F.col("simulated_lead_time_days")
    usable = observed.between(0, 30) & simulated.isNotNull()
    rows = features.select("ship_mode", F.when(usable, observed.cast("double")).alias("o"), F.when(usable, simulated).alias("s"))
    varied = (F.min("o") < F.max("o")) & (F.min("s") < F.max("s"))
    return rows.groupBy("ship_mode").agg(
        F.count("*").alias("lines"), F.count("o").alias("usable_lines"), F.avg("o").alias("avg_observed_days"), F.avg("s").alias("avg_simulated_days"),
        F.avg(F.col("s") - F.col("o")).alias("avg_difference"), F.avg(F.abs(F.col("s") - F.col("o"))).alias("avg_abs_difference"),
        F.when(varied, F.corr("s", "o")).alias("correlation"))
