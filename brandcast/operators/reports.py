"""Sales reports over the sales table.

The four published report views (units by month, by brand and line, by brand
and month, by line and month) are one function, :func:`total_by`. Brands and
lines are grouped by their exact text, never by id, so two ids sharing a name
merge. Each report is a partial sum before the exchange and a final sum after
it; the later windowed reports run their windows over those small aggregates,
never over sale rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandcast.functions.clock import next_utc_hour
from brandcast.session import written_once

EPOCH_YEAR = 2017  # months of the trend line count from January of this year


def sale_year() -> Column:
    return F.year("sale_date").cast("bigint").alias("sale_year")


def sale_month() -> Column:
    return F.month("sale_date").cast("bigint").alias("sale_month")


def month_index(year: Column, month: Column) -> Column:
    """Months since January of year zero, so consecutive months differ by 1."""
    return year * 12 + (month - 1)


def total_by(sales: DataFrame, dimensions: list[str], by_month: bool = False,
             order: bool = True) -> DataFrame:
    """Sum of quantity per dimensions (and calendar month when ``by_month``).

    Output columns are the dimensions, then ``sale_month`` and ``sale_year``,
    then ``units``; rows are sorted by dimensions, year, month.
    """
    keys = [F.col(d) for d in dimensions]
    if by_month:
        keys += [sale_year(), sale_month()]
    grouped = sales.groupBy(*keys).agg(F.sum("quantity").cast("bigint").alias("units"))
    columns = list(dimensions) + (["sale_month", "sale_year"] if by_month else []) + ["units"]
    out = grouped.select(*columns)
    if order:
        out = out.orderBy(*dimensions, *(["sale_year", "sale_month"] if by_month else []))
    return out


def sales_by_month(sales: DataFrame) -> DataFrame:
    return total_by(sales, [], by_month=True)


def sales_by_brand_line(sales: DataFrame) -> DataFrame:
    return total_by(sales, ["brand", "line"])


def sales_by_brand_month(sales: DataFrame) -> DataFrame:
    return total_by(sales, ["brand"], by_month=True)


def sales_by_line_month(sales: DataFrame) -> DataFrame:
    return total_by(sales, ["line"], by_month=True)


def sales_by_year(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(sale_year())
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def sales_by_brand(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("brand")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.count("*").alias("sale_rows"),
                 F.count_distinct("brand_id").alias("brand_ids")))


def sales_preview(sales: DataFrame, rows: int = 5) -> DataFrame:
    """The first rows in key order: a distributed top-k, not a full sort."""
    return sales.orderBy("brand_id", "brand", "line_id", "line", "sale_date",
                         "quantity").limit(rows)


def returns_by_brand(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("quantity") < 0).groupBy("brand")
            .agg(F.count("*").alias("return_rows"),
                 (-F.sum("quantity")).cast("bigint").alias("returned_units")))


def brand_months(sales: DataFrame) -> DataFrame:
    """Units per brand and calendar month, unordered."""
    return total_by(sales, ["brand"], by_month=True, order=False)


def brand_month_over_month(sales: DataFrame) -> DataFrame:
    """Units against the brand's units in the calendar month just before."""
    monthly = brand_months(sales).withColumn(
        "idx", month_index(F.col("sale_year"), F.col("sale_month")))
    w = Window.partitionBy("brand").orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    prev_units = F.when(prev_idx == F.col("idx") - 1, F.lag("units").over(w))
    return (monthly.select("brand", "sale_year", "sale_month", "units",
                           prev_units.alias("prev_units"))
            .withColumn("change", F.col("units") - F.col("prev_units")))


def brand_year_over_year(sales: DataFrame) -> DataFrame:
    yearly = (sales.groupBy("brand", sale_year())
              .agg(F.sum("quantity").cast("bigint").alias("units")))
    w = Window.partitionBy("brand").orderBy("sale_year")
    prior = F.when(F.lag("sale_year").over(w) == F.col("sale_year") - 1,
                   F.lag("units").over(w))
    growth = F.when(F.col("prior_units").isNotNull() & (F.col("prior_units") != 0),
                    (F.col("units") - F.col("prior_units")).cast("double")
                    / F.abs(F.col("prior_units")).cast("double"))
    return (yearly.select("brand", "sale_year", "units", prior.alias("prior_units"))
            .withColumn("growth", growth))


def brand_running_units(sales: DataFrame) -> DataFrame:
    w = (Window.partitionBy("brand").orderBy("sale_year", "sale_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (brand_months(sales)
            .select("brand", "sale_year", "sale_month", "units",
                    F.sum("units").over(w).cast("bigint").alias("running_units")))


def brand_share_by_month(sales: DataFrame) -> DataFrame:
    """Each brand's share of its month's units.

    Month totals come from a second small aggregate joined back on the month,
    so no window has to gather all brands of a month in one task.
    """
    monthly = brand_months(sales)
    totals = (sales.groupBy(sale_year(), sale_month())
              .agg(F.sum("quantity").cast("bigint").alias("month_units")))
    share = F.when(F.col("month_units") != 0,
                   F.col("units").cast("double") / F.col("month_units").cast("double"))
    return (monthly.join(totals, ["sale_year", "sale_month"])
            .select("brand", "sale_year", "sale_month", "units", "month_units",
                    share.alias("share")))


def top_brands_per_month(sales: DataFrame, top: int = 3) -> DataFrame:
    """Brands ranked by units within each month; ties share a rank."""
    w = Window.partitionBy("sale_year", "sale_month").orderBy(F.col("units").desc())
    return (brand_months(sales)
            .withColumn("rank", F.rank().over(w).cast("bigint"))
            .where(F.col("rank") <= top)
            .select("sale_year", "sale_month", "brand", "units", "rank"))


def top_lines_per_brand(sales: DataFrame) -> DataFrame:
    """Every line whose all-time units equal its brand's best line."""
    per_line = (sales.groupBy("brand", "line")
                .agg(F.sum("quantity").cast("bigint").alias("units")))
    best = (per_line.groupBy("brand")
            .agg(F.max("units").alias("units"), F.count("*").alias("line_count")))
    return per_line.join(best, ["brand", "units"]).select("brand", "line", "units",
                                                           "line_count")


def missing_brand_months(sales: DataFrame) -> DataFrame:
    """Calendar months without rows between a brand's first and last month."""
    present = brand_months(sales).select(
        "brand", month_index(F.col("sale_year"), F.col("sale_month")).alias("idx"))
    span = present.groupBy("brand").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    every = span.select("brand", F.explode(F.sequence("lo", "hi")).alias("idx"))
    return (every.join(present, ["brand", "idx"], "left_anti")
            .select("brand",
                    F.floor(F.col("idx") / 12).cast("bigint").alias("sale_year"),
                    (F.col("idx") % 12 + 1).cast("bigint").alias("sale_month")))


def sales_daily_series(sales: DataFrame) -> DataFrame:
    """Units per day from the first to the last sale day, zero on days without sales."""
    daily = sales.groupBy("sale_date").agg(F.sum("quantity").cast("bigint").alias("units"))
    span = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day")))
                       .alias("sale_date"))
    return (days.join(daily, "sale_date", "left")
            .select("sale_date", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))


def trend_months(sales: DataFrame) -> DataFrame:
    """Monthly units per brand with ``t``, the months since January of EPOCH_YEAR."""
    return brand_months(sales).withColumn(
        "t", ((F.col("sale_year") - EPOCH_YEAR) * 12 + F.col("sale_month") - 1).cast("double"))


def units_trend_by_brand(sales: DataFrame, min_months: int = 3) -> DataFrame:
    """Ordinary least squares line of monthly units against month, per brand.

    ``t`` is counted in months since January of EPOCH_YEAR.
    """
    return _trends(trend_months(sales), min_months)


def _trends(months: DataFrame, min_months: int) -> DataFrame:
    return (months.groupBy("brand")
            .agg(F.count("*").alias("months"), F.regr_slope("units", "t").alias("slope"),
                 F.regr_intercept("units", "t").alias("intercept"))
            .where(F.col("months") >= min_months))


def units_forecast(sales: DataFrame, horizon: int = 6, min_months: int = 3) -> DataFrame:
    """Units per brand for the ``horizon`` months after the last sales month.

    Model: the brand's least-squares trend plus a calendar-month seasonal
    offset (the brand's mean residual in that calendar month, 0 when the month
    was never seen). Brands with fewer than ``min_months`` months get no
    forecast. Everything is aggregates and joins on the brand key.
    """
    months = written_once(trend_months(sales), "brand-months")
    fit = _trends(months, min_months)
    residual = (months.join(fit, "brand")
                .withColumn("resid", F.col("units") - (F.col("intercept") + F.col("slope") * F.col("t")))
                .groupBy("brand", "sale_month").agg(F.avg("resid").alias("seasonal")))
    last = months.agg(F.max("t").alias("last_t"))
    ahead = (last.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
                         "last_t")
             .select("step", (F.col("last_t") + F.col("step")).alias("t")))
    future = ahead.select(
        "step", "t",
        (F.floor(F.col("t") / 12) + EPOCH_YEAR).cast("bigint").alias("sale_year"),
        (F.pmod(F.col("t"), F.lit(12)) + 1).cast("bigint").alias("sale_month"))
    brands = fit.select("brand", "slope", "intercept")
    # Every brand gets the same future months: join on the horizon step keys.
    grid = brands.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return (grid.join(future, "step")
            .join(residual, ["brand", "sale_month"], "left")
            .select("brand", "sale_year", "sale_month",
                    (F.col("intercept") + F.col("slope") * F.col("t")
                     + F.coalesce("seasonal", F.lit(0.0))).alias("forecast_units"),
                    (F.col("intercept") + F.col("slope") * F.col("t")).alias("trend_units")))


def forecast_backtest(sales: DataFrame, cutoffs: int = 12, horizon: int = 6, min_months: int = 3) -> DataFrame:
    """The forecasts that past months would have got, beside what was sold.

    Each of the last ``cutoffs`` calendar months is forecast with the months
    after it, ``horizon`` in all, from earlier sales only, with the model of
    :func:`units_forecast`. A brand with fewer than ``min_months`` months so far
    gets their mean. ``last_year_units`` is what the same month brought a year before.
    """
    months = written_once(trend_months(sales).select("brand", "units", F.col("t").cast("int").alias("t")),
                          "brand-months")
    last = months.agg(F.max("t")).scalar()
    known = (months.where(F.col("t") < last).withColumn("cutoff", F.explode(
        F.sequence(F.greatest(F.col("t") + 1, last - cutoffs + 1), last))).withColumn("season", F.pmod("t", F.lit(12))))
    enough = F.count("*") >= min_months
    fit = known.groupBy("brand", "cutoff").agg(
        F.when(enough, F.regr_slope("units", "t")).otherwise(F.lit(0.0)).alias("slope"),
        F.when(enough, F.regr_intercept("units", "t")).otherwise(F.avg("units")).alias("start"), enough.alias("enough"))
    trend = F.col("start") + F.col("slope") * F.col("t")
    seasonal = (known.join(fit.where("enough"), ["brand", "cutoff"]).groupBy("brand", "cutoff", "season")
                .agg(F.avg(F.col("units") - trend).alias("seasonal")))
    ahead = fit.withColumn("t", F.explode(F.sequence("cutoff", F.least(F.col("cutoff") + horizon - 1, last))))
    then = lambda name, shift: months.select("brand", (F.col("t") + shift).alias("t"), F.col("units").alias(name))
    units = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    first_day = F.make_date(F.floor(F.col("cutoff") / 12).cast("int") + EPOCH_YEAR, F.pmod("cutoff", F.lit(12)) + 1, F.lit(1))
    return (ahead.withColumn("season", F.pmod("t", F.lit(12)))
            .join(seasonal, ["brand", "cutoff", "season"], "left")
            .join(then("last_year_units", 12), ["brand", "t"], "left")
            .join(then("actual_units", 0), ["brand", "t"], "left")
            .select("brand", first_day.alias("cutoff"),
                    (F.floor(F.col("t") / 12) + EPOCH_YEAR).cast("bigint").alias("sale_year"),
                    (F.col("season") + 1).cast("bigint").alias("sale_month"),
                    (trend + F.coalesce("seasonal", F.lit(0.0))).alias("forecast_units"),
                    units("last_year_units"), units("actual_units")))


def approx_quantity_quantiles_by_brand(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of quantity per brand.

    Quantile sketches merge across partitions; rank error is about
    rows / accuracy, well inside one percent of the rows.
    """
    q = F.percentile_approx("quantity", [0.5, 0.9], accuracy)
    return (sales.groupBy("brand")
            .agg(F.count("*").alias("rows"), q.alias("q"))
            .select("brand", "rows", F.col("q")[0].cast("bigint").alias("median"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def approx_distinct_sale_days_by_brand(sales: DataFrame) -> DataFrame:
    """Estimate of distinct sale days per brand, from sketches that start small."""
    return (sales.groupBy("brand")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date("sale_date"), 16)).alias("days")))


def sales_report_revisions(valid_rows: DataFrame, files: DataFrame) -> DataFrame:
    """What each month's total read after every hourly run that changed it.

    ``valid_rows`` are typed sales with their ``source_file``; ``files`` has
    path and modified_at. A sale counts from the first full hour after a
    workbook that holds it arrived; later copies add nothing.
    """
    arrived = files.select(F.col("path").alias("source_file"), next_utc_hour(F.col("modified_at")).alias("run_at"))
    sale = [c for c in valid_rows.columns if c != "source_file"]
    added = (valid_rows.join(arrived, "source_file").groupBy(*sale).agg(F.min("run_at").alias("run_at"))
             .groupBy(sale_year(), sale_month(), "run_at")
             .agg(F.sum("quantity").cast("bigint").alias("added_units")))
    so_far = Window.partitionBy("sale_year", "sale_month").orderBy("run_at")
    return added.withColumn("units", F.sum("added_units").over(so_far))


def mention_sales_lift(mentions: DataFrame, sales: DataFrame, days: int = 28) -> DataFrame:
    """Units of a brand before and after each date on which episodes mention it,
    beside those of all other brands.

    ``mentions`` has id, brand and release_date. ``lift`` is how much more the
    brand grew than the others. Windows of ``days`` days that reach outside the
    table's sale dates give no row. Sales are summed by day first, so the
    windows run over at most one row for each brand and day.
    """
    day = F.unix_date("date")
    before, after = (lambda w: w.rangeBetween(-days, -1)), (lambda w: w.rangeBetween(0, days - 1))
    dates = (mentions.where("release_date IS NOT NULL").groupBy("brand", F.col("release_date").alias("date"))
             .agg(F.count_distinct("id").alias("episodes")))
    daily = sales.groupBy("brand", F.col("sale_date").alias("date")).agg(F.sum("quantity").alias("units"))

    def sums(points: DataFrame, keys: list[str], name: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(day)
        total = lambda frame: F.coalesce(F.sum("units").over(frame(window)), F.lit(0)).cast("bigint")
        return points.withColumns({f"{name}_before": total(before), f"{name}_after": total(after)})

    own = sums(daily.unionByName(dates, allowMissingColumns=True), ["brand"], "units").where("episodes IS NOT NULL")
    every_day = (daily.groupBy("date").agg(F.sum("units").alias("units"))
                 .unionByName(dates.select("date").distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True))
    everyone = sums(every_day, [], "all").where("asked").select("date", "all_before", "all_after")
    span = sales.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    inside = (F.date_sub("date", days) >= F.col("first")) & (F.date_add("date", days - 1) <= F.col("last"))
    both = own.join(everyone, "date").join(F.broadcast(span), inside).select(
        "brand", F.col("date").alias("release_date"), "episodes", "units_before", "units_after",
        (F.col("all_before") - F.col("units_before")).alias("others_before"),
        (F.col("all_after") - F.col("units_after")).alias("others_after"))
    four = [F.col(c) for c in ("units_before", "units_after", "others_before", "others_after")]
    return both.withColumn("lift", F.when(F.least(*four) > 0, (four[1] / four[0]) / (four[3] / four[2])))
