"""Data-quality and reconciliation reports.

Each check is a Spark job that returns a small report -- the measured value
and whether it passed -- instead of asserting or printing on the driver.
Counts come from one aggregation per table (``count_if`` per rule), unpivoted
into rows.  Checks that compare tables join pre-aggregated keys, so a hot key
contributes one row to the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.rules import DEFAULT_RULES, Rules, customer_segment
from orderlens.operators.enrich import CUSTOMER_METRICS_SQL, ENRICHED_LINES_CTE, PRODUCT_PERFORMANCE_SQL
from orderlens.sources.raw import TYPED_ORDER_LINES_CTE, parse_iso_date

def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _counts_to_rows(
    df: DataFrame, table: str | None, checks: Sequence[tuple[str, str | None, Column]], pass_at_zero: bool = True
) -> DataFrame:
    """One aggregation computing every count, then one row per (check, column)."""
    aggs = [F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)]
    wide = df.agg(*aggs)
    rows = F.array(
        *(
            F.struct(
                F.lit(check).alias("check_name"),
                F.lit(column).cast("string").alias("column_name"),
                F.col(f"_c{i}").cast("bigint").alias("measured"),
            )
            for i, (check, column, _) in enumerate(checks)
        )
    )
    out = wide.select(F.explode(rows).alias("r")).select("r.*")
    if table is not None:
        out = out.select(F.lit(table).alias("table_name"), "*")
    return out.withColumn("passed", F.col("measured") == 0 if pass_at_zero else F.col("measured") > 0)


# --- single-table checks -----------------------------------------------------


def dq_completeness(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count per column; passes at zero."""
    cols = list(columns or df.columns)
    return _counts_to_rows(df, table, [("null_count", c, F.col(c).isNull()) for c in cols])


def dq_table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: column count, row count and whether it is non-empty."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            "row_count",
            (F.col("row_count") > 0).alias("passed"),
        )
        for name, df in tables.items()
    ]
    return _union(frames)


def _type_allowed(dtype: T.DataType, kind: str) -> bool:
    if kind == "string":
        return isinstance(dtype, T.StringType)
    if kind == "integer":
        return isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
    if kind == "date":
        return isinstance(dtype, T.DateType)
    if kind == "numeric":
        return isinstance(dtype, T.NumericType)
    raise ValueError(f"unknown column kind {kind!r}")


def dq_schema_contract(spark: SparkSession, df: DataFrame, table: str, expected: Mapping[str, str]) -> DataFrame:
    """Per required column: 1 if present with an allowed type, else 0 (reads no data)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    rows = [
        (table, "required_column", name, int(name in fields and _type_allowed(fields[name], kind)))
        for name, kind in expected.items()
    ]
    out = spark.createDataFrame(rows, "table_name string, check_name string, column_name string, measured bigint")
    return out.withColumn("passed", F.col("measured") == 1)


def dq_key_uniqueness(df: DataFrame, table: str, key: str) -> DataFrame:
    """Row count against the count of distinct non-NULL keys."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(key).alias("distinct_keys")).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        "row_count",
        "distinct_keys",
        (F.col("row_count") - F.col("distinct_keys")).alias("duplicate_rows"),
        (F.col("row_count") == F.col("distinct_keys")).alias("passed"),
    )


def dq_referential_integrity(orders: DataFrame, dimension: DataFrame, key: str, kind: str) -> DataFrame:
    """Key values of order lines with no dimension row (NULL keys never match), with their line counts."""
    per_key = orders.groupBy(key).agg(F.count(F.lit(1)).alias("line_count"))
    known = dimension.select(key).where(F.col(key).isNotNull()).distinct()
    missing = per_key.join(known, key, "left_anti")
    return missing.select(F.lit(kind).alias("key_kind"), F.col(key).alias("missing_id"), "line_count")


def dq_rounding(df: DataFrame, table: str, column: str, scale: int = 2) -> DataFrame:
    """Rows whose value carries more than ``scale`` decimals."""
    value = F.col(column).cast("decimal(38,8)")
    return _counts_to_rows(df, table, [(f"{column}_scale", column, value != F.round(value, scale))])


def dq_metric_bounds(cust: DataFrame, prod: DataFrame) -> DataFrame:
    """Counts, sales and averages must be positive; margins present, finite and within -100..1000."""

    def positive(c: str) -> Column:
        return ~F.coalesce(F.col(c) > 0, F.lit(False))

    margin = F.col("profit_margin")
    margin_bad = ~F.coalesce(margin.between(-100, 1000) & ~F.isnan(margin), F.lit(False))
    c = _counts_to_rows(cust, "customers", [("bounds", x, positive(x)) for x in ("total_orders", "total_sales", "average_order_value")])
    p = _counts_to_rows(
        prod,
        "products",
        [("bounds", x, positive(x)) for x in ("total_orders", "units_sold", "total_sales")]
        + [("bounds", "profit_margin", margin_bad)],
    )
    return _union([c, p]).select("table_name", "column_name", F.col("measured").alias("violations"), "passed")


def dq_date_validity(
    enriched: DataFrame, raw_orders: DataFrame, years: tuple[int, int] = (2020, 2025)
) -> DataFrame:
    """Missing or out-of-range year or month, year/date disagreement, and unparsed date texts."""
    low, high = years
    year, month = F.col("order_year"), F.col("order_month")
    enriched_checks = _counts_to_rows(
        enriched,
        None,
        [
            ("year_missing", None, year.isNull()),
            ("year_out_of_range", None, ~year.between(low, high)),
            ("month_invalid", None, month.isNull() | ~month.between(1, 12)),
            ("year_date_mismatch", None, F.col("order_date").isNotNull() & (F.year("order_date") != year)),
        ],
    )
    text = F.col("order_date").cast("string")
    unparsed = _counts_to_rows(
        raw_orders, None, [("unparsed_date", None, text.isNotNull() & parse_iso_date(text).isNull())]
    )
    return _union([enriched_checks, unparsed]).select(
        "check_name", F.col("measured").alias("violations"), "passed"
    )


def dq_business_rules(orders: DataFrame, table: str = "orders") -> DataFrame:
    """Lines with negative sales or a quantity of zero or less (zero sales are allowed; NULLs not counted)."""
    return _counts_to_rows(
        orders,
        table,
        [("negative_sales", "sales", F.col("sales") < 0), ("nonpositive_quantity", "quantity", F.col("quantity") <= 0)],
    )


def dq_row_counts(source: DataFrame, derived: DataFrame, table: str = "enriched") -> DataFrame:
    """Rows of ``derived`` minus rows of ``source``; passes at zero."""
    d = derived.agg(F.count(F.lit(1)).alias("d")).withColumn("_k", F.lit(1))
    s = source.agg(F.count(F.lit(1)).alias("s")).withColumn("_k", F.lit(1))
    # two single-row counts
    return d.join(s, "_k").select(
        F.lit(table).alias("table_name"),
        F.lit("row_count_match").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        (F.col("d") - F.col("s")).cast("bigint").alias("measured"),
    ).withColumn("passed", F.col("measured") == 0)


def dq_derived_metric(df: DataFrame, table: str, check: str, column: str, formula: Column, tolerance: float, where: Column | None = None) -> DataFrame:
    """Rows where a stored ratio differs from its recomputation by more than ``tolerance`` (NULL counts)."""
    bad = F.coalesce(F.abs(F.col(column) - formula) > tolerance, F.lit(True))
    if where is not None:
        bad = where & bad
    return _counts_to_rows(df, table, [(check, column, bad)])


def dq_segment_consistency(cust: DataFrame, rules: Rules = DEFAULT_RULES, table: str = "customers") -> DataFrame:
    """Customers whose value segment is NULL or disagrees with the thresholds applied to total sales."""
    seg = F.col("customer_segment")
    bad = seg.isNull() | (seg != customer_segment(F.col("total_sales"), rules))
    return _counts_to_rows(cust, table, [("segment_mismatch", "customer_segment", bad)])


# --- reconciliation ------------------------------------------------------------


def dq_reconcile_report_totals(enriched: DataFrame, reports: Mapping[str, DataFrame], tolerance: float = 1.0) -> DataFrame:
    """Total profit of each report against ``r2`` of the enriched line profit."""
    reference = enriched.agg(F.round(F.sum("profit"), 2).alias("reference_total")).withColumn("_k", F.lit(1))
    totals = _union(
        [
            df.agg(F.sum(F.col("total_profit").cast("decimal(18,2)")).alias("report_total")).select(
                F.lit(name).alias("report_name"), "report_total"
            )
            for name, df in reports.items()
        ]
    ).withColumn("_k", F.lit(1))
    # the line total is a single row
    joined = totals.join(F.broadcast(reference), "_k")
    diff = F.abs(F.col("report_total") - F.col("reference_total"))
    return joined.select(
        "report_name",
        F.col("report_total").cast("double").alias("report_total"),
        F.col("reference_total").cast("double").alias("reference_total"),
        diff.cast("double").alias("difference"),
        F.coalesce(diff < F.lit(tolerance), F.lit(False)).alias("passed"),
    )


def dq_reconcile_totals(
    source: DataFrame, summary: DataFrame, measure: str, keys: Sequence[str] = (), tolerance: float = 0.01,
    summary_measure: str | None = None,
) -> DataFrame:
    """Sums of ``measure`` in two tables, overall or per group (NULL keys match), and whether they agree.

    A group present on one side only compares against zero.  ``passed`` needs
    the difference to be strictly below ``tolerance``.
    """
    other = summary_measure or measure

    def totals(df: DataFrame, column: str, alias: str) -> DataFrame:
        value = F.sum(F.col(column).cast("decimal(38,4)")).alias(alias)
        return df.groupBy(*keys).agg(value) if keys else df.agg(value)

    a = totals(source, measure, "source_total")
    b = totals(summary, other, "summary_total")
    if keys:
        # own names, since the summary may come from the source itself
        b = b.withColumnsRenamed({k: f"_summary_{k}" for k in keys})
        cond = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_summary_{k}")) for k in keys])
        joined = a.join(b, cond, "full").select(
            *(F.coalesce(k, f"_summary_{k}").alias(k) for k in keys), "source_total", "summary_total"
        )
    else:
        # two single-row totals
        joined = a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")
    diff = F.abs(F.coalesce(F.col("source_total"), F.lit(0)) - F.coalesce(F.col("summary_total"), F.lit(0)))
    return joined.select(
        *keys,
        F.col("source_total").cast("double").alias("source_total"),
        F.col("summary_total").cast("double").alias("summary_total"),
        diff.cast("double").alias("difference"),
        (diff < F.lit(tolerance)).alias("passed"),
    )


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    return left.join(right, cond, "left_anti")


def dq_combination_completeness(enriched: DataFrame, mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key tuples present on one side only (NULL matches NULL)."""
    a = enriched.select(*keys).distinct()
    b = mart.select(*keys).distinct()
    missing = _null_safe_anti(a, b, keys).agg(F.count(F.lit(1)).alias("measured"))
    extra = _null_safe_anti(b, a, keys).agg(F.count(F.lit(1)).alias("measured"))
    return missing.select(F.lit("missing_combination").alias("check_name"), "measured").unionByName(
        extra.select(F.lit("extra_combination").alias("check_name"), "measured")
    )


def _distinct_with_null(c: str) -> Column:
    """Distinct values of a column, NULL counting as one value."""
    return F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))


def dq_dimension_coverage(source: DataFrame, derived: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values per column in ``source`` minus those in ``derived``."""
    s = source.agg(*(_distinct_with_null(c).alias(c) for c in columns))
    d = derived.agg(*(_distinct_with_null(c).alias(c) for c in columns))
    s_rows = s.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns))).alias("r"))
    d_rows = d.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("w")) for c in columns))).alias("r"))
    # both sides have one row per listed column
    joined = s_rows.select("r.*").join(d_rows.select("r.*"), "column_name")
    return joined.select(
        F.lit("coverage_gap").alias("check_name"),
        "column_name",
        (F.coalesce(F.col("v"), F.lit(0)) - F.coalesce(F.col("w"), F.lit(0))).cast("bigint").alias("measured"),
    )


def dq_rank_order(ranked: DataFrame, rank: str, measure: str) -> DataFrame:
    """Rows of a top-k ranking whose measure is above the row ranked before it."""
    from pyspark.sql import Window

    # rankings checked here are top-k results of a few rows
    w = Window.orderBy(F.col(rank).asc(), F.col(measure).desc())
    prev = F.lag(measure).over(w)
    flagged = ranked.select((F.col(measure) > prev).alias("rises"))
    return flagged.agg(F.count_if("rises").cast("bigint").alias("measured"))


# --- landing checks ----------------------------------------------------------------


def dq_repeated_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows and exact repeats (rows beyond the first of each distinct row)."""
    frames = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            per_row.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                (F.col("row_count") == F.col("distinct_rows")).alias("passed"),
            )
        )
    return _union(frames)


def dq_late_arrivals(orders: DataFrame, late_days: int = 30) -> DataFrame:
    """Per order month: lines, lines received more than ``late_days`` after the order date, and the longest lag."""
    lag = F.datediff(F.to_date("received_at"), F.col("order_date"))
    return orders.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > late_days).alias("late_lines"),
        F.max(lag).alias("max_lag_days"),
    )


def dq_sheet_conflicts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """IDs listed more than once in a sheet, with how many different listings they have."""

    def conflicts(df: DataFrame, key: str, kind: str) -> DataFrame:
        others = [c for c in df.columns if c != key]
        grouped = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("listed_rows"),
            F.count_distinct(F.struct(*others)).alias("distinct_versions"),
        )
        return grouped.where(F.col("listed_rows") > 1).select(
            F.lit(kind).alias("key_kind"),
            F.col(key).alias("key_id"),
            "listed_rows",
            "distinct_versions",
            (F.col("distinct_versions") > 1).alias("conflicting"),
        )

    return conflicts(customers, "customer_id", "customer").unionByName(conflicts(products, "product_id", "product"))


# --- validation suites -----------------------------------------------------------

RAW_REQUIRED = {
    "customers": {"customer_id": "string", "customer_name": "string", "country": "string"},
    "products": {"product_id": "string", "product_name": "string", "category": "string", "sub_category": "string"},
    "orders": {
        "order_id": "integer",
        "customer_id": "string",
        "product_id": "string",
        "order_date": "date",
        "quantity": "integer",
        "sales": "numeric",
        "profit": "numeric",
    },
}


def validate_raw_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each typed table is non-empty and carries its required columns with allowed types."""
    frames = []
    for name, df in tables.items():
        frames.append(_counts_to_rows(df, name, [("row_count", None, F.lit(True))], pass_at_zero=False))
        frames.append(dq_schema_contract(spark, df, name, RAW_REQUIRED[name]))
    return _union(frames).select("table_name", "check_name", "column_name", "measured", "passed")


def validate_customer_product_metrics(cust: DataFrame, prod: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completeness, recomputed ratios and segment labels of the metric tables."""
    return _union(
        [
            dq_completeness(cust, "customers"),
            dq_derived_metric(
                cust, "customers", "aov_mismatch", "average_order_value", F.col("total_sales") / F.col("total_orders"), 0.01
            ),
            dq_segment_consistency(cust, rules),
            dq_completeness(prod, "products"),
            dq_derived_metric(
                prod,
                "products",
                "margin_mismatch",
                "profit_margin",
                F.col("total_profit") / F.col("total_sales") * 100,
                0.1,
                where=F.col("total_sales") > 0,
            ),
        ]
    )


ATTRIBUTE_SOURCES = {
    "customer_name": "customer_id",
    "country": "customer_id",
    "product_name": "product_id",
    "category": "product_id",
    "sub_category": "product_id",
}


def dq_join_accuracy(enriched: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Enriched rows whose copied attribute has no null-safe equal in a dimension row of the same ID."""
    frames = []
    for column, key in ATTRIBUTE_SOURCES.items():
        dim = customers if key == "customer_id" else products
        pairs = enriched.groupBy(key, column).agg(F.count(F.lit(1)).alias("_rows"))
        known = dim.select(key, column).distinct()
        bad = _null_safe_anti(pairs, known, [key, column])
        frames.append(
            bad.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("measured")).select(
                F.lit("enriched").alias("table_name"),
                F.lit("attribute_mismatch").alias("check_name"),
                F.lit(column).alias("column_name"),
                "measured",
            )
        )
    return _union(frames).withColumn("passed", F.col("measured") == 0)


def validate_enriched_orders(orders: DataFrame, enriched: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Completeness, value rules, row counts, copied attributes and rounding of enriched lines."""
    scale = dq_rounding(enriched, "enriched", "profit", 2).withColumn("check_name", F.lit("profit_scale"))
    return _union(
        [
            dq_completeness(enriched, "enriched"),
            dq_business_rules(orders, "orders"),
            dq_row_counts(orders, enriched, "enriched"),
            dq_join_accuracy(enriched, customers, products),
            scale,
        ]
    ).select("table_name", "check_name", "column_name", "measured", "passed")


MART_KEYS = ("order_year", "category", "sub_category", "customer_name")


def validate_profit_mart(enriched: DataFrame, mart: DataFrame) -> DataFrame:
    """The mart reconciles with enriched lines: rounding, totals, key combinations and coverage.

    The lines are aggregated by the mart keys (the sums add up to the line
    totals and the keys are the lines' distinct key combinations), joined to
    the mart on those keys with NULL matching NULL, and every check is then
    one aggregate of that join: the lines and the mart are each read once.
    """
    keys = list(MART_KEYS)
    groups = enriched.groupBy(*keys).agg(
        F.sum("profit").alias("_p"), F.sum("sales").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    m = mart.select(
        *(F.col(k).alias(f"_m_{k}") for k in keys), "total_profit", "total_sales", "profit_margin", F.lit(True).alias("_in_mart")
    )
    g = groups.select(*(F.col(k).alias(f"_g_{k}") for k in keys), "_p", "_s", F.lit(True).alias("_in_lines"))
    cond = reduce(lambda a, b: a & b, [g[f"_g_{k}"].eqNullSafe(m[f"_m_{k}"]) for k in keys])
    joined = g.join(m, cond, "full")
    in_lines = F.coalesce(F.col("_in_lines"), F.lit(False))
    in_mart = F.coalesce(F.col("_in_mart"), F.lit(False))

    def more_than_two_decimals(c: str) -> Column:
        v = F.col(c).cast("decimal(38,8)")
        return in_mart & (v != F.round(v, 2))

    def distinct_with_null(c: str, present: Column) -> Column:
        return F.countDistinct(F.col(c)) + F.max((present & F.col(c).isNull()).cast("int"))

    def mismatch(a: Column, b: Column) -> Column:
        same = a.isNull() & b.isNull()
        return F.when(~same & F.coalesce(F.abs(a - b) >= 0.01, F.lit(True)), 1).otherwise(0)

    stats = joined.agg(
        F.count_if(more_than_two_decimals("total_profit")).alias("profit_scale"),
        F.count_if(more_than_two_decimals("profit_margin")).alias("margin_scale"),
        mismatch(
            F.sum(F.col("total_profit").cast("decimal(18,2)")), F.round(F.sum("_p"), 2)
        ).alias("profit_total"),
        mismatch(F.sum(F.col("total_sales").cast("decimal(18,2)")), F.round(F.sum("_s"), 2)).alias("sales_total"),
        F.count_if(in_lines & ~in_mart).alias("missing"),
        F.count_if(in_mart & ~in_lines).alias("extra"),
        *(
            (distinct_with_null(f"_g_{k}", in_lines) - distinct_with_null(f"_m_{k}", in_mart)).alias(f"gap_{k}")
            for k in keys
        ),
    )
    checks = [
        ("profit_scale", "total_profit", "profit_scale"),
        ("margin_scale", "profit_margin", "margin_scale"),
        ("total_mismatch", "total_profit", "profit_total"),
        ("total_mismatch", "total_sales", "sales_total"),
        ("missing_combination", None, "missing"),
        ("extra_combination", None, "extra"),
    ] + [("coverage_gap", k, f"gap_{k}") for k in keys]
    rows = F.array(
        *(
            F.struct(
                F.lit(check).alias("check_name"),
                F.lit(column).cast("string").alias("column_name"),
                F.coalesce(F.col(src), F.lit(0)).cast("bigint").alias("measured"),
            )
            for check, column, src in checks
        )
    )
    return stats.select(F.explode(rows).alias("r")).select("r.*").withColumn("passed", F.col("measured") == 0)


def validate_sql_reports(
    enriched: DataFrame,
    raw_orders: DataFrame,
    profit_reports: Mapping[str, DataFrame],
    customer_summary: DataFrame,
    top_ranked: DataFrame,
    date_ranges: DataFrame,
    years: tuple[int, int] = (2020, 2025),
) -> DataFrame:
    """Cross-checks of the report set: totals, coverage, date validity, rank order and date ranges.

    ``group_totals_<report>`` counts the groups of a report whose profit differs from their lines'.
    """
    totals = dq_reconcile_report_totals(enriched, profit_reports).agg(
        F.count_if(~F.col("passed")).cast("bigint").alias("measured")
    ).select(F.lit("report_totals").alias("check_name"), "measured")
    groups = [
        dq_reconcile_totals(
            enriched, report, "profit", [k for k in MART_KEYS if k in report.columns], summary_measure="total_profit"
        )
        .agg(F.count_if(~F.col("passed")).cast("bigint").alias("measured"))
        .select(F.lit(f"group_totals_{name}").alias("check_name"), "measured")
        for name, report in profit_reports.items()
    ]
    coverage = dq_dimension_coverage(enriched, customer_summary, ["customer_name", "country"]).select(
        F.concat(F.lit("coverage_"), F.col("column_name")).alias("check_name"), "measured"
    )
    dates = dq_date_validity(enriched, raw_orders, years).select(
        F.concat(F.lit("date_"), F.col("check_name")).alias("check_name"), F.col("violations").alias("measured")
    )
    ranks = dq_rank_order(top_ranked, "customer_rank", "customer_profit").select(
        F.lit("rank_order").alias("check_name"), "measured"
    )
    span = date_ranges.agg(
        F.count_if(
            (F.year("min_date") != F.col("order_year"))
            | (F.year("max_date") != F.col("order_year"))
            | (F.col("min_date") > F.col("max_date"))
        ).cast("bigint").alias("measured")
    ).select(F.lit("date_range_consistency").alias("check_name"), "measured")
    return _union([totals, *groups, coverage, dates, ranks, span]).withColumn("passed", F.col("measured") == 0)


# Reference queries (DuckDB) over views named order_records, customer_sheet, product_catalog.
DQ_REFERENTIAL_INTEGRITY_SQL = f"""WITH {TYPED_ORDER_LINES_CTE}
SELECT 'customer' AS key_kind, customer_id AS missing_id, count(*) AS line_count FROM typed_lines o
WHERE NOT EXISTS (SELECT 1 FROM customer_sheet c WHERE c.customer_id = o.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, count(*) FROM typed_lines o
WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = o.product_id) GROUP BY product_id"""

DQ_KEY_UNIQUENESS_SQL = f"""WITH {TYPED_ORDER_LINES_CTE}
SELECT 'customer_sheet' AS table_name, 'customer_id' AS key_column, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys,
       count(*) - count(DISTINCT customer_id) AS duplicate_rows, count(*) = count(DISTINCT customer_id) AS passed FROM customer_sheet
UNION ALL SELECT 'product_catalog', 'product_id', count(*), count(DISTINCT product_id), count(*) - count(DISTINCT product_id), count(*) = count(DISTINCT product_id) FROM product_catalog
UNION ALL SELECT 'order_records', 'order_id', count(*), count(DISTINCT order_id), count(*) - count(DISTINCT order_id), count(*) = count(DISTINCT order_id) FROM typed_lines"""

DQ_DATE_VALIDITY_SQL = f"""WITH {ENRICHED_LINES_CTE},
c AS (SELECT count_if(order_year IS NULL) AS a, count_if(order_year NOT BETWEEN 2020 AND 2025) AS b,
             count_if(order_month IS NULL OR order_month NOT BETWEEN 1 AND 12) AS m,
             count_if(order_date IS NOT NULL AND year(order_date) <> order_year) AS d FROM enriched),
u AS (SELECT count_if(order_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false)) AS n FROM order_records)
SELECT 'year_missing' AS check_name, a AS violations, a = 0 AS passed FROM c
UNION ALL SELECT 'year_out_of_range', b, b = 0 FROM c
UNION ALL SELECT 'month_invalid', m, m = 0 FROM c
UNION ALL SELECT 'year_date_mismatch', d, d = 0 FROM c
UNION ALL SELECT 'unparsed_date', n, n = 0 FROM u"""

_REPORT_TOTAL = "CAST(sum(CAST(total_profit AS DECIMAL(18,2))) AS DECIMAL(38,2))"
_REFERENCE_TOTAL_SQL = f"WITH {ENRICHED_LINES_CTE} SELECT round(sum(profit), 2) AS ref FROM enriched"


def _reconcile_sql() -> str:
    from orderlens.operators import profit

    parts = {
        "yearly_profit": profit.YEARLY_PROFIT_SQL,
        "category_profit": profit.CATEGORY_PROFIT_SQL,
        "customer_profit": profit.CUSTOMER_PROFIT_SQL,
        "customer_yearly_profit": profit.CUSTOMER_YEARLY_PROFIT_SQL,
        "profit_mart_build": profit.PROFIT_MART_SQL,
    }
    unions = "\nUNION ALL ".join(
        f"SELECT '{name}' AS report_name, {_REPORT_TOTAL} AS t FROM ({sql})" for name, sql in parts.items()
    )
    return f"""WITH r AS ({unions}),
e AS ({_REFERENCE_TOTAL_SQL})
SELECT report_name, CAST(t AS DOUBLE) AS report_total, CAST(e.ref AS DOUBLE) AS reference_total,
       CAST(abs(t - e.ref) AS DOUBLE) AS difference, coalesce(abs(t - e.ref) < 1.0, false) AS passed FROM r, e"""


DQ_RECONCILE_REPORT_TOTALS_SQL = _reconcile_sql()


def _bounds_sql(table: str, column: str, rule: str) -> str:
    return (
        f"SELECT '{'customers' if table == 'cust' else 'products'}' AS table_name, '{column}' AS column_name, "
        f"count_if(NOT coalesce({rule}, false)) AS violations, count_if(NOT coalesce({rule}, false)) = 0 AS passed FROM {table}"
    )


DQ_METRIC_BOUNDS_SQL = (
    f"WITH cust AS ({CUSTOMER_METRICS_SQL}), prod AS ({PRODUCT_PERFORMANCE_SQL})\n"
    + "\nUNION ALL ".join(
        [_bounds_sql("cust", c, f"{c} > 0") for c in ("total_orders", "total_sales", "average_order_value")]
        + [_bounds_sql("prod", c, f"{c} > 0") for c in ("total_orders", "units_sold", "total_sales")]
        + [_bounds_sql("prod", "profit_margin", "profit_margin BETWEEN -100 AND 1000 AND NOT isnan(profit_margin)")]
    )
)

DQ_REPEATED_ROWS_SQL = """SELECT 'customer_sheet' AS table_name, (SELECT count(*) FROM customer_sheet) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_sheet)) AS distinct_rows,
       (SELECT count(*) FROM customer_sheet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_sheet)) AS repeated_rows,
       (SELECT count(*) FROM customer_sheet) = (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_sheet)) AS passed
UNION ALL SELECT 'product_catalog', (SELECT count(*) FROM product_catalog), (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog)),
       (SELECT count(*) FROM product_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog)),
       (SELECT count(*) FROM product_catalog) = (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog))
UNION ALL SELECT 'order_records', (SELECT count(*) FROM order_records), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_records)),
       (SELECT count(*) FROM order_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_records)),
       (SELECT count(*) FROM order_records) = (SELECT count(*) FROM (SELECT DISTINCT * FROM order_records))"""

DQ_LATE_ARRIVALS_SQL = f"""WITH {TYPED_ORDER_LINES_CTE}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', order_date, CAST(received_at AS DATE)) > 30) AS late_lines,
       CAST(max(date_diff('day', order_date, CAST(received_at AS DATE))) AS INTEGER) AS max_lag_days
FROM typed_lines GROUP BY 1, 2"""

DQ_SHEET_CONFLICTS_SQL = """SELECT 'customer' AS key_kind, customer_id AS key_id, count(*) AS listed_rows,
       count(DISTINCT (customer_name, country)) AS distinct_versions, count(DISTINCT (customer_name, country)) > 1 AS conflicting
FROM customer_sheet GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_id, count(*), count(DISTINCT (product_name, category, sub_category)),
       count(DISTINCT (product_name, category, sub_category)) > 1
FROM product_catalog GROUP BY product_id HAVING count(*) > 1"""
