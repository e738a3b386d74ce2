"""Revenue metrics: growth, customer cohorts, acquisition cost, subscriptions and lifetime value.

Amounts are summed as decimals and cast to double only in the output, so totals do not depend on row order.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, fill_gaps
from tallyworks.functions.periods import month_start
from tallyworks.functions.quoting import sql_literal
from tallyworks.operators.ordering import with_slice


def deduplicate_orders(purchases: DataFrame, *columns: str) -> DataFrame:
    """Return one row per order with the given columns or SQL expressions. Assumes duplicates are exact copies."""
    return purchases.selectExpr("order_id", *columns).distinct()


def monthly_growth(purchases: DataFrame, since: date) -> DataFrame:
    """Compute monthly orders, customers and revenue, plus revenue growth over the previous month with orders."""
    recent = purchases.filter(
        f"ordered_at >= CAST({sql_literal(since)} AS TIMESTAMP_NTZ)"
    )
    monthly_totals = aggregate(
        deduplicate_orders(
            recent.withColumn("month", month_start("ordered_at")),
            "month",
            "user_id",
            "amount",
        ),
        ["month"],
        total_orders="count(*)",
        unique_customers="count(DISTINCT user_id)",
        total="sum(amount)",
    )
    return monthly_totals.selectExpr(
        "*", "lag(total) OVER (ORDER BY month) AS previous"
    ).selectExpr(
        "month",
        "total_orders",
        "unique_customers",
        "double(total) AS revenue",
        "double(round(try_divide((total - previous) * 100, previous), 1)) AS growth_pct",
    )


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Compute the exact ``revenue`` for each ``day`` with orders."""
    orders = deduplicate_orders(
        purchases.filter("ordered_at IS NOT NULL"), "date(ordered_at) AS day", "amount"
    )
    return aggregate(orders, ["day"], revenue="sum(amount)")


def daily_revenue_by(
    purchases: DataFrame, users: DataFrame, dimension: str
) -> DataFrame:
    """Compute daily revenue by a column of ``users``, pre-aggregating per user and day to avoid join skew."""
    orders = deduplicate_orders(
        purchases.filter("ordered_at IS NOT NULL"),
        "user_id",
        "date(ordered_at) AS day",
        "amount",
    )
    user_revenue = aggregate(orders, ["user_id", "day"], revenue="sum(amount)")
    enriched = user_revenue.join(users.select("user_id", dimension), "user_id", "left")
    return aggregate(enriched, [dimension, "day"], revenue="sum(revenue)")


def monthly_cohorts(purchases: DataFrame) -> DataFrame:
    """Count customers by cohort month (the month of their first order) and order month."""
    customer_months = (
        purchases.filter("user_id IS NOT NULL AND ordered_at IS NOT NULL")
        .select("user_id", month_start("ordered_at").alias("order_month"))
        .distinct()
        .selectExpr(
            "min(order_month) OVER (PARTITION BY user_id) AS cohort_month",
            "order_month",
        )
    )
    return aggregate(
        customer_months,
        ["cohort_month", "order_month"],
        months_since="int(months_between(order_month, cohort_month))",
        customers="count(*)",
    )


def running_totals(purchases: DataFrame) -> DataFrame:
    """Return each order with the customer's end-of-day cumulative spend and previous order amount.

    A window partitioned only by customer would send all of the largest customer's orders to one task. To avoid
    this skew, orders are partitioned by customer, day and order ID range. The per-customer window runs over one
    summary row per partition, and its running total and preceding amount are joined back to the orders.
    """
    sliced = with_slice(
        purchases.filter("user_id IS NOT NULL AND ordered_at IS NOT NULL"), "order_id"
    )
    keys = ["user_id", "order_date", "slice"]
    orders = deduplicate_orders(
        sliced, "user_id", "date(ordered_at) AS order_date", "slice", "amount"
    ).repartition(*keys)
    slice_summaries = aggregate(
        orders, keys, total="sum(amount)", last_amount="max_by(amount, order_id)"
    ).selectExpr(
        *keys,
        "sum(total) OVER (PARTITION BY user_id ORDER BY order_date) AS running_total",
        "lag(last_amount) OVER (PARTITION BY user_id ORDER BY order_date, slice) AS amount_before_piece",
    )
    window_spec = "(PARTITION BY user_id, order_date, slice ORDER BY order_id)"
    prev_amount_expr = f"if(row_number() OVER {window_spec} = 1, amount_before_piece, lag(amount) OVER {window_spec})"
    return orders.join(slice_summaries, keys, "left").selectExpr(
        "order_id",
        "user_id",
        "order_date",
        "double(amount) AS amount",
        "double(running_total) AS running_total",
        f"double({prev_amount_expr}) AS prev_amount",
    )


def acquisition_cost(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute CAC per month and sign-up source: spend on that month's sign-ups divided by its first-time payers."""
    conversions = aggregate(
        purchases.filter("new_conversion"), ["user_id"], converted_at="min(ordered_at)"
    )
    events = users.join(conversions, "user_id", "left").selectExpr(
        "signup_source",
        "stack(2, signed_up_at, marketing_spend, 0, converted_at, NULL, 1) AS (at, cost, won)",
    )
    totals = aggregate(
        events.filter("at IS NOT NULL"),
        [month_start("at").alias("month"), "signup_source"],
        spend="double(coalesce(sum(cost), 0))",
        new_customers="sum(won)",
    )
    return totals.selectExpr(
        "*", "try_divide(spend, new_customers) AS cost_per_customer"
    )


def lifetime_value(
    purchases: DataFrame, users: DataFrame, gross_margin: float
) -> DataFrame:
    """Compute LTV per sign-up source as monthly ARPU * gross margin * mean customer lifetime.

    Lifetime is the number of calendar months from the first order to the last, inclusive.
    """
    valid_df = purchases.dropna(subset=["user_id", "ordered_at", "amount"])
    customers = aggregate(
        deduplicate_orders(
            valid_df,
            "user_id",
            "year(ordered_at) * 12 + month(ordered_at) AS month_number",
            "amount",
        ),
        ["user_id"],
        revenue="sum(amount)",
        months="max(month_number) - min(month_number) + 1",
    )
    return aggregate(
        customers.join(users.select("user_id", "signup_source"), "user_id", "left"),
        ["signup_source"],
        customers="count(*)",
        monthly_arpu="double(sum(revenue)) / sum(months)",
        avg_lifetime_months="avg(months)",
    ).withColumn(
        "ltv", F.col("monthly_arpu") * gross_margin * F.col("avg_lifetime_months")
    )


def recurring_revenue(user_month: DataFrame) -> DataFrame:
    """Compute the subscriber count and recurring revenue (MRR) per month and plan.

    Active rows are deduplicated per user and month by highest amount, with ties broken by plan name, nulls last.
    """
    valid_df = user_month.dropna(subset=["user_id", "month", "subscription_amount"])
    subscriptions = aggregate(
        valid_df.filter("subscription_status = 'active'"),
        ["user_id", "month"],
        kept="min(struct(-subscription_amount AS credit, monthly_plan IS NULL AS unnamed, monthly_plan))",
    )
    return aggregate(
        subscriptions.selectExpr(
            "month", "kept.monthly_plan", "-kept.credit AS amount"
        ),
        ["month", "monthly_plan"],
        subscribers="count(*)",
        mrr="double(sum(amount))",
    )


def period_churn(user_month: DataFrame) -> DataFrame:
    """Compute churn among the previous month's paying users, for each month after the first."""
    renewal_status = aggregate(
        user_month.dropna(subset=["user_id", "month"]),
        ["user_id", month_start("month").alias("month")],
        pays="count(monthly_plan) > 0",
    ).selectExpr(
        "month",
        "pays",
        "lead(if(pays, month, NULL)) OVER (PARTITION BY user_id ORDER BY month) <=> add_months(month, 1) AS renews",
    )
    counts = aggregate(
        renewal_status,
        ["month"],
        at_start="count_if(pays)",
        lost="count_if(pays AND NOT renews)",
    )
    return (
        fill_gaps(counts, [], "month", "1 month")
        .fillna(0)
        .selectExpr("*", "lead(month) OVER (ORDER BY month) AS next_month")
        .filter("next_month IS NOT NULL")
        .selectExpr(
            "next_month AS month",
            "at_start",
            "lost",
            "try_divide(lost, at_start) AS churn_rate",
        )
    )
