"""Nearest-neighbour jobs on the account export: minority class oversampling and density-based clustering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, repartition_if_small, union_all
from tallyworks.functions.cells import to_number, to_binary_label
from tallyworks.models.density import cluster_sizes, dbscan
from tallyworks.models.neighbours import standardized_point
from tallyworks.models.oversampling import smote
from tallyworks.plans.inputs import ROW_ID, load_export
from tallyworks.scratch import store
from tallyworks.sources.publishing import publishing, write_json, write_table

CONVERSION_FEATURES = (
    *("lead_score", "seats", "contacts", "logins_30d", "tickets"),
    *("tenure_months", "open_rate", "balance", "discount_pct", "spend_before"),
)
BEHAVIOUR_FEATURES = ("logins_30d", "tickets", "tenure_months")


def minority_oversampling(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    features: tuple[str, ...] = CONVERSION_FEATURES,
    outcome: str = "converted",
    neighbours: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Balance the classes with SMOTE and return the synthetic minority class accounts.

    Only uses accounts with numeric values for all features and an outcome of 0 or 1. Publishes the ``balanced`` table
    (those accounts plus the flagged synthetic ones) and the ``class_balance`` JSON (class counts before and after).
    """
    accounts = _load_complete_accounts(
        spark, warehouse_dir, features, label=to_binary_label(outcome)
    )
    synthetic_df = smote(accounts, features, "label", ROW_ID, neighbours, seed)
    flagged_dfs = (
        df.withColumn("synthetic", F.lit(df is synthetic_df))
        for df in (synthetic_df, accounts)
    )
    with publishing(spark, output_dir) as folder:
        balanced_df = write_table(union_all(flagged_dfs), f"{folder}/balanced")
        class_counts = aggregate(
            balanced_df, ["label"], before="count_if(NOT synthetic)", after="count(*)"
        )
        write_json(class_counts, f"{folder}/class_balance")
    return balanced_df.filter("synthetic").drop("synthetic")


def density_clusters(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    features: tuple[str, ...] = BEHAVIOUR_FEATURES,
    radius: float = 0.5,
    min_neighbours: int = 5,
    one_in: int = 40,
) -> DataFrame:
    """Cluster accounts with DBSCAN on standardised features, labelling unclustered accounts as noise.

    A core point needs at least ``max(min_neighbours, n / one_in)`` neighbours within ``radius``, where n is the number
    of accounts with all-numeric features. Publishes the ``accounts`` table and the ``clusters`` and ``summary`` JSON.
    """
    accounts = _load_complete_accounts(spark, warehouse_dir, features)
    points = accounts.select(
        F.col(ROW_ID).alias("id"), standardized_point(accounts, features).alias("point")
    )
    clustered_df = dbscan(
        points, radius, max(min_neighbours, accounts.count() / one_in)
    ).withColumnRenamed("id", ROW_ID)
    with publishing(spark, output_dir) as folder:
        labelled_df = write_table(clustered_df, f"{folder}/accounts")
        noise_sql = "try_divide(count_if(role = 'noise') * 100, count(*))"
        summary = aggregate(
            labelled_df,
            [],
            accounts="count(*)",
            clusters="count(DISTINCT cluster)",
            noise_pct=noise_sql,
        )
        write_json(summary, f"{folder}/summary")
        write_json(cluster_sizes(labelled_df), f"{folder}/clusters")
    return labelled_df


def _load_complete_accounts(
    spark: SparkSession, warehouse_dir: str, features: Sequence[str], **more: Column
) -> DataFrame:
    column_exprs = more | {name: to_number(name) for name in features}
    export_df = repartition_if_small(load_export(spark, warehouse_dir))
    return store(
        export_df.select(
            ROW_ID, *(expr.alias(name) for name, expr in column_exprs.items())
        ),
        "accounts",
    ).dropna()
