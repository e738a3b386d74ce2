"""Feature importance for fitted classifiers."""

import math
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, create_literal_df, union_all
from tallyworks.functions.quoting import sql_literal
from tallyworks.models.classification import with_score
from tallyworks.models.examples import with_vector
from tallyworks.operators.evaluation import classifier_metrics

_RING_ROWS = 10_000


def permutation_importance(
    model: Transformer | None,
    holdout_df: DataFrame,
    features: Sequence[str],
    row_id: str,
    repeats: int = 5,
) -> DataFrame:
    """Compute each feature's ``importance``: the mean drop in ROC AUC when its values are permuted across rows.

    In each repeat, rows are hashed into randomly ordered buckets (``ring``) of bounded size, and each row takes the
    value of the next row in its bucket, wrapping around. Every other row is therefore equally likely to be the source,
    and no global sort is needed. The AUC and importances are null if there is no model or either class is missing.
    """
    num_rows, auc_by_feature = holdout_df.count(), {}
    if model and num_rows:
        feature_struct = f"struct({', '.join(features)})"
        bucketed_df = holdout_df.selectExpr(
            "*", f"explode(sequence(1, {repeats:d})) AS repeat"
        ).selectExpr(
            "*",
            f"xxhash64({row_id}, repeat) AS draw",
            f"pmod(draw, {math.ceil(num_rows / _RING_ROWS)}) AS ring",
        )
        window = "OVER (PARTITION BY repeat, ring ORDER BY draw)"
        paired_df = bucketed_df.selectExpr(
            "*",
            f"coalesce(lead({feature_struct}) {window}, first({feature_struct}) {window}) AS source",
        )
        permuted_df = paired_df.withColumn(
            "feature", F.explode(F.lit(list(features)))
        ).withColumns(
            {
                name: F.expr(
                    f"if(feature = {sql_literal(name)}, source.{name}, {name})"
                )
                for name in features
            }
        )
        scored_df = with_score(
            model, with_vector(union_all([permuted_df, holdout_df]), features)
        )
        metrics_df = classifier_metrics(scored_df, ["feature", "repeat"])
        auc_by_feature = dict(
            aggregate(metrics_df, ["feature"], auc="avg(auc)").collect()
        )
    baseline_auc = auc_by_feature.get(None)
    importances = {
        name: None if baseline_auc is None else baseline_auc - auc_by_feature[name]
        for name in features
    }
    ranking = [
        {
            "feature": name,
            "importance": importances[name],
            "rank": rank,
            "baseline_auc": baseline_auc,
            "n_held_out": num_rows,
        }
        for rank, name in enumerate(
            sorted(features, key=lambda name: (-(importances[name] or 0), name)), 1
        )
    ]
    schema = "feature string, importance double, rank int, baseline_auc double, n_held_out bigint"
    return create_literal_df(holdout_df.sparkSession, ranking, schema)
