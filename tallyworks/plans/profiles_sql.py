"""DuckDB SQL equivalents of the ``profiles`` jobs."""

from tallyworks.plans.inputs_sql import BIN_INDEX_SQL, CELLS_CTES

NUMERIC_COERCION = f"""
WITH {CELLS_CTES}
SELECT row_id, max(x) FILTER (column_name = 'seats') AS seats, max(x) FILTER (column_name = 'contacts') AS contacts,
       max(x) FILTER (column_name = 'balance') AS balance, max(x) FILTER (column_name = 'spend_after') AS spend_after,
       count(x) FILTER (low IS NOT NULL)::INT AS parsed_cells,
       count(*) FILTER (low IS NOT NULL AND filled AND x IS NULL)::INT AS dropped_cells
FROM cells LEFT JOIN numeric_columns USING (column_name) GROUP BY 1"""

NUMERIC_PROFILE = f"""
WITH {CELLS_CTES},
spread AS (
    SELECT column_name, count(x) AS n, min(x) AS minimum, max(x) AS maximum, avg(x) AS mean,
           coalesce(stddev_samp(x), 0) AS std_dev, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q75
    FROM cells JOIN numeric_columns USING (column_name) GROUP BY 1),
printed AS (SELECT column_name, round_even(q25, 4) AS a, round_even(q75, 4) AS b FROM spread),
outliers AS (
    SELECT column_name, count(*) FILTER (x < a - 1.5 * (b - a) OR x > b + 1.5 * (b - a)) AS outlier_count
    FROM cells JOIN printed USING (column_name) GROUP BY 1)
SELECT * FROM spread JOIN outliers USING (column_name)"""

TEXT_PROFILE = f"""
WITH {CELLS_CTES},
texts AS (SELECT * FROM cells ANTI JOIN numeric_columns USING (column_name) WHERE filled),
lengths AS (
    SELECT column_name, min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
           avg(length(cell)) AS avg_length
    FROM texts GROUP BY 1),
ranked AS (
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, min(row_id))::INT AS rank,
           cell AS value, count(*) AS occurrences
    FROM texts GROUP BY column_name, cell)
SELECT * FROM ranked JOIN lengths USING (column_name) WHERE rank <= 5"""

EQUAL_WIDTH_BINS = f"""
WITH {CELLS_CTES}
SELECT column_name, bin, low + bin * ((high - low) / 10) AS lower_edge, count(*) AS records
FROM (SELECT *, {BIN_INDEX_SQL} AS bin FROM cells JOIN numeric_columns USING (column_name)) GROUP BY 1, 2, 3"""

GROUP_SUMMARY = f"""
WITH {CELLS_CTES}
SELECT coalesce(region, 'Unknown') AS group_name, column_name, count(*) AS records, count(x) AS n,
       sum(x) AS total, avg(x) AS mean
FROM cells JOIN numeric_columns USING (column_name) JOIN account_export USING (row_id) GROUP BY 1, 2"""

CATEGORIES_CTE = f"""categories AS (
    SELECT row_id, column_name AS feature, if(low IS NULL, coalesce(cell, ''), coalesce(({BIN_INDEX_SQL})::VARCHAR, 'other')) AS f
    FROM cells LEFT JOIN numeric_columns USING (column_name))"""
# Unrounded entropies and mutual information per feature. Requires the ``categories`` and ``target(row_id, t)`` CTEs.
INFORMATION_CTE = """information AS (
    SELECT feature, -avg(log2(with_f / n)) AS feature_bits, -avg(log2(with_t / n)) AS target_bits,
           greatest(avg(log2(with_both / with_f * n / with_t)), 0) AS shared_bits,
           if(target_bits = 0, 0, least(1, shared_bits / target_bits)) AS explained
    FROM (SELECT feature, count(*) OVER (PARTITION BY feature) AS n, count(*) OVER (PARTITION BY feature, f) AS with_f,
                 count(*) OVER (PARTITION BY feature, t) AS with_t,
                 count(*) OVER (PARTITION BY feature, f, t) AS with_both
          FROM categories JOIN target USING (row_id))
    GROUP BY 1)"""

MUTUAL_INFORMATION = f"""
WITH {CELLS_CTES}, {CATEGORIES_CTE},
target AS (SELECT row_id, coalesce(plan_tier, '') AS t FROM account_export), {INFORMATION_CTE}
SELECT feature, round(feature_bits, 4) + 0 AS feature_entropy, round(target_bits, 4) + 0 AS target_entropy,
       round(shared_bits, 4) AS information, round(explained, 4) AS score
FROM information WHERE feature <> 'plan_tier'"""

# Exact counts and sorted numeric values: the ground truth for the ``approx_dataset_profile`` estimates.
EXACT_COLUMN_CONTENTS = f"""
WITH {CELLS_CTES}
SELECT column_name, count(*) FILTER (filled) AS non_blank, count(DISTINCT cell) FILTER (filled) AS unique_values,
       coalesce(list(x ORDER BY x) FILTER (x IS NOT NULL), []) AS numbers
FROM cells GROUP BY 1"""

COLUMN_SKEWNESS = f"""
WITH {CELLS_CTES}
SELECT column_name, count(*) AS n, CASE WHEN n >= 3 AND min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END
       AS skewness
FROM (SELECT column_name, x, x - avg(x) OVER (PARTITION BY column_name) AS d
      FROM cells JOIN numeric_columns USING (column_name) WHERE x IS NOT NULL)
GROUP BY 1"""

CORRELATION_MATRIX = f"""
WITH {CELLS_CTES}, numbers AS (SELECT row_id, column_name, x FROM cells JOIN numeric_columns USING (column_name))
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
       CASE WHEN n <= 5 THEN NULL
            WHEN 1 IN (count(DISTINCT a.x) FILTER (b.x IS NOT NULL), count(DISTINCT b.x) FILTER (a.x IS NOT NULL))
                THEN 0
            ELSE corr(a.x, b.x) END AS correlation
FROM numbers a JOIN numbers b ON a.row_id = b.row_id AND a.column_name < b.column_name GROUP BY 1, 2"""

DUPLICATE_RECORDS = f"""
WITH {CELLS_CTES},
contents AS (
    SELECT row_id, list(coalesce(cell, '') ORDER BY column_name) AS content
    FROM cells WHERE column_name <> 'account_ref' GROUP BY 1)
SELECT row_id, account_ref, min(row_id) OVER same AS first_row_id, count(*) OVER same AS copies,
       row_id <> first_row_id AS is_surplus
FROM contents JOIN account_export USING (row_id) WINDOW same AS (PARTITION BY content) QUALIFY copies > 1"""
