-- Every model's default probability for every feature row. Trees are walked one level per recursion step.
WITH RECURSIVE walk AS (
    SELECT feature_row, t.* FROM feature_rows CROSS JOIN model_trees t WHERE node_no = 1
    UNION ALL
    SELECT feature_row, t.*
    FROM (
        SELECT DISTINCT feature_row, model_name, tree_no, 2 * node_no + CAST(z >= threshold AS INT) AS node_no
        FROM walk JOIN model_inputs USING (feature_row, model_name, column_id)
    )
    JOIN model_trees t USING (model_name, tree_no, node_no)
), terms AS (
    SELECT feature_row, model_name, intercept AS term FROM feature_rows CROSS JOIN model_bank
    UNION ALL SELECT feature_row, model_name, weight * z FROM model_inputs WHERE weight <> 0
    UNION ALL SELECT feature_row, model_name, leaf_value FROM walk WHERE column_id IS NULL
)
SELECT feature_row, customer_id, snapshot_date, model_name, 1 / (1 + exp(-list_sum(list_sort(list(term))))) AS score
FROM terms JOIN feature_rows USING (feature_row) SEMI JOIN model_bank USING (model_name)
GROUP BY ALL
