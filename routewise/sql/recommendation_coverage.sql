WITH c AS (
{scored_candidates}
),
per_line AS (
  SELECT row_id, bool_or(rank = 1 AND is_current_factory) AS optimal FROM c GROUP BY row_id
),
counts AS (
  SELECT (SELECT count(*) FROM ({build_feature_table})) AS lines,
         count(*) AS lines_scored,
         count(*) FILTER (WHERE NOT optimal) AS moves
  FROM per_line
)
SELECT lines::BIGINT AS lines, lines_scored::BIGINT AS lines_scored,
       (lines - lines_scored)::BIGINT AS lines_unscored, moves::BIGINT AS moves,
       CASE WHEN lines_scored > 0 THEN round_even(100.0e0 * (lines_scored - moves) / lines_scored * 10, 0) / 10 END
         AS pct_optimal,
       CASE WHEN lines_scored > 0 THEN round_even(100.0e0 * moves / lines_scored * 10, 0) / 10 END
         AS pct_to_change
FROM counts
