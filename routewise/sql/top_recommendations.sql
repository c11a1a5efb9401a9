-- The five largest score gains, then row_id.
SELECT *, row_number() OVER (ORDER BY score_improvement_points DESC, row_id)::INT AS rank
FROM (
{recommend_reallocations}
)
ORDER BY score_improvement_points DESC, row_id
LIMIT 5
