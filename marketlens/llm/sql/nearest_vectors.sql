WITH quantised AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT q.vec_id AS query_id, c.vec_id,
       list_dot_product(q.components, c.components)::BIGINT AS score,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, c.vec_id)::INTEGER AS rank
FROM quantised q JOIN quantised c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
QUALIFY rank <= 20
