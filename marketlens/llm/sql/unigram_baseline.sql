WITH folds AS (
    -- The CRC-32 of the id's digits, bit by bit; 3988292384 is its reflected polynomial.
    SELECT doc_id, words, xor(4294967295, list_reduce(
        flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)]
                 FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384),
        4294967295)) % 5 = 1 AS held_out
    FROM document_words
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' end')) AS token FROM folds
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
