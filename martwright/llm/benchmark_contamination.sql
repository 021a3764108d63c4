WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
sizes AS (SELECT DISTINCT least(n_words, 10) AS size FROM words WHERE is_item),
phrases AS (
    SELECT *, string_agg(word, ' ') OVER (
               PARTITION BY is_item, id, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS phrase
    FROM words, sizes
    QUALIFY place + size - 1 <= n_words
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS place
    FROM phrases d JOIN phrases i USING (phrase)
    WHERE NOT d.is_item AND i.is_item AND i.size = least(i.n_words, 10)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
