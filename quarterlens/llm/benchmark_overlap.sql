WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, $text_words AS words FROM documents
), items AS MATERIALIZED (
    SELECT row_number() OVER () AS item, item_id::VARCHAR AS item_id, $text_words AS words
    FROM benchmark
), windows AS (
    SELECT item, item_id, place, least(len(words), 10) AS size,
           array_to_string(words[place:place + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place FROM items)
    WHERE len(words) > 0
), phrases AS (
    SELECT doc, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), found AS (
    SELECT doc, item, item_id, size, p.place, p.place - w.place AS shift,
           p.place - row_number() OVER (PARTITION BY doc, item, p.place - w.place
                                        ORDER BY p.place) AS run
    FROM phrases p JOIN windows w USING (phrase, size)
), hits AS (
    SELECT doc, len(list_distinct(flatten(list(range(place, place + size))))) AS n_hit,
           list_sort(list_distinct(list(item_id))) AS item_ids
    FROM found GROUP BY doc
), longest AS (
    SELECT doc, max(words) AS words
    FROM (SELECT doc, count(*) + size - 1 AS words FROM found GROUP BY doc, item, size, shift, run)
    GROUP BY doc
)
SELECT doc_id, len(docs.words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated, coalesce(longest.words, 0) AS longest_match
FROM docs LEFT JOIN hits USING (doc) LEFT JOIN longest USING (doc)
