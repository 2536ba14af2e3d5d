WITH needles AS MATERIALIZED (${product_needles}),
names AS MATERIALIZED (${lower_case_names}),
fruitless AS (
    SELECT DISTINCT term FROM needles ANTI JOIN names ON contains(lowered, term)
),
wanted AS (
    SELECT term, substr(term, start, 3) AS trigram, count(*) OVER (PARTITION BY term) AS size
    FROM (SELECT term, unnest(range(1, length(term) - 1)) AS start FROM fruitless)
    GROUP BY term, trigram
)
SELECT term AS needle,
       (row_number() OVER (PARTITION BY term ORDER BY count(*) DESC, product_id))::INTEGER
           AS position,
       product_id,
       count(*)::INTEGER AS shared_trigrams,
       size::INTEGER AS needle_trigrams
FROM wanted JOIN (${product_trigram_table}) USING (trigram)
GROUP BY term, size, product_id
HAVING 2 * count(*) >= size
QUALIFY position <= 5
