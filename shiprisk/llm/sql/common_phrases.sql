-- Phrases of two and three words by how much their words belong together, 2,000 for each language.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\n\x0B\f\r]')) AS piece
    FROM documents
), words AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces
), starts AS (
    SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words
), counts AS (
    SELECT lang, len(parts) AS size, array_to_string(parts, ' ') AS phrase, parts, count(*) AS f
    FROM (SELECT lang, unnest([w[i:i + size - 1] for size in range(1, least(3, len(w) - i + 1) + 1)]) AS parts FROM starts)
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f) AS n FROM counts WHERE size = 1 GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT * FROM counts WHERE f >= 10
), halves AS (
    SELECT lang, phrase, f AS a, size, k, array_to_string(parts[1:k], ' ') AS head, array_to_string(parts[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, size)) AS k FROM frequent WHERE size >= 2)
), cuts AS (
    SELECT h.lang, h.phrase, h.size, h.a, h.k, x.f AS l, y.f AS r, (1000000::HUGEINT * h.a * h.a) // (x.f::HUGEINT * y.f) AS score
    FROM halves h
    JOIN frequent x ON x.lang = h.lang AND x.phrase = h.head
    JOIN frequent y ON y.lang = h.lang AND y.phrase = h.tail
), lowest AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), held AS (
    SELECT lang, phrase, max(f) AS longer
    FROM (SELECT lang, f, unnest([array_to_string(parts[1:2], ' '), array_to_string(parts[2:3], ' ')]) AS phrase
          FROM frequent WHERE size = 3)
    GROUP BY lang, phrase
)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS INTEGER) AS rank,
       phrase, a, l, r, CAST(n AS BIGINT) AS n, CAST(score AS BIGINT) AS score
FROM lowest LEFT JOIN held USING (lang, phrase) JOIN totals USING (lang)
WHERE size = 3 OR longer IS NULL OR 100 * longer < 50 * a
QUALIFY rank <= 2000
