WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(piece, '[^ \t]+') AS words
    FROM documents,
         unnest(regexp_split_to_array(
             translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
             '[.,;:!?\x0A-\x0D]')) AS split(piece)
), counts AS (
    SELECT lang, size, phrase, count(*) AS f
    FROM (
        SELECT lang, size,
               unnest([array_to_string(words[i:i + size - 1], ' ')
                       FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM pieces, range(1, 4) AS sizes(size))
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, f AS a
    FROM counts WHERE size >= 2 AND f >= 10
), cuts AS (
    SELECT lang, phrase, a, k,
           array_to_string(words[:k], ' ') AS first_part,
           array_to_string(words[k + 1:], ' ') AS rest
    FROM candidates, range(1, 3) AS places(k) WHERE k < size
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, first.f AS l, second.f AS r,
           (1000000::HUGEINT * a * a // (first.f::HUGEINT * second.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS first ON (first.lang, first.phrase) = (cuts.lang, first_part)
    JOIN counts AS second ON (second.lang, second.phrase) = (cuts.lang, rest)
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), inside AS (
    SELECT lang, unnest([first_part, rest]) AS phrase, a AS longer FROM cuts
)
SELECT lang,
       row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
WHERE NOT EXISTS (
    FROM inside
    WHERE inside.lang = scored.lang AND inside.phrase = scored.phrase AND 100 * longer >= 50 * a)
QUALIFY rank <= 2000
