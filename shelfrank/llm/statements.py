"""What some corpus jobs return, stated in plain DuckDB SQL over `documents` and `labels`.

The statements favour obviousness over speed, and share no method with the operators.
"""

# Filters are really applied in every order: `fell_at` is the first step that a document fails.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(if(len(words) < 50, 'A', ''),
                  if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * len(whole), 'C', ''),
                  if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS applied
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct(applied)) = 5
), fates AS (
    SELECT *, contains(fails, applied[step]) AS failing,
           coalesce(list_position([contains(fails, x) FOR x IN applied], true), 6) AS fell_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, range(1, 6) steps (step)
)
SELECT part, array_to_string(applied, '') AS filter_order, step::INT AS step,
       sum(if(fell_at > step, n, 0))::BIGINT AS kept,
       sum(if(fell_at = step, n, 0))::BIGINT AS removed,
       sum(if(fell_at < step AND failing, n, 0))::BIGINT AS redundant,
       sum(if(fails = applied[step], n, 0))::BIGINT AS unique_fails,
       sum(if(fell_at = step AND good, n, 0))::BIGINT AS good_lost,
       sum(if(fell_at = step AND toxic, n, 0))::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, applied[step]))::BIGINT AS shapley
FROM fates
GROUP BY part, applied, fates.step
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), starts AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS place
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), frequent AS (
    SELECT lang, array_to_string(words[place:place + size - 1], ' ') AS phrase, size, count(*) AS a,
           count(*) FILTER (place > 1) AS left_extended,
           count(*) FILTER (place + size <= len(words)) AS right_extended
    FROM starts, range(1, 5) sizes (size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
    HAVING a >= 30
), parts AS (
    SELECT lang, phrase, a, size, low, high,
           array_to_string(string_split(phrase, ' ')[low:high], ' ') AS part
    FROM frequent, range(1, 5) lows (low), range(1, 5) highs (high)
    WHERE high BETWEEN low AND size AND high - low + 1 < size
), counted AS (
    SELECT p.*, f.a AS own FROM parts p JOIN frequent f ON f.lang = p.lang AND f.phrase = p.part
), weakest AS (
    SELECT x.lang, x.phrase, x.own AS l, y.own AS r,
           (2000000 * x.a::HUGEINT // (l + r))::BIGINT AS score
    FROM counted x
    JOIN counted y ON y.lang = x.lang AND y.phrase = x.phrase AND y.low = x.high + 1
    WHERE x.low = 1 AND y.high = y.size
    QUALIFY row_number() OVER (PARTITION BY x.lang, x.phrase ORDER BY score, x.high) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score, left_extended, right_extended
FROM weakest
JOIN frequent USING (lang, phrase)
JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY ALL) USING (lang)
ANTI JOIN (SELECT lang, part AS phrase FROM counted WHERE 100 * a >= 80 * own) USING (lang, phrase)
QUALIFY rank <= 2000
"""
