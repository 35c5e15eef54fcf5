"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable


def listed(values: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    return (
        "("
        + " OR ".join(f"contains({text}, '{substring}')" for substring in substrings)
        + ")"
    )


def trim_spaces(text: str) -> str:
    return f"trim({text}, ' ')"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '\p{{L}}+')"


def number(text: str) -> str:
    is_number = (
        rf"regexp_full_match({trim_spaces(text)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')"
    )
    return f"CASE WHEN {is_number} THEN try_cast({trim_spaces(text)} AS DOUBLE) END"


def month(timestamp: str) -> str:
    return f"date_trunc('month', {timestamp})::DATE"


def category(code: str) -> str:
    return f"nullif(regexp_extract(upper({trim_spaces(code)}), '^[A-Z][0-9][0-9]'), '')"


def text_vectors(texts_query: str) -> str:
    """Build a subquery returning ``(text, known, vector)`` for each distinct text with an in-vocabulary word.

    ``texts_query`` must return a single column.
    """
    return f"""(
    SELECT text, max(known) AS known, list(total ORDER BY dimension) AS vector
    FROM (
        SELECT text, dimension, sum(value::DOUBLE) AS total, count(*) AS known
        FROM (SELECT text, unnest({words("text")}) AS word FROM (SELECT DISTINCT * FROM ({texts_query})) t(text))
        JOIN (SELECT word, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS dimension FROM word_vectors)
            USING (word)
        GROUP BY ALL)
    GROUP BY text)"""


def similarities(texts_query: str, labels_query: str) -> str:
    """Build a subquery returning ``(text, label, score)``, where ``score`` is the cosine similarity.

    It cross joins the distinct non-null values of two single-column queries.
    """

    def build_vectors_sql(query: str) -> str:
        return f"""(SELECT text, coalesce(vector, []) AS v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS size
        FROM (SELECT DISTINCT * FROM ({query})) t(text) LEFT JOIN {text_vectors(query)} USING (text)
        WHERE text IS NOT NULL)"""

    return f"""(
    SELECT a.text, b.text AS label,
           CASE WHEN a.size * b.size > 0 THEN round(list_dot_product(a.v, b.v) / (a.size * b.size), 6) ELSE 0 END
               AS score
    FROM {build_vectors_sql(texts_query)} a, {build_vectors_sql(labels_query)} b)"""


CHAPTER_OF_CATEGORY = """(
    SELECT category, first(chapitre ORDER BY line_no) AS chapter, first(titre ORDER BY line_no) AS title
    FROM (SELECT printf('%s%02d', chr(letter::INT), n) AS category FROM range(65, 91) a(letter), range(100) b(n))
    JOIN code_list ON category BETWEEN codes[1:3] AND codes[5:7]
    WHERE chapitre IS NOT NULL AND regexp_full_match(codes, '[A-Z][0-9][0-9]-[A-Z][0-9][0-9]')
    GROUP BY category)"""
