"""The jobs' results restated as DuckDB SQL, used to test the Spark plans.

Each constant is a complete query over the export tables registered as views
under their own names (``question_posts``, ``answer_posts``, ``post_tags``,
``question_updates``).  The SQL is written independently of the DataFrame
code: DuckDB's RE2 engine has no possessive quantifiers or look-behind, so the
patterns here are the plain forms, and lower-casing is only used where the
following stage removes every non-ASCII character anyway.
"""

from __future__ import annotations

# Strings that stand for a missing value.
_NULL_TOKENS = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', "
    "'<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
_WS = r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_PUNCT = "!\"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~"


def _stage_sql(stage: str, x: str) -> str:
    return {
        "strip_urls": f"regexp_replace({x}, '(?:https?://|www\\.)[^{_WS}]+', '', 'g')",
        "strip_html": f"regexp_replace({x}, '<[^>\\n]*>|&(?:[a-z0-9]+|#[0-9]{{1,6}}|#x[0-9a-f]{{1,6}});', '', 'g')",
        "strip_mentions": f"regexp_replace({x}, '@[A-Za-z0-9_]+|[\\p{{L}}\\p{{N}}_]+://[^{_WS}]+', '', 'g')",
        "strip_hashtags": f"regexp_replace({x}, '#[\\p{{L}}\\p{{N}}_]+', ' ', 'g')",
        "strip_emoji": f"regexp_replace({x}, '[\\x{{200D}}\\x{{231A}}\\x{{23CF}}\\x{{23E9}}\\x{{24C2}}-\\x{{10FFFF}}]+', ' ', 'g')",
        "strip_digits": f"regexp_replace({x}, '\\p{{Nd}}+', ' ', 'g')",
        "lowercase_text": f"lower({x})",
        "strip_non_alphanumeric": f"regexp_replace({x}, '[^a-zA-Z0-9{_WS}]', '', 'g')",
        "fix_dotted_i": f"replace({x}, 'i' || chr(775), 'i')",
        "collapse_whitespace": f"array_to_string(list_filter(string_split_regex({x}, '[{_WS}]+'), lambda w: w <> ''), ' ')",
        "strip_punctuation": f"translate({x}, '{_PUNCT}', '')",
        "filter_word_length": (
            f"array_to_string(list_filter(string_split_regex({x}, '[{_WS}]+'), "
            "lambda w: length(w) BETWEEN 3 AND 24), ' ')"
        ),
    }[stage]


_CHAIN = (
    "strip_urls",
    "strip_html",
    "strip_mentions",
    "strip_hashtags",
    "strip_emoji",
    "strip_digits",
    "lowercase_text",
    "strip_non_alphanumeric",
    "fix_dotted_i",
    "collapse_whitespace",
    "strip_punctuation",
    "filter_word_length",
)


def _clean(x: str) -> str:
    for stage in _CHAIN:
        x = _stage_sql(stage, x)
    return x


def _missing(col: str, text: bool = True) -> str:
    return f"({col} IS NULL OR {col} IN ({_NULL_TOKENS}))" if text else f"({col} IS NULL)"


def _stage_query(stage: str) -> str:
    return (
        f"SELECT id, {_stage_sql(stage, 'title')} AS title, {_stage_sql(stage, 'body')} AS body "
        "FROM question_posts"
    )


STRIP_URLS = _stage_query("strip_urls")
STRIP_HTML = _stage_query("strip_html")
STRIP_MENTIONS = _stage_query("strip_mentions")
STRIP_HASHTAGS = _stage_query("strip_hashtags")
STRIP_EMOJI = _stage_query("strip_emoji")
STRIP_DIGITS = _stage_query("strip_digits")
STRIP_NON_ALPHANUMERIC = _stage_query("strip_non_alphanumeric")
FIX_DOTTED_I = _stage_query("fix_dotted_i")
COLLAPSE_WHITESPACE = _stage_query("collapse_whitespace")
STRIP_PUNCTUATION = _stage_query("strip_punctuation")
FILTER_WORD_LENGTH = _stage_query("filter_word_length")

# Each question id's tags, null tokens read as 'nan', ordered by (pos, tag).
QUESTION_TAG_LISTS = f"""
SELECT id, list(t ORDER BY pos, t) AS tags
FROM (SELECT id, pos, CASE WHEN {_missing('tag')} THEN 'nan' ELSE tag END AS t FROM post_tags)
GROUP BY id
"""

def _question_missing(p: str = "") -> str:
    return " OR ".join(
        [
            _missing(f"{p}owner_user_id", False),
            _missing(f"{p}creation_date"),
            _missing(f"{p}score", False),
            _missing(f"{p}title"),
            _missing(f"{p}body"),
        ]
    )


_QUESTION_MISSING = _question_missing()
_ANSWER_MISSING = " OR ".join(
    [
        _missing("owner_user_id", False),
        _missing("creation_date"),
        _missing("parent_id", False),
        _missing("score", False),
        _missing("body"),
    ]
)

_PREPARED_QUESTIONS_CTE = f"""
tag_lists AS ({QUESTION_TAG_LISTS}),
cleaned_questions AS (
  SELECT id, owner_user_id, creation_date, score, {_clean('title')} AS title, {_clean('body')} AS body
  FROM question_posts WHERE NOT ({_QUESTION_MISSING})
),
prepared_questions AS (
  SELECT c.id, c.owner_user_id, c.creation_date, c.score, c.title, c.body, t.tags
  FROM cleaned_questions c JOIN tag_lists t ON c.id = t.id
  WHERE len(string_split(c.body, ' ')) >= 3 AND c.score > 0
)"""

_PREPARED_ANSWERS_CTE = f"""
prepared_answers AS (
  SELECT * FROM (
    SELECT id, owner_user_id, creation_date, parent_id, score, {_clean('body')} AS body
    FROM answer_posts WHERE NOT ({_ANSWER_MISSING})
  ) WHERE len(string_split(body, ' ')) >= 3
)"""


def _on_questions(select: str, more_ctes: str = "") -> str:
    return f"WITH {_PREPARED_QUESTIONS_CTE}{more_ctes}\n{select}"


def _on_answers(select: str) -> str:
    return f"WITH {_PREPARED_ANSWERS_CTE}\n{select}"


PREPARED_QUESTIONS = _on_questions("SELECT * FROM prepared_questions")
PREPARED_ANSWERS = _on_answers("SELECT * FROM prepared_answers")

REJECTED_QUESTIONS = f"""
WITH tagged AS (SELECT DISTINCT id FROM post_tags)
SELECT q.id,
  CASE WHEN {_question_missing('q.')} THEN 'missing_field'
       WHEN t.id IS NULL THEN 'no_tags'
       WHEN len(string_split({_clean('q.body')}, ' ')) < 3 THEN 'short_body'
       WHEN q.score <= 0 THEN 'non_positive_score' END AS reason
FROM question_posts q LEFT JOIN tagged t ON q.id = t.id
WHERE reason IS NOT NULL
"""

REJECTED_ANSWERS = f"""
SELECT id, CASE WHEN {_ANSWER_MISSING} THEN 'missing_field'
                WHEN len(string_split({_clean('body')}, ' ')) < 3 THEN 'short_body' END AS reason
FROM answer_posts WHERE reason IS NOT NULL
"""

USER_QUESTION_SCORE_SUM = _on_questions(
    "SELECT owner_user_id, CAST(sum(score) AS BIGINT) AS total_score "
    "FROM prepared_questions GROUP BY owner_user_id"
)
USER_ANSWER_SCORE_SUM = _on_answers(
    "SELECT owner_user_id, CAST(sum(score) AS BIGINT) AS total_score "
    "FROM prepared_answers GROUP BY owner_user_id"
)

QUESTION_BODY_WORD_COUNT = _on_questions(
    "SELECT word, count(*) AS n FROM "
    "(SELECT unnest(string_split(body, ' ')) AS word FROM prepared_questions) GROUP BY word"
)
QUESTION_TITLE_WORD_COUNT = _on_questions(
    "SELECT word, count(*) AS n FROM "
    "(SELECT unnest(string_split(title, ' ')) AS word FROM prepared_questions) GROUP BY word"
)
ANSWER_WORD_COUNT = _on_answers(
    "SELECT word, count(*) AS n FROM "
    "(SELECT unnest(string_split(body, ' ')) AS word FROM prepared_answers) GROUP BY word"
)

_POPULATION_STATS = (
    "count(*) AS n, avg(score) AS mean, CAST(trunc(median(score)) AS INTEGER) AS median, "
    "min(score) AS min, max(score) AS max, "
    "sqrt(avg(score::DOUBLE * score) - avg(score::DOUBLE) * avg(score::DOUBLE)) AS stddev"
)

QUESTION_SCORE_STATISTICS = _on_questions(
    f"SELECT {_POPULATION_STATS} FROM prepared_questions HAVING count(*) > 0"
)
ANSWER_SCORE_STATISTICS = _on_answers(
    f"SELECT {_POPULATION_STATS} FROM prepared_answers HAVING count(*) > 0"
)
ANSWER_SCORE_SAMPLE_STATISTICS = _on_answers(
    "SELECT count(*) AS n, avg(score) AS mean, median(score)::DOUBLE AS median, min(score) AS min, "
    "max(score) AS max, stddev_samp(score) AS stddev FROM prepared_answers HAVING count(*) > 0"
)
TAG_SCORE_STATISTICS = _on_questions(
    f"SELECT tag, {_POPULATION_STATS} FROM "
    "(SELECT unnest(tags) AS tag, score FROM prepared_questions) GROUP BY tag"
)

QUESTION_TERM_FREQUENCY = _on_questions(
    "SELECT id, term, count(*) AS tf FROM "
    "(SELECT id, unnest(string_split(body, ' ')) AS term FROM prepared_questions) GROUP BY id, term"
)
QUESTION_BODY_TFIDF = _on_questions(
    "SELECT id, term, count(*) AS tf, count(*) * ln(585888 / 2) AS tfidf FROM "
    "(SELECT id, unnest(string_split(body, ' ')) AS term FROM prepared_questions) GROUP BY id, term"
)
_CORPUS_CTES = """,
tf AS (
  SELECT id, term, count(*) AS tf FROM
  (SELECT id, unnest(string_split(body, ' ')) AS term FROM prepared_questions) GROUP BY id, term
),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n_docs AS (SELECT count(DISTINCT id) AS n FROM prepared_questions),
scored AS (
  SELECT tf.id, tf.term, tf.tf, dfs.df, tf.tf * ln(n_docs.n / (dfs.df + 1)) AS tfidf
  FROM tf JOIN dfs ON tf.term = dfs.term CROSS JOIN n_docs
)"""

QUESTION_BODY_TFIDF_CORPUS = _on_questions("SELECT * FROM scored", _CORPUS_CTES)

_DATED = (
    "regexp_full_match(creation_date, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})') "
    "AND try_cast(substr(creation_date, 1, 10) AS DATE) IS NOT NULL "
    "AND CAST(substr(creation_date, 12, 2) AS INT) < 24 AND CAST(substr(creation_date, 15, 2) AS INT) < 60 "
    "AND (substr(creation_date, 17, 1) <> ':' OR CAST(substr(creation_date, 18, 2) AS INT) < 60) "
    "AND (right(creation_date, 1) = 'Z' OR (CAST(substr(right(creation_date, 6), 2, 2) AS INT) * 60 "
    "+ CAST(right(creation_date, 2) AS INT) <= 1080 AND CAST(right(creation_date, 2) AS INT) < 60))"
)

YEARLY_TAG_SCORES = _on_questions(
    "SELECT year, tag, CAST(sum(score) AS BIGINT) AS total_score FROM "
    f"(SELECT CAST(substr(creation_date, 1, 4) AS INTEGER) AS year, unnest(tags) AS tag, score "
    f"FROM prepared_questions WHERE {_DATED}) GROUP BY year, tag"
)
YEARLY_TREND_TOPICS = _on_questions(
    "SELECT year, tag, total_score FROM ("
    "SELECT *, max(total_score) OVER (PARTITION BY year) AS best FROM ("
    "SELECT year, tag, CAST(sum(score) AS BIGINT) AS total_score FROM "
    f"(SELECT CAST(substr(creation_date, 1, 4) AS INTEGER) AS year, unnest(tags) AS tag, score "
    f"FROM prepared_questions WHERE {_DATED}) GROUP BY year, tag)) WHERE total_score = best"
)

TOP_USERS = _on_questions(
    "SELECT CAST(row_number() OVER (ORDER BY total_score DESC, owner_user_id DESC) AS INTEGER) AS rank, "
    "owner_user_id, total_score FROM (SELECT owner_user_id, CAST(sum(score) AS BIGINT) AS total_score "
    "FROM prepared_questions GROUP BY owner_user_id) ORDER BY rank LIMIT 10"
)


def _top_words(source: str) -> str:
    return (
        "SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS INTEGER) AS rank, word, n "
        f"FROM (SELECT word, count(*) AS n FROM ({source}) WHERE word <> '' GROUP BY word) "
        "ORDER BY rank LIMIT 10"
    )


TOP_QUESTION_BODY_WORDS = _on_questions(
    _top_words("SELECT unnest(string_split(body, ' ')) AS word FROM prepared_questions")
)
TOP_QUESTION_TITLE_WORDS = _on_questions(
    _top_words("SELECT unnest(string_split(title, ' ')) AS word FROM prepared_questions")
)
TOP_ANSWER_WORDS = _on_answers(
    _top_words("SELECT unnest(string_split(body, ' ')) AS word FROM prepared_answers")
)

TFIDF_PREVIEW = _on_questions(
    "SELECT CAST(row_number() OVER (ORDER BY id, term) AS INTEGER) AS rank, id, term, tfidf FROM "
    "(SELECT id, term, count(*) * ln(585888 / 2) AS tfidf FROM "
    "(SELECT id, unnest(string_split(body, ' ')) AS term FROM prepared_questions) GROUP BY id, term) "
    "ORDER BY rank LIMIT 10"
)

TOP_TFIDF_TERMS_PER_QUESTION = _on_questions(
    "SELECT id, CAST(rank AS INTEGER) AS rank, term, tfidf FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY tfidf DESC, term ASC) AS rank FROM scored) WHERE rank <= 5",
    _CORPUS_CTES,
)

UPSERT_QUESTION_STORE = """
SELECT * FROM question_updates
UNION ALL
SELECT DISTINCT * FROM question_posts WHERE id NOT IN (SELECT id FROM question_updates)
"""

ANSWER_PREFIX_SAMPLE = _on_answers("SELECT * FROM prepared_answers ORDER BY id LIMIT 10000")

SIMILAR_QUESTION_PAIRS = _on_questions(
    "SELECT id, CAST(rank AS INTEGER) AS rank, other_id, cosine FROM ("
    "SELECT *, row_number() OVER (PARTITION BY id ORDER BY cosine DESC, other_id ASC) AS rank FROM ("
    "SELECT d.id, d.other_id, round(d.dot / (na.norm * nb.norm), 12) AS cosine FROM dots d "
    "JOIN norms na ON d.id = na.id JOIN norms nb ON d.other_id = nb.id "
    "WHERE na.norm > 0 AND nb.norm > 0) WHERE cosine > 0) WHERE rank <= 5",
    _CORPUS_CTES
    + """,
norms AS (SELECT id, sqrt(sum(tfidf * tfidf)) AS norm FROM scored GROUP BY id),
dots AS (
  SELECT a.id, b.id AS other_id, sum(a.tfidf * b.tfidf) AS dot
  FROM scored a JOIN scored b ON a.term = b.term AND a.id <> b.id GROUP BY a.id, b.id
)""",
)

ANSWER_PREFIX_SCORE_STATISTICS = _on_answers(
    "SELECT CAST(size AS BIGINT) AS size, count(*) AS n, avg(score) AS mean, "
    "CAST(median(score) AS DOUBLE) AS median, min(score) AS min, max(score) AS max, "
    "stddev_samp(score) AS stddev FROM ("
    "SELECT DISTINCT least(s, (SELECT count(*) FROM prepared_answers)) AS size FROM "
    "(VALUES (100), (1000), (10000), (100000), (500000), (1000000), (1900000)) v(s) "
    "WHERE (SELECT count(*) FROM prepared_answers) > 0) sizes "
    "JOIN (SELECT score, row_number() OVER (ORDER BY id, score) AS pos FROM prepared_answers) ranked "
    "ON ranked.pos <= sizes.size GROUP BY size ORDER BY size"
)
