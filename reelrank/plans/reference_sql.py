"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a standalone query over the raw tables registered as views
under their own names (``rating_log``, ``movie_catalog``, ...). The test
suite runs them in DuckDB and compares the rows with the Spark jobs. They
spell out every rule the straightforward way (a plain join for scoring, a
window for ranks), which is what makes them a useful independent check.

The shared fragments below build the typed ratings, the items table, the
decoded factors and the current factors as common table expressions.
"""

from __future__ import annotations

# Typed ratings and the quarantine reason of every rating-log row.
RATINGS_CTE = r"""
rl_stripped AS (
  SELECT user_id AS raw_user_id, movie_id AS raw_movie_id, rating AS raw_rating, "timestamp" AS raw_timestamp,
         trim(user_id, ' ') AS s_user, trim(movie_id, ' ') AS s_movie,
         trim(rating, ' ') AS s_rating, trim("timestamp", ' ') AS s_ts
  FROM rating_log
),
rl_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_user, '[+-]?[0-9]+')
          AND TRY_CAST(s_user AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(s_user AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(s_movie, '[+-]?[0-9]+')
          AND TRY_CAST(s_movie AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(s_movie AS BIGINT) END AS movie_id,
    CASE WHEN regexp_full_match(s_rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(s_rating AS DOUBLE))
         THEN TRY_CAST(s_rating AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(s_ts, '[+-]?[0-9]+')
          AND TRY_CAST(s_ts AS BIGINT) BETWEEN -9223372022400 AND 9223372036854
         THEN TRY_CAST(s_ts AS BIGINT) END AS epoch_s
  FROM rl_stripped
),
rl_classified AS (
  SELECT *, make_timestamp(epoch_s * 1000000) AS rated_at,
    CASE WHEN raw_user_id IS NOT NULL AND user_id IS NULL THEN 'user_id'
         WHEN raw_movie_id IS NOT NULL AND movie_id IS NULL THEN 'movie_id'
         WHEN raw_rating IS NOT NULL AND rating IS NULL THEN 'rating'
         WHEN raw_timestamp IS NOT NULL AND epoch_s IS NULL THEN 'timestamp' END AS reason
  FROM rl_typed
),
ratings AS (
  SELECT user_id, movie_id, rating, rated_at FROM rl_classified WHERE reason IS NULL
)"""


def clean_catalog_cte(name: str, source: str) -> str:
    """CTE ``name`` cleaning catalogue-shaped rows of ``source``."""
    return rf"""
{name}_y AS (
  SELECT *, regexp_extract(title, '\(([0-9]{{4}})\)', 1) AS y_digits,
         strpos(title, '(' || regexp_extract(title, '\(([0-9]{{4}})\)', 1) || ')') AS y_pos
  FROM {source}
),
{name} AS (
  SELECT movie_id,
    CASE WHEN title IS NULL THEN NULL
         WHEN y_digits = '' THEN title
         WHEN y_pos = 1 THEN ltrim(substr(title, y_pos + 6), ' ')
         ELSE rtrim(substr(title, 1, y_pos - 1), ' ') END AS title,
    CASE WHEN y_digits <> '' THEN CAST(y_digits AS INTEGER) ELSE 1970 END AS release_year,
    string_split(lower(genres), '|') AS genres,
    title AS raw_title, genres AS raw_genres
  FROM {name}_y
)"""


# One cleaned, linked row per movie id: the last catalogue row in storage order.
ITEMS_CTE = (
    r"""
cat_pos AS (SELECT movie_id, title, genres, row_number() OVER () AS pos FROM movie_catalog),
cat_last AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY pos DESC) AS rn FROM cat_pos
  ) WHERE rn = 1
),"""
    + clean_catalog_cte("items_clean", "cat_last")
    + r""",
items AS (
  SELECT c.movie_id, c.title, c.release_year, c.genres, CAST(l.tmdb_id AS VARCHAR) AS external_id
  FROM items_clean c JOIN movie_links l ON l.movie_id = c.movie_id
)"""
)


def factors_cte(kinds: tuple[str, ...] = ("movie", "user")) -> str:
    """CTEs ``factors`` (decoded rows), ``cur_version`` and ``cur`` (valid current rows)."""
    parts = []
    if "movie" in kinds:
        parts.append("SELECT 'movie' AS kind, movie_id AS id, factor, version, trained_at FROM movie_factors")
    if "user" in kinds:
        parts.append("SELECT 'user' AS kind, user_id AS id, factor, version, trained_at FROM user_factors")
    union = "\n  UNION ALL ".join(parts)
    return rf"""
fac_raw AS (
  {union}
),
fac_vals AS (
  SELECT kind, id, version, CAST(trained_at AS TIMESTAMP) AS trained_at, factor,
    list_transform(string_split(factor, ' '),
      lambda t: CASE WHEN strpos(t, '|') > 0 THEN substr(t, strpos(t, '|') + 1) END) AS vals
  FROM fac_raw
),
factors AS (
  SELECT kind, id, version, trained_at,
    CASE WHEN valid THEN list_transform(vals, lambda v: CAST(v AS DOUBLE)) END AS factor, valid
  FROM (
    SELECT *, coalesce(factor IS NOT NULL AND len(vals) = 20 AND list_bool_and(list_transform(vals,
      lambda v: coalesce(regexp_full_match(v, '(?i)([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan)'), false))),
      false) AS valid
    FROM fac_vals
  )
),
cur_version AS (
  SELECT version FROM factors ORDER BY trained_at DESC, version DESC LIMIT 1
),
cur AS (
  SELECT kind, id, version, trained_at, factor FROM factors
  WHERE valid AND version = (SELECT version FROM cur_version)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


POSTER_PREFIX = "https://images.example/t/p/w500"

POSTER_URL_EXPR = (
    "CASE WHEN p.tmdb_id IS NULL THEN 'NA' WHEN p.poster_path IS NULL THEN '' "
    f"ELSE '{POSTER_PREFIX}' || p.poster_path END"
)

TOKENS_EXPR = r"list_transform(regexp_extract_all({col}, '[\p{{L}}\p{{N}}]+'), lambda x: lower(x))"


def tokens(col: str) -> str:
    """SQL for the lower-cased letter-and-digit tokens of a text column."""
    return TOKENS_EXPR.format(col=col)


CONFORM_RATINGS = _with(RATINGS_CTE) + "SELECT user_id, movie_id, rating, rated_at FROM ratings"

REJECTED_RATINGS = _with(RATINGS_CTE) + (
    'SELECT raw_user_id AS user_id, raw_movie_id AS movie_id, raw_rating AS rating, '
    'raw_timestamp AS "timestamp", reason FROM rl_classified WHERE reason IS NOT NULL'
)

RATINGS_EVENT_TIME = _with(RATINGS_CTE) + (
    'SELECT raw_timestamp AS "timestamp", rated_at, '
    "CASE WHEN year(rated_at) <= 9999 THEN strftime(rated_at, '%Y-%m-%d %H:%M:%S') END AS rated_at_text "
    "FROM rl_classified"
)

COUNT_RATINGS_IN_RANGE = _with(RATINGS_CTE) + (
    "SELECT TIMESTAMP '2016-01-01 00:00:00' AS lo, TIMESTAMP '2016-02-01 00:00:00' AS hi, count(*) AS n "
    "FROM ratings WHERE rated_at >= TIMESTAMP '2016-01-01 00:00:00' AND rated_at < TIMESTAMP '2016-02-01 00:00:00'"
)

COUNT_ROWS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("rating_log", "movie_catalog", "movie_links", "posters", "movie_factors", "user_factors", "rec_requests")
)

PARSE_TITLES = _with(clean_catalog_cte("pt", "movie_catalog")) + (
    "SELECT movie_id, raw_title, title, release_year FROM pt"
)

SPLIT_GENRES = "SELECT movie_id, genres AS raw_genres, string_split(lower(genres), '|') AS genres FROM movie_catalog"

JOIN_ITEM_LINKS = _with(clean_catalog_cte("jc", "movie_catalog")) + (
    "SELECT c.movie_id, c.title, c.release_year, c.genres, l.imdb_id, CAST(l.tmdb_id AS VARCHAR) AS external_id "
    "FROM jc c JOIN movie_links l ON l.movie_id = c.movie_id"
)

BUILD_ITEMS = _with(ITEMS_CTE) + "SELECT movie_id, title, release_year, genres, external_id FROM items"

REPEATED_MOVIE_IDS = """
SELECT movie_id, count(*) AS n_rows,
       count(DISTINCT (coalesce(title, chr(0)) || chr(1) || coalesce(genres, chr(0)),
                       title IS NULL, genres IS NULL)) AS distinct_rows
FROM movie_catalog GROUP BY movie_id HAVING count(*) >= 2
"""

POSTER_URLS = _with(ITEMS_CTE) + (
    f"SELECT i.movie_id, i.external_id, {POSTER_URL_EXPR} AS poster_url "
    "FROM items i LEFT JOIN posters p ON p.tmdb_id = TRY_CAST(i.external_id AS BIGINT)"
)

TITLE_TERM_FILTER = _with(ITEMS_CTE) + (
    f"SELECT movie_id, title FROM items WHERE coalesce(list_contains({tokens('title')}, 'garden'), false)"
)

TITLE_EXCLUDE_FILTER = _with(ITEMS_CTE) + (
    f"SELECT movie_id, title FROM items WHERE NOT coalesce(list_contains({tokens('title')}, 'garden'), false)"
)

GENRE_FILTER = _with(ITEMS_CTE) + (
    "SELECT movie_id, title, genres FROM items WHERE coalesce(list_contains(genres, 'children'), false)"
)

RELEASE_YEAR_FILTER = _with(ITEMS_CTE) + "SELECT movie_id, title, release_year FROM items WHERE release_year >= 2012"

LOOKUP_BY_ID = _with(ITEMS_CTE) + (
    "SELECT movie_id, title, release_year, genres, external_id FROM items "
    "WHERE movie_id IN (SELECT movie_id FROM rec_requests WHERE kind = 'similar' AND movie_id IS NOT NULL)"
)

USER_RATINGS = _with(RATINGS_CTE) + (
    "SELECT user_id, movie_id, rating, rated_at FROM ratings "
    "WHERE user_id IN (SELECT user_id FROM rec_requests WHERE kind = 'user' AND user_id IS NOT NULL)"
)

IMPORT_FACTORS = _with(factors_cte()) + "SELECT kind, id, version, trained_at, factor, valid FROM factors"

STAMP_MODELS = _with(factors_cte()) + (
    "SELECT kind, id, {'factor': factor, 'version': 'run-2025-01', "
    "'trained_at': TIMESTAMP '2025-01-15 00:00:00'} AS model FROM cur WHERE len(factor) = 20"
)

LATEST_MODELS = _with(factors_cte()) + """
SELECT kind, id, version, trained_at, factor FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY trained_at DESC, version DESC) AS rn
  FROM factors WHERE valid
) WHERE rn = 1"""

FACTOR_RUN_SUMMARY = _with(factors_cte()) + """
SELECT kind, version, max(trained_at) AS trained_at, count(*) AS n_rows,
       count(*) FILTER (WHERE valid) AS n_valid, count(*) FILTER (WHERE NOT valid) AS n_invalid,
       version = (SELECT version FROM cur_version) AS current
FROM factors GROUP BY kind, version"""

ENTITIES_WITH_MODEL = _with(ITEMS_CTE, factors_cte()) + """
SELECT kind, id FROM cur WHERE kind = 'movie' AND id IN (SELECT movie_id FROM items)
UNION ALL SELECT kind, id FROM cur WHERE kind = 'user'"""

ORPHAN_FACTORS = _with(ITEMS_CTE) + """
SELECT movie_id, version,
  CASE WHEN movie_id IN (SELECT movie_id FROM movie_catalog) THEN 'no_link' ELSE 'not_in_catalog' END AS reason
FROM movie_factors WHERE movie_id NOT IN (SELECT movie_id FROM items)"""


def _runs_cte(kind: str) -> str:
    return f"""
runs AS (
  SELECT version, row_number() OVER (ORDER BY max(trained_at) DESC, version DESC) AS run_rank
  FROM factors WHERE kind = '{kind}' GROUP BY version
),
old_m AS (
  SELECT id, {{'factor': factor, 'version': version, 'trained_at': trained_at}} AS model
  FROM factors WHERE kind = '{kind}' AND valid AND version = (SELECT version FROM runs WHERE run_rank = 2)
),
new_m AS (
  SELECT id, {{'factor': factor, 'version': version, 'trained_at': trained_at}} AS model
  FROM factors WHERE kind = '{kind}' AND valid AND version = (SELECT version FROM runs WHERE run_rank = 1)
)"""


UPDATE_ITEM_MODELS = _with(ITEMS_CTE, factors_cte(("movie",)), _runs_cte("movie")) + """
SELECT i.movie_id, i.title, i.release_year, i.genres, i.external_id, coalesce(n.model, o.model) AS model
FROM items i LEFT JOIN old_m o ON o.id = i.movie_id LEFT JOIN new_m n ON n.id = i.movie_id"""

UPSERT_USER_MODELS = _with(factors_cte(("user",)), _runs_cte("user")) + """
SELECT id AS user_id, model FROM new_m
UNION ALL SELECT id AS user_id, model FROM old_m WHERE id NOT IN (SELECT id FROM new_m)"""

PREDICT_KNOWN_RATINGS = _with(RATINGS_CTE, factors_cte()) + """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, list_dot_product(u.factor, m.factor) AS prediction
FROM ratings r
JOIN cur u ON u.kind = 'user' AND u.id = r.user_id
JOIN cur m ON m.kind = 'movie' AND m.id = r.movie_id"""


def _movie_candidates_cte(vec_kinds: tuple[str, ...]) -> list[str]:
    return [
        ITEMS_CTE,
        factors_cte(vec_kinds),
        f"""
cands AS (
  SELECT i.movie_id, i.title, i.external_id, i.genres, i.release_year, {tokens('i.title')} AS tokens, c.factor
  FROM items i JOIN cur c ON c.kind = 'movie' AND c.id = i.movie_id
)""",
    ]


_FILTERS = """
  (q.term IS NULL OR NOT coalesce(list_contains(c.tokens, q.term), false))
  AND (q.genre IS NULL OR coalesce(list_contains(c.genres, q.genre), false))
  AND (q.min_year IS NULL OR c.release_year >= q.min_year)"""

COSINE = "list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b})))"


def _cos(a: str, b: str) -> str:
    return COSINE.format(a=a, b=b)


SIMILAR_MOVIES = _with(*_movie_candidates_cte(("movie",)), f"""
q AS (
  SELECT DISTINCT r.request_id, r.movie_id, coalesce(r.num, 10) AS k, lower(r.title_exclude) AS term,
         r.genre, r.min_year, c.factor AS qf
  FROM rec_requests r JOIN cands c ON c.movie_id = r.movie_id WHERE r.kind = 'similar'
),
scored AS (
  SELECT q.request_id, q.k, q.movie_id AS query_movie_id, c.movie_id, c.title, {_cos('q.qf', 'c.factor')} AS score
  FROM q JOIN cands c ON c.movie_id <> q.movie_id WHERE {_FILTERS}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movie_id) AS rank
  FROM scored WHERE isfinite(score)
)""") + "SELECT request_id, rank, query_movie_id, movie_id, title, score FROM ranked WHERE rank <= k"

SIMILAR_USERS = _with(factors_cte(("user",)), f"""
uv AS (SELECT id, factor FROM cur WHERE kind = 'user'),
q AS (
  SELECT DISTINCT r.request_id, r.user_id, coalesce(r.num, 10) AS k, u.factor AS qf
  FROM rec_requests r JOIN uv u ON u.id = r.user_id WHERE r.kind = 'user'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, user_id) AS rank FROM (
    SELECT q.request_id, q.k, q.user_id AS query_user_id, c.id AS user_id, {_cos('q.qf', 'c.factor')} AS score
    FROM q JOIN uv c ON c.id <> q.user_id
  ) WHERE isfinite(score)
)""") + "SELECT request_id, rank, query_user_id, user_id, score FROM ranked WHERE rank <= k"

_RECOMMEND_CTES = _movie_candidates_cte(("movie", "user")) + [
    f"""
q AS (
  SELECT DISTINCT r.request_id, r.user_id, coalesce(r.num, 10) AS k, lower(r.title_exclude) AS term,
         r.genre, r.min_year, u.factor AS qf
  FROM rec_requests r JOIN cur u ON u.kind = 'user' AND u.id = r.user_id WHERE r.kind = 'user'
),
rec_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movie_id) AS rank FROM (
    SELECT q.request_id, q.k, q.user_id, c.movie_id, c.title, c.external_id,
           list_dot_product(q.qf, c.factor) AS score
    FROM q JOIN cands c ON {_FILTERS}
  ) WHERE isfinite(score)
)"""
]

RECOMMEND_FOR_USERS = _with(*_RECOMMEND_CTES) + (
    "SELECT request_id, rank, user_id, movie_id, title, external_id, score FROM rec_ranked WHERE rank <= k"
)

_HISTORY_CTE = """
hq AS (
  SELECT DISTINCT request_id, user_id, coalesce(num_last, 10) AS k FROM rec_requests
  WHERE kind = 'user' AND user_id IS NOT NULL
),
hist AS (
  SELECT h.request_id, h.k, r.user_id, r.movie_id, r.rating,
         row_number() OVER (PARTITION BY h.request_id ORDER BY r.rating DESC, r.movie_id, r.rated_at DESC) AS rank
  FROM hq h JOIN ratings r ON r.user_id = h.user_id
  WHERE r.movie_id IS NOT NULL AND r.rating IS NOT NULL
)"""

USER_TOP_RATED = _with(RATINGS_CTE, ITEMS_CTE, _HISTORY_CTE) + """
SELECT h.request_id, h.rank, h.user_id, h.movie_id, i.title, i.external_id, h.rating
FROM hist h LEFT JOIN items i ON i.movie_id = h.movie_id WHERE h.rank <= h.k"""

SIMILAR_MOVIES_REPORT = SIMILAR_MOVIES.replace(
    "SELECT request_id, rank, query_movie_id, movie_id, title, score FROM ranked WHERE rank <= k",
    f"""SELECT r.request_id, r.rank, r.query_movie_id, qi.title AS query_title, r.movie_id, r.title,
       {POSTER_URL_EXPR} AS poster_url, r.score
FROM ranked r
JOIN items qi ON qi.movie_id = r.query_movie_id
JOIN items ni ON ni.movie_id = r.movie_id
LEFT JOIN posters p ON p.tmdb_id = TRY_CAST(ni.external_id AS BIGINT)
WHERE r.rank <= r.k""",
)

USER_RECS_REPORT = _with(RATINGS_CTE, *_RECOMMEND_CTES, _HISTORY_CTE) + f"""
SELECT s.request_id, s.section, s.rank, s.movie_id, i.title,
       {POSTER_URL_EXPR} AS poster_url, s.score
FROM (
  SELECT request_id, 'history' AS section, rank, movie_id, rating AS score FROM hist
  WHERE rank <= k AND user_id IN (SELECT id FROM cur WHERE kind = 'user')
  UNION ALL
  SELECT request_id, 'recommended', rank, movie_id, score FROM rec_ranked WHERE rank <= k
) s
LEFT JOIN items i ON i.movie_id = s.movie_id
LEFT JOIN posters p ON p.tmdb_id = TRY_CAST(i.external_id AS BIGINT)"""


def _all_similar(k: int, extra_filter: str = "TRUE", title: bool = False) -> str:
    cols = "query_movie_id, rank, movie_id, title, score" if title else "query_movie_id, rank, movie_id, score"
    return _with(*_movie_candidates_cte(("movie",))) + f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY query_movie_id ORDER BY score DESC, movie_id) AS rank FROM (
    SELECT q.movie_id AS query_movie_id, c.movie_id, c.title, {_cos('q.factor', 'c.factor')} AS score
    FROM cands q JOIN cands c ON c.movie_id <> q.movie_id AND {extra_filter}
  ) WHERE isfinite(score)
) WHERE rank <= {k}"""


SIMILAR_MOVIES_ALL = _all_similar(10)
SIMILAR_MOVIES_IN_GENRE = _all_similar(5, "coalesce(list_contains(c.genres, 'children'), false)", title=True)
SIMILAR_EXCLUDING_TITLE_TERM = _all_similar(5, "NOT coalesce(list_contains(c.tokens, 'garden'), false)", title=True)

SIMILAR_USERS_ALL = _with(factors_cte(("user",))) + f"""
SELECT query_user_id, rank, user_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_user_id ORDER BY score DESC, user_id) AS rank FROM (
    SELECT q.id AS query_user_id, c.id AS user_id, {_cos('q.factor', 'c.factor')} AS score
    FROM cur q JOIN cur c ON c.id <> q.id AND q.kind = 'user' AND c.kind = 'user'
  ) WHERE isfinite(score)
) WHERE rank <= 10"""


def _all_recommend(k: int, extra_filter: str = "TRUE", cols: str = "user_id, rank, movie_id, score") -> str:
    return _with(*_movie_candidates_cte(("movie", "user"))) + f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM (
    SELECT u.id AS user_id, c.movie_id, c.title, c.release_year, list_dot_product(u.factor, c.factor) AS score
    FROM cur u JOIN cands c ON u.kind = 'user' AND {extra_filter}
  ) WHERE isfinite(score)
) WHERE rank <= {k}"""


RECOMMEND_FOR_ALL_USERS = _all_recommend(10)
RECOMMEND_RECENT_RELEASES = _all_recommend(
    5, "c.release_year >= 2012", "user_id, rank, movie_id, title, release_year, score"
)

USER_TOP_RATED_ALL = _with(RATINGS_CTE, ITEMS_CTE) + """
SELECT h.user_id, h.rank, h.movie_id, i.title, h.rating FROM (
  SELECT user_id, movie_id, rating,
         row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id, rated_at DESC) AS rank
  FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
) h LEFT JOIN items i ON i.movie_id = h.movie_id WHERE h.rank <= 10"""

SIMILAR_MOVIES_REPORT_ALL = _with(*_movie_candidates_cte(("movie",))) + f"""
SELECT s.query_movie_id, qi.title AS query_title, s.rank, s.movie_id, s.title, {POSTER_URL_EXPR} AS poster_url, s.score
FROM (
  SELECT *, row_number() OVER (PARTITION BY query_movie_id ORDER BY score DESC, movie_id) AS rank FROM (
    SELECT q.movie_id AS query_movie_id, c.movie_id, c.title, c.external_id, {_cos('q.factor', 'c.factor')} AS score
    FROM cands q JOIN cands c ON c.movie_id <> q.movie_id
  ) WHERE isfinite(score)
) s
JOIN items qi ON qi.movie_id = s.query_movie_id
LEFT JOIN posters p ON p.tmdb_id = TRY_CAST(s.external_id AS BIGINT)
WHERE s.rank <= 10"""

USER_RECS_REPORT_ALL = _with(RATINGS_CTE, *_movie_candidates_cte(("movie", "user"))) + f"""
SELECT s.user_id, s.section, s.rank, s.movie_id, i.title, {POSTER_URL_EXPR} AS poster_url, s.score
FROM (
  SELECT user_id, 'history' AS section, rank, movie_id, rating AS score FROM (
    SELECT user_id, movie_id, rating,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id, rated_at DESC) AS rank
    FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
      AND user_id IN (SELECT id FROM cur WHERE kind = 'user')
  ) WHERE rank <= 10
  UNION ALL
  SELECT user_id, 'recommended', rank, movie_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM (
      SELECT u.id AS user_id, c.movie_id, list_dot_product(u.factor, c.factor) AS score
      FROM cur u JOIN cands c ON u.kind = 'user'
    ) WHERE isfinite(score)
  ) WHERE rank <= 10
) s
LEFT JOIN items i ON i.movie_id = s.movie_id
LEFT JOIN posters p ON p.tmdb_id = TRY_CAST(i.external_id AS BIGINT)"""


def _bm25(doc_expr: str, where: str, query: str, k: int) -> str:
    return _with(ITEMS_CTE) + f"""
, docs AS (SELECT movie_id, title, {tokens(doc_expr)} AS toks FROM items WHERE {where}),
q AS (SELECT DISTINCT unnest({tokens("'" + query + "'")}) AS t),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM docs),
dfs AS (SELECT q.t, count(*) FILTER (WHERE list_contains(d.toks, q.t)) AS df FROM q CROSS JOIN docs d GROUP BY q.t),
tfs AS (
  SELECT d.movie_id, d.title, len(d.toks) AS dl, q.t, len(list_filter(d.toks, lambda x: x = q.t)) AS tf
  FROM docs d CROSS JOIN q
),
scored AS (
  SELECT movie_id, title,
    round(sum(ln(1 + (s.n - f.df + 0.5) / (f.df + 0.5)) * tf * 2.2
              / (tf + 1.2 * (1 - 0.75 + 0.75 * dl / s.avgdl))), 6) AS score
  FROM tfs JOIN dfs f USING (t) CROSS JOIN stats s
  GROUP BY movie_id, title HAVING sum(tf) > 0
)
SELECT rank, movie_id, title, score FROM (
  SELECT row_number() OVER (ORDER BY score DESC, movie_id) AS rank, movie_id, title, score FROM scored
) WHERE rank <= {k}"""


SEARCH_TITLES = _bm25("title", "title IS NOT NULL", "garden", 3)

SEARCH_ALL_FIELDS = _bm25(
    "concat_ws(' ', title, array_to_string(genres, ' '), CAST(release_year AS VARCHAR), external_id)",
    "TRUE",
    "golden river drama 2012",
    1,
)

ANSWER_REQUEST_LOG = f"""
SELECT request_id, 'similar' AS kind, 'similar' AS section, rank, movie_id, title, poster_url, score
FROM ({SIMILAR_MOVIES_REPORT})
UNION ALL
SELECT request_id, 'user' AS kind, section, rank, movie_id, title, poster_url, score
FROM ({USER_RECS_REPORT})"""

UNANSWERED_REQUESTS = _with(ITEMS_CTE, factors_cte()) + f"""
, reqs AS (SELECT DISTINCT request_id, kind, movie_id, user_id FROM rec_requests),
answered AS (SELECT DISTINCT request_id FROM ({ANSWER_REQUEST_LOG}))
SELECT request_id, kind,
  CASE WHEN (kind = 'similar' AND NOT coalesce(movie_id IN (SELECT movie_id FROM items), false))
         OR (kind = 'user' AND NOT coalesce(user_id IN (SELECT user_id FROM user_factors), false))
       THEN 'unknown_subject'
       WHEN (kind = 'similar' AND NOT coalesce(movie_id IN (SELECT id FROM cur WHERE kind = 'movie'), false))
         OR (kind = 'user' AND NOT coalesce(user_id IN (SELECT id FROM cur WHERE kind = 'user'), false))
       THEN 'no_factor'
       ELSE 'empty' END AS reason
FROM reqs WHERE request_id NOT IN (SELECT request_id FROM answered)"""

_PUBLISHED_ITEMS = """
SELECT i.movie_id, i.title, i.release_year, i.genres, i.external_id,
  CASE WHEN c.factor IS NOT NULL THEN {'factor': c.factor, 'version': c.version, 'trained_at': c.trained_at} END AS model
FROM items i LEFT JOIN cur c ON c.kind = 'movie' AND c.id = i.movie_id"""

PUBLISH_FACTOR_SNAPSHOT = _with(ITEMS_CTE, factors_cte()) + _PUBLISHED_ITEMS

FLATTEN_MODELS = _with(ITEMS_CTE, factors_cte()) + f"""
, published AS ({_PUBLISHED_ITEMS})
SELECT 'movie' AS kind, movie_id AS id, model.factor AS factor, model.version AS version, model.trained_at AS trained_at
FROM published
UNION ALL
SELECT 'user', id, factor, version, trained_at FROM cur WHERE kind = 'user'"""

LOAD_RATINGS_AND_CATALOG = _with(RATINGS_CTE, ITEMS_CTE) + f"""
, jl AS ({JOIN_ITEM_LINKS})
SELECT 'ratings' AS table_name, (SELECT count(*) FROM rating_log) AS source_rows,
       (SELECT count(*) FROM ratings) AS stored_rows,
       (SELECT count(*) FROM rl_classified WHERE reason IS NOT NULL) AS rejected_rows,
       CAST(NULL AS BIGINT) AS distinct_keys,
       (SELECT count(*) FROM rating_log) = (SELECT count(*) FROM rl_classified) AS ok
UNION ALL
SELECT 'items', (SELECT count(*) FROM jl), (SELECT count(*) FROM items), 0,
       (SELECT count(DISTINCT movie_id) FROM jl),
       (SELECT count(*) FROM items) = (SELECT count(DISTINCT movie_id) FROM jl)"""

# The five demonstration calls: subjects chosen by rating counts over the data.
_DEMO_REQUESTS = _with(RATINGS_CTE, ITEMS_CTE, factors_cte()) + """
, mv AS (
  SELECT i.movie_id, (SELECT count(*) FROM ratings r WHERE r.movie_id = i.movie_id) AS n
  FROM items i WHERE i.movie_id IN (SELECT id FROM cur WHERE kind = 'movie')
),
uv AS (
  SELECT c.id AS user_id, (SELECT count(*) FROM ratings r WHERE r.user_id = c.id) AS n
  FROM cur c WHERE c.kind = 'user'
),
a AS (SELECT movie_id FROM mv ORDER BY n DESC, movie_id LIMIT 1),
b AS (SELECT min(movie_id) AS movie_id FROM mv),
u AS (SELECT user_id FROM uv ORDER BY n DESC, user_id LIMIT 1)
SELECT CAST(1 AS BIGINT) AS request_id, 'similar' AS kind, (SELECT movie_id FROM a) AS movie_id,
       CAST(NULL AS BIGINT) AS user_id, 5 AS num, 5 AS num_last, CAST(NULL AS VARCHAR) AS title_exclude,
       CAST(NULL AS VARCHAR) AS genre, CAST(NULL AS INTEGER) AS min_year
UNION ALL SELECT 2, 'similar', (SELECT movie_id FROM a), NULL, 5, 5, 'garden', NULL, NULL
UNION ALL SELECT 3, 'similar', (SELECT movie_id FROM b), NULL, 5, 5, NULL, 'children', NULL
UNION ALL SELECT 4, 'user', NULL, (SELECT user_id FROM u), 5, 5, NULL, NULL, NULL
UNION ALL SELECT 5, 'user', NULL, (SELECT user_id FROM u), 5, 5, NULL, NULL, 2012"""

DEMO_RECOMMENDATIONS = f"""
WITH demo_requests AS ({_DEMO_REQUESTS})
SELECT CAST(request_id AS INTEGER) AS call, section, rank, movie_id, title, poster_url, score
FROM ({ANSWER_REQUEST_LOG.replace("FROM rec_requests", "FROM demo_requests")})"""

FACTOR_TABLES = _with(RATINGS_CTE) + """
, train AS (SELECT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT DISTINCT 'user' AS kind, user_id AS id, 20 AS rank FROM train
UNION ALL SELECT DISTINCT 'movie', movie_id, 20 FROM train"""


RATINGS_BY_MONTH = _with(RATINGS_CTE) + """
SELECT year(rated_at) AS year, month(rated_at) AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2"""

ANSWER_WITH_POPULAR_MOVIES = _with(RATINGS_CTE, ITEMS_CTE) + f"""
, missing AS ({UNANSWERED_REQUESTS}),
cands AS (
  SELECT i.*, {tokens('i.title')} AS tokens, p.n_users FROM items i JOIN (
    SELECT movie_id, count(DISTINCT user_id) AS n_users FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
  ) p ON p.movie_id = i.movie_id
),
q AS (
  SELECT DISTINCT r.request_id, r.kind, r.movie_id, coalesce(r.num, 10) AS k, lower(r.title_exclude) AS term, r.genre, r.min_year
  FROM rec_requests r JOIN missing m ON m.request_id = r.request_id
),
ranked AS (
  SELECT q.request_id, q.kind, q.k, c.movie_id, c.title, c.external_id, c.n_users,
         row_number() OVER (PARTITION BY q.request_id ORDER BY c.n_users DESC, c.movie_id) AS rank
  FROM q JOIN cands c ON {_FILTERS} AND (q.kind <> 'similar' OR q.movie_id IS NULL OR q.movie_id <> c.movie_id)
)
SELECT r.request_id, r.kind, r.rank, r.movie_id, r.title, {POSTER_URL_EXPR} AS poster_url, r.n_users
FROM ranked r LEFT JOIN posters p ON p.tmdb_id = TRY_CAST(r.external_id AS BIGINT) WHERE r.rank <= r.k"""

COMPARE_MODEL_RUNS = _with(ITEMS_CTE, factors_cte()) + """
, runs AS (
  SELECT version, row_number() OVER (ORDER BY max(trained_at) DESC, version DESC) AS run FROM factors GROUP BY version
),
vecs AS (SELECT r.run, f.kind, f.id, f.factor FROM factors f JOIN runs r ON r.version = f.version AND r.run <= 2 WHERE f.valid),
users AS (SELECT id FROM vecs WHERE kind = 'user' GROUP BY id HAVING count(*) = 2),
lists AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run, user_id ORDER BY score DESC, movie_id) AS rank FROM (
      SELECT u.run, u.id AS user_id, m.id AS movie_id, list_dot_product(u.factor, m.factor) AS score
      FROM vecs u JOIN vecs m ON u.kind = 'user' AND m.kind = 'movie' AND m.run = u.run
      JOIN items i ON i.movie_id = m.id JOIN users s ON s.id = u.id
    ) WHERE isfinite(score)
  ) WHERE rank <= 10
),
pairs AS (
  SELECT user_id, movie_id, max(CASE WHEN run = 1 THEN rank END) AS now, max(CASE WHEN run = 2 THEN rank END) AS earlier
  FROM lists GROUP BY user_id, movie_id
)
SELECT u.id AS user_id, count(p.now + p.earlier) AS n_kept, count(p.now) - count(p.now + p.earlier) AS n_new,
       count(p.earlier) - count(p.now + p.earlier) AS n_dropped, coalesce(bool_or(p.now = 1 AND p.earlier = 1), false) AS same_first
FROM users u LEFT JOIN pairs p ON p.user_id = u.id GROUP BY u.id"""

GENRE_CHARTS = _with(RATINGS_CTE, ITEMS_CTE) + f"""
, rated AS (
  SELECT movie_id, avg(rating) AS mean_rating, count(DISTINCT user_id) AS n_users FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id HAVING n_users >= 20
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_users DESC, movie_id) AS rank FROM (
    SELECT i.movie_id, i.title, i.external_id, r.mean_rating, r.n_users, unnest(list_distinct(i.genres)) AS genre
    FROM items i JOIN rated r ON r.movie_id = i.movie_id
  )
)
SELECT r.genre, r.rank, r.movie_id, r.title, {POSTER_URL_EXPR} AS poster_url, r.mean_rating, r.n_users
FROM ranked r LEFT JOIN posters p ON p.tmdb_id = TRY_CAST(r.external_id AS BIGINT) WHERE r.rank <= 10"""
