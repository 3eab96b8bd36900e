"""Catalog and content-feature jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.context import dataset_root, input_stamp, latest_committed, run_folder
from reviewlens.operators import catalog, features, misspelt, reception
from reviewlens.plans.sentiment import SCORE_SQL
from reviewlens.sources.sinks import write_batches, write_csv_quoted, write_parquet
from reviewlens.sources.tables import read_table

POPULAR_ABOVE = 5000


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_catalog")


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_reviews")


def content_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.build_content_catalog(_catalog(spark, tables_dir), _reviews(spark, tables_dir))


def filled_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.fill_defaults(content_catalog(spark, tables_dir))


# ---- catalog preparation ----


def build_content_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content catalog, stored as two Parquet halves that hold every row once."""
    root = run_folder(spark, tables_dir, "content_catalog")
    halves = catalog.split_in_half(content_catalog(spark, tables_dir))
    write_batches(halves, root, batch_col="half")
    return spark.read.schema(halves.schema).parquet(root).select(*catalog.CONTENT_COLUMNS)


def review_counts_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per exact title of the review log."""
    return catalog.review_counts(_reviews(spark, tables_dir))


def attach_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with their review counts (NULL when unreviewed)."""
    cat = _catalog(spark, tables_dir).select(
        "title", "description", "authors", "publisher", "categories", "ratings_count"
    )
    return catalog.attach_review_counts(cat, _reviews(spark, tables_dir)).select(
        "title", "description", "authors", "publisher", "categories", "ratings_count", "review_count"
    )


def malformed_list_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows the content catalog rejects for a non-list authors or categories value."""
    return catalog.malformed_list_rows(_catalog(spark, tables_dir)).select("title", "authors", "categories")


def fill_catalog_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content catalog with 'Unknown' authors and categories and zero counts filled in."""
    return filled_catalog(spark, tables_dir)


def popular_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content catalog rows with more than 5,000 reviews."""
    return catalog.filter_popular(content_catalog(spark, tables_dir), POPULAR_ABOVE)


def lookup_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content catalog entries matching each request's liked title exactly."""
    requests = read_table(spark, tables_dir, "rec_requests")
    return catalog.lookup_titles(requests, content_catalog(spark, tables_dir))


def build_image_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display catalog, exported as fully quoted CSV with a header."""
    path = run_folder(spark, tables_dir, "image_catalog")
    images = catalog.image_catalog(_catalog(spark, tables_dir))
    write_csv_quoted(images, path)
    return images


def build_item_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display title per reviewed item id."""
    return catalog.item_titles(_reviews(spark, tables_dir))


def match_titles_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog title meant by each reviewed or requested title, with how often it was written."""
    reviewed = _reviews(spark, tables_dir).select("title", F.lit(1).alias("review"), F.lit(0).alias("request"))
    requests = read_table(spark, tables_dir, "rec_requests")
    asked = requests.select(F.col("liked_title").alias("title"), F.lit(0).alias("review"), F.lit(1).alias("request"))
    titles = reviewed.unionByName(asked).where(F.col("title").isNotNull()).groupBy("title")
    counted = titles.agg(F.sum("review").alias("review_count"), F.sum("request").alias("request_count"))
    matched = catalog.match_titles(counted, _catalog(spark, tables_dir))
    return matched.select("title", "catalog_title", "match", "review_count", "request_count")


def match_misspelt_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog title meant by each search with a typing error.

    The searches are the reviewed titles in lower case without their middle character.
    """
    title = F.lower("title")
    typed = _reviews(spark, tables_dir).where(F.col("title") != "").select("title").distinct()
    searches = typed.select(misspelt.drop_middle_character(title).alias("typed_title"))
    return misspelt.match_misspelt(searches, _catalog(spark, tables_dir))


def summarise_title_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How readers received every catalog title, with its most helpful review."""
    return reception.title_reception(_catalog(spark, tables_dir), _reviews(spark, tables_dir))


def split_in_half(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content catalog rows tagged with half 1 or 2 in full column order."""
    return catalog.split_in_half(content_catalog(spark, tables_dir))


def dropped_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalog triples that the content catalog drops."""
    return catalog.dropped_rows(_catalog(spark, tables_dir), content_catalog(spark, tables_dir))


# ---- content features ----


#: Title, authors, categories and popularity count by these weights.
WEIGHTED = features.FeatureParams(strip_markup=True, weights=(0.4, 0.3, 0.2, 0.1))


def _fitted_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder of what was fitted on the catalog and the review log as they are now."""
    return f"{name}/input={input_stamp(spark, tables_dir, 'book_catalog', 'book_reviews')}"


def content_model_path(spark: SparkSession, tables_dir: str) -> str | None:
    """Path of the newest completely saved content feature model, or None."""
    folder = f"{dataset_root(spark, tables_dir)}/{_fitted_folder(spark, tables_dir, 'models/content_features')}"
    return latest_committed(spark, folder, "_COMPLETE/_SUCCESS")


def content_model(spark: SparkSession, tables_dir: str, refit: bool = False) -> PipelineModel:
    """Load the saved content feature model, fitting and saving it when none exists.

    ``refit=True`` saves a new model beside the old ones; the newest is used.
    """
    path = content_model_path(spark, tables_dir)
    if not refit and path is not None:
        return PipelineModel.load(f"{path}/model")
    model = features.fit_content_features(filled_catalog(spark, tables_dir))
    path = run_folder(spark, tables_dir, _fitted_folder(spark, tables_dir, "models/content_features"))
    model.write().save(f"{path}/model")
    # Written after every stage, so a half-saved model is never picked up.
    spark.createDataFrame([("complete",)], "state string").write.text(f"{path}/_COMPLETE")
    return model


def fit_weighted_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item vectors whose parts count by chosen weights; model and vectors are stored."""
    filled = filled_catalog(spark, tables_dir)
    model = features.fit_content_features(filled, WEIGHTED)
    path = run_folder(spark, tables_dir, "weighted_features")
    model.write().save(f"{path}/model")
    write_parquet(features.item_vectors(model, filled), f"{path}/vectors")
    return spark.read.parquet(f"{path}/vectors")


def _distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filled_catalog(spark, tables_dir).select("title").distinct()


def tokenize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of each distinct content catalog title."""
    return features.title_tokenizer().transform(_distinct_titles(spark, tables_dir)).select("title", "title_tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title tokens without English stop words."""
    tokens = features.title_tokenizer().transform(_distinct_titles(spark, tables_dir))
    return features.stop_words().transform(tokens).select("title", "title_words")


def hashed_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title word counts per hashed bucket, one row per used bucket."""
    tokens = features.title_tokenizer().transform(_distinct_titles(spark, tables_dir))
    hashed = features.title_hashing().transform(features.stop_words().transform(tokens))
    return features.sparse_entries(hashed, "title_tf", ["title"], "term_count").select("title", "bucket", "term_count")


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every used (title, bucket), IDF fitted on all catalog rows."""
    filled = filled_catalog(spark, tables_dir)
    model = features.fit_content_features(filled, stages=features.title_stages())
    weighted = features.transform(model, filled.dropDuplicates(["title"]))
    return features.sparse_entries(weighted, "title_tf", ["title"], "weight", value_col="title_tfidf")


def tokenize_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author tokens of each distinct authors value (list punctuation kept)."""
    values = filled_catalog(spark, tables_dir).select("authors").distinct()
    return features.author_tokenizer().transform(values).select("authors", "author_tokens")


def tokenize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category tokens of each distinct categories value."""
    values = filled_catalog(spark, tables_dir).select("categories").distinct()
    return features.category_tokenizer().transform(values).select("categories", "category_tokens")


def embed_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-wide mean author vector per content catalog row."""
    out = features.transform(content_model(spark, tables_dir), filled_catalog(spark, tables_dir))
    return out.select("title", "authors", vector_to_array("author_vector").alias("author_vector"))


def embed_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-wide mean category vector per content catalog row."""
    out = features.transform(content_model(spark, tables_dir), filled_catalog(spark, tables_dir))
    return out.select("title", "categories", vector_to_array("category_vector").alias("category_vector"))


def scale_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count min-max scaled to [0, 1] per content catalog row."""
    filled = filled_catalog(spark, tables_dir)
    out = features.transform(features.fit_content_features(filled, stages=features.popularity_stages()), filled)
    return out.select(
        "title",
        F.col("review_count").cast("bigint").alias("review_count"),
        vector_to_array("popularity_vec")[0].alias("popularity"),
    )


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """581-wide item vector per content catalog row."""
    return features.item_vectors(content_model(spark, tables_dir), filled_catalog(spark, tables_dir))


def item_vectors_path(spark: SparkSession, tables_dir: str) -> str | None:
    """Path of the newest stored item vectors, or None."""
    return latest_committed(spark, f"{dataset_root(spark, tables_dir)}/{_fitted_folder(spark, tables_dir, 'item_vectors')}")


def fit_content_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit (or load) the content model and store one feature vector per catalog row."""
    model = content_model(spark, tables_dir)
    path = run_folder(spark, tables_dir, _fitted_folder(spark, tables_dir, "item_vectors"))
    write_parquet(features.item_vectors(model, filled_catalog(spark, tables_dir)), path)
    return spark.read.parquet(path)


def stored_item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item vectors written by :func:`fit_content_features`, built first when missing."""
    path = item_vectors_path(spark, tables_dir)
    if path is not None:
        return spark.read.parquet(path)
    return fit_content_features(spark, tables_dir)


def edition_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item ids grouped into editions linked by shared review titles."""
    from reviewlens.operators.editions import edition_groups as groups

    return groups(_reviews(spark, tables_dir))


# ---- reference SQL (DuckDB, over the input tables as views) for jobs with an exact answer ----


def _list_like(col: str) -> str:
    return (
        f"({col} IS NULL OR (starts_with({col}, '[') AND ends_with({col}, ']') "
        f"AND strpos({col}, chr(10)) = 0 AND strpos({col}, chr(13)) = 0))"
    )


_CONTENT_CTE = f"""
counts AS (SELECT title, count(*) AS review_count FROM book_reviews WHERE title IS NOT NULL GROUP BY title),
content AS (
  SELECT c.title, c.authors, c.categories, n.review_count
  FROM book_catalog c JOIN counts n ON c.title = n.title
  WHERE {_list_like('c.authors')} AND {_list_like('c.categories')}),
filled AS (
  SELECT title, coalesce(authors, 'Unknown') AS authors, coalesce(categories, 'Unknown') AS categories,
         coalesce(review_count, 0) AS review_count
  FROM content)
"""

BUILD_CONTENT_CATALOG_SQL = f"WITH {_CONTENT_CTE} SELECT title, authors, categories, review_count FROM content"
REVIEW_COUNTS_PER_TITLE_SQL = "SELECT title, count(*) AS review_count FROM book_reviews GROUP BY title"
ATTACH_REVIEW_COUNTS_SQL = f"""WITH {_CONTENT_CTE}
SELECT c.title, c.description, c.authors, c.publisher, c.categories, c.ratings_count, n.review_count
FROM book_catalog c LEFT JOIN counts n ON c.title = n.title"""
MALFORMED_LIST_ROWS_SQL = f"""SELECT title, authors, categories FROM book_catalog
WHERE NOT ({_list_like('authors')} AND {_list_like('categories')})"""
FILL_CATALOG_DEFAULTS_SQL = f"WITH {_CONTENT_CTE} SELECT title, authors, categories, review_count FROM filled"
POPULAR_TITLES_SQL = f"WITH {_CONTENT_CTE} SELECT * FROM content WHERE review_count > {POPULAR_ABOVE}"
LOOKUP_TITLE_SQL = f"""WITH {_CONTENT_CTE}
SELECT r.request_id, c.title, c.review_count FROM rec_requests r JOIN content c ON c.title = r.liked_title"""
BUILD_IMAGE_CATALOG_SQL = "SELECT title, description, authors, image FROM book_catalog"
BUILD_ITEM_TITLES_SQL = """WITH per_title AS (
  SELECT item_id, title, count(*) AS n FROM book_reviews WHERE title IS NOT NULL GROUP BY item_id, title),
best AS (
  SELECT item_id, title FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, title) AS rk FROM per_title) WHERE rk = 1)
SELECT i.item_id, b.title FROM (SELECT DISTINCT item_id FROM book_reviews) i LEFT JOIN best b USING (item_id)"""
MATCH_TITLES_SQL = r"""WITH asked AS (
  SELECT title, 1 AS review, 0 AS request FROM book_reviews
  UNION ALL SELECT liked_title, 0, 1 FROM rec_requests),
counted AS (
  SELECT title, trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS folded,
         sum(review)::BIGINT AS review_count, sum(request)::BIGINT AS request_count
  FROM asked WHERE title IS NOT NULL GROUP BY title),
loose AS (
  SELECT trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS folded, min(title) AS title
  FROM book_catalog WHERE title IS NOT NULL GROUP BY 1)
SELECT c.title, CASE WHEN e.title IS NOT NULL THEN c.title ELSE l.title END AS catalog_title,
       CASE WHEN e.title IS NOT NULL THEN 'exact' WHEN l.title IS NOT NULL THEN 'loose' ELSE 'none' END AS match,
       review_count, request_count
FROM counted c LEFT JOIN (SELECT DISTINCT title FROM book_catalog) e ON c.title = e.title
LEFT JOIN loose l ON c.folded = l.folded"""
SUMMARISE_TITLE_REVIEWS_SQL = rf"""WITH scored AS (
  SELECT title, review_text, {SCORE_SQL} AS score,
         regexp_extract(helpfulness, '\A([0-9]{{1,9}})/([0-9]{{1,9}})\z', ['helpful', 'votes']) AS v
  FROM book_reviews),
received AS (
  SELECT title, count(*) AS review_count, avg(score) FILTER (score BETWEEN 1 AND 5) AS mean_score,
         count(*) FILTER (score IN (1, 2)) AS bad, count(*) FILTER (score IN (3, 4)) AS average,
         count(*) FILTER (score = 5) AS good
  FROM scored GROUP BY title),
ranked AS (
  SELECT title, review_text, v.helpful::BIGINT AS helpful, row_number() OVER (
           PARTITION BY title ORDER BY v.helpful::BIGINT DESC, v.votes::BIGINT, review_text) AS rk
  FROM scored WHERE v.helpful <> '' AND TRY_CAST(v.helpful AS BIGINT) > 0 AND review_text <> '')
SELECT c.title, coalesce(review_count, 0) AS review_count, mean_score, coalesce(bad, 0) AS bad,
       coalesce(average, 0) AS average, coalesce(good, 0) AS good, t.review_text AS top_review, t.helpful AS top_votes
FROM (SELECT DISTINCT title FROM book_catalog WHERE title IS NOT NULL) c
LEFT JOIN received r ON c.title = r.title LEFT JOIN ranked t ON c.title = t.title AND t.rk = 1"""
SPLIT_IN_HALF_SQL = f"""WITH {_CONTENT_CTE},
ordered AS (
  SELECT *, row_number() OVER (ORDER BY title NULLS FIRST, authors NULLS FIRST, categories NULLS FIRST,
                                        review_count NULLS FIRST) - 1 AS pos,
         count(*) OVER () AS n
  FROM content)
SELECT title, authors, categories, review_count, CAST(CASE WHEN pos < n // 2 THEN 1 ELSE 2 END AS INTEGER) AS half
FROM ordered"""
DROPPED_CATALOG_ROWS_SQL = f"""WITH {_CONTENT_CTE}
SELECT title, authors, categories FROM book_catalog EXCEPT SELECT title, authors, categories FROM content"""
TOKENIZE_TITLES_SQL = f"""WITH {_CONTENT_CTE}
SELECT DISTINCT title, list_filter(regexp_split_to_array(lower(title), '[^a-z0-9_]'), lambda x: x <> '') AS title_tokens
FROM filled"""
# Spark's default English stop-word list (StopWordsRemover, 181 words), in its own order.
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself
it its itself they them their theirs themselves what which who whom this that these those am is are was were be
been being have has had having do does did doing a an the and but if or because as until while of at by for with
about against between into through during before after above below to from up down in out on off over under again
further then once here there when where why how all any both each few more most other some such no nor not only own
same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd
we'd they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't weren't haven't
hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's
let's ought that's there's what's when's where's who's why's would
""".split()
_STOP_WORD_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
REMOVE_STOP_WORDS_SQL = f"""WITH {_CONTENT_CTE},
tokens AS (
  SELECT DISTINCT title, list_filter(regexp_split_to_array(lower(title), '[^a-z0-9_]'), lambda x: x <> '') AS t
  FROM filled)
SELECT title, list_filter(t, lambda x: NOT list_contains([{_STOP_WORD_LIST}], lower(x))) AS title_words FROM tokens"""
TOKENIZE_AUTHORS_SQL = rf"""WITH {_CONTENT_CTE}
SELECT DISTINCT authors, list_filter(regexp_split_to_array(lower(authors), '\s*,\s*'), lambda x: x <> '') AS author_tokens
FROM filled"""
TOKENIZE_CATEGORIES_SQL = rf"""WITH {_CONTENT_CTE}
SELECT DISTINCT categories,
       list_filter(regexp_split_to_array(lower(categories), '\s*,\s*|\[|\]|'''), lambda x: x <> '') AS category_tokens
FROM filled"""
SCALE_POPULARITY_SQL = f"""WITH {_CONTENT_CTE},
bounds AS (SELECT min(review_count) AS lo, max(review_count) AS hi FROM filled)
SELECT title, review_count,
       CASE WHEN hi = lo THEN 0.5 ELSE (review_count - lo)::DOUBLE / (hi - lo) END AS popularity
FROM filled, bounds"""
# Connected item ids as a recursive closure over item pairs sharing a title (fine for
# test-sized groups; the job itself propagates minimum labels instead).
EDITION_GROUPS_SQL = """WITH RECURSIVE
links AS (SELECT DISTINCT item_id, title FROM book_reviews WHERE title IS NOT NULL),
pairs AS (SELECT DISTINCT a.item_id AS i, b.item_id AS j FROM links a JOIN links b USING (title)),
reach(i, j) AS (SELECT i, j FROM pairs UNION SELECT r.i, p.j FROM reach r JOIN pairs p ON r.j = p.i),
groups AS (SELECT i AS item_id, min(j) AS group_id, count(DISTINCT j) AS group_size FROM reach GROUP BY i)
SELECT d.item_id, coalesce(g.group_id, d.item_id) AS group_id, coalesce(g.group_size, 1) AS group_size
FROM (SELECT DISTINCT item_id FROM book_reviews) d LEFT JOIN groups g USING (item_id)"""
