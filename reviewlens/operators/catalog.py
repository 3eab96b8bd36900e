"""Catalog preparation: review counts, list checks, defaults and item titles.

Items have two identities: reviews carry an item id and a title, the catalog
only a title. Everything here joins on exact title text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import list_or_null

CONTENT_COLUMNS = ["title", "authors", "categories", "review_count"]


def review_counts(reviews: DataFrame) -> DataFrame:
    """Rows per exact title of the review log, NULL as its own group."""
    return reviews.groupBy("title").agg(F.count(F.lit(1)).alias("review_count"))


def attach_review_counts(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join of the catalog to per-title review counts; unreviewed titles get NULL.

    The counts table has one row per distinct title, so the join never
    multiplies catalog rows. A NULL catalog title matches nothing.
    """
    counts = review_counts(reviews).where(F.col("title").isNotNull())
    return catalog.join(counts, "title", "left")


def malformed_list_rows(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose authors or categories are set but not a list literal."""
    return catalog.where(~(list_or_null("authors") & list_or_null("categories")))


def build_content_catalog(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed catalog titles with well-formed list columns and their review counts.

    Sparse columns are dropped; repeated catalog rows stay repeated.
    """
    with_counts = attach_review_counts(catalog.where(F.col("title").isNotNull()), reviews)
    kept = with_counts.where(
        F.col("review_count").isNotNull() & list_or_null("authors") & list_or_null("categories")
    )
    return kept.select(*CONTENT_COLUMNS)


def fill_defaults(content: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """NULL authors and categories become ``unknown``; a NULL review count becomes 0."""
    return content.select(
        "title",
        F.coalesce(F.col("authors"), F.lit(unknown)).alias("authors"),
        F.coalesce(F.col("categories"), F.lit(unknown)).alias("categories"),
        F.coalesce(F.col("review_count"), F.lit(0).cast("bigint")).alias("review_count"),
    )


def filter_popular(content: DataFrame, above: int = 5000) -> DataFrame:
    """Titles whose review count is strictly above ``above``."""
    return content.where(F.col("review_count") > F.lit(above))


def lookup_titles(requests: DataFrame, content: DataFrame) -> DataFrame:
    """Exact-title matches of each request's liked title in the content catalog."""
    matches = content.select(F.col("title").alias("liked_title"), "title", "review_count")
    return requests.select("request_id", "liked_title").join(matches, "liked_title").select(
        "request_id", "title", "review_count"
    )


def image_catalog(catalog: DataFrame) -> DataFrame:
    """Display catalog: title, description, authors and cover image, unfiltered."""
    return catalog.select("title", "description", "authors", "image")


def dropped_rows(catalog: DataFrame, content: DataFrame) -> DataFrame:
    """Distinct (title, authors, categories) of the catalog that the content catalog lacks.

    ``exceptAll`` would keep multiplicity; this is a set difference where NULL
    equals NULL, planned as a null-safe anti join plus a distinct.
    """
    triples = ["title", "authors", "categories"]
    return catalog.select(*triples).subtract(content.select(*triples))


def match_titles(titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``catalog_title`` and ``match`` to ``titles`` (one row per ``title``).

    'exact' is the same title in the catalog; 'loose' one that differs only in
    case and white space, the smallest if there are several; else 'none'.
    """
    folded = F.trim(F.regexp_replace(F.lower("title"), r"\s+", " "))
    known = catalog.select("title").where(F.col("title").isNotNull()).distinct()
    loose = known.groupBy(folded.alias("_folded")).agg(F.min("title").alias("_loose"))
    exact = known.select("title", F.col("title").alias("_exact"))
    matched = titles.join(exact, "title", "left").withColumn("_folded", folded).join(loose, "_folded", "left")
    kind = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_loose").isNotNull(), "loose").otherwise("none")
    return matched.select(*titles.columns, F.coalesce("_exact", "_loose").alias("catalog_title"), kind.alias("match"))


def item_titles(reviews: DataFrame) -> DataFrame:
    """One display title per reviewed item: its most frequent non-NULL title.

    Ties go to the smallest title; an item whose titles are all NULL gets NULL.
    ``mode`` aggregates partially per task, so a hot item costs one small map
    per task rather than one huge group.
    """
    return reviews.groupBy("item_id").agg(F.mode("title", deterministic=True).alias("title"))


def split_in_half(content: DataFrame) -> DataFrame:
    """Add ``half``: 1 for the first floor(n/2) rows in full column order, 2 for the rest."""
    from reviewlens.operators.positions import with_position

    total = content.count()
    order = [F.col(c).asc_nulls_first() for c in content.columns]
    positioned = with_position(content, order, "_half_pos")
    half = F.when(F.col("_half_pos") < F.lit(total // 2), F.lit(1)).otherwise(F.lit(2)).cast("int")
    return positioned.withColumn("half", half).drop("_half_pos")
