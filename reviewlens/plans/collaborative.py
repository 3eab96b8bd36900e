"""Collaborative-filtering jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the tables, reads what it
needs with declared schemas, and returns a DataFrame. Jobs that store results
write them under the dataset's output folder (see ``reviewlens.context``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.context import dataset_root, ensure_checkpoint_dir, input_stamp, run_folder
from reviewlens.operators import catalog, collaborative, fold_in, indexing, interactions, list_metrics, model_choice, neighbors, sampling
from reviewlens.sources.sinks import write_batches, write_parquet
from reviewlens.sources.tables import read_table

SERVED_USERS = 100
EVALUATION_USERS = 1000
FOLDS = 3


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_reviews")


def _interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions.build_interactions(_reviews(spark, tables_dir))


def build_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions written as Parquet in ten repeatable batch folders, then read back."""
    path = run_folder(spark, tables_dir, "interactions")
    batched = sampling.hash_batches(_interactions(spark, tables_dir), ["user_id", "item_id"], n=10, seed=42)
    write_batches(batched, path)
    return spark.read.schema(batched.schema).parquet(path).select("user_id", "item_id", "rating")


def average_duplicate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per exact (user_id, item_id), before incomplete rows are removed."""
    return interactions.average_duplicate_ratings(_reviews(spark, tables_dir))


def audit_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averaged rows that training cannot use: a NULL user, item or rating."""
    averaged = interactions.average_duplicate_ratings(_reviews(spark, tables_dir))
    return interactions.incomplete_rows(averaged, ["user_id", "item_id", "rating"])


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated items per user after averaging repeats."""
    return interactions.user_activity(_interactions(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most active users with their rank."""
    return interactions.top_users(_interactions(spark, tables_dir), SERVED_USERS)


def restrict_to_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions of the 100 most active users."""
    inter = _interactions(spark, tables_dir)
    return interactions.restrict_to_users(inter, interactions.top_users(inter, SERVED_USERS))


def build_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served training set with dense indexes; stored with its two dictionaries."""
    root = run_folder(spark, tables_dir, "training_set")
    training, users, items = collaborative.build_training_set(_interactions(spark, tables_dir), SERVED_USERS)
    write_parquet(training, f"{root}/ratings")
    write_parquet(users, f"{root}/user_index")
    write_parquet(items, f"{root}/item_index")
    return spark.read.parquet(f"{root}/ratings")


def fit_id_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and item dictionaries over all interactions, most frequent first."""
    indexes = indexing.fit_id_indexes(_interactions(spark, tables_dir), ["user_id", "item_id"])
    users = indexes["user_id"].select(F.lit("user").alias("kind"), "label", "idx")
    items = indexes["item_id"].select(F.lit("item").alias("kind"), "label", "idx")
    return users.unionByName(items)


def _model_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder of a model's bundles for the review log as it is now."""
    return f"models/{name}/input={input_stamp(spark, tables_dir, 'book_reviews')}"


def bundle_path(spark: SparkSession, tables_dir: str) -> str | None:
    """Path of the newest complete served bundle, or None."""
    return collaborative.newest_bundle(spark, f"{dataset_root(spark, tables_dir)}/{_model_folder(spark, tables_dir, 'als_served')}")


def served_bundle(spark: SparkSession, tables_dir: str, retrain: bool = False) -> collaborative.Bundle:
    """Load the served model bundle, training and saving it first when none exists.

    ``retrain=True`` saves a new bundle beside the old ones; the newest is served.
    """
    path = bundle_path(spark, tables_dir)
    if not retrain and path is not None:
        return collaborative.load_bundle(spark, path)
    path = run_folder(spark, tables_dir, _model_folder(spark, tables_dir, "als_served"))
    return train_served(_reviews(spark, tables_dir), path)


def train_served(reviews: DataFrame, path: str) -> collaborative.Bundle:
    """Train the served model on a review log and save it at ``path``."""
    training, users, items = collaborative.build_training_set(interactions.build_interactions(reviews), SERVED_USERS)
    training = training.persist()
    params = collaborative.AlsParams()
    model = collaborative.train_als(training, params)
    bundle = collaborative.Bundle(model=model, user_index=users, item_index=items, params=params)
    collaborative.save_bundle(bundle, path)
    training.unpersist()
    return collaborative.load_bundle(reviews.sparkSession, path)


def train_als_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned factors of the served model, one row per trained user and item."""
    bundle = served_bundle(spark, tables_dir)
    return collaborative.factors_table(bundle.model, bundle.user_index, bundle.item_index)


def recommended_titles(reviews: DataFrame, recs: DataFrame) -> DataFrame:
    """``item_id, title`` of the items in ``recs`` alone.

    The served model lists ten items for each of its ``SERVED_USERS`` users, so the
    item ids are few enough to send to every task that reads the review log.
    """
    items = recs.select("item_id").distinct()
    return catalog.item_titles(reviews.join(F.broadcast(items), "item_id", "left_semi"))


def top_reader_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten titles for each of the 100 most active readers, stored as Parquet.

    Uses the served bundle (trained and saved on first use) and names each
    item by its most frequent review title.
    """
    bundle = served_bundle(spark, tables_dir)
    users = bundle.user_index.select(F.col("idx").alias("user_index"), F.col("label").alias("user_id"))
    ensure_checkpoint_dir(spark)
    recs = collaborative.recommend(bundle.model, users, bundle.item_index, k=10).checkpoint()
    titles = recommended_titles(_reviews(spark, tables_dir), recs)
    result = (
        recs.join(users, "user_index")
        .join(titles, "item_id", "left")
        .select("user_id", "rank", "item_id", "title", "score")
    )
    path = run_folder(spark, tables_dir, "top_reader_recommendations")
    write_parquet(result, path)
    return spark.read.parquet(path)


def encode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests translated to the served model's user indexes; unknown users skipped."""
    bundle = served_bundle(spark, tables_dir)
    requests = read_table(spark, tables_dir, "rec_requests").select("request_id", "user_id")
    encoded = indexing.encode_ids(requests, "user_id", bundle.user_index, "user_index", on_unknown="skip")
    return encoded.select("request_id", "user_id", "user_index")


def known_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the served model knows each request's user."""
    bundle = served_bundle(spark, tables_dir)
    requests = read_table(spark, tables_dir, "rec_requests").select("request_id", "user_id")
    return indexing.known_users(requests, bundle.user_index)


def recommend_by_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten collaborative recommendations per request whose user the served model knows."""
    bundle = served_bundle(spark, tables_dir)
    requests = read_table(spark, tables_dir, "rec_requests").select("request_id", "user_id")
    return recommend_requests(bundle, requests)


def recommend_requests(bundle: collaborative.Bundle, requests: DataFrame, k: int = 10) -> DataFrame:
    """``request_id, rank, item_id, score`` for every request with a known user.

    Scores are computed once per distinct user, then fanned out to requests.
    """
    encoded = indexing.encode_ids(requests, "user_id", bundle.user_index, "user_index", on_unknown="skip")
    recs = collaborative.recommend(bundle.model, encoded.select("user_index"), bundle.item_index, k=k)
    return encoded.select("request_id", "user_index").join(recs, "user_index").select(
        "request_id", "rank", "item_id", "score"
    )


# ---- evaluation model: all users indexed, fitted on the 80% train part ----


def evaluation_path(spark: SparkSession, tables_dir: str) -> str | None:
    """Path of the newest complete evaluation bundle, or None."""
    return collaborative.newest_bundle(spark, f"{dataset_root(spark, tables_dir)}/{_model_folder(spark, tables_dir, 'als_evaluation')}")


def _indexed_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All interactions, split 80/20, with user and item indexes; and the two dictionaries."""
    ensure_checkpoint_dir(spark)
    inter = _interactions(spark, tables_dir).checkpoint()
    indexes = indexing.fit_id_indexes(inter, ["user_id", "item_id"])
    users, items = indexes["user_id"], indexes["item_id"]
    split = sampling.train_test_split(inter, ["user_id", "item_id"], train=0.8, seed=42)
    split = indexing.encode_ids(split, "user_id", users, "user_index", on_unknown="error")
    split = indexing.encode_ids(split, "item_id", items, "item_index", on_unknown="error").checkpoint()
    return split, users, items


def _evaluation(spark: SparkSession, tables_dir: str):
    """The evaluation bundle: all users and items indexed, fitted on the 80% train part.

    Fitted and stored on first use, with its split, so predictions, errors and
    recommendations of the evaluation model all come from one fit.
    """
    path = evaluation_path(spark, tables_dir)
    if path is None:
        path = run_folder(spark, tables_dir, _model_folder(spark, tables_dir, "als_evaluation"))
        split, users, items = _indexed_split(spark, tables_dir)
        params = collaborative.AlsParams()
        model = collaborative.train_als(split.where(F.col("part") == "train"), params)
        bundle = collaborative.Bundle(model=model, user_index=users, item_index=items, params=params)
        collaborative.save_bundle(bundle, path, extra={"split": split})
    bundle = collaborative.load_bundle(spark, path)
    split = spark.read.parquet(f"{path}/split")
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    return bundle, split, train, test


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of the evaluation model; unseen users or items dropped."""
    bundle, _, _, test = _evaluation(spark, tables_dir)
    preds = collaborative.predict_ratings(bundle.model, test)
    return preds.select("user_id", "item_id", "rating", F.col("prediction").cast("float").alias("prediction"))


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of the hold-out predictions and the number scored."""
    return collaborative.rmse(predict_ratings(spark, tables_dir))


def evaluate_als_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split sizes, hold-out RMSE and the global-mean baseline's RMSE on the same pairs."""
    bundle, split, train, test = _evaluation(spark, tables_dir)
    mean_train = train.agg(F.avg("rating")).first()[0]
    err = F.col("rating") - F.col("prediction").cast("double")
    base = F.col("rating") - F.lit(mean_train)
    errors = collaborative.predict_ratings(bundle.model, test).select((err * err).alias("err"), (base * base).alias("base"))
    # Split sizes and errors are summed side by side; no row has to find its prediction.
    return split.select("part").unionByName(errors, allowMissingColumns=True).agg(
        F.count_if(F.col("part") == "train").cast("bigint").alias("train_rows"),
        F.count_if(F.col("part") == "test").cast("bigint").alias("test_rows"),
        F.count("err").alias("scored_rows"),
        F.sqrt(F.avg("err")).alias("rmse"),
        F.sqrt(F.avg("base")).alias("baseline_rmse"),
    )


def recommend_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten items for each of the 1,000 most active users that occur in the train part.

    The model has factors for exactly the users and items of the train part.
    """
    bundle, split, _, _ = _evaluation(spark, tables_dir)
    ranked = interactions.top_users(split.select("user_id", "item_id"), EVALUATION_USERS)
    chosen = indexing.encode_ids(ranked, "user_id", bundle.user_index, "user_index", on_unknown="skip")
    recs = collaborative.recommend(bundle.model, chosen.select("user_index"), bundle.item_index, k=10)
    return chosen.select("user_index", "user_id").join(recs, "user_index").select("user_id", "rank", "item_id", "score")


def choose_model_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated error of four settings on the train part alone, the best one marked."""
    split, _, _ = _indexed_split(spark, tables_dir)
    train = split.where(F.col("part") == "train").drop("part")
    folds = sampling.assign_batches(train, ["user_id", "item_id"], n=FOLDS, seed=42).withColumnRenamed("batch", "fold")
    settings = [collaborative.AlsParams(rank=rank, reg=reg) for rank in (10, 20) for reg in (0.1, 0.3)]
    return model_choice.cross_validate(folds, settings)


def evaluate_top_lists(spark: SparkSession, tables_dir: str, k: int = 10, liked_above: float = 4) -> DataFrame:
    """Per user, how many liked hold-out items the model's list has, beside a list of popular items.

    The means of each method are stored as a report.
    """
    bundle, _, train, test = _evaluation(spark, tables_dir)
    seen = train.select("user_id", "user_index", "item_id")
    relevant = test.where(F.col("rating") > liked_above).join(seen.select("user_id").distinct(), "user_id", "left_semi").select("user_id", "item_id")
    users = seen.join(relevant, "user_id", "left_semi").groupBy("user_id", F.col("user_index").alias("id")).agg(F.collect_set("item_id").alias("seen"))
    items = indexing.decode_ids(bundle.model.itemFactors, "id", bundle.item_index, "item_id")
    queries = users.join(bundle.model.userFactors, "id")
    als = neighbors.top_k(
        queries, items, k=k, query_keys=["user_id"], query_vec="features", group="item_id", cand_vec="features", metric="dot", float_scores=True, exclude="seen"
    )
    popular = list_metrics.unseen_popular(seen.select("user_id", "item_id"), k)
    scored = [list_metrics.score_lists(lists, relevant, k).select(F.lit(name).alias("method"), "*") for name, lists in (("als", als), ("popular", popular))]
    path = run_folder(spark, tables_dir, "top_list_evaluation")
    write_parquet(scored[0].unionByName(scored[1]), f"{path}/users")
    stored = spark.read.parquet(f"{path}/users")
    write_parquet(list_metrics.mean_metrics(stored, k), f"{path}/report")
    return stored


def recommend_new_readers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten items for every reader outside the served model who rated at least one of its items."""
    bundle = served_bundle(spark, tables_dir)
    items = indexing.decode_ids(bundle.model.itemFactors, "id", bundle.item_index, "item_id").select("item_id", "features")
    known = bundle.user_index.select(F.col("label").alias("user_id"))
    ratings = _interactions(spark, tables_dir).join(known, "user_id", "left_anti")
    ensure_checkpoint_dir(spark)
    readers = fold_in.fold_in(ratings, items, bundle.params.reg).checkpoint()
    lists = neighbors.top_k(
        readers, items, k=k, query_keys=["user_id"], query_vec="features", group="item_id", cand_vec="features", metric="dot", float_scores=True
    )
    titles = catalog.item_titles(_reviews(spark, tables_dir).join(items.select("item_id"), "item_id", "left_semi"))
    named = lists.join(readers.select("user_id", "rated_items"), "user_id").join(titles, "item_id", "left")
    return named.select("user_id", "rank", "item_id", "title", F.col("score").cast("float").alias("score"), "rated_items")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions tagged 'train' or 'test', 80/20, repeatable."""
    return sampling.train_test_split(_interactions(spark, tables_dir), ["user_id", "item_id"], train=0.8, seed=42)


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions tagged with a batch from 1 to 10, repeatable."""
    return sampling.assign_batches(_interactions(spark, tables_dir), ["user_id", "item_id"], n=10, seed=42)


def build_numeric_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users indexed, item ids read as base-10 integers; other ids dropped."""
    inter = _interactions(spark, tables_dir)
    users = indexing.fit_id_index(inter, "user_id")
    encoded = indexing.encode_ids(inter, "user_id", users, "user_index", on_unknown="error")
    digits = F.col("item_id").rlike(r"^[0-9]+$")
    as_int = F.when(digits, F.regexp_replace("item_id", r"^0+(?=.)", "").try_cast("long"))
    numeric = encoded.withColumn("_item_long", as_int).where(
        F.col("_item_long").isNotNull() & (F.col("_item_long") <= F.lit(indexing.MAX_ALS_ID))
    )
    return numeric.select(
        F.col("user_index").cast("int").alias("user_index"),
        F.col("_item_long").cast("int").alias("item"),
        F.col("rating").cast("float").alias("rating"),
    )


def incremental_interactions_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored interactions kept current by merging one landing day at a time."""
    from reviewlens.operators import incremental

    table = f"{dataset_root(spark, tables_dir)}/interactions_incremental"
    incremental.merge_landing_days(_reviews(spark, tables_dir), table)
    return incremental.current_interactions(spark, table)


# ---- reference SQL (DuckDB, over the input tables as views) for jobs with an exact answer ----

RATINGS_CTE = r"""
parsed AS (
  SELECT user_id, item_id, TRY_CAST(regexp_replace(score_raw, '^\s+|\s+$', '', 'g') AS DOUBLE) AS rating
  FROM book_reviews),
averaged AS (SELECT user_id, item_id, avg(rating) AS rating FROM parsed GROUP BY user_id, item_id),
interactions AS (SELECT * FROM averaged WHERE user_id IS NOT NULL AND rating IS NOT NULL),
activity AS (SELECT user_id, count(*) AS item_count FROM interactions GROUP BY user_id),
ranked_users AS (
  SELECT user_id, item_count, row_number() OVER (ORDER BY item_count DESC, user_id) AS rnk FROM activity),
top_users AS (SELECT user_id, item_count, rnk FROM ranked_users WHERE rnk <= 100),
kept AS (SELECT * FROM interactions WHERE user_id IN (SELECT user_id FROM top_users)),
kept_users AS (
  SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS user_index
  FROM kept GROUP BY user_id),
kept_items AS (
  SELECT item_id, CAST(row_number() OVER (ORDER BY count(*) DESC, item_id) - 1 AS INTEGER) AS item_index
  FROM kept GROUP BY item_id)
"""

BUILD_INTERACTIONS_SQL = f"WITH {RATINGS_CTE} SELECT user_id, item_id, rating FROM interactions"
AVERAGE_DUPLICATE_RATINGS_SQL = f"WITH {RATINGS_CTE} SELECT user_id, item_id, rating FROM averaged"
AUDIT_INCOMPLETE_ROWS_SQL = (
    f"WITH {RATINGS_CTE} SELECT user_id, item_id, rating FROM averaged "
    "WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL"
)
USER_ACTIVITY_SQL = f"WITH {RATINGS_CTE} SELECT user_id, item_count FROM activity"
TOP_USERS_SQL = f"WITH {RATINGS_CTE} SELECT user_id, item_count, CAST(rnk AS INTEGER) AS rank FROM top_users"
RESTRICT_TO_TOP_USERS_SQL = f"WITH {RATINGS_CTE} SELECT user_id, item_id, rating FROM kept"
BUILD_TRAINING_SET_SQL = f"""WITH {RATINGS_CTE}
SELECT k.user_id, k.item_id, k.rating, u.user_index, i.item_index
FROM kept k JOIN kept_users u USING (user_id) JOIN kept_items i USING (item_id)"""
FIT_ID_INDEX_SQL = f"""WITH {RATINGS_CTE}
SELECT 'user' AS kind, user_id AS label, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS idx
FROM interactions GROUP BY user_id
UNION ALL
SELECT 'item' AS kind, item_id AS label, CAST(row_number() OVER (ORDER BY count(*) DESC, item_id) - 1 AS INTEGER) AS idx
FROM interactions GROUP BY item_id"""
BUILD_NUMERIC_TRAINING_SET_SQL = f"""WITH {RATINGS_CTE},
all_users AS (
  SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS user_index
  FROM interactions GROUP BY user_id)
SELECT u.user_index, CAST(TRY_CAST(i.item_id AS BIGINT) AS INTEGER) AS item, CAST(i.rating AS FLOAT) AS rating
FROM interactions i JOIN all_users u USING (user_id)
WHERE regexp_full_match(i.item_id, '[0-9]+') AND TRY_CAST(i.item_id AS BIGINT) <= 2147483647"""
ENCODE_IDS_SQL = f"""WITH {RATINGS_CTE}
SELECT r.request_id, r.user_id, u.user_index FROM rec_requests r JOIN kept_users u ON r.user_id = u.user_id"""
KNOWN_USERS_SQL = f"""WITH {RATINGS_CTE}
SELECT r.request_id, r.user_id, (u.user_id IS NOT NULL) AS known
FROM rec_requests r LEFT JOIN kept_users u ON r.user_id = u.user_id"""
INCREMENTAL_INTERACTIONS_SQL = f"""WITH {RATINGS_CTE}
SELECT user_id, item_id, avg(rating) AS rating, count(rating) AS rating_count
FROM parsed WHERE user_id IS NOT NULL GROUP BY user_id, item_id HAVING count(rating) > 0"""


def _hash_order_sql(salt: str) -> str:
    """Rows of the interactions with their position in the seeded md5 order of the sampling operators."""
    u = (
        "CAST(CAST(('0x' || substr(md5(concat_ws(chr(1), '42', '" + salt + "', "
        "coalesce('v' || user_id, 'n'), coalesce('v' || item_id, 'n'))), 1, 8)) AS UBIGINT) AS DOUBLE) / 4294967296.0"
    )
    return (
        f"hashed AS (SELECT user_id, item_id, rating, {u} AS u FROM interactions), "
        "ordered AS (SELECT *, row_number() OVER (ORDER BY u, user_id NULLS FIRST, item_id NULLS FIRST) - 1 AS pos, "
        "count(*) OVER () AS n FROM hashed)"
    )


ASSIGN_BATCHES_SQL = f"""WITH {RATINGS_CTE}, {_hash_order_sql('batch')}
SELECT user_id, item_id, rating, CAST(floor(pos * 10 / n) + 1 AS INTEGER) AS batch FROM ordered"""
TRAIN_TEST_SPLIT_SQL = f"""WITH {RATINGS_CTE}, {_hash_order_sql('holdout')}
SELECT user_id, item_id, rating, CASE WHEN pos < round(0.8 * n) THEN 'train' ELSE 'test' END AS part FROM ordered"""
