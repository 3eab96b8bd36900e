"""Content features of catalog titles as one fitted ``pyspark.ml`` pipeline.

The 581-wide item vector concatenates, without weighting:

* positions 0-499: TF-IDF of title words hashed into 500 buckets
  (``HashingTF``: MurmurHash3 x86 32-bit, seed 42, UTF-8 bytes; IDF
  ``ln((N + 1) / (df + 1))``, Weinberger et al. 2009);
* 500-549: the mean Word2Vec vector of the author tokens (Mikolov et al. 2013);
* 550-579: the mean Word2Vec vector of the category tokens;
* 580: the review count min-max scaled to [0, 1] (0.5 when constant).

With ``weights`` the first three blocks are scaled to length 1 and every block is
multiplied by its weight, so that blocks count by choice instead of by size.

Word2Vec keeps its vocabulary on the driver and trains in ``num_partitions``
partitions. With the default of one, its token lists (nothing else of the catalog)
are put in one partition in a fixed order first, so the same catalog gives the same
vectors however its rows were partitioned; raise it for very large catalogs at the
cost of that. The other stages are fitted in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    MinMaxScaler,
    Normalizer,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
    Word2Vec,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Token patterns: titles split at every non-word character; authors at commas
# with the white space around them; categories also at brackets and apostrophes.
TITLE_PATTERN = r"\W"
AUTHOR_PATTERN = r"\s*,\s*"
# Names alone: also without the list's brackets and the quotes around each name.
NAME_PATTERN = r"""^\s*\[\s*['"]?|['"]?\s*\]\s*$|['"]?\s*,\s*['"]?"""
CATEGORY_PATTERN = r"\s*,\s*|\[|\]|'"

TITLE_BUCKETS = 500
AUTHOR_SIZE = 50
CATEGORY_SIZE = 30
FEATURE_WIDTH = TITLE_BUCKETS + AUTHOR_SIZE + CATEGORY_SIZE + 1


@dataclass(frozen=True)
class FeatureParams:
    buckets: int = TITLE_BUCKETS
    author_size: int = AUTHOR_SIZE
    category_size: int = CATEGORY_SIZE
    seed: int = 42
    min_count: int = 1
    num_partitions: int = 1
    #: Take author names without the list's punctuation.
    strip_markup: bool = False
    #: Weights of title, authors, categories and popularity; None leaves the blocks as they are.
    weights: tuple[float, float, float, float] | None = None


def title_tokenizer() -> RegexTokenizer:
    return RegexTokenizer(inputCol="title", outputCol="title_tokens", pattern=TITLE_PATTERN, gaps=True, toLowercase=True)


def stop_words() -> StopWordsRemover:
    return StopWordsRemover(inputCol="title_tokens", outputCol="title_words", caseSensitive=False)


def title_hashing(buckets: int = TITLE_BUCKETS) -> HashingTF:
    return HashingTF(inputCol="title_words", outputCol="title_tf", numFeatures=buckets)


def author_tokenizer(strip_markup: bool = False) -> RegexTokenizer:
    pattern = NAME_PATTERN if strip_markup else AUTHOR_PATTERN
    return RegexTokenizer(inputCol="authors", outputCol="author_tokens", pattern=pattern, gaps=True, toLowercase=True)


def category_tokenizer() -> RegexTokenizer:
    return RegexTokenizer(
        inputCol="categories", outputCol="category_tokens", pattern=CATEGORY_PATTERN, gaps=True, toLowercase=True
    )


def _word_vectors(tokens: str, out: str, size: int, params: FeatureParams) -> Word2Vec:
    return Word2Vec(
        inputCol=tokens,
        outputCol=out,
        vectorSize=size,
        minCount=params.min_count,
        seed=params.seed,
        numPartitions=params.num_partitions,
    )


def title_stages(buckets: int = TITLE_BUCKETS) -> list[Estimator | Transformer]:
    """From ``title`` to its TF-IDF vector."""
    return [title_tokenizer(), stop_words(), title_hashing(buckets), IDF(inputCol="title_tf", outputCol="title_tfidf")]


def popularity_stages() -> list[Estimator | Transformer]:
    """From ``review_count`` to its place between the smallest and the greatest."""
    return [
        VectorAssembler(inputCols=["review_count"], outputCol="review_count_vec"),
        MinMaxScaler(inputCol="review_count_vec", outputCol="popularity_vec"),
    ]


def content_stages(params: FeatureParams = FeatureParams()) -> list[Estimator | Transformer]:
    """The stages from catalog columns to the ``features`` vector, in order."""
    blocks = ["title_tfidf", "author_vector", "category_vector"]
    stages = [
        *title_stages(params.buckets),
        author_tokenizer(params.strip_markup),
        _word_vectors("author_tokens", "author_vector", params.author_size, params),
        category_tokenizer(),
        _word_vectors("category_tokens", "category_vector", params.category_size, params),
        *popularity_stages(),
    ]
    if params.weights is None:
        return [*stages, VectorAssembler(inputCols=[*blocks, "popularity_vec"], outputCol="features")]
    sizes = [params.buckets, params.author_size, params.category_size, 1]
    weights = Vectors.dense([w for w, size in zip(params.weights, sizes) for _ in range(size)])
    units = [Normalizer(inputCol=block, outputCol=f"{block}_unit") for block in blocks]
    return [
        *stages,
        *units,
        VectorAssembler(inputCols=[*(f"{block}_unit" for block in blocks), "popularity_vec"], outputCol="unweighted"),
        ElementwiseProduct(inputCol="unweighted", outputCol="features", scalingVec=weights),
    ]


def _in_fixed_order(data: DataFrame, tokens: str) -> DataFrame:
    """The token lists alone, in one partition and an order that follows from them.

    Word2Vec's updates follow row order, and rows leave a shuffle in whatever order its
    blocks arrive. A hash keeps lists of similar beginnings apart.
    """
    return data.select(tokens).repartition(1).sortWithinPartitions(F.xxhash64(tokens), tokens)


def fit_content_features(
    filled_catalog: DataFrame, params: FeatureParams = FeatureParams(), stages: list[Estimator | Transformer] | None = None
) -> PipelineModel:
    """Fit the stages one after another on every filled content catalog row (repeats included).

    All of :func:`content_stages` by default; ``stages`` names fewer where only some columns are wanted.
    """
    catalog = filled_catalog.select(
        "title", "authors", "categories", F.col("review_count").cast("double").alias("review_count")
    )
    # Up to four stages are fitted, each with its own pass over the catalog; keep it cached meanwhile.
    data = catalog = catalog.persist()
    fitted = []
    try:
        for stage in stages or content_stages(params):
            if isinstance(stage, Estimator):
                ordered = isinstance(stage, Word2Vec) and params.num_partitions == 1
                stage = stage.fit(_in_fixed_order(data, stage.getInputCol()) if ordered else data)
            fitted.append(stage)
            data = stage.transform(data)
    finally:
        catalog.unpersist()
    return PipelineModel(fitted)


def transform(model: PipelineModel, filled_catalog: DataFrame) -> DataFrame:
    """Apply a fitted content model; keeps every intermediate column."""
    data = filled_catalog.withColumn("review_count", F.col("review_count").cast("double"))
    return model.transform(data)


def item_vectors(model: PipelineModel, filled_catalog: DataFrame) -> DataFrame:
    """``title, features`` (array of 581 doubles) per filled catalog row."""
    return transform(model, filled_catalog).select("title", vector_to_array("features").alias("features"))


def sparse_entries(df: DataFrame, vector_col: str, key_cols: list[str], value_name: str, value_col: str | None = None) -> DataFrame:
    """One row per non-zero entry of a vector column: ``key_cols..., bucket, value``.

    The value is that of ``value_col`` at the same place, if given. Zeros are dropped
    before the entries become rows.
    """
    entry = lambda x, i: F.struct(i.alias("bucket"), F.get("_value", i).alias(value_name), (x != 0.0).alias("used"))
    arrays = df.select(*key_cols, vector_to_array(vector_col).alias("_vector"), vector_to_array(value_col or vector_col).alias("_value"))
    entries = F.filter(F.transform("_vector", entry), lambda e: e["used"])
    return arrays.select(*key_cols, F.inline(entries)).drop("used")
