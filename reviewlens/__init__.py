"""reviewlens: review analytics and item recommendation on Spark.

The library takes a review log and a book catalog and turns them into
profiles, sentiment labels, training sets, collaborative (ALS) and content
(cosine) recommendations, and blended hybrid lists. Every operator is a
function from DataFrames to DataFrames; every job in ``reviewlens.plans``
takes a SparkSession and the folder that holds the input tables.
"""

__version__ = "0.1.0"
