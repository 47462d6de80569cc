"""Topics of discussion, found from the wording of texts alone."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.session import ensure_checkpoint_dir

#: The most places in a vector; this bounds the memory that a topic's centre takes. More words than that share them, by hash.
PLACES = 1 << 17
ROUNDS = 100
SEEDS = 10


def said_words(text: Column) -> Column:
    """All maximal runs of letters, in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))


def word_weights(said: DataFrame) -> DataFrame:
    """``id, word, weight`` for rows of ``id, words``: the count in the text times ln(texts / texts with the word).

    The weights of a text are scaled to length 1; words that all texts have are left out.
    """
    texts = said.count()
    counts = said.select("id", F.explode("words").alias("word")).groupBy("id", "word").agg(F.count("*").alias("n"))
    held = counts.groupBy("word").agg(F.count("*").alias("texts"))
    weight = F.col("n") * F.ln(F.lit(texts) / F.col("texts"))
    weighed = counts.join(held, "word").select("id", "word", weight.alias("weight")).where("weight > 0")
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("id")))
    return weighed.select("id", "word", (F.col("weight") / length).alias("weight"))


def word_vectors(said: DataFrame, weights: DataFrame) -> DataFrame:
    """``id, features``: the weights of ``word_weights`` as sparse vectors.

    Each round of k-means sends all centres to Spark's driver, so the vectors are no longer than the words need. Each
    word has a place of its own, unless there are more than ``PLACES``.
    """
    words = [row["word"] for row in weights.select("word").distinct().orderBy("word").limit(PLACES + 1).collect()]
    if 0 < len(words) <= PLACES:
        places = CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="counts")
    else:
        places = HashingTF(numFeatures=PLACES, inputCol="words", outputCol="counts")
    counts = places.transform(said)
    seen = IDF(inputCol="counts").fit(counts)
    rarity = Vectors.dense([math.log(seen.numDocs / n) if n else 0.0 for n in seen.docFreq])
    weighed = ElementwiseProduct(scalingVec=rarity, inputCol="counts", outputCol="weighed").transform(counts)
    return Normalizer(inputCol="weighed", outputCol="features").transform(weighed).select("id", "features")


def discussion_topics(texts: DataFrame, topics: int = 20, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Group rows of ``id, text`` by their words.

    Returns ``id, topic`` for every row, with topics numbered from 1, and ``topic, rank, word, weight``: the ten heaviest
    words at each topic's centre. Words are weighed by how rare they are, and k-means finds the groups. A
    text has no topic if it has no words, or only words that all texts have. Ids are unique. The same ``seed``
    gives the same topics; should it leave a topic without texts, the next seeds are tried.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    said = texts.select("id", said_words(F.col("text")).alias("words")).repartition("id").sortWithinPartitions("id").checkpoint()
    weights = word_weights(said).checkpoint()
    told = word_vectors(said, weights).join(weights.select("id").distinct(), "id", "left_semi").sortWithinPartitions("id").checkpoint()
    found = told.select("id", F.lit(1).alias("topic"))
    for shift in range(SEEDS if not told.isEmpty() else 0):
        model = KMeans(k=topics, maxIter=ROUNDS, tol=0.0, seed=seed + shift).fit(told)
        found = model.transform(told).select("id", (F.col("prediction") + 1).alias("topic")).checkpoint()
        if found.select("topic").distinct().count() == topics:
            break
    sizes = found.groupBy("topic").agg(F.count("*").alias("texts"))
    centres = (weights.join(found, "id").groupBy("topic", "word").agg(F.sum("weight").alias("total")).join(sizes, "topic")
               .select("topic", "word", (F.col("total") / F.col("texts")).alias("weight")))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("weight"), "word"))
    words = centres.withColumn("rank", rank).where("rank <= 10").select("topic", "rank", "word", "weight")
    return said.select("id").join(found, "id", "left"), words
