"""Ranked title search through a stored word index.

The index keeps one posting for each title and word: how often the title's names hold
the word, and how many words they have. Postings lie in folders by a hash of the word and
are sorted by it, so a search reads only those of its own words. New titles are written
beside the old ones in a batch of their own, which counts once its totals are stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import normalise_udf
from marquee.session import WorkTables, path_exists

BUCKETS = 32

TOTALS = "batch string, titles long, words long"
POSTINGS = "word string, tconst string, times long, length long, batch string, bucket int"


def words_of(text: Column) -> Column:
    """The longest runs of letters, marks and digits, after compatibility forms and case are folded."""
    return F.regexp_extract_all(normalise_udf(text), F.lit(r"([\p{L}\p{M}\p{N}]+)"), 1)


def bucket_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


class TitleIndex:
    """A word index over titles, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _totals(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}/totals"):
            return self.spark.createDataFrame([], TOTALS)
        return self.spark.read.schema(TOTALS).parquet(f"{self.path}/totals")

    def _read(self, what: str, schema: str) -> DataFrame:
        """Rows of finished batches only: what a broken run left behind doesn't count."""
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/{what}")
        return rows.where(F.col("batch").isin([r.batch for r in self._totals().select("batch").collect()]))

    def add(self, basics: DataFrame, akas: DataFrame) -> None:
        """Add the titles of ``basics``, with their names in ``akas``, that the index doesn't hold yet."""
        work, batch = WorkTables(self.spark), uuid.uuid4().hex
        names = basics.select("tconst", F.explode(F.array("primaryTitle", "originalTitle")).alias("name"))
        others = akas.select(F.col("titleId").alias("tconst"), F.col("title").alias("name"))
        names = names.unionByName(others.join(basics.select("tconst"), "tconst", "left_semi"))
        if path_exists(self.spark, f"{self.path}/titles"):
            names = names.join(self._read("titles", "tconst string, batch string"), "tconst", "left_anti")
        words = names.where("name IS NOT NULL").distinct().select("tconst", F.explode(words_of(F.col("name"))).alias("word"))
        counts = work.save(words.groupBy("tconst", "word").agg(F.count(F.lit(1)).alias("times")))
        lengths = work.save(counts.groupBy("tconst").agg(F.sum("times").alias("length")))
        postings = counts.join(lengths, "tconst").withColumn("bucket", bucket_of(F.col("word")))
        by_word = postings.select("word", "tconst", "times", "length", "bucket").repartitionByRange("bucket", "word").sortWithinPartitions("bucket", "word")
        by_word.write.partitionBy("bucket").parquet(f"{self.path}/postings/batch={batch}")
        lengths.select("tconst").write.parquet(f"{self.path}/titles/batch={batch}")
        totals = lengths.agg(F.count(F.lit(1)).alias("titles"), F.coalesce(F.sum("length"), F.lit(0)).alias("words"))
        totals.select(F.lit(batch).alias("batch"), "titles", "words").coalesce(1).write.mode("append").parquet(f"{self.path}/totals")
        work.drop(counts, lengths)

    def search(self, queries: list[str], k: int = 20) -> DataFrame:
        """The ``k`` best titles for each query (query, rank, tconst, score), by BM25 with k1 = 1.2 and b = 0.75.

        Titles that hold any of the words count; rarer words and shorter titles weigh more.
        A query without words finds nothing, and a repeated one is answered once.
        """
        asked = self.spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
        asked = asked.select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word")).collect()
        words = sorted({r.word for r in asked})
        by_query = self.spark.createDataFrame(asked, "query string, word string")
        totals = self._totals().agg(F.sum("titles").alias("titles"), F.sum("words").alias("words")).first()
        buckets = [r[0] for r in self.spark.createDataFrame([(w,) for w in words], "word string").select(bucket_of(F.col("word"))).distinct().collect()]
        found = self._read("postings", POSTINGS).where(F.col("bucket").isin(buckets) & F.col("word").isin(words))
        holders = F.col("holders")
        rarity = F.log(1 + (F.lit(totals.titles or 0) - holders + 0.5) / (holders + 0.5))
        mean = (totals.words or 0) / (totals.titles or 1) or 1.0
        part = rarity * (2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(mean)))
        rare = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
        # The query's words and their counts are as few as the words asked for.
        scored = found.join(F.broadcast(by_query.join(rare, "word")), "word").select("query", "tconst", F.struct("word", part.alias("part")).alias("p"))
        # Added in the order of the words, so that a score doesn't depend on the order of rows.
        total = F.aggregate(F.array_sort(F.collect_list("p")), F.lit(0.0), lambda sum_, p: sum_ + p.part)
        scores = scored.groupBy("query", "tconst").agg(F.round(total, 6).alias("score"))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "tconst")
        return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "rank", "tconst", "score")
