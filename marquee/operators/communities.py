"""Communities of people who mostly work with each other.

People and titles pass labels back and forth. A title takes the label that most of its
people hold, and each person the one that their titles back most, a title's backing being
the number of its people who hold it. Everyone starts with a label of their own, and those
that win spread until hardly anyone changes. A title sends one label however many people
it has, so neither its people nor a person's titles are ever paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import bucket_count
from marquee.session import WorkTables


def strongest(votes: DataFrame, voter: str, number: int) -> DataFrame:
    """For each ``voter`` in ``votes`` (voter, label, votes) the label with most votes, and that number.

    Equal labels are told apart by a hash that is another one in each round, so that no label is always favoured.
    """
    sums = votes.groupBy(voter, "label").agg(F.sum("votes").alias("votes"))
    best = F.max(F.struct("votes", F.xxhash64("label", F.lit(number)).alias("tie"), "label")).alias("best")
    return sums.groupBy(voter).agg(best).select(voter, "best.label", "best.votes")


def communities(credits: DataFrame, rounds: int = 30, settled: float = 0.001) -> DataFrame:
    """(nconst, community) for each person in ``credits`` (tconst, nconst).

    A community is named after the smallest id in it. Repeated credits count once, and a
    person who shares no title is alone. The result depends on neither the order of rows
    nor their partitions. It ends when no more than the share ``settled`` of all people
    change their label, or after ``rounds``.
    """
    work = WorkTables(credits.sparkSession)
    pairs = credits.where("tconst IS NOT NULL AND nconst IS NOT NULL").select("nconst", F.xxhash64("nconst").alias("person"), F.xxhash64("tconst").alias("title"))
    pairs = work.save(pairs.distinct())
    people = work.save(pairs.select("nconst", "person").distinct())
    shared = pairs.groupBy("title").agg(F.count(F.lit(1)).alias("people")).where("people > 1")
    buckets = bucket_count(work.spark, people.count() + shared.count())
    links = pairs.select("person", "title").join(shared.select("title"), "title")
    by_title = work.save_bucketed(links.repartition(buckets, "title"), "title", buckets)
    by_person = work.save_bucketed(by_title.repartition(buckets, "person"), "person", buckets)
    labels = work.save(people.select("person", F.col("person").alias("label")))
    most = settled * people.count()
    for number in range(rounds):
        held = by_person.join(labels, "person").select("title", "label", F.lit(1).alias("votes"))
        backed = work.save(strongest(held, "title", 2 * number))
        chosen = strongest(by_title.join(backed, "title").select("person", "label", "votes"), "person", 2 * number + 1)
        after = labels.join(chosen.select("person", F.col("label").alias("new")), "person", "left")
        after = work.save(after.select("person", F.coalesce("new", "label").alias("label"), (F.col("new") != F.col("label")).alias("moved")))
        moved = after.where("moved").count()
        work.drop(labels, backed)
        labels = after
        if moved <= most:
            break
    members = people.join(labels.select("person", "label"), "person")
    names = members.groupBy("label").agg(F.min("nconst").alias("community"))
    return members.join(names, "label").select("nconst", "community")
