"""Who answers whom, who knows a tag, how fast tags are answered and which tags
go together.

Copies of a post share its id and count once.  A few tags and authors hold a
large share of all rows, so counts are combined before each shuffle, medians
come from a distributed sort, and no step gathers one tag or author in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.functions.dates import parse_created_at, with_created_at
from postlens.operators.blocked_topk import top_k_dot_products
from postlens.operators.ordering import positions
from postlens.operators.prepare import question_tags
from postlens.session import checkpointed
from postlens.sources.exports import is_missing

# Parts that the answers of one question are dealt out to.
ANSWER_PARTS = 16
# Share of an author's score that is passed on to those who answer them.
DAMPING = 0.85
# Steps of the author ranking between two looks at how much is still moving.
STEPS_PER_CHECK = 5


def author_tag_totals(answers: DataFrame, post_tags: DataFrame) -> DataFrame:
    """tag, owner_user_id, total_score, answers: what the prepared answers of each
    author scored under each tag."""
    once = answers.select("id", "parent_id", "owner_user_id", "score").dropDuplicates(["id"])
    per_question = once.groupBy("parent_id", "owner_user_id").agg(
        F.sum(F.col("score").cast("bigint")).alias("total_score"), F.count("*").alias("answers")
    )
    return (
        per_question.join(question_tags(post_tags).withColumnRenamed("id", "parent_id"), "parent_id")
        .groupBy("tag", "owner_user_id")
        .agg(F.sum("total_score").alias("total_score"), F.sum("answers").alias("answers"))
    )


def tag_experts(answers: DataFrame, post_tags: DataFrame, k: int = 10) -> DataFrame:
    """tag, rank, owner_user_id, total_score, answers: per tag, the ``k`` authors
    whose prepared answers score highest in total, ties by larger author id.

    The ranking keeps at most ``k`` authors of a tag per task before it shuffles.
    """
    totals = author_tag_totals(answers, post_tags)
    best = Window.partitionBy("tag").orderBy(F.desc("total_score"), F.desc("owner_user_id"))
    ranked = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("tag", "rank", "owner_user_id", "total_score", "answers")


def response_times(question_posts: DataFrame, answer_posts: DataFrame) -> DataFrame:
    """id, answered, seconds of every question: from its creation to its earliest
    answer not dated before it; null without such an answer or a valid date.

    The answers of one question are dealt out to several tasks, each of which
    sends on only its earliest.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(ANSWER_PARTS - 1))).alias("part")
    asked = (
        question_posts.select("id", "creation_date")
        .dropDuplicates(["id"])
        .select("id", parse_created_at("creation_date").alias("asked_at"), parts)
    )
    answers = answer_posts.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("id"),
        F.pmod(F.xxhash64("id"), F.lit(ANSWER_PARTS)).cast("int").alias("part"),
        parse_created_at("creation_date").alias("answered_at"),
        F.lit(True).alias("answer"),
    )
    wait = F.unix_micros("answered_at") - F.unix_micros("asked_at")
    return (
        asked.join(answers, ["id", "part"], "left")
        .groupBy("id")
        .agg(
            F.coalesce(F.bool_or("answer"), F.lit(False)).alias("answered"),
            (F.min(F.when(wait >= 0, wait)) / 1e6).alias("seconds"),
        )
    )


def exact_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """key, median: the exact median of ``value`` per key.

    All rows are sorted by key and value across the cluster, and the middle rows
    are then looked up by their position, however many rows a key has.
    """
    placed = checkpointed(positions(df.select(key, value), [key, value]))
    spans = placed.groupBy(key).agg(F.min("pos").alias("start"), F.count("*").alias("n"))
    middle = F.array(F.expr("start + (n - 1) div 2"), F.expr("start + n div 2"))
    wanted = spans.select(F.explode(middle).alias("pos"))
    return placed.join(wanted, "pos").groupBy(key).agg(F.avg(value).alias("median"))


def tag_response_times(
    question_posts: DataFrame, answer_posts: DataFrame, post_tags: DataFrame
) -> DataFrame:
    """tag, questions, answered, timed, median_seconds over all raw questions."""
    times = response_times(question_posts, answer_posts)
    tagged = checkpointed(times.join(question_tags(post_tags), "id").select("tag", "answered", "seconds"))
    counts = tagged.groupBy("tag").agg(
        F.count("*").alias("questions"),
        F.count_if("answered").alias("answered"),
        F.count("seconds").alias("timed"),
    )
    medians = exact_medians(tagged.where(F.col("seconds").isNotNull()), "tag", "seconds")
    return counts.join(medians.withColumnRenamed("median", "median_seconds"), "tag", "left")


def related_tags(post_tags: DataFrame) -> DataFrame:
    """tag, other_tag, together, confidence, lift of tags used on the same question.

    confidence is the share of the tag's questions that also carry the other
    tag.  lift is above 1 if the two attract each other.
    """
    lists = question_tags(post_tags).groupBy("id").agg(F.collect_list("tag").alias("tags"))
    pairs = (
        lists.select("tags", F.explode("tags").alias("tag"))
        .select("tag", F.explode("tags").alias("other_tag"))
        .groupBy("tag", "other_tag")
        .agg(F.count("*").alias("together"))
    )
    pairs = checkpointed(pairs)
    # A tag goes with itself on each of its questions.
    uses = pairs.where(F.col("tag") == F.col("other_tag")).select("tag", F.col("together").alias("n"))
    questions = post_tags.select(F.count_distinct("id")).scalar()
    other_uses = uses.toDF("other_tag", "n_other")
    return (
        pairs.where(F.col("tag") != F.col("other_tag"))
        .join(uses, "tag")
        .join(other_uses, "other_tag")
        .select(
            "tag",
            "other_tag",
            "together",
            (F.col("together") / F.col("n")).alias("confidence"),
            (F.col("together") * questions / (F.col("n").cast("double") * F.col("n_other"))).alias("lift"),
        )
    )


def answer_links(question_posts: DataFrame, answer_posts: DataFrame) -> DataFrame:
    """asker, answerer, share: the part of the asker's answers by others that this
    answerer gave.  Posts without an owner and answers to oneself are left out."""
    asked = question_posts.select(F.col("id").alias("parent_id"), F.col("owner_user_id").alias("asker"))
    given = answer_posts.select("id", "parent_id", F.col("owner_user_id").alias("answerer"))
    links = (
        given.dropDuplicates(["id"])
        .join(asked.dropDuplicates(["parent_id"]), "parent_id")
        .where(F.col("asker") != F.col("answerer"))
        .groupBy("asker", "answerer")
        .agg(F.count("*").alias("n"))
    )
    links = checkpointed(links)
    leaving = links.groupBy("asker").agg(F.sum("n").alias("total"))
    return links.join(leaving, "asker").select("asker", "answerer", (F.col("n") / F.col("total")).alias("share"))


def author_expertise(
    question_posts: DataFrame, answer_posts: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """owner_user_id, score: PageRank over links from askers to those who answer.

    Authors who ask nothing pass their score on to everyone alike.  That only
    scales all scores by one factor, so the steps leave it out and the scores are
    divided by their sum at the end.  It stops once no author's score moves by
    more than ``tolerance`` of the score each author starts with.
    """
    links = checkpointed(answer_links(question_posts, answer_posts))
    authors = checkpointed(
        links.select(F.explode(F.array("asker", "answerer")).alias("author")).distinct()
    )
    start = authors.select("author", F.lit(1.0).alias("score"))
    scores, moved = start, float("inf")
    while moved > tolerance:
        after = scores
        for _ in range(STEPS_PER_CHECK):
            passed_on = links.join(after, F.col("asker") == F.col("author")).select(
                F.col("answerer").alias("author"), (DAMPING * F.col("share") * F.col("score")).alias("score")
            )
            after = start.unionByName(passed_on).groupBy("author").agg(F.sum("score").alias("score"))
        after = checkpointed(after)
        change = F.max(F.abs(F.col("score") - F.col("before")))
        before = scores.withColumnRenamed("score", "before")
        moved = after.join(before, "author").agg(change).first()[0] or 0.0
        scores = after
    total = scores.select(F.sum("score")).scalar()
    return scores.select(F.col("author").alias("owner_user_id"), (F.col("score") / total).alias("score"))


def suggest_answerers(
    question_posts: DataFrame, answer_posts: DataFrame, answers: DataFrame, post_tags: DataFrame, k: int = 5
) -> DataFrame:
    """id, rank, owner_user_id, score: for each open question without an answer,
    the ``k`` authors with the largest shares of the answer scores under its tags.

    ``answers`` are prepared ones, from which the shares come.  Questions with
    the same tags have the same candidates, so each set of tags is looked up
    once; then everyone's own questions are taken out.
    """
    totals = author_tag_totals(answers, post_tags).where(F.col("total_score") > 0)
    totals = checkpointed(totals.select("tag", "owner_user_id", "total_score"))
    sums = totals.groupBy("tag").agg(F.sum("total_score").alias("all_scores"))
    shares = totals.join(sums, "tag").select(
        (-F.col("owner_user_id")).alias("key"),  # of equal scores, the larger id comes first
        F.col("tag").alias("term"),
        (F.col("total_score") / F.col("all_scores")).alias("weight"),
    )

    waiting = question_posts.where(is_missing("closed_date")).select("id", F.col("owner_user_id").alias("asker"))
    waiting = waiting.dropDuplicates(["id"]).join(answer_posts.select(F.col("parent_id").alias("id")), "id", "left_anti")
    tags = question_tags(post_tags).groupBy("id").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    waiting = checkpointed(waiting.join(tags, "id"))
    sets = checkpointed(waiting.groupBy("tags").agg(F.min("id").alias("key")))
    queries = sets.select("key", F.explode("tags").alias("term"), F.lit(1.0).alias("weight"))
    best = top_k_dot_products(queries, shares, k + 1, min_score=0.0, decimals=12)

    author = F.struct("rank", (-F.col("other")).alias("id"), "score")
    best = best.groupBy("key").agg(F.sort_array(F.collect_list(author)).alias("best")).join(sets, "key")
    others = F.filter("best", lambda x: ~x.id.eqNullSafe(F.col("asker")))
    found = waiting.join(best, "tags").select("id", F.posexplode(F.slice(others, 1, k)).alias("place", "author"))
    return found.select("id", (F.col("place") + 1).alias("rank"), F.col("author.id").alias("owner_user_id"), "author.score")


def newcomer_retention(question_posts: DataFrame, answer_posts: DataFrame) -> DataFrame:
    """year, answered, newcomers, returned: authors whose first dated post is a
    question, by its year and whether somebody else answered it, and how many of
    them posted anything else.

    Each author and each question is one row before the two are joined, however
    many posts or answers it has."""
    parts = [
        posts.select("id", "owner_user_id", "creation_date", F.lit(kind).alias("question"))
        for posts, kind in ((question_posts, True), (answer_posts, False))
    ]
    posts = with_created_at(parts[0].unionByName(parts[1]).where("owner_user_id IS NOT NULL"))
    posts = posts.where("created_at IS NOT NULL").dropDuplicates(["id"])
    authors = posts.groupBy("owner_user_id").agg(
        F.min(F.struct("created_at", "id", "question", "year")).alias("first"), (F.count("*") > 1).alias("returned")
    )
    newcomers = authors.where("first.question").select("owner_user_id", "returned", "first.id", "first.year")
    owner = F.col("owner_user_id")
    answered = answer_posts.groupBy(F.col("parent_id").alias("id")).agg(
        F.min(owner).alias("low"), F.max(owner).alias("high"), F.bool_or(owner.isNull()).alias("unknown")
    )
    by_others = F.col("unknown") | (F.col("low") != owner) | (F.col("high") != owner)
    found = newcomers.join(answered, "id", "left").withColumn("answered", F.coalesce(by_others, F.lit(False)))
    return found.groupBy("year", "answered").agg(
        F.count("*").alias("newcomers"), F.count_if("returned").alias("returned")
    )
