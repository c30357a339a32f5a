"""Ready-made jobs over a folder of export tables.

Each function takes a session and the folder holding the Parquet exports
(``question_posts``, ``answer_posts``, ``post_tags``, ``question_updates``)
and returns a lazy DataFrame; nothing runs until the caller writes or
collects it.  In place of the folder it takes :class:`Exports`, which can deal
the texts of a few large files out to more tasks.  Jobs that must write (stores, streams, exchange files) do so
under a fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions import text
from postlens.functions.dates import with_created_at
from postlens.operators import approx, audit, community, ordering, periods, prepare, scores, search, similarity, tagging, terms, topics
from postlens.operators.upsert import QuestionStore, upsert_by_id
from postlens.session import checkpointed, work_dir
from postlens.sources import files
from postlens.sources.exports import Tables, exports_of, is_missing


def prepared_questions(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Cleaned, tagged and filtered questions."""
    ex = exports_of(spark, tables_dir)
    return prepare.prepare_questions(ex.question_posts, ex.post_tags)


def prepared_answers(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Cleaned and filtered answers."""
    return prepare.prepare_answers(exports_of(spark, tables_dir).answer_posts)


# ------------------------------------------------------------ preparation


def prepare_questions(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """id, owner_user_id, creation_date, score, title, body, tags."""
    return prepared_questions(spark, tables_dir)


def prepare_answers(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """id, owner_user_id, creation_date, parent_id, score, body."""
    return prepared_answers(spark, tables_dir)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh folder named for what it holds."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_with_audit(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """source, outcome, n: how many raw posts preparation keeps, and how many it
    rejects for which reason; the posts go to a fresh folder."""
    ex = exports_of(spark, tables_dir)
    return audit.prepare_with_audit(ex.question_posts, ex.answer_posts, ex.post_tags, work_dir(spark, "audited"))


def rejected_questions(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """id, reason for every raw question preparation drops, kept in a quarantine table."""
    ex = exports_of(spark, tables_dir)
    return stored(prepare.rejected_questions(ex.question_posts, ex.post_tags), "rejected-questions")


def rejected_answers(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """id, reason for every raw answer preparation drops, kept in a quarantine table."""
    return stored(prepare.rejected_answers(exports_of(spark, tables_dir).answer_posts), "rejected-answers")


def question_tag_lists(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """id, tags: every tag row of each id, ordered by (pos, tag)."""
    return prepare.collect_tags(exports_of(spark, tables_dir).post_tags)


def question_created_at(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """id, creation_date, created_at, year of every raw question."""
    q = exports_of(spark, tables_dir).question_posts.select("id", "creation_date")
    return with_created_at(q)


def cleaning_stage(spark: SparkSession, tables_dir: Tables, stage: str) -> DataFrame:
    """id, title, body of every raw question with one cleaning stage applied."""
    q = exports_of(spark, tables_dir).question_posts.select("id", "title", "body")
    return text.apply_stage(q, stage, ["title", "body"])


def strip_urls(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "strip_urls")


def strip_html(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "strip_html")


def strip_mentions(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "strip_mentions")


def strip_hashtags(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "strip_hashtags")


def strip_emoji(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "strip_emoji")


def strip_digits(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "strip_digits")


def lowercase_text(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "lowercase_text")


def strip_non_alphanumeric(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "strip_non_alphanumeric")


def fix_dotted_i(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "fix_dotted_i")


def collapse_whitespace(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "collapse_whitespace")


def strip_punctuation(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "strip_punctuation")


def filter_word_length(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return cleaning_stage(spark, tables_dir, "filter_word_length")


# ------------------------------------------------------------ analyses


def user_question_score_sum(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """owner_user_id, total_score over prepared questions."""
    return scores.user_score_sum(prepared_questions(spark, tables_dir))


def user_answer_score_sum(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """owner_user_id, total_score over prepared answers."""
    return scores.user_score_sum(prepared_answers(spark, tables_dir))


def question_body_word_count(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return terms.question_body_word_count(prepared_questions(spark, tables_dir))


def question_title_word_count(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return terms.question_title_word_count(prepared_questions(spark, tables_dir))


def answer_word_count(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return terms.answer_word_count(prepared_answers(spark, tables_dir))


def question_score_statistics(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return scores.score_statistics(prepared_questions(spark, tables_dir))


def answer_score_statistics(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return scores.score_statistics(prepared_answers(spark, tables_dir))


def answer_score_sample_statistics(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """n, mean, median, min, max, stddev in the sample form, also written as a report."""
    stats = checkpointed(scores.score_sample_statistics(prepared_answers(spark, tables_dir)))
    files.write_stats_report(stats, work_dir(spark, "answer-score-report"))
    return stats


def tag_score_statistics(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return scores.tag_score_statistics(prepared_questions(spark, tables_dir))


def question_term_frequency(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return terms.term_frequency(prepared_questions(spark, tables_dir))


def question_body_tfidf(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """id, term, tf, tfidf with the fixed inverse document frequency."""
    return terms.tfidf_fixed(prepared_questions(spark, tables_dir))


def question_body_tfidf_corpus(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """id, term, tf, df, tfidf with N and df measured from the data."""
    return terms.tfidf_corpus(prepared_questions(spark, tables_dir))


def top_tfidf_terms_per_question(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return terms.top_terms_per_question(question_body_tfidf_corpus(spark, tables_dir))


def stored_questions(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Prepared questions checkpointed to the shared folder, for jobs that read
    them several times: the cleaning chain then runs once per job."""
    return checkpointed(prepared_questions(spark, tables_dir))


def similar_question_pairs(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """id, rank, other_id, cosine: each question's five most similar others."""
    return similarity.similar_pairs(terms.tfidf_corpus(stored_questions(spark, tables_dir)))


def search_questions(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """search_id, rank, id, score: the ten prepared questions that best match
    the title of each question of the later export."""
    updates = exports_of(spark, tables_dir).question_updates
    title = F.filter(F.split(text.clean_text("title"), " "), lambda w: w != "")
    searches = updates.where(~is_missing("title")).select("id", title.alias("words"))
    return search.search_questions(searches, prepared_questions(spark, tables_dir))


def question_topic_clusters(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """id, topic, topic_size, topic_terms: the bisecting k-means topic of
    each prepared question and the heaviest terms of that topic."""
    return topics.question_topics(stored_questions(spark, tables_dir))


def tag_suggestions(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """id, rank, tag, score, carried: three suggested tags per prepared
    question from Naive Bayes models trained on other prepared questions."""
    return tagging.suggest_for_training_questions(stored_questions(spark, tables_dir), k=3)


def stored_sister_questions(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Prepared questions of the sister site, checkpointed like :func:`stored_questions`."""
    ex = exports_of(spark, tables_dir)
    return checkpointed(prepare.prepare_questions(ex.topic_posts, ex.topic_tags))


def sister_tag_suggestions(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """As :func:`tag_suggestions`, for the questions of the sister site."""
    return tagging.suggest_for_training_questions(stored_sister_questions(spark, tables_dir), k=3)


def sister_topic_clusters(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """As :func:`question_topic_clusters`, for the questions of the sister site."""
    return topics.question_topics(stored_sister_questions(spark, tables_dir))


def yearly_tag_scores(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return scores.yearly_tag_scores(prepared_questions(spark, tables_dir))


def yearly_trend_topics(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return scores.yearly_trend_topics(prepared_questions(spark, tables_dir))


# ------------------------------------------------------------ community


def tag_experts(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """The ten authors whose answers score highest in each tag."""
    return community.tag_experts(prepared_answers(spark, tables_dir), exports_of(spark, tables_dir).post_tags)


def tag_response_times(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """How many questions of each tag get an answer, and how soon."""
    ex = exports_of(spark, tables_dir)
    return community.tag_response_times(ex.question_posts, ex.answer_posts, ex.post_tags)


def related_tags(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Tags used on the same questions, and how strongly they attract each other."""
    return community.related_tags(exports_of(spark, tables_dir).post_tags)


def author_expertise_rank(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Authors scored by whose questions they answer."""
    ex = exports_of(spark, tables_dir)
    return community.author_expertise(ex.question_posts, ex.answer_posts)


def suggest_answerers(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Five authors for each open question without an answer."""
    ex = exports_of(spark, tables_dir)
    return community.suggest_answerers(ex.question_posts, ex.answer_posts, prepared_answers(spark, tables_dir), ex.post_tags)


def newcomer_retention(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """How many people who start with a question come back, by year and answer."""
    ex = exports_of(spark, tables_dir)
    return community.newcomer_retention(ex.question_posts, ex.answer_posts)


# ------------------------------------------------------------ reports


def top_users(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return ordering.top_users(user_question_score_sum(spark, tables_dir))


def top_question_body_words(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return ordering.top_words(question_body_word_count(spark, tables_dir))


def top_question_title_words(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return ordering.top_words(question_title_word_count(spark, tables_dir))


def top_answer_words(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return ordering.top_words(answer_word_count(spark, tables_dir))


def tfidf_preview(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """rank, id, term, tfidf: the first ten TF-IDF rows in (id, term) order."""
    tfidf = question_body_tfidf(spark, tables_dir).select("id", "term", "tfidf")
    return ordering.preview(tfidf, ["id", "term"], 10)


def yearly_trend_preview(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """rank, year, tag, total_score: the first ten yearly trends in (year, tag) order."""
    return ordering.preview(yearly_trend_topics(spark, tables_dir), ["year", "tag"], 10)


def answer_prefix_sample(spark: SparkSession, tables_dir: Tables, n: int = 10000) -> DataFrame:
    """The first n prepared answers in id order, stored with the smaller samples that they hold."""
    path, sizes = work_dir(spark, "answer-samples"), [x for x in ordering.PREFIX_SIZES if x < n] + [n]
    ordering.write_nested_samples(prepared_answers(spark, tables_dir), path, sizes)
    return ordering.read_nested_sample(spark, path, schemas.ANSWERS, n)


def answer_prefix_score_statistics(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return ordering.prefix_score_statistics(prepared_answers(spark, tables_dir))


# ------------------------------------------------------------ approximate


def approx_answer_score_quantiles(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """q, score: approximate quantiles of prepared answer scores."""
    return approx.approx_score_quantiles(prepared_answers(spark, tables_dir))


def period_score_quantiles(
    spark: SparkSession, tables_dir: Tables, asked: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """first_day, last_day, q, n, score of prepared answers: for the periods
    ``asked`` for (first and last day, as in 2012-02-29), by default every month
    and year, from stored summaries of the days."""
    path = work_dir(spark, "daily-answer-scores")
    periods.write_daily_summaries(prepared_answers(spark, tables_dir), path)
    daily = periods.read_daily_summaries(spark, path)
    if asked is None:
        return periods.period_quantiles(daily, periods.calendar_periods(daily))
    days = spark.createDataFrame(list(asked), "first_day string, last_day string")
    return periods.period_quantiles(daily, days.select(*[F.to_date(c).alias(c) for c in days.columns]))


def approx_question_vocabulary_size(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """distinct_words: approximate number of distinct question body words."""
    return approx.approx_distinct_words(terms.question_body_words(prepared_questions(spark, tables_dir)))


def approx_top_answer_words(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """rank, word, n: approximate ten most frequent answer words."""
    return approx.approx_top_words(terms.answer_words(prepared_answers(spark, tables_dir)))


# ------------------------------------------------------------ files and stores


def prepared_questions_exchange_lines(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """line: prepared questions in the headerless exchange form, as written."""
    out = work_dir(spark, "prepared-questions")
    files.write_prepared_questions(prepared_questions(spark, tables_dir), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def prepared_answers_exchange_lines(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """line: prepared answers in the headerless exchange form, as written."""
    out = work_dir(spark, "prepared-answers")
    files.write_prepared_answers(prepared_answers(spark, tables_dir), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def list_questions_by_id(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Prepared questions written as exchange lines, read back typed, by id; the
    listing is also written as text."""
    out = work_dir(spark, "prepared-questions")
    files.write_prepared_questions(prepared_questions(spark, tables_dir), out)
    questions = files.read_prepared_questions(spark, out)
    files.write_listing(questions, work_dir(spark, "questions-by-id"))
    return ordering.list_by_id(questions)


def list_answers_by_id(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Prepared answers written as exchange lines, read back typed, by id; the
    listing is also written as text."""
    out = work_dir(spark, "prepared-answers")
    files.write_prepared_answers(prepared_answers(spark, tables_dir), out)
    answers = files.read_prepared_answers(spark, out)
    files.write_listing(answers, work_dir(spark, "answers-by-id"))
    return ordering.list_by_id(answers)


def question_store_roundtrip(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Prepared questions saved to the typed store and loaded back."""
    out = work_dir(spark, "question-store")
    files.write_question_store(prepared_questions(spark, tables_dir), out)
    return files.read_question_store(spark, out)


def upsert_question_store(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """The questions export with the later export merged in by id."""
    ex = exports_of(spark, tables_dir)
    store = QuestionStore(spark, work_dir(spark, "question-upserts"))
    store.seed(ex.question_posts)
    store.merge(ex.question_updates)
    return store.read()


def upsert_questions(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """The merge of the two questions exports by id, without a store."""
    ex = exports_of(spark, tables_dir)
    return upsert_by_id(ex.question_posts, ex.question_updates)
