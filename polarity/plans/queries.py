"""Named queries over a folder of post tables.

Each query is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding ``tweets_raw``, ``tweets_labelled``, ``media_feed`` and
``topic_posts`` as Parquet.  They run over the whole tables.  Queries that write (JSON, LIBSVM,
models, prediction tables) write into a fresh folder under the session's
``spark.checkpoint.dir`` and return what they read back, which also cuts the
lineage of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions import text as T
from polarity.operators import datasets as D
from polarity.operators import metrics as M
from polarity.operators.features import hashed_tf_long, trigram_terms, word_terms
from polarity.operators.features import remove_stopwords as drop_stop_words
from polarity.operators.models import ClusterModel, FeatureSpec, SentimentModel
from polarity.operators.ranking import top_k_per_group
from polarity.plans import histories, jobs, labelling, lexicon, spreading
from polarity.sources import feed as feed_source
from polarity.sources.tables import FEED, LABELLED, RAW, TOPICS, materialize, new_output_dir, read_table, spread

RAW_KEYS = jobs.RAW_KEYS
PSEUDO_LABEL_SCHEMA = "tweet_id bigint, fetched_at timestamp, tweets string, label bigint"


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RAW)


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LABELLED)


def _raw_step(spark: SparkSession, base: str, step, heavy: bool = False) -> DataFrame:
    raw = spread(_raw(spark, base)) if heavy else _raw(spark, base)
    return raw.select(*RAW_KEYS, step(F.col("tweets")).alias("tweets"))


# ---------------------------------------------------------------- raw text steps

def select_text(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts' keys and text exactly as stored."""
    return D.select_text(_raw(spark, base), "tweets", RAW_KEYS)


def valid_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts whose text is not null."""
    return D.valid_rows(_raw(spark, base)).select(*RAW_KEYS, "tweets")


def rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts whose text is null, which the cleaner rejects."""
    return D.rejected_rows(_raw(spark, base)).select(*RAW_KEYS)


def row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of cleanable and rejected raw posts."""
    return D.row_counts(_raw(spark, base))


def lowercase_text(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts lower-cased, the first cleaning step."""
    return _raw_step(spark, base, T.lowercase)


def mask_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts with each ``@name`` run replaced by ``USER_MENTION``."""
    return _raw_step(spark, base, T.mask_mentions)


def mask_links(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts with each ``www.``/``http(s)://`` run replaced by ``LINK``."""
    return _raw_step(spark, base, T.mask_links)


def unwrap_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts with each ``#tag`` turned into ``'tag'``."""
    return _raw_step(spark, base, T.unwrap_hashtags)


def drop_retweet_marker(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts with each free-standing lower-case ``rt`` deleted."""
    return _raw_step(spark, base, T.drop_retweet_marker)


def collapse_dots(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts with runs of two or more dots turned into one space."""
    return _raw_step(spark, base, T.collapse_dots)


def squeeze_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts trimmed, with every white-space run reduced to one space."""
    return _raw_step(spark, base, T.squeeze_whitespace)


def strip_punctuation(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts without characters other than ASCII letters, digits, ``_``, white space, ``.``, ``$``."""
    return _raw_step(spark, base, T.strip_punctuation)


def tag_positive_emoticons(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts with positive emoticons replaced by `` EMO_POS ``."""
    return _raw_step(spark, base, T.tag_positive_emoticons)


def tag_negative_emoticons(spark: SparkSession, base: str) -> DataFrame:
    """Raw posts with negative emoticons replaced by `` EMO_NEG ``."""
    return _raw_step(spark, base, T.tag_negative_emoticons)


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Every raw post cleaned; null stays null."""
    return _raw_step(spark, base, T.clean_text, heavy=True)


def clean_text_emoticons(spark: SparkSession, base: str) -> DataFrame:
    """Every raw post cleaned with emoticons turned into EMO_POS / EMO_NEG first."""
    return _raw_step(spark, base, lambda c: T.clean_text(c, emoticons=True), heavy=True)


def char_trigrams(spark: SparkSession, base: str) -> DataFrame:
    """Character trigrams of each cleaned raw post with a text."""
    raw = D.valid_rows(spread(_raw(spark, base)))
    return raw.select(*RAW_KEYS, trigram_terms(F.col("tweets")).alias("trigrams"))


def cleaning_marker_counts(spark: SparkSession, base: str) -> DataFrame:
    """One pass profiling the cleaner: empties, mentions, links and emoticon markers."""
    raw = spread(D.valid_rows(_raw(spark, base)).select("tweets"))
    plain = T.clean_text(F.col("tweets"))
    emo = T.clean_text(F.col("tweets"), emoticons=True)
    cleaned = raw.select(plain.alias("plain"), emo.alias("emo"))
    return cleaned.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("plain") == "").alias("n_empty"),
        F.count_if(F.col("plain").contains(T.USER_MENTION)).alias("n_mention"),
        F.count_if(F.col("plain").contains(T.LINK)).alias("n_link"),
        F.count_if(F.col("emo").contains(T.EMO_POS)).alias("n_emo_pos"),
        F.count_if(F.col("emo").contains(T.EMO_NEG)).alias("n_emo_neg"),
    )


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """The five raw posts with the smallest (tweet_id, fetched_at), cleaned.

    A top-5 per task and a merge of those few rows; the table is never sorted
    or collected whole, and only the five survivors are cleaned.
    """
    raw = D.valid_rows(_raw(spark, base)).select(*RAW_KEYS, "tweets")
    first = D.preview(raw, 5, RAW_KEYS)
    return first.select(*RAW_KEYS, T.clean_text(F.col("tweets")).alias("tweets"))


# ---------------------------------------------------------------- labelled text

def tokenize_words(spark: SparkSession, base: str) -> DataFrame:
    """Labelled posts split on single spaces, as the supervised jobs split them."""
    lab = _labelled(spark, base)
    return lab.select("id", T.tokenize(F.col("tweets")).alias("tokens"))


def keep_words(spark: SparkSession, base: str) -> DataFrame:
    """The word-like tokens of each labelled post."""
    lab = _labelled(spark, base)
    return lab.select("id", T.keep_words(T.tokenize(F.col("tweets"))).alias("words"))


def join_words(spark: SparkSession, base: str) -> DataFrame:
    """The word-like tokens of each labelled post joined with single spaces."""
    lab = _labelled(spark, base)
    return lab.select("id", T.join_words(T.keep_words(T.tokenize(F.col("tweets")))).alias("text"))


def remove_stopwords(spark: SparkSession, base: str, language: str = "english") -> DataFrame:
    """Words of labelled posts without the stop words of ``language`` (any case)."""
    lab = D.valid_rows(_labelled(spark, base)).select("id", T.tokenize(F.col("tweets")).alias("tokens"))
    return drop_stop_words(lab, "tokens", "words", language).select("id", "words")


def select_labelled(spark: SparkSession, base: str, label: str = "label") -> DataFrame:
    """Labelled posts' id, chosen label column (by name) and text, as stored."""
    return D.select_labelled(_labelled(spark, base), label=label)


def validate_labelled(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rows a supervised job must not use, with the reason."""
    return D.validate_labelled(_labelled(spark, base))


# ---------------------------------------------------------------- features and splits

def hashed_word_tf(spark: SparkSession, base: str, n: int = 10000) -> DataFrame:
    """Long-form word counts per hash bucket of each labelled post."""
    return hashed_tf_long(_labelled(spark, base), ["id"], "tweets", word_terms, n)


def hashed_trigram_tf(spark: SparkSession, base: str, n: int = 2000) -> DataFrame:
    """Long-form trigram counts per hash bucket of each cleaned raw post."""
    return hashed_tf_long(_raw(spark, base), RAW_KEYS, "tweets", trigram_terms, n)


def training_examples(spark: SparkSession, base: str, n: int = 10000) -> DataFrame:
    """``id, label, features`` for usable labelled rows."""
    usable = D.usable_labelled(_labelled(spark, base)).select("id", "label", "tweets")
    feats = FeatureSpec(n, "raw").featurize(usable, "tweets", "features")
    return feats.select("id", F.col("label").cast("double").alias("label"), "features")


def keyed_split(spark: SparkSession, base: str, train_weight: float = 0.7) -> DataFrame:
    """The side (``train``/``test``) of each labelled post under the keyed split."""
    lab = _labelled(spark, base)
    return lab.select("id", D.split_side(F.col("id"), train_weight).alias("side"))


def split_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Side sizes of the 70/30 and 80/20 keyed splits, in one pass."""
    usable = D.usable_labelled(_labelled(spark, base)).select(D.split_u(F.col("id")).alias("u"))
    counts = usable.agg(
        F.count_if(F.col("u") < 0.7).alias("a"), F.count_if(F.col("u") >= 0.7).alias("b"),
        F.count_if(F.col("u") < 0.8).alias("c"), F.count_if(F.col("u") >= 0.8).alias("d"),
    )
    return counts.select(F.explode(F.array(
        F.struct(F.lit(0.7).alias("weight"), F.lit("train").alias("side"), F.col("a").alias("n")),
        F.struct(F.lit(0.7).alias("weight"), F.lit("test").alias("side"), F.col("b").alias("n")),
        F.struct(F.lit(0.8).alias("weight"), F.lit("train").alias("side"), F.col("c").alias("n")),
        F.struct(F.lit(0.8).alias("weight"), F.lit("test").alias("side"), F.col("d").alias("n")),
    )).alias("s")).select(F.col("s.weight").cast("double").alias("weight"), "s.side",
                          F.col("s.n").cast("bigint").alias("n"))


def random_split(spark: SparkSession, base: str) -> DataFrame:
    """Side sizes of an unkeyed 70/30 random split with seed 11, in one pass.

    Each row draws ``rand(11)`` once and goes to ``train`` below 0.7; like
    ``randomSplit`` the draw depends on partitioning, but the table is read
    once instead of once per side.
    """
    usable = D.usable_labelled(_labelled(spark, base)).select(F.rand(11).alias("u"))
    counts = usable.agg(F.count_if(F.col("u") < 0.7).alias("train"), F.count_if(F.col("u") >= 0.7).alias("test"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("train").alias("side"), F.col("train").cast("bigint").alias("n")),
        F.struct(F.lit("test").alias("side"), F.col("test").cast("bigint").alias("n")),
    )).alias("s")).select("s.side", "s.n")


# ---------------------------------------------------------------- metrics

def _lexical_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Scored pairs without a model: the word-list label stands in for a prediction.

    The metric queries below evaluate the word-list label against the annotators'
    label over the rows where both are classes; jobs use the same functions on
    their model's predictions.
    """
    lab = _labelled(spark, base)
    ok = D.good_label(F.col("label")) & D.good_label(F.col("label_lexical"))
    return lab.where(ok).select("label", F.col("label_lexical").alias("prediction"))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Long confusion matrix of the annotated label against the word-list label."""
    return M.confusion_matrix(_lexical_pairs(spark, base)).orderBy("label", "prediction")


def confusion_matrix_wide(spark: SparkSession, base: str) -> DataFrame:
    """Square confusion matrix (``p0``..``p2``) of the annotated against the word-list label."""
    return M.confusion_matrix_wide(_lexical_pairs(spark, base)).orderBy("label")


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of labelled posts whose word-list label equals the annotated one."""
    return M.accuracy(_lexical_pairs(spark, base))


def class_labels(spark: SparkSession, base: str) -> DataFrame:
    """Annotated classes present among the scored pairs, with their support."""
    return M.class_labels(_lexical_pairs(spark, base))


def precision_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Precision of the word-list label for each annotated class."""
    return M.precision_by_label(_lexical_pairs(spark, base))


def recall_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Recall of the word-list label for each annotated class."""
    return M.recall_by_label(_lexical_pairs(spark, base))


def fpr_by_label(spark: SparkSession, base: str) -> DataFrame:
    """False-positive rate of the word-list label for each annotated class."""
    return M.fpr_by_label(_lexical_pairs(spark, base))


def f1_by_label(spark: SparkSession, base: str) -> DataFrame:
    """F1 of the word-list label for each annotated class."""
    return M.f1_by_label(_lexical_pairs(spark, base))


def weighted_precision(spark: SparkSession, base: str) -> DataFrame:
    """Support-weighted precision of the word-list label."""
    return M.weighted_precision(_lexical_pairs(spark, base))


def weighted_recall(spark: SparkSession, base: str) -> DataFrame:
    """Support-weighted recall of the word-list label (equals accuracy)."""
    return M.weighted_recall(_lexical_pairs(spark, base))


def weighted_f1(spark: SparkSession, base: str) -> DataFrame:
    """Support-weighted mean of the per-class F1 of the word-list label."""
    return M.weighted_f1(_lexical_pairs(spark, base))


def weighted_fpr(spark: SparkSession, base: str) -> DataFrame:
    """Support-weighted false-positive rate of the word-list label."""
    return M.weighted_fpr(_lexical_pairs(spark, base))


def metrics_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class support, predicted, tp, precision, recall, FPR and F1 in one pass."""
    return M.metrics_report(_lexical_pairs(spark, base))


def metrics_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row: n, accuracy and the weighted precision, recall, F1 and FPR."""
    return M.metrics_summary(_lexical_pairs(spark, base))


# ---------------------------------------------------------------- clustering

def _pseudo(spark: SparkSession, base: str) -> jobs.PseudoLabels:
    """Pseudo-label the raw posts and keep the labelled rows as a table of their own."""
    pseudo = jobs.pseudo_label(spread(_raw(spark, base)))
    rows = materialize(pseudo.rows, "pseudo-label-rows")
    pseudo.release()
    return jobs.PseudoLabels(pseudo.model, rows)


def _cluster_model(spark: SparkSession, base: str) -> ClusterModel:
    """The model behind the pseudo-labels, without keeping the rows."""
    pseudo = jobs.pseudo_label(spread(_raw(spark, base)))
    pseudo.release()
    return pseudo.model


def fit_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Size and centre of each cluster behind ``pseudo_label`` that has rows."""
    pseudo = _pseudo(spark, base)
    sizes = pseudo.rows.groupBy(F.col("label").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    centres = spark.createDataFrame(pseudo.model.centers(), "cluster int, center array<double>")
    return centres.join(sizes, "cluster").select("cluster", "size", "center").orderBy("cluster")


def assign_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Every raw post with a text, assigned to the nearest centre of the fitted model."""
    model = _cluster_model(spark, base)
    raw = D.valid_rows(_raw(spark, base)).select(*RAW_KEYS, "tweets")
    return model.assign(raw).select(*RAW_KEYS, "cluster")


def cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Size, mean cleaned length and empty texts of each pseudo-label cluster."""
    rows = _pseudo(spark, base).rows
    return rows.groupBy(F.col("label").alias("cluster")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.length("tweets")).cast("double").alias("mean_chars"),
        F.count_if(F.col("tweets") == "").alias("n_empty"),
    ).orderBy("cluster")


def kmeans_pmml_export(spark: SparkSession, base: str) -> DataFrame:
    """The pseudo-label cluster model as a PMML document, read back as text."""
    model = _cluster_model(spark, base)
    path = new_output_dir(spark, "kmeans-pmml")
    model.export_pmml(path)
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("pmml"))


def compare_cluster_counts(spark: SparkSession, base: str) -> DataFrame:
    """Fits of 2 to 8 clusters to the raw posts, with cost, silhouette, sizes and centres."""
    return jobs.compare_cluster_counts(spread(_raw(spark, base)))


def cluster_words(spark: SparkSession, base: str) -> DataFrame:
    """Labelled posts grouped into three clusters by their raw hashed words."""
    fit = jobs.cluster_words(spread(_labelled(spark, base)))
    rows = materialize(fit.rows.select("id", "label", "cluster"), "cluster-words")
    fit.release()
    return rows


def cluster_label_contingency(spark: SparkSession, base: str) -> DataFrame:
    """Word clusters of labelled posts cross-counted against their labels."""
    rows = cluster_words(spark, base)
    return rows.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- classification

def _primary(spark: SparkSession, base: str, label: str = "label") -> jobs.Report:
    return jobs.classify_holdout(spread(_labelled(spark, base)), label=label)


def classify_primary(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out (70/30) predictions of the annotators' label."""
    return _primary(spark, base).scored


def classify_lexical(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out (70/30) predictions of the word-list label."""
    return _primary(spark, base, "label_lexical").scored


def fit_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero coefficients (class, bucket, weight) of the hold-out classifier."""
    return _primary(spark, base).model.coefficients(spark)


def predict_labelled(spark: SparkSession, base: str) -> DataFrame:
    """Every usable labelled post scored by the hold-out model, with its side."""
    lab = spread(_labelled(spark, base))
    model = _primary(spark, base).model
    usable = D.usable_labelled(lab).select("id", "label", "tweets")
    scored = model.predict(usable)
    return scored.select(
        "id", F.col("label").cast("double").alias("label"),
        (D.split_u(F.col("id")) >= 0.7).alias("in_test"), "prediction",
    )


def score_tweets(spark: SparkSession, base: str) -> DataFrame:
    """Every raw post with a text scored by the hold-out model; written as a table."""
    model = _primary(spark, base).model.on_raw_text()
    raw = D.valid_rows(spread(_raw(spark, base))).select(*RAW_KEYS, "tweets")
    path = new_output_dir(spark, "tweet-scores")
    model.predict(raw).select(*RAW_KEYS, "prediction").write.mode("error").parquet(path)
    return spark.read.parquet(path)


def _latest_scores(spark: SparkSession, base: str) -> DataFrame:
    model = _primary(spark, base).model.on_raw_text()
    return model.predict(jobs.latest_posts(_raw(spark, base)))


def latest_fetch_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each post scored once, by the text of its latest fetch."""
    return _latest_scores(spark, base).select("tweet_id", "fetched_at", "prediction")


def user_sentiment_share(spark: SparkSession, base: str) -> DataFrame:
    """How each author's posts divide among the predicted classes, each post counted once."""
    return jobs.author_shares(_latest_scores(spark, base))


def reply_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """How each author is answered: the predicted classes of the replies to the author's posts."""
    return jobs.reply_sentiment(_raw(spark, base), _primary(spark, base).model.on_raw_text())


def vocabulary_drift(spark: SparkSession, base: str) -> DataFrame:
    """Day by day, how many words of the raw posts the hold-out classifier never saw in training."""
    return jobs.vocabulary_drift(_raw(spark, base), jobs.training_side(_labelled(spark, base)))


def tune_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Every usable labelled post scored once per penalty by a model that never saw it."""
    return jobs.tune_classifier(_labelled(spark, base)).scored


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Predictions of the hold-out model before saving and after reloading it."""
    lab = spread(_labelled(spark, base))
    model = _primary(spark, base).model
    path = new_output_dir(spark, "sentiment-model")
    model.save(path)
    reloaded = SentimentModel.load(spark, path)
    usable = D.usable_labelled(lab).select("id", "tweets")
    before = model.predict(usable, output="before")
    both = reloaded.predict(before, output="after")
    return both.select("id", "before", "after")


def cluster_then_classify(spark: SparkSession, base: str) -> DataFrame:
    """Held-out predictions of the pseudo-label cluster ids from cleaned words."""
    return jobs.cluster_then_classify(None, pseudo=_pseudo(spark, base)).scored


# ---------------------------------------------------------------- feed

def infer_feed_schema(spark: SparkSession, base: str) -> DataFrame:
    """Fields that JSON Lines inference finds in the feed's values, by position."""
    return feed_source.infer_value_schema(read_table(spark, base, FEED))


def ingest_feed(spark: SparkSession, base: str) -> DataFrame:
    """Valid feed messages as typed rows."""
    return feed_source.valid_messages(feed_source.parse_messages(read_table(spark, base, FEED)))


def quarantine_feed(spark: SparkSession, base: str) -> DataFrame:
    """Feed messages that cannot be parsed, with the reason."""
    return feed_source.quarantined_messages(feed_source.parse_messages(read_table(spark, base, FEED)))


# ---------------------------------------------------------------- profiles

def class_word_frequencies(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each annotated class, copies of a post counted once.

    Words are the tokens of the text split on single spaces, without empty
    tokens.  The counts are combined map-side and ranked in salted sub-groups,
    so a class holding most of the vocabulary is never ranked in one task.
    """
    usable = D.usable_labelled(_labelled(spark, base)).select("id", "label", "tweets").distinct()
    words = usable.select("label", F.explode(T.tokenize(F.col("tweets"))).alias("word")).where("word <> ''")
    counts = words.groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, ["label"], "word", "n", k)


def cluster_top_trigrams(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent character trigrams of each pseudo-label cluster.

    Shows what separates the clusters; exact repeats of a post count each time,
    as they do in the clustering.
    """
    rows = _pseudo(spark, base).rows
    grams = rows.select(F.col("label").alias("cluster"), F.explode(T.char_ngrams(F.col("tweets"))).alias("trigram"))
    counts = grams.groupBy("cluster", "trigram").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, ["cluster"], "trigram", "n", k)


# ---------------------------------------------------------------- labels and scores

def label_errors(spark: SparkSession, base: str) -> DataFrame:
    """Labelled posts with the class that models which never saw them suggest, and whether the label is suspect."""
    return labelling.label_errors(_labelled(spark, base)).rows


def label_next(spark: SparkSession, base: str) -> DataFrame:
    """The 500 raw posts that the hold-out classifier is least sure about."""
    return labelling.label_next(_raw(spark, base), _labelled(spark, base), _primary(spark, base).model)


def calibrated_scores(spark: SparkSession, base: str) -> DataFrame:
    """The hold-out rows with the classifier's score and how often it is right at such a score."""
    return labelling.calibrated_scores(_labelled(spark, base), _primary(spark, base).model).rows


def sentiment_lexicon(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment values for every word of the raw posts, learnt from the words of the labelled ones."""
    return lexicon.sentiment_lexicon(_raw(spark, base), jobs.training_side(_labelled(spark, base)))


# ---------------------------------------------------------------- how posts spread

def retweet_cascades(spark: SparkSession, base: str) -> DataFrame:
    """The original post behind every repeated one, with depth and size of the cascade."""
    return spreading.retweet_cascades(_raw(spark, base))


def author_influence(spark: SparkSession, base: str) -> DataFrame:
    """Authors ranked by the attention that others give them."""
    return spreading.author_influence(_raw(spark, base))


def coordinated_posts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of posts on watched topics in which several authors say nearly the same within an hour."""
    return spreading.coordinated_posts(read_table(spark, base, TOPICS))


# ---------------------------------------------------------------- posts in their time

def message_context(spark: SparkSession, base: str) -> DataFrame:
    """Each post on a watched topic beside what its author had last posted before."""
    return histories.message_context(read_table(spark, base, TOPICS), _raw(spark, base))


def hashtag_audience(spark: SparkSession, base: str) -> DataFrame:
    """How many authors used each hashtag on each day and in the week up to it, from one stored sketch per tag and day."""
    return histories.hashtag_audience(materialize(histories.hashtag_days(_raw(spark, base)), "hashtag-days"))
