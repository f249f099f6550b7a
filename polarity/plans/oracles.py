"""DuckDB SQL stating what some named queries return, for testing them.

Each statement reads the tables as DuckDB views named after them
(``tweets_raw``, ``tweets_labelled``, ``media_feed``).  DuckDB's RE2 regexes
have no look-around and a narrower ``\\s``, so the cleaner's patterns are
restated: white space is spelled out as Java's six characters, and the
free-standing ``rt`` is matched together with its neighbours and put back,
twice, because one pass cannot see an ``rt`` whose left neighbour the previous
match consumed.
"""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"
NON_WS = r"[^ \t\n\x0B\f\r]"
RT = r"(^|[^\p{L}\p{Nd}_])rt([^\p{L}\p{Nd}_]|$)"


def _re(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def lower_sql(x: str) -> str:
    return f"lower({x})"


def mentions_sql(x: str) -> str:
    return f"regexp_replace({x}, {_re('@' + NON_WS + '+')}, 'USER_MENTION', 'g')"


def links_sql(x: str) -> str:
    return f"regexp_replace({x}, {_re(r'www\.' + NON_WS + '+|https?://' + NON_WS + '+')}, 'LINK', 'g')"


def hashtags_sql(x: str) -> str:
    return f"regexp_replace({x}, {_re('#(' + NON_WS + '+)')}, '''\\1''', 'g')"


def retweet_sql(x: str) -> str:
    once = f"regexp_replace({x}, {_re(RT)}, '\\1\\2', 'g')"
    return f"regexp_replace({once}, {_re(RT)}, '\\1\\2', 'g')"


def dots_sql(x: str) -> str:
    return f"regexp_replace({x}, {_re(r'\.{2,}')}, ' ', 'g')"


def squeeze_sql(x: str) -> str:
    trimmed = f"regexp_replace({x}, {_re(r'^[\x00-\x20]+|[\x00-\x20]+$')}, '', 'g')"
    return f"regexp_replace({trimmed}, {_re(WS + '+')}, ' ', 'g')"


def punct_sql(x: str) -> str:
    return f"regexp_replace({x}, {_re(r'[^A-Za-z0-9_ \t\n\x0B\f\r.$]')}, '', 'g')"


def tokenize_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL "
            f"WHEN {x} <> '' AND rtrim({x}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({x}, ' '), ' ') END")


def keep_words_sql(tokens: str) -> str:
    return f"list_filter({tokens}, lambda w: regexp_full_match(w, '[a-zA-Z][a-zA-Z0-9._]*'))"


def join_sql(words: str) -> str:
    return f"array_to_string({words}, ' ')"


def clean_sql(x: str) -> str:
    t = punct_sql(squeeze_sql(dots_sql(retweet_sql(hashtags_sql(links_sql(mentions_sql(lower_sql(x))))))))
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE {join_sql(keep_words_sql(tokenize_sql(t)))} END"


M32 = "4294967296"


def _let(value: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` inside ``body`` (DuckDB has no LET in expressions)."""
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def _rotl(x: str, r: int) -> str:
    return f"((({x} << {r}) | ({x} >> {32 - r})) % {M32})"


def _byte(hexed: str, j: str) -> str:
    return f"('0x' || substr({hexed}, 2 * ({j}) + 1, 2))::BIGINT::UBIGINT"


def bucket_sql(term: str, n: int) -> str:
    """Spark's ``pmod(hash(term), n)``: Murmur3 x86 32-bit with seed 42 over the
    UTF-8 bytes, full 4-byte little-endian blocks first, then each remaining
    byte (sign-extended) as a block of its own."""
    hexed = f"hex(encode({term}))"
    size = f"octet_length(encode({term}))"
    full = (f"[({_byte(hexed, '4 * i')} | ({_byte(hexed, '4 * i + 1')} << 8) | "
            f"({_byte(hexed, '4 * i + 2')} << 16) | ({_byte(hexed, '4 * i + 3')} << 24)) "
            f"FOR i IN range(0, {size} // 4)]")
    tail = (f"[CASE WHEN {_byte(hexed, 'j')} >= 128 THEN {_byte(hexed, 'j')} + 4294967040 "
            f"ELSE {_byte(hexed, 'j')} END FOR j IN range({size} // 4 * 4, {size})]")
    mixed_k = _let("(k * 3432918353) % " + M32, "a", f"({_rotl('a', 15)} * 461845907) % {M32}")
    step = _let(f"xor(h, {mixed_k})", "x", f"({_rotl('x', 13)} * 5 + 3864292196) % {M32}")
    folded = f"list_reduce(list_concat({full}, {tail}), lambda h, k: {step}, 42::UBIGINT)"
    f1 = _let(f"xor({folded}, {size}::UBIGINT)", "f1", "xor(f1, f1 >> 16)")
    f2 = _let(f"({f1} * 2246822507) % {M32}", "f2", "xor(f2, f2 >> 13)")
    f3 = _let(f"({f2} * 3266489909) % {M32}", "f3", "xor(f3, f3 >> 16)")
    signed = _let(f3, "u", "CASE WHEN u >= 2147483648 THEN u::BIGINT - 4294967296 ELSE u::BIGINT END")
    return f"((({signed}) % {n}) + {n}) % {n}"


def trigrams_sql(x: str) -> str:
    return (f"CASE WHEN length({x}) = 0 THEN []::VARCHAR[] "
            f"WHEN length({x}) < 3 THEN [{x}] "
            f"ELSE [substr({x}, i, 3) FOR i IN range(1, length({x}) - 1)] END")


# Emoticons.  The look-arounds of the positive pattern (no word character
# before "x", none after "d") become groups that are matched and put back; a
# second pass finds forms whose neighbour the first pass consumed.
W = r"[^\p{L}\p{Nd}_]"
POSITIVE_RE2 = (rf":{WS}?\)|:-\)|\({WS}?:|\(-:|:'\)"
                rf"|(?::{WS}?|:-|;-?|(^|{W})x-?)d({W}|$)"
                r"|<3|:\*|;-?\)|\(-?;")
NEGATIVE_RE2 = rf":{WS}?\(|:-\(|\){WS}?:|\)-:|:[,'\"]\("


def positive_sql(x: str) -> str:
    once = f"regexp_replace({x}, {_re(POSITIVE_RE2)}, '\\1 EMO_POS \\2', 'g')"
    return f"regexp_replace({once}, {_re(POSITIVE_RE2)}, '\\1 EMO_POS \\2', 'g')"


def negative_sql(x: str) -> str:
    return f"regexp_replace({x}, {_re(NEGATIVE_RE2)}, ' EMO_NEG ', 'g')"


def clean_emoticons_sql(x: str) -> str:
    t = negative_sql(positive_sql(links_sql(mentions_sql(lower_sql(x)))))
    t = punct_sql(squeeze_sql(dots_sql(retweet_sql(hashtags_sql(t)))))
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE {join_sql(keep_words_sql(tokenize_sql(t)))} END"


def _raw_step(expr: str) -> str:
    return f"SELECT tweet_id, fetched_at, {expr} AS tweets FROM tweets_raw"


SPLIT_U = "(('0x' || substr(md5('11:' || id::VARCHAR), 1, 8))::BIGINT / 4294967296.0)"
GOOD = "IN (0, 1, 2)"

SELECT_TEXT_SQL = "SELECT tweet_id, fetched_at, tweets FROM tweets_raw"
VALID_ROWS_SQL = "SELECT tweet_id, fetched_at, tweets FROM tweets_raw WHERE tweets IS NOT NULL"
REJECTED_ROWS_SQL = "SELECT tweet_id, fetched_at FROM tweets_raw WHERE tweets IS NULL"
ROW_COUNTS_SQL = ("SELECT count(tweets) AS clean, count(*) FILTER (WHERE tweets IS NULL) AS rejected "
                  "FROM tweets_raw")
LOWERCASE_TEXT_SQL = _raw_step(lower_sql("tweets"))
MASK_MENTIONS_SQL = _raw_step(mentions_sql("tweets"))
MASK_LINKS_SQL = _raw_step(links_sql("tweets"))
UNWRAP_HASHTAGS_SQL = _raw_step(hashtags_sql("tweets"))
DROP_RETWEET_MARKER_SQL = _raw_step(retweet_sql("tweets"))
COLLAPSE_DOTS_SQL = _raw_step(dots_sql("tweets"))
SQUEEZE_WHITESPACE_SQL = _raw_step(squeeze_sql("tweets"))
STRIP_PUNCTUATION_SQL = _raw_step(punct_sql("tweets"))
CLEAN_TEXT_SQL = _raw_step(clean_sql("tweets"))
PREVIEW_ROWS_SQL = (
    f"SELECT tweet_id, fetched_at, {clean_sql('tweets')} AS tweets FROM "
    "(SELECT * FROM tweets_raw WHERE tweets IS NOT NULL ORDER BY tweet_id, fetched_at LIMIT 5)"
)
TOKENIZE_WORDS_SQL = f"SELECT id, {tokenize_sql('tweets')} AS tokens FROM tweets_labelled"
KEEP_WORDS_SQL = f"SELECT id, {keep_words_sql(tokenize_sql('tweets'))} AS words FROM tweets_labelled"
JOIN_WORDS_SQL = (f"SELECT id, CASE WHEN tweets IS NULL THEN NULL ELSE "
                  f"{join_sql(keep_words_sql(tokenize_sql('tweets')))} END AS text FROM tweets_labelled")
SELECT_LABELLED_SQL = "SELECT id, label, tweets FROM tweets_labelled"
VALIDATE_LABELLED_SQL = f"""
SELECT * FROM (
  SELECT id,
         CASE WHEN tweets IS NULL THEN 'null_text'
              WHEN label IS NULL OR label NOT {GOOD} THEN 'bad_label'
              WHEN label_lexical IS NULL OR label_lexical NOT {GOOD} THEN 'bad_label_lexical'
         END AS reason,
         label, label_lexical, tweets
  FROM tweets_labelled)
WHERE reason IS NOT NULL
"""
KEYED_SPLIT_SQL = f"SELECT id, CASE WHEN {SPLIT_U} < 0.7 THEN 'train' ELSE 'test' END AS side FROM tweets_labelled"
SPLIT_SIZES_SQL = f"""
WITH u AS (SELECT {SPLIT_U} AS u FROM tweets_labelled WHERE label {GOOD} AND tweets IS NOT NULL),
w AS (SELECT * FROM (VALUES (0.7), (0.8)) t(weight))
SELECT w.weight::DOUBLE AS weight, s.side,
       count(u.u) FILTER (WHERE (s.side = 'train') = (u.u < w.weight))::BIGINT AS n
FROM w, (VALUES ('train'), ('test')) s(side), u
GROUP BY w.weight, s.side
"""

# Scored pairs for the metric queries: the word-list label stands in for a prediction.
PAIRS = (f"(SELECT label, label_lexical AS prediction FROM tweets_labelled "
         f"WHERE label {GOOD} AND label_lexical {GOOD})")
STATS = f"""
WITH p AS {PAIRS},
n AS (SELECT count(*) AS n_total FROM p),
s AS (SELECT label, count(*) AS support, count(*) FILTER (WHERE label = prediction) AS tp FROM p GROUP BY label),
q AS (SELECT prediction, count(*) AS predicted FROM p GROUP BY prediction),
c AS (SELECT s.label, s.support, coalesce(q.predicted, 0) AS predicted, s.tp, n.n_total
      FROM s CROSS JOIN n LEFT JOIN q ON q.prediction = s.label),
m AS (SELECT label, support, predicted, tp,
             CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
             tp / support AS recall,
             CASE WHEN n_total = support THEN NULL ELSE (predicted - tp) / (n_total - support) END AS fpr,
             CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted) END AS f1,
             n_total
      FROM c)
"""
CONFUSION_MATRIX_SQL = (f"SELECT label, prediction, count(*) AS n FROM {PAIRS} "
                        "GROUP BY label, prediction ORDER BY label, prediction")
CONFUSION_MATRIX_WIDE_SQL = f"""
SELECT label,
       count(*) FILTER (WHERE prediction = 0) AS p0,
       count(*) FILTER (WHERE prediction = 1) AS p1,
       count(*) FILTER (WHERE prediction = 2) AS p2
FROM {PAIRS} GROUP BY label ORDER BY label
"""
METRICS_REPORT_SQL = STATS + ("SELECT label, support, predicted, tp, precision, recall, fpr, f1 "
                              "FROM m ORDER BY label")
CLASS_LABELS_SQL = STATS + "SELECT label, support FROM m ORDER BY label"
PRECISION_BY_LABEL_SQL = STATS + "SELECT label, precision FROM m"
RECALL_BY_LABEL_SQL = STATS + "SELECT label, recall FROM m"
FPR_BY_LABEL_SQL = STATS + "SELECT label, fpr FROM m"
F1_BY_LABEL_SQL = STATS + "SELECT label, f1 FROM m"
SUMMARY = STATS + """,
t AS (SELECT sum(support)::BIGINT AS n,
             sum(tp) / sum(support) AS accuracy,
             sum(precision * support) / sum(support) AS weighted_precision,
             sum(recall * support) / sum(support) AS weighted_recall,
             sum(f1 * support) / sum(support) AS weighted_f1,
             CASE WHEN count(fpr) < count(*) THEN NULL ELSE sum(fpr * support) / sum(support) END
               AS weighted_fpr
      FROM m)
"""
METRICS_SUMMARY_SQL = SUMMARY + ("SELECT coalesce(n, 0) AS n, accuracy, weighted_precision, weighted_recall, "
                                 "weighted_f1, weighted_fpr FROM t")
ACCURACY_SQL = SUMMARY + "SELECT accuracy FROM t"
WEIGHTED_PRECISION_SQL = SUMMARY + "SELECT weighted_precision AS value FROM t"
WEIGHTED_RECALL_SQL = SUMMARY + "SELECT weighted_recall AS value FROM t"
WEIGHTED_F1_SQL = SUMMARY + "SELECT weighted_f1 AS value FROM t"
WEIGHTED_FPR_SQL = SUMMARY + "SELECT weighted_fpr AS value FROM t"

CLEANED_ROWS = (f"SELECT tweet_id, fetched_at, {clean_sql('tweets')} AS c FROM tweets_raw "
                "WHERE tweets IS NOT NULL")
CHAR_TRIGRAMS_SQL = (f"WITH cleaned AS MATERIALIZED ({CLEANED_ROWS}) "
                     f"SELECT tweet_id, fetched_at, {trigrams_sql('c')} AS trigrams FROM cleaned")
HASHED_WORD_TF_SQL = f"""
WITH rows AS (SELECT DISTINCT id, tweets FROM tweets_labelled WHERE tweets IS NOT NULL),
words AS (SELECT id, unnest({tokenize_sql('tweets')}) AS w FROM rows),
terms AS (SELECT w, {bucket_sql('w', 10000)}::INTEGER AS bucket FROM (SELECT DISTINCT w FROM words))
SELECT id, bucket, count(*) AS tf FROM words JOIN terms USING (w) GROUP BY id, bucket
"""
HASHED_TRIGRAM_TF_SQL = f"""
WITH rows AS (SELECT DISTINCT tweet_id, fetched_at, tweets FROM tweets_raw WHERE tweets IS NOT NULL),
cleaned AS MATERIALIZED (SELECT tweet_id, fetched_at, {clean_sql('tweets')} AS c FROM rows),
grams AS MATERIALIZED (SELECT tweet_id, fetched_at, unnest({trigrams_sql('c')}) AS g FROM cleaned),
terms AS (SELECT g, {bucket_sql('g', 2000)}::INTEGER AS bucket FROM (SELECT DISTINCT g FROM grams))
SELECT tweet_id, fetched_at, bucket, count(*) AS tf FROM grams JOIN terms USING (g)
GROUP BY tweet_id, fetched_at, bucket
"""

# Feed messages: the value as text, parsed only when it is valid JSON.  DuckDB
# reads integers as UBIGINT (BIGINT when negative); ids beyond 64 bits fail the cast.
FEED = """
SELECT topic, "partition", "offset", "timestamp" AS broker_time, value, s,
       CASE WHEN json_valid(s) THEN s::JSON END AS j
FROM (SELECT *, try(decode(value)) AS s FROM media_feed)
"""


def _json_int(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string({j}, '{path}') AS BIGINT) END"


def _json_text(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END"


FEED_ID = (f"CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN {_json_int('j', '$.id')} "
           "WHEN json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') "
           "THEN try_cast(json_extract_string(j, '$.id') AS BIGINT) END")
FEED_REASON = ("CASE WHEN value IS NULL THEN 'null_value' "
               "WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed' "
               f"WHEN ({FEED_ID}) IS NULL THEN 'bad_id' END")
INGEST_FEED_SQL = f"""
SELECT topic, "partition", "offset", {FEED_ID} AS tweet_id,
       CASE WHEN json_type(j, '$.created_at') = 'VARCHAR'
            THEN try_cast(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)
            WHEN json_type(j, '$.created_at') IN ('UBIGINT', 'BIGINT')
            THEN make_timestamp(try_cast(json_extract_string(j, '$.created_at') AS BIGINT) * 1000) END
         AS created_at,
       {_json_int('j', '$.user.id')} AS user_id, {_json_text('j', '$.user.screen_name')} AS screen_name,
       {_json_text('j', '$.lang')} AS lang, {_json_text('j', '$.tweets')} AS tweets,
       {_json_text('j', '$.source')} AS source, {_json_int('j', '$.retweet_count')} AS retweet_count,
       broker_time
FROM ({FEED}) WHERE ({FEED_REASON}) IS NULL
"""
# raw is the value as text; the statement assumes valid UTF-8 (the query replaces bad bytes).
QUARANTINE_FEED_SQL = f"""
SELECT topic, "partition", "offset", {FEED_REASON} AS reason, s AS raw
FROM ({FEED}) WHERE ({FEED_REASON}) IS NOT NULL
"""

TAG_POSITIVE_EMOTICONS_SQL = _raw_step(positive_sql("tweets"))
TAG_NEGATIVE_EMOTICONS_SQL = _raw_step(negative_sql("tweets"))
CLEAN_TEXT_EMOTICONS_SQL = _raw_step(clean_emoticons_sql("tweets"))
CLEANING_MARKER_COUNTS_SQL = f"""
WITH c AS MATERIALIZED (
  SELECT {clean_sql('tweets')} AS plain, {clean_emoticons_sql('tweets')} AS emo
  FROM tweets_raw WHERE tweets IS NOT NULL)
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE plain = '') AS n_empty,
       count(*) FILTER (WHERE contains(plain, 'USER_MENTION')) AS n_mention,
       count(*) FILTER (WHERE contains(plain, 'LINK')) AS n_link,
       count(*) FILTER (WHERE contains(emo, 'EMO_POS')) AS n_emo_pos,
       count(*) FILTER (WHERE contains(emo, 'EMO_NEG')) AS n_emo_neg
FROM c
"""

CLASS_WORD_FREQUENCIES_SQL = f"""
WITH rows AS (SELECT DISTINCT id, label, tweets FROM tweets_labelled WHERE label {GOOD} AND tweets IS NOT NULL),
words AS (SELECT label, unnest({tokenize_sql('tweets')}) AS word FROM rows),
counts AS (SELECT label, word, count(*) AS n FROM words WHERE word <> '' GROUP BY label, word),
ranked AS (SELECT label, (row_number() OVER (PARTITION BY label ORDER BY n DESC, word))::INTEGER AS rank, word, n
           FROM counts)
SELECT label, rank, word, n FROM ranked WHERE rank <= 20
"""

ORACLES: dict[str, str] = {
    "class_word_frequencies": CLASS_WORD_FREQUENCIES_SQL,
    "tag_positive_emoticons": TAG_POSITIVE_EMOTICONS_SQL,
    "tag_negative_emoticons": TAG_NEGATIVE_EMOTICONS_SQL,
    "clean_text_emoticons": CLEAN_TEXT_EMOTICONS_SQL,
    "cleaning_marker_counts": CLEANING_MARKER_COUNTS_SQL,
    "ingest_feed": INGEST_FEED_SQL,
    "quarantine_feed": QUARANTINE_FEED_SQL,
    "char_trigrams": CHAR_TRIGRAMS_SQL,
    "hashed_word_tf": HASHED_WORD_TF_SQL,
    "hashed_trigram_tf": HASHED_TRIGRAM_TF_SQL,
    "select_text": SELECT_TEXT_SQL,
    "valid_rows": VALID_ROWS_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "lowercase_text": LOWERCASE_TEXT_SQL,
    "mask_mentions": MASK_MENTIONS_SQL,
    "mask_links": MASK_LINKS_SQL,
    "unwrap_hashtags": UNWRAP_HASHTAGS_SQL,
    "drop_retweet_marker": DROP_RETWEET_MARKER_SQL,
    "collapse_dots": COLLAPSE_DOTS_SQL,
    "squeeze_whitespace": SQUEEZE_WHITESPACE_SQL,
    "strip_punctuation": STRIP_PUNCTUATION_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "tokenize_words": TOKENIZE_WORDS_SQL,
    "keep_words": KEEP_WORDS_SQL,
    "join_words": JOIN_WORDS_SQL,
    "select_labelled": SELECT_LABELLED_SQL,
    "validate_labelled": VALIDATE_LABELLED_SQL,
    "keyed_split": KEYED_SPLIT_SQL,
    "split_sizes": SPLIT_SIZES_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "confusion_matrix_wide": CONFUSION_MATRIX_WIDE_SQL,
    "metrics_report": METRICS_REPORT_SQL,
    "class_labels": CLASS_LABELS_SQL,
    "precision_by_label": PRECISION_BY_LABEL_SQL,
    "recall_by_label": RECALL_BY_LABEL_SQL,
    "fpr_by_label": FPR_BY_LABEL_SQL,
    "f1_by_label": F1_BY_LABEL_SQL,
    "metrics_summary": METRICS_SUMMARY_SQL,
    "accuracy": ACCURACY_SQL,
    "weighted_precision": WEIGHTED_PRECISION_SQL,
    "weighted_recall": WEIGHTED_RECALL_SQL,
    "weighted_f1": WEIGHTED_F1_SQL,
    "weighted_fpr": WEIGHTED_FPR_SQL,
}
