"""Text cleaning for short social-media posts, as Spark Column expressions.

Every step is a built-in ``regexp_replace``/``split``/``filter`` expression, so
cleaning runs inside the JVM (whole-stage code generation where Spark supports
it) and never ships rows to a Python worker.  Patterns use Java regex syntax,
which is what Spark evaluates.

The cleaner, in order:

1. ``lowercase``             Unicode lower case
2. ``mask_mentions``         ``@name`` -> ``USER_MENTION`` (also inside words)
3. ``mask_links``            ``www.``/``http(s)://`` runs -> ``LINK``
   (optional) ``tag_positive_emoticons`` then ``tag_negative_emoticons``
4. ``unwrap_hashtags``       ``#tag`` -> ``'tag'`` (the quotes go in step 8)
5. ``drop_retweet_marker``   delete the word ``rt``
6. ``collapse_dots``         ``..`` and longer runs -> one space
7. ``squeeze_whitespace``    Java-style trim, then one space per white-space run
8. ``strip_punctuation``     keep only ASCII letters, digits, ``_``, white space, ``.``, ``$``
9. ``tokenize``              split on single spaces (Java ``String.split`` rules)
10. ``keep_words``           tokens that look like words
11. ``join_words``           join with one space

Without the emoticon steps the emoticons cannot survive: lower-casing turns
``:D`` into ``:d`` and step 8 deletes the punctuation, so ``:D`` leaves ``d``.
That is the behaviour of the default cleaner, kept on purpose so that
features match historical outputs.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex patterns of the cleaner (white space is Java's \s: space, \t, \n, \x0B, \f, \r).
MENTION = r"@\S+"
# The first letters come first, so that most places are passed over at once.
URL = r"[wh](?:(?<=w)ww\.|(?<=h)ttps?://)\S+"
HASHTAG = r"#(\S+)"
# The word "rt": neither neighbour is a letter, digit or underscore of any script.
# The letters come first, so that the neighbours are looked at only where "rt" stands.
RETWEET = r"rt(?<![\p{L}\p{Nd}_]rt)(?![\p{L}\p{Nd}_])"
DOTS = r"\.{2,}"
# Java's String.trim(): every character from U+0000 to U+0020 at either end.
EDGES = "".join(map(chr, range(0x21)))
# Runs of white space other than the single space, which may stay as it is.
SPACES = r"[ \t\n\x0B\f\r](?:[ \t\n\x0B\f\r]+|(?<! ))"
# Java looks single characters up in a table, but tries classes and ranges one by one, which takes ten times as long.
PUNCT = rf"[^{string.ascii_letters}{string.digits}_ \t\n\x0B\f\r.$]"
WORD = r"\A[a-zA-Z][a-zA-Z0-9._]*\z"
# A token that is no kept word, with the space before it, in text where a space stands before and after each token.
NO_WORD_IN_TEXT = rf" (?![{string.ascii_letters}][{string.ascii_letters}{string.digits}._]*+ )[^ ]*"

# Emoticons, in the order they are tried at one position.
# Smile :) : ) :-) (: ( : (-: :')  laugh :d : d :-d ;d ;-d xd x-d  love <3 :*  wink ;) ;-) (; (-;
POSITIVE = (
    r":\s?\)|:-\)|\(\s?:|\(-:|:'\)"
    r"|(?::\s?|:-|;-?|(?<![\p{L}\p{Nd}_])x-?)d(?![\p{L}\p{Nd}_])"
    r"|<3|:\*"
    r"|;-?\)|\(-?;"
)
# Sad :( : ( :-( ): ) : )-:  cry :,( :'( :"(
NEGATIVE = r":\s?\(|:-\(|\)\s?:|\)-:|:[,'\"]\("

USER_MENTION = "USER_MENTION"
LINK = "LINK"
EMO_POS = "EMO_POS"
EMO_NEG = "EMO_NEG"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Unicode lower case of every character; null stays null."""
    return F.lower(_col(c))


def mask_mentions(c: Column | str) -> Column:
    """Replace ``@`` and the non-white-space run after it with ``USER_MENTION``."""
    return F.regexp_replace(_col(c), MENTION, USER_MENTION)


def mask_links(c: Column | str) -> Column:
    """Replace ``www.``, ``http://`` or ``https://`` and the run after it with ``LINK``."""
    return F.regexp_replace(_col(c), URL, LINK)


def unwrap_hashtags(c: Column | str) -> Column:
    """Turn ``#tag`` into ``'tag'``; the whole non-white-space run is the tag."""
    return F.regexp_replace(_col(c), HASHTAG, "'$1'")


def drop_retweet_marker(c: Column | str) -> Column:
    """Delete each free-standing lower-case ``rt``; neighbours stay as they are."""
    return F.regexp_replace(_col(c), RETWEET, "")


def collapse_dots(c: Column | str) -> Column:
    """Replace each run of two or more dots with one space."""
    return F.regexp_replace(_col(c), DOTS, " ")


def squeeze_whitespace(c: Column | str) -> Column:
    """Trim as Java's ``String.trim`` does, then reduce white-space runs to one space."""
    return F.regexp_replace(F.btrim(_col(c), F.lit(EDGES)), SPACES, " ")


def strip_punctuation(c: Column | str) -> Column:
    """Delete every character but ASCII letters, digits, ``_``, white space, ``.`` and ``$``."""
    return F.regexp_replace(_col(c), PUNCT, "")


def tag_positive_emoticons(c: Column | str) -> Column:
    """Replace positive emoticons with `` EMO_POS ``."""
    return F.regexp_replace(_col(c), POSITIVE, f" {EMO_POS} ")


def tag_negative_emoticons(c: Column | str) -> Column:
    """Replace negative emoticons with `` EMO_NEG ``."""
    return F.regexp_replace(_col(c), NEGATIVE, f" {EMO_NEG} ")


def tokenize(c: Column | str) -> Column:
    """Split on every single space with Java ``String.split(" ")`` rules.

    Empty tokens before a leading space and between two spaces are kept,
    trailing empty tokens are dropped: ``""`` gives ``[""]``, a text of spaces
    only gives ``[]`` and ``"a b  "`` gives ``["a", "b"]``.
    """
    c = _col(c)
    body = F.rtrim(c)  # Spark's rtrim removes trailing spaces only, as wanted here
    return (
        F.when(c.isNull(), F.lit(None))
        .when((c != "") & (body == ""), F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def keep_words(tokens: Column | str) -> Column:
    """Keep tokens that start with an ASCII letter and hold only letters, digits, ``.`` and ``_``."""
    return F.filter(_col(tokens), lambda w: w.rlike(WORD))


def join_words(words: Column | str) -> Column:
    """Join words with one space, keeping order and repeats."""
    return F.array_join(_col(words), " ")


def normalise(c: Column | str, emoticons: bool = False) -> Column:
    """Steps 1-8 of the cleaner: the text before it is cut into words."""
    t = mask_links(mask_mentions(lowercase(c)))
    if emoticons:
        t = tag_negative_emoticons(tag_positive_emoticons(t))
    t = unwrap_hashtags(t)
    t = drop_retweet_marker(t)
    t = collapse_dots(t)
    t = squeeze_whitespace(t)
    return strip_punctuation(t)


def clean_text(c: Column | str, emoticons: bool = False) -> Column:
    """The whole cleaner: lower-case ASCII words with ``USER_MENTION``/``LINK`` markers.

    After step 8 the text holds only ASCII letters, digits, ``_``, ``.``, ``$``
    and single-byte spaces, so "split on spaces, keep word-like tokens, join"
    equals deleting the few space-delimited runs that do not match the word pattern.
    That is one regex pass instead of an array and a lambda per row; the test
    suite checks the two forms agree.  Null stays null; the result may be ``""``.
    """
    spaced = F.concat(F.lit(" "), normalise(c, emoticons), F.lit(" "))
    return F.ltrim(F.regexp_replace(spaced, NO_WORD_IN_TEXT, ""))


def clean_text_by_tokens(c: Column | str, emoticons: bool = False) -> Column:
    """The cleaner spelled out step by step (tokenize, keep_words, join_words)."""
    return join_words(keep_words(tokenize(normalise(c, emoticons))))


def char_ngrams(c: Column | str, n: int = 3) -> Column:
    """Overlapping ``n``-character windows, spaces included.

    A text shorter than ``n`` but not empty gives itself; ``""`` gives ``[]``.
    One look-ahead regex yields every window in a single pass: at each position
    it captures the next ``n`` characters, or, only at the start of a text
    shorter than ``n``, the whole text.  The column is referenced once, so an
    expensive input expression (the cleaner) is never evaluated twice.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    short = f"|\\A.{{1,{n - 1}}}\\z" if n > 1 else ""
    pattern = f"(?s)(?=(.{{{n}}}{short}))"
    return F.regexp_extract_all(_col(c), F.lit(pattern), 1)
