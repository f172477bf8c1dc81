"""Group a corpus's spelling variants at edit distance 1, using only DataFrame functions.

Candidates come from asymmetric signatures (Qin, Wang, Lu, Xiao and Lin, SIGMOD 2011). The shorter
word of a pair is split into two disjoint *chunks*, and the other emits positional *q-grams* of the
same lengths. One edit changes at most one chunk and shifts the other by at most one position, so
chunks and q-grams are joined on equal substrings within that shift, and each candidate is verified.

Common halves such as "inter" produce oversized buckets. Within such a bucket the edit must be in
the remaining letters, so those are recursively split into chunks and q-grams. No pairs are lost,
and the number of chunks joined to a q-gram is bounded by the bucket size limit or the alphabet size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
)

from milkshed.functions.sql import to_aliased_columns, with_columns
from milkshed.skew import lookup_join
from milkshed.sources.scratch import materialize, materialize_with_cleanup

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LETTERS = 5
MIN_OCCURRENCES = 3
SMALL_BUCKET_SIZE = 48


def extract_words(docs: DataFrame) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for every run of Latin letters, with A-Z lowercased.

    Null and empty texts have no words, texts may have any length, and rows are not deduplicated.
    """
    lowercased = translate("text", UPPERCASE_LETTERS, UPPERCASE_LETTERS.lower())
    tokens = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    return docs.select("doc_id", explode_outer(tokens).alias("word")).filter(
        "word IS NOT NULL"
    )


def group_variants(
    occurrences: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_occurrences: int = MIN_OCCURRENCES,
    min_frequency_ratio: int = 2,
    small_crowd: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return each long and frequent enough ``word`` with its count ``n`` and canonical spelling.

    ``n_near`` counts the words that differ by one inserted, deleted or substituted code point. The
    most frequent of them, with ties broken by code point order, is the word's ``form`` if its count
    ``form_n`` is at least ``min_frequency_ratio`` times ``n``. ``root`` is the word reached by
    following ``form`` transitively.

    Every row of ``occurrences`` with a non-null word is counted. Words may have any length, other
    columns are ignored, and empty input gives empty output.
    """
    if min_frequency_ratio <= 1:
        raise ValueError("a form must be more frequent than its variant")

    def build() -> DataFrame:
        long_words = occurrences.select("word").filter(length("word") >= min_letters)
        counts = long_words.groupBy("word").agg(count("*").alias("n"))
        words = materialize(counts.filter(col("n") >= min_occurrences))
        symmetric_pairs = (
            "array(struct(one, other), struct(other AS one, one AS other))"
        )
        neighbours = (
            find_one_edit_pairs(words, small_crowd)
            .selectExpr(f"inline({symmetric_pairs})")
            .groupBy("one.word")
        )
        neighbours = neighbours.agg(
            *to_aliased_columns(
                n_near="count(*)", best="min(struct(-other.n, other)).other"
            )
        )
        word_forms = with_columns(
            words.join(neighbours, "word", "left"),
            best=f"IF(best.n >= {min_frequency_ratio} * n, best, NULL)",
        )
        word_forms = materialize(
            word_forms.selectExpr(
                "word",
                "best.word AS form",
                "n",
                "nvl(n_near, 0) AS n_near",
                "best.n AS form_n",
            )
        )
        return word_forms.join(_resolve_roots(word_forms), "word", "left").selectExpr(
            "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
        )

    return materialize_with_cleanup(occurrences.sparkSession, build)


def find_one_edit_pairs(
    words: DataFrame, small_crowd: int = SMALL_BUCKET_SIZE
) -> DataFrame:
    """Return row pairs whose unique ``word`` is one edit apart, as structs ``one`` and ``other``."""
    # A word emits q-grams to match words of the same length (``extra`` = 0) and words one letter
    # shorter (``extra`` = 1). Its chunks equal its same-length q-grams, so one entry covers both.
    entries = words.select(
        to_aliased_columns(owner="struct(*)", rest="word", extra="explode(array(0, 1))")
    )
    entries = with_columns(entries, bucket="xxhash64(length(rest) - extra)")
    is_oversized = expr(f"chunks > {small_crowd} AND length(rest) - extra > 1")
    gram_dfs = []
    while not gram_dfs or not entries.isEmpty():
        signatures = _build_signatures(entries)
        buckets = signatures.groupBy("bucket").agg(
            *to_aliased_columns(chunks="count_if(extra = 0)", n="count(*)")
        )
        candidate_buckets = buckets.filter("chunks > 0 AND n > 1").drop("n")
        candidates = materialize(lookup_join(signatures, candidate_buckets, ["bucket"]))
        gram_dfs.append(candidates.filter(~is_oversized))
        entries = candidates.filter(is_oversized)

    grams = reduce(DataFrame.union, gram_dfs)
    chunks = (
        grams.filter("extra = 0")
        .groupBy("bucket")
        .agg(*to_aliased_columns(owners="collect_list(owner)"))
    )
    is_match = "(extra = 1 OR one.word < owner.word) AND levenshtein(one.word, owner.word, 1) = 1"
    verified = lookup_join(grams, chunks, ["bucket"], counted=grams).selectExpr(
        f"explode(filter(owners, one -> {is_match})) AS one", "owner AS other"
    )
    return verified.distinct()


def _build_signatures(entries: DataFrame) -> DataFrame:
    """Hash each entry's q-grams to a ``bucket``, keeping the remaining letters in ``rest``.

    A q-gram is only emitted at a position where it can match a chunk. The word lengths allow just
    one shift: an unedited first chunk is not shifted, and an unedited second chunk is shifted by
    ``extra``.
    """
    base_length = "(length(rest) - extra)"
    half = f"int({base_length} div 2)"
    layout = f"inline(array((0, 0, {half}), (1, {half}, {base_length} - {half})))"
    chunks = entries.selectExpr("*", f"{layout} AS (chunk_no, start, q)")
    grams = with_columns(chunks, position="start + chunk_no * extra")
    return grams.selectExpr(
        "owner",
        "left(rest, position) || substr(rest, position + q + 1) AS rest",
        "extra",
        "xxhash64(bucket, chunk_no, substr(rest, position + 1, q)) AS bucket",
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form``, using pointer jumping."""
    roots = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS further")
        joined = materialize(lookup_join(roots, next_hops, ["root"], "left"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots
        roots = joined.selectExpr("word", "nvl(further, root) AS root")
