"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions only.

A *window* is a run of `window_words` consecutive words of a benchmark item, or a whole item that is shorter. Its
fingerprint is the least hash among its k-grams, k being half its length. A document keeps the least k-gram hash of
every run of that length, so a window that occurs in it always shows as a shared fingerprint. Each such hit is
extended to the whole window and compared word by word, which makes the result exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rollmark.llm.expressions import ascii_lower, let, map_sliding_windows
from rollmark.llm.steps import (
    broadcast_if_small,
    hint_shuffle_hash,
    with_row_key,
    row_key,
    store,
)
from rollmark.operators.joins import join_lookup

WINDOW_WORDS = 10
MAX_BROADCAST_FINGERPRINTS = 1_000_000

# Every ASCII character that is neither a letter nor a digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), SEPARATORS), "")


def tokenize_words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case. Null has none."""
    return _split(ascii_lower(text))


def winnow(words: Column, length: int) -> Column:
    """The *marks* that stand for all runs of `length` words: a fingerprint in the high half, its place in the low.

    The least mark of a run is thus its least hash, and the leftmost one where hashes tie.
    """
    k = (length + 1) // 2
    marks = map_sliding_windows(
        words, k, lambda place, gram: shiftleft(xxhash64(*gram), 32).bitwiseOR(place)
    )
    if k == length:
        return marks
    return array_distinct(
        map_sliding_windows(marks, length - k + 1, lambda _, run: least(*run))
    )


def _unpack_fingerprint(mark: Column) -> list[Column]:
    return [
        shiftright(mark, 32).alias("fingerprint"),
        mark.bitwiseAND(0xFFFFFFFF).cast("int").alias("place"),
    ]


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    return transform(
        sequence(start, start + length - 1), lambda place: get(words, place)
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """`window`, an array of words, and `item`, the id as text."""

    def of_item(words: Column) -> Column:
        runs = map_sliding_windows(words, window_words, lambda _, run: array(*run))
        return when(F.size(words).between(1, window_words - 1), array(words)).otherwise(
            runs
        )

    windows = explode(let(tokenize_words(col("text")), of_item))
    return benchmark.select(
        windows.alias("window"), col("item_id").cast("string").alias("item")
    ).distinct()


def _find_candidate_spans(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Per document that shares a fingerprint with the benchmark: the `spans` where a window would have to lie."""
    size = F.size("window")
    own_mark = coalesce(
        *(when(size == length, winnow(col("window"), length)[0]) for length in lengths)
    )
    marked = windows.select(*_unpack_fingerprint(own_mark), size.alias("length"))
    # However many windows share a fingerprint, it can lie at only a few places in them.
    index = store(
        marked.groupBy("fingerprint").agg(
            collect_set(struct("place", "length")).alias("settings")
        )
    )

    marks = let(
        tokenize_words(col("text")),
        lambda words: concat(*(winnow(words, length) for length in lengths)),
    )
    keyed = docs.select(row_key().alias("row_key"), "text").select(
        "row_key", explode(marks).alias("mark")
    )
    fingerprints = keyed.select("row_key", *_unpack_fingerprint(col("mark")))
    hits = fingerprints.join(
        broadcast_if_small(index, MAX_BROADCAST_FINGERPRINTS), "fingerprint"
    )
    span = struct(
        (col("place") - col("setting.place")).alias("start"),
        col("setting.length").alias("length"),
    )
    extended = hits.select("row_key", "place", explode("settings").alias("setting"))
    return extended.groupBy("row_key").agg(collect_set(span).alias("spans"))


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Every occurrence of a benchmark window: the document's `row_key`, `start` and `length` in words, and `item`.

    `benchmark` has `item_id` and `text`. An item without words has no window.
    """
    windows = store(_benchmark_windows(benchmark, window_words))
    lengths = sorted(
        length for (length,) in windows.select(F.size("window")).distinct().collect()
    )
    suspects = store(_find_candidate_spans(docs, windows, lengths or [window_words]))

    def read_spans(words: Column) -> Column:
        return transform(
            "spans",
            lambda span: span.withField(
                "window", _slice_words(words, span.start, span["length"])
            ),
        )

    texts = join_lookup(
        docs.select(row_key().alias("row_key"), "text"),
        hint_shuffle_hash(suspects),
        ["row_key"],
        "inner",
    )
    excerpts = texts.select(
        "row_key", inline(let(tokenize_words(col("text")), read_spans))
    )
    return excerpts.join(windows, "window").select("row_key", "start", "length", "item")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_words`, `n_hit` (words inside a window) and `items` (their ids, sorted as text).

    A null text has no words. Rows with a null or repeated id are each judged on their own text. The windows of an
    item without an id hit words too, but add nothing to `items`.
    """
    spans = collect_set(
        struct("start", (col("start") + col("length") - 1).alias("last"))
    )
    hit_words = array_distinct(
        flatten(transform(spans, lambda span: sequence(span.start, span.last)))
    )
    found = find_benchmark_hits(docs, benchmark, window_words).groupBy("row_key")
    found = found.agg(
        F.size(hit_words).alias("n_hit"), sort_array(collect_set("item")).alias("items")
    )
    counted = docs.select(
        row_key().alias("row_key"),
        F.size(_split(col("text"))).cast("long").alias("n_words"),
    )
    return join_lookup(counted, found, ["row_key"]).select(
        "row_key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("items", array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which no benchmark window occurs."""
    contaminated = store(
        find_benchmark_hits(docs, benchmark, window_words).select("row_key").distinct()
    )
    return (
        with_row_key(docs)
        .join(hint_shuffle_hash(contaminated), "row_key", "left_anti")
        .select("row.*")
    )
