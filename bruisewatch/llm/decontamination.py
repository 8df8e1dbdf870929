"""Finding and removing benchmark passages in training text, with DataFrame functions only.

The benchmark becomes a hash set of word windows that travels with the plan to every
task. A document is read once: words that some benchmark window has as its longest word
mark the places to look at, and the document's windows there are compared with the set,
word for word. No row is moved between tasks to judge a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bruisewatch.llm.frames import free_name, let, lower_ascii
from bruisewatch.session import run_dir

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: A word of the text as written, with what follows it, and for the first also what stands before it.
_WORD_AND_GAP = rf"((?:^[{_GAP}]+)?[^{_GAP}]+[{_GAP}]*)"

#: Windows in one set, about: some MB in the plan. A larger benchmark is fetched and looked up part by part.
SET_WINDOWS = 50_000


def words_of(text: Column) -> Column:
    """The text's words with A-Z lower-cased; none for null."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, window: int = 13, item: str = "item_id", text: str = "text") -> DataFrame:
    """A row for each item and distinct window of it: ``item``, ``length`` and ``words``, joined by blanks.

    An item of fewer words than ``window``, but not none, is one window.
    """
    runs = let(words_of(F.col(text)), lambda w: F.when(F.size(w) > window, F.transform(
        F.sequence(F.lit(1), F.size(w) - window + 1), lambda k: F.slice(w, k, window))).otherwise(F.array(w)))
    return (benchmark.select(F.col(item).cast("string").alias("item"), F.explode(runs).alias("run"))
            .where(F.size("run") > 0)
            .select("item", F.size("run").alias("length"), F.array_join("run", " ").alias("words")).distinct())


def window_parts(windows: DataFrame) -> tuple[DataFrame, int]:
    """The distinct windows with the number of their ``part``, from 0, and how many parts of about ``SET_WINDOWS`` there are."""
    spark, path = windows.sparkSession, run_dir(windows.sparkSession, "benchmark_windows")
    distinct = windows.select("length", "words").distinct().checkpoint()
    parts = -(-distinct.count() // SET_WINDOWS)
    (distinct.withColumn("part", F.pmod(F.xxhash64("words"), F.lit(max(parts, 1))).cast("int"))
     .repartition("part").write.partitionBy("part").parquet(path))
    return spark.read.schema("length int, words string, part int").parquet(path), parts


def _found(words: Column, windows: list[tuple[int, str]]) -> Column:
    """Where these windows stand in the words: an array of ``at``, from 1, ``length`` and ``words``."""
    anchors = sorted({max(text.split(" "), key=lambda w: (len(w), w)) for _, text in windows})
    marked = F.filter(F.sequence(F.lit(1), F.size(words)), lambda k: F.get(words, k - 1).isin(anchors))

    def of_length(length: int, marks: Column) -> Column:
        wanted = [text for n, text in windows if n == length]
        starts = F.array_distinct(F.flatten(F.transform(marks, lambda k: F.sequence(k - length + 1, k))))
        runs = F.transform(F.filter(starts, lambda k: (k > 0) & (k <= F.size(words) - length + 1)), lambda k: F.struct(
            k.alias("at"), F.lit(length).alias("length"), F.array_join(F.slice(words, k, length), " ").alias("words")))
        return F.filter(runs, lambda run: run["words"].isin(wanted))

    return F.when(F.size(words) > 0, let(marked, lambda marks: F.concat(*(
        of_length(n, marks) for n in sorted({n for n, _ in windows})))))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5,
                       text: str = "text", item: str = "item_id", output: str = "contamination",
                       keep: list[str] | None = None) -> DataFrame:
    """Adds a struct that says which words of each document stand in benchmark windows.

    Its fields: ``n_words``; ``hit_words``, the positions from 1 of the words inside any
    occurring window; ``windows``, the occurring windows; and ``contaminated``: at least
    ``percent`` of the words, and one at least, are hit. ``keep`` names the columns to
    return beside it; all by default. A null text has no words.
    """
    keep = documents.columns if keep is None else keep
    windows, parts = window_parts(benchmark_windows(benchmark, window, item))

    def report(words: Column, spans: Column) -> Column:
        hit = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))))
        return F.struct(F.size(words).cast("long").alias("n_words"), hit.alias("hit_words"),
                        F.array_distinct(F.transform(spans, lambda s: s["words"])).alias("windows"))

    none = F.array().cast("array<struct<at:int,length:int,words:string>>")
    earlier = free_name(documents, "earlier_spans")

    def spans_in(words: Column, part: int) -> Column:
        known = [tuple(row) for row in windows.where(F.col("part") == part).select("length", "words").collect()]
        return F.coalesce(_found(words, known), none) if known else none

    def with_spans(judged: DataFrame, part: int) -> DataFrame:
        before = F.col(earlier) if earlier in judged.columns else none
        return judged.withColumn(earlier, F.concat(before, let(words_of(F.col(text)), lambda w: spans_in(w, part))))

    judged = documents
    for part in range(parts - 1):  # each set in a plan of its own
        judged = with_spans(judged, part).checkpoint()
    before = F.col(earlier) if earlier in judged.columns else none
    last = let(words_of(F.col(text)), lambda w: let(F.concat(before, spans_in(w, parts - 1)), lambda spans: report(w, spans)))
    hit = F.size("found.hit_words")
    return judged.select(*keep, last.alias("found")).select(*keep, F.struct(
        "found.*", ((hit > 0) & (100 * hit >= percent * F.col("found.n_words"))).alias("contaminated")).alias(output))


def contaminating_items(found: DataFrame, benchmark: DataFrame, key: str, windows: Column, window: int = 13,
                        item: str = "item_id") -> DataFrame:
    """The benchmark items with a window in each document that has any: ``key`` and ``items``, sorted as strings."""
    return (found.select(key, F.explode(windows).alias("words"))
            .join(benchmark_windows(benchmark, window, item).select("words", "item"), "words")
            .groupBy(key).agg(F.array_sort(F.collect_set("item")).alias("items")))


def without_hits(text: Column, hit_words: Column) -> Column:
    """The text without the words at these positions and what separates them from the next word."""
    pieces = F.regexp_extract_all(text, F.lit(_WORD_AND_GAP), 1)
    return F.array_join(F.filter(pieces, lambda _, k: ~F.array_contains(hit_words, k + 1)), "")


def remove_contamination(documents: DataFrame, benchmark: DataFrame, spans: bool = False, text: str = "text",
                         **rule: int) -> DataFrame:
    """The documents without benchmark passages, with their columns unchanged.

    Contaminated documents go as a whole or, with ``spans``, lose only the hit words.
    """
    output = free_name(documents, "contamination")
    judged = find_contamination(documents, benchmark, text=text, output=output, **rule)
    bad = F.col(f"{output}.contaminated")
    if not spans:
        return judged.where(~bad).select(documents.columns)
    clean = F.when(bad, without_hits(F.col(text), F.col(f"{output}.hit_words"))).otherwise(F.col(text))
    return judged.withColumn(text, clean).select(documents.columns)
