"""Removing the lines that a site repeats on many of its pages. Uses DataFrame functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.frames import lower_ascii, settle
from feedwarden.operators.joins import skew_safe_join, bloom_prefilter

_PAGE_KEYS = ["id_hash", "content_hash"]
_SHINGLE_WORDS = 5
# At a similarity of 0.8, at most one in so many of a near copy's shingles is not in the original.
_EDITED_ONE_IN = 5


def _line_key(line: Column) -> Column:
    """A 64-bit hash of a line without the blanks around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _drop_positions(items: Column, positions: Column) -> Column:
    """An array without the elements at some positions, in linear time."""

    def kept(whole: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(whole) - 1), positions),
            lambda at: whole[at],
        )

    # As the argument of a function the array is worked out once, and not again for each element.
    return F.transform(F.array(items), kept)[0]


def _shingles(text: Column, site: Column) -> Column:
    """The distinct hashes of a text's runs of five words, different in each site. A shorter text is one run."""

    def runs(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - _SHINGLE_WORDS, F.lit(0))
        )
        return F.transform(
            starts,
            lambda at: F.xxhash64(
                site, *(F.get(words, at + n) for n in range(_SHINGLE_WORDS))
            ),
        )

    words = F.array_remove(F.split(lower_ascii(text), r"[ \t-\r]+"), "")
    return F.array_distinct(
        F.transform(F.array(F.transform(words, lambda word: F.xxhash64(word))), runs)[0]
    )


def _count_near_duplicates(texts: DataFrame) -> DataFrame:
    """Per ``content_hash``, its ``copies``: the most texts that four fifths of its shingles are each found in.

    A text with more than a fifth of its own has a null or no row.
    """
    shingled = texts.select(
        "content_hash", _shingles(F.col("text"), F.col("site")).alias("shingles")
    )
    sized = settle(shingled, "shingles").withColumn("size", F.size("shingles"))
    uses = sized.select("content_hash", "size", F.explode("shingles").alias("shingle"))
    shared = settle(
        uses.groupBy("shingle").count().filter(F.col("count") > 1), "shared"
    )
    unedited = F.col("size") - F.floor(F.col("size") / _EDITED_ONE_IN).cast("int")
    return (
        skew_safe_join(
            bloom_prefilter(uses, shared, ["shingle"]), shared, ["shingle"], "inner"
        )
        .groupBy("content_hash", "size")
        .agg(F.sort_array(F.collect_list("count"), asc=False).alias("counts"))
        .select("content_hash", F.get("counts", unedited - 1).alias("copies"))
    )


def _find_frequent_lines(
    pages: DataFrame, weight: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Each ``site`` and ``line`` whose pages weigh enough. Both totals are summed in every task before the shuffle."""
    # Rounded, so that the order in which fractions are added does not matter.
    total = F.round(F.sum("weight"), 6)
    pages = pages.withColumn("weight", weight)
    site_totals = pages.groupBy("site").agg(total.alias("site_pages"))
    line_totals = (
        pages.select("site", "weight", F.explode("lines").alias("line"))
        .filter(F.col("line") != _line_key(F.lit("")))
        .groupBy("site", "line")
        .agg(total.alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    frequent = F.col("line_pages") / F.col("site_pages") > max_ratio
    return skew_safe_join(
        line_totals, site_totals, ["site"], "left_semi", where=frequent
    ).select("site", "line")


def _find_boilerplate_lines(
    pages: DataFrame, texts: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Each ``site`` and ``line`` that is frequent among distinct texts, and still so when near copies share a count."""
    distinct = pages.select(
        "content_hash", "site", F.array_distinct("lines").alias("lines")
    ).distinct()
    distinct = settle(distinct, "pages")
    candidates = settle(
        _find_frequent_lines(distinct, F.lit(1), max_ratio, min_pages), "candidates"
    )
    held = distinct.select("content_hash", "site", F.explode("lines").alias("line"))
    held = skew_safe_join(held, candidates, ["site", "line"], "left_semi")
    holders = settle(
        held.groupBy("content_hash").agg(F.collect_list("line").alias("lines")),
        "holders",
    )
    compared = bloom_prefilter(texts, holders, ["content_hash"]).dropDuplicates(
        ["content_hash"]
    )
    copies = _count_near_duplicates(compared.join(holders, "content_hash", "left_semi"))
    weighed = (
        distinct.drop("lines")
        .join(holders, "content_hash", "left")
        .join(copies, "content_hash", "left")
    )
    return settle(
        _find_frequent_lines(
            weighed, 1 / F.coalesce("copies", F.lit(1)), max_ratio, min_pages
        ),
        "boilerplate",
    )


def remove_boilerplate_lines(
    documents: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Drop from each ``text`` the lines found on more than ``max_ratio`` of its site's pages.

    ``site`` is a column or an expression, such as ``web.host_of("url")``. A line must also be on ``min_pages`` pages,
    or a small site would lose everything. Lines end at line feeds and are compared, by a 64-bit hash, without the
    spaces, tabs and carriage returns around them. A line counts once per page, and blank lines always stay.

    Copies of a text do not make its lines boilerplate. Equal texts of a site are one page. Among the texts that hold a
    frequent line, one that has four fifths of its five-word shingles in n of them is a near copy and counts 1/n, so its
    group is about one page. The line goes only if it is frequent by this count too, and then from every row.

    Returns every row with all its columns, the shortened ``text``, ``n_lines`` (before) and ``n_lines_removed``, which
    replace columns of those names. Repeated rows and null ids keep their rows, and null sites are one site. A null
    text stays null and has no lines; a page of nothing but boilerplate becomes empty.

    Counting moves hashes only. The texts are shuffled once, by a hash of id and content, and those with a frequent line
    once more, by content, so never by site.
    """
    keyed = documents.select(
        F.struct("*").alias("row"),
        F.xxhash64(site).alias("site"),
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(F.xxhash64(site), "text").alias("content_hash"),
    )
    lines = F.split("row.text", "\n")
    pages = settle(
        keyed.select(*_PAGE_KEYS, "site", F.transform(lines, _line_key).alias("lines")),
        "lines",
    )
    placed = pages.select(
        *_PAGE_KEYS, "site", F.posexplode("lines").alias("position", "line")
    )
    boilerplate = _find_boilerplate_lines(
        pages, keyed.select("content_hash", "site", "row.text"), max_ratio, min_pages
    )
    dropped = (
        skew_safe_join(placed, boilerplate, ["site", "line"], "left_semi")
        .groupBy(*_PAGE_KEYS)
        .agg(F.collect_set("position").alias("dropped"))
    )

    shortened = F.array_join(_drop_positions(lines, F.col("dropped")), "\n")
    cleaned = (
        F.col("row")
        .withField(
            "text",
            F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(shortened),
        )
        .withField("n_lines", F.coalesce(F.array_size(lines), F.lit(0)).cast("long"))
        .withField(
            "n_lines_removed",
            F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
        )
    )
    return (
        skew_safe_join(keyed, dropped, _PAGE_KEYS)
        .select(cleaned.alias("row"))
        .select("row.*")
    )
