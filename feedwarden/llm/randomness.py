"""Statistical tests of whether a token was drawn at random from its alphabet. Uses DataFrame functions only."""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.llm.frames import array_sum

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_DIGITS = string.digits

# Encodings and their alphabets, smallest first. A token is assigned the first that contains all its characters.
ENCODINGS = (
    ("decimal", _DIGITS),
    ("hex", _DIGITS + _LOWER[:6]),
    ("hex", _DIGITS + _UPPER[:6]),
    ("base32", _UPPER + _DIGITS[2:8]),
    ("base36", _DIGITS + _LOWER),
    ("base36", _DIGITS + _UPPER),
    ("base62", _UPPER + _LOWER + _DIGITS),
    ("base64", _UPPER + _LOWER + _DIGITS + "+/"),
    ("base64url", _UPPER + _LOWER + _DIGITS + "-_"),
)

# P-values are rounded up to a logarithmic grid with this many steps per power of ten, down to 1e-30.
_STEPS_PER_DECADE = 20
_DECADES = 30


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _detect_encoding(token: Column) -> Column:
    """Return the token's encoding and alphabet.

    Single-case alphabets require a digit, because a token of only single-case letters is more likely to be a word.
    """
    candidates = []
    for name, alphabet in ENCODINGS:
        is_match = F.translate(token, alphabet, "") == ""
        if _UPPER + _LOWER not in alphabet:
            is_match &= _count_characters(token, _DIGITS) > 0
        candidates.append(
            F.when(
                is_match,
                F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")),
            )
        )
    return F.coalesce(*candidates)


def normal_tail(z: Column) -> Column:
    """Approximate ``P(Z > |z|)`` for a standard normal to within 0.3%, following Borjesson and Sundberg (1979)."""
    return (
        F.exp(-z * z / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    )


def _chi_squared_z(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score, clamped below at 0, following Wilson and Hilferty (1931)."""
    variance = 2 / (9 * dof)
    return F.greatest(
        (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance), F.lit(0.0)
    )


def _randomness_z_scores() -> dict[str, Column]:
    """Return each test's z-score, from ``token``, ``alphabet`` and the ``products`` of adjacent centred ``values``."""
    token = F.col("token")
    alphabet = F.col("alphabet")
    n = F.length(token).cast("double")
    alphabet_size = F.length(alphabet).cast("double")

    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (n - F.length(F.replace(token, symbol))) ** 2,
    )

    def count_by_class(text: Column) -> list[Column]:
        return [
            _count_characters(text, char_class)
            for char_class in (_UPPER, _LOWER, _DIGITS + "+/-_")
        ]

    class_squares = sum(
        count**2 / F.greatest(size, F.lit(1))
        for count, size in zip(count_by_class(token), count_by_class(alphabet))
    )
    class_dof = F.greatest(
        sum(F.signum(size) for size in count_by_class(alphabet)) - 1, F.lit(1.0)
    )

    # Every alphabet has an even size, so adjacent symbols fall on opposite sides of its midpoint with probability 0.5.
    crossings = F.size(F.filter("products", lambda product: product < 0))
    return {
        "z_symbols": _chi_squared_z(
            array_sum(squared_counts) * alphabet_size / n - n, alphabet_size - 1
        ),
        "z_kinds": _chi_squared_z(class_squares * alphabet_size / n - n, class_dof),
        "z_runs": (2.0 * crossings - (n - 1)) / F.sqrt(n - 1),
        "z_serial": array_sum("products")
        / ((alphabet_size * alphabet_size - 1) / 12)
        / F.sqrt(n - 1),
    }


def with_randomness(tokens: DataFrame) -> DataFrame:
    """Add each ``token``'s ``encoding``, four test z-scores, and a ``p_value`` that is small for non-random tokens.

    Runs chi-squared tests on symbol and character class (uppercase, lowercase, other) frequencies, a runs test about
    the alphabet midpoint, and a serial correlation test. The tests are not independent, so they are combined with a
    Bonferroni correction. Tokens must have at least two characters. A null token, or one that matches no encoding,
    gets a null encoding and p-value.
    """
    midpoint = (F.length("alphabet") + 1) / 2
    values = F.transform(
        F.split("token", ""), lambda symbol: F.instr("alphabet", symbol) - midpoint
    )
    n_pairs = F.array_size("values") - 1
    products = F.zip_with(
        F.slice("values", 1, n_pairs), F.slice("values", 2, n_pairs), lambda x, y: x * y
    )
    one_sided = normal_tail(F.greatest("z_symbols", "z_kinds"))
    two_sided = 2 * normal_tail(F.greatest(F.abs("z_runs"), F.abs("z_serial")))
    p_value = F.least(4 * F.least(one_sided, two_sided), F.lit(1.0))
    # The explode evaluates the encoding once per row. A downstream filter would otherwise recompute it per symbol.
    return (
        tokens.withColumn(
            "encoding", F.explode(F.array(_detect_encoding(F.col("token"))))
        )
        .withColumns(
            {"encoding": F.col("encoding.name"), "alphabet": F.col("encoding.alphabet")}
        )
        .withColumn("values", values)
        .withColumn("products", products)
        .withColumns(_randomness_z_scores())
        .withColumn("p_value", F.when(F.col("encoding").isNotNull(), p_value))
        .drop("alphabet", "values", "products")
    )


def length_band(length: Column | str) -> Column:
    """Bucket a length into logarithmic bands, two per power of two. There are fewer than 64 bands."""
    return F.floor(2 * F.log2(length))


def surprisal(p_value: Column | str) -> Column:
    """Map a p-value to its step on a logarithmic grid: 0 for 1, higher for smaller values. Null counts as smallest."""
    return F.floor(
        -_STEPS_PER_DECADE * F.log10(F.greatest(p_value, F.lit(10.0**-_DECADES)))
    )


def rejection_cutoffs(test_results: DataFrame, fdr: float) -> DataFrame:
    """Return, per length ``band``, the ``surprisal`` ``cutoff`` at or above which a token is rejected as non-random.

    Applies the Benjamini-Hochberg procedure to rows of ``length`` and ``p_value``, so the expected fraction of rejected
    tokens that are actually random (the false discovery rate) is at most ``fdr``. Test power grows with length, so each
    band has its own cutoff, which stops long words from causing short keys to be rejected. Operates on counts per grid
    step and never sorts the tokens. Bands with no rejections are omitted.
    """
    counts = test_results.groupBy(
        length_band("length").alias("band"), surprisal("p_value").alias("surprise")
    ).count()
    band_window = Window.partitionBy("band")
    rank_fraction = F.sum("count").over(
        band_window.orderBy(F.desc("surprise"))
    ) / F.sum("count").over(band_window)
    significant = (
        F.pow(10.0, -F.col("surprise") / _STEPS_PER_DECADE) <= fdr * rank_fraction
    )
    return (
        counts.withColumn("holds", significant)
        .filter("holds")
        .groupBy("band")
        .agg(F.min("surprise").alias("cutoff"))
    )
