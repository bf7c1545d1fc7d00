"""Spark expressions that test whether a token was drawn at random from its encoding's alphabet.

The null hypothesis is that the token is a generated key with independent, uniformly distributed
characters. A small p-value indicates structure, as in words, identifiers, paths and counters.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    cbrt,
    coalesce,
    exp,
    get,
    instr,
    lit,
    log,
    log1p,
    log2,
    nvl,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tillhouse.llm.arrays import let, array_sum

# The character classes of each encoding, narrowest encoding first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

# Coefficients p and a1 to a5 of the erfc approximation in Abramowitz and Stegun, 7.1.26.
_ERFC_SCALE = 0.3275911
_ERFC_TERMS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def detect_encoding(token: Column) -> Column:
    """Return the narrowest matching encoding whose alphanumeric classes all appear in the token.

    The result is a struct of `name`, `alphabet`, and the probabilities that `two` and `three`
    random characters belong to the same class. Plain words and plain numbers return null.
    """

    def match_encoding(name: str, char_classes: tuple[str, ...]) -> Column:
        alphabet = "".join(char_classes)
        lookaheads = "".join(
            f"(?=.*[{chars}])" for chars in char_classes if chars.isalnum()
        )
        class_probs = [len(chars) / len(alphabet) for chars in char_classes]
        encoding = struct(
            lit(name).alias("name"),
            lit(alphabet).alias("alphabet"),
            lit(sum(prob**2 for prob in class_probs)).alias("two"),
            lit(sum(prob**3 for prob in class_probs)).alias("three"),
        )
        return when(token.rlike(f"^{lookaheads}[{re.escape(alphabet)}]+$"), encoding)

    return coalesce(
        *(
            match_encoding(name, char_classes)
            for name, char_classes in ENCODINGS.items()
        )
    )


def capacity_bits(token: Column, encoding: Column) -> Column:
    return F.length(token) * log2(F.length(encoding["alphabet"]))


def uniformity_score(token: Column, encoding: Column) -> Column:
    """Return Pearson's chi-squared for the character counts as a z-score (Wilson-Hilferty)."""
    length = F.length(token)
    alphabet_size = F.length(encoding["alphabet"])
    squared_counts = transform(
        split(encoding["alphabet"], ""),
        lambda char: (length - F.length(replace(token, char, lit("")))) ** 2,
    )
    chi_squared = array_sum(squared_counts, "double") * alphabet_size / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return (cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / sqrt(variance)


def runs_score(token: Column, encoding: Column) -> Column:
    """Return the runs-test z-score over digits, uppercase, lowercase and symbols."""
    transitions = regexp_count(token, lit("[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+")) - 1
    num_pairs = F.length(token) - 1
    pair_prob = encoding["two"]
    triple_prob = encoding["three"]
    variance = num_pairs * pair_prob * (1 - pair_prob) + 2 * (num_pairs - 1) * (
        triple_prob - pair_prob * pair_prob
    )
    return (transitions - num_pairs * (1 - pair_prob)) / sqrt(variance)


def serial_score(token: Column, encoding: Column) -> Column:
    """Return the lag-1 serial correlation of the characters' alphabet indices as a z-score."""
    alphabet_size = F.length(encoding["alphabet"])
    centred = transform(
        split(token, ""),
        lambda char: instr(encoding["alphabet"], char) - (alphabet_size + 1) / 2,
    )

    def multiply_adjacent(values: Column) -> Column:
        return transform(
            values, lambda value, i: value * nvl(get(values, i + 1), lit(0))
        )

    variance = (alphabet_size * alphabet_size - 1) / 12
    return array_sum(let(centred, multiply_adjacent), "double") / (
        variance * sqrt(F.length(token) - 1)
    )


def p_value(token: Column, encoding: Column) -> Column:
    """Combine the uniformity, runs and serial correlation tests using Fisher's method.

    Uneven counts, too few runs, and correlation of either sign all indicate structure.
    """
    scores = array(
        uniformity_score(token, encoding),
        -runs_score(token, encoding),
        F.abs(serial_score(token, encoding)),
    )
    # The serial correlation test is two-sided, which doubles its p-value.
    neg_log_p_sum = array_sum(
        transform(scores, _neg_log_normal_sf), "double"
    ) - math.log(2)
    # Chi-squared survival function with six degrees of freedom, evaluated at 2 * neg_log_p_sum.
    return let(neg_log_p_sum, lambda x: exp(-x) * (1 + x + x * x / 2))


def _neg_log_normal_sf(score: Column) -> Column:
    """Return the negative log of the standard normal survival function, -log P(Z > score)."""
    poly_arg = 1 / (1 + _ERFC_SCALE * F.abs(score) / math.sqrt(2))
    polynomial = let(
        poly_arg,
        lambda t: reduce(lambda acc, a: (acc + a) * t, reversed(_ERFC_TERMS), 0),
    )
    return let(
        score * score / 2 - log(polynomial / 2),
        lambda neg_log_tail: when(score >= 0, neg_log_tail).otherwise(
            -log1p(-exp(-neg_log_tail))
        ),
    )


def benjamini_hochberg_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value rejected by the Benjamini-Hochberg procedure, or -1 if none."""

    def filter_rejected(sorted_p_values: Column) -> Column:
        return F.filter(
            sorted_p_values, lambda p, i: p <= fdr * (i + 1) / size(sorted_p_values)
        )

    return coalesce(array_max(let(sort_array(p_values), filter_rejected)), lit(-1.0))
