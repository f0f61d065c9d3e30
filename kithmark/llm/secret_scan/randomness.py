"""Statistical tests of whether a token's characters were drawn uniformly and independently from its alphabet."""

import math
import operator
import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    create_map,
    exp,
    greatest,
    lit,
    log,
    position,
    regexp_count,
    replace,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from kithmark.llm.expressions import let

# Alphabets used to encode secret keys, ordered from smallest to largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/-_")

# Correlation between the runs and serial correlation statistics for uniformly distributed characters.
_RUNS_SERIAL_CORRELATION = -0.75


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing every character of the token, or null if there is none."""
    matches = (
        when(token.rlike(rf"\A[{re.escape(chars)}]++\z"), name)
        for name, chars in ALPHABETS.items()
    )
    return coalesce(*matches)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return the p-values of four tests that are approximately independent for a random token in the given encoding.

    ``classes`` and ``symbols`` are the between-class and within-class components of a chi-squared uniformity test,
    where the classes are digits, uppercase letters, lowercase letters and punctuation. ``runs`` counts transitions
    between the two halves of the alphabet, and ``serial`` tests the correlation of adjacent characters after
    controlling for those transitions.
    """
    metadata_by_encoding = create_map(
        *(
            part
            for name, chars in ALPHABETS.items()
            for part in (lit(name), _alphabet_metadata(chars))
        )
    )
    length = F.length(token)

    def run_tests(alphabet: Column, values: Column) -> Column:
        size = F.length(alphabet["signs"])

        def chi_squared(squared_counts: Column) -> Column:
            return (
                aggregate(squared_counts, lit(0.0), lambda acc, term: acc + term)
                * size
                / length
                - length
            )

        class_counts = array(
            *(regexp_count(token, lit(f"[{re.escape(c)}]")) for c in _CHARACTER_CLASSES)
        )
        between_class_chi2 = chi_squared(
            zip_with(
                class_counts,
                alphabet["class_sizes"],
                lambda n, k: F.pow(n, 2) / greatest(k, lit(1)),
            )
        )
        total_chi2 = chi_squared(
            transform(
                split(alphabet["signs"], ""),
                lambda c: F.pow(length - F.length(replace(token, c)), 2),
            )
        )
        products = transform(
            F.slice(values, 2, length), lambda value, i: value * values[i]
        )
        transition_count = F.size(F.filter(products, lambda product: product < 0))
        covariance = aggregate(products, lit(0.0), lambda acc, product: acc + product)
        runs_z = (2 * transition_count - (length - 1)) / sqrt(length - 1)
        serial_z = covariance / ((size * size - 1) / 12) / sqrt(length - 1)
        return struct(
            _chi_squared_p_value(between_class_chi2, alphabet["classes"] - 1).alias(
                "classes"
            ),
            _chi_squared_p_value(
                total_chi2 - between_class_chi2, size - alphabet["classes"]
            ).alias("symbols"),
            _two_sided_p_value(runs_z).alias("runs"),
            _two_sided_p_value(
                (serial_z - _RUNS_SERIAL_CORRELATION * runs_z)
                / math.sqrt(1 - _RUNS_SERIAL_CORRELATION**2)
            ).alias("serial"),
        )

    def run_with_alphabet(alphabet: Column) -> Column:
        midpoint = (F.length(alphabet["signs"]) + 1) / 2
        centred_positions = transform(
            split(token, ""), lambda char: position(char, alphabet["signs"]) - midpoint
        )
        return let(centred_positions, lambda values: run_tests(alphabet, values))

    return let(metadata_by_encoding[encoding], run_with_alphabet)


def combine_p_values(p_values: Column) -> Column:
    """Combine the p-values from :func:`run_randomness_tests` using Fisher's method.

    The result is approximately uniform for random tokens.
    """

    def apply_fisher_method(p: Column) -> Column:
        product = reduce(
            operator.mul, (p[name] for name in ("classes", "symbols", "runs", "serial"))
        )
        return let(
            -log(product + 1e-300), lambda x: exp(-x) * (1 + x + x**2 / 2 + x**3 / 6)
        )

    return let(p_values, apply_fisher_method)


def _alphabet_metadata(chars: str) -> Column:
    sizes = [len(set(chars) & set(char_class)) for char_class in _CHARACTER_CLASSES]
    return struct(
        lit(chars).alias("signs"),
        lit(sizes).alias("class_sizes"),
        lit(sum(map(bool, sizes))).alias("classes"),
    )


def _two_sided_p_value(z: Column) -> Column:
    """Approximate the two-sided p-value of a z-score to within 0.3% (Börjesson and Sundberg, 1979)."""
    scale = math.sqrt(2 / math.pi)
    return let(
        F.abs(z),
        lambda x: scale * exp(-x * x / 2) / (0.661 * x + 0.339 * sqrt(x * x + 5.54)),
    )


def _chi_squared_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail p-value using the cube-root normal approximation (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * degrees_of_freedom)
    z_score = (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    return let(
        z_score, lambda z: F.abs((z < 0).cast("int") - _two_sided_p_value(z) / 2)
    )
