"""Statistical tests of whether a token's characters were drawn uniformly and independently from its alphabet."""

from collections import Counter
from itertools import pairwise
from math import cbrt, comb, erfc, exp, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

# Common key encodings and their character classes, smallest alphabet first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
}

# The runs and serial correlation tests are correlated, so the effective number of tests is below four.
INDEPENDENT_TESTS = 3.5


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains all of the token's characters."""
    return next(
        (
            name
            for name, char_classes in ENCODINGS.items()
            if not token.strip("".join(char_classes))
        ),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the Sidak-corrected minimum p-value: roughly uniform for random tokens and near 0 for others."""
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes)
    values = list(map(alphabet.index, token))
    p_values = [
        symbol_uniformity_test(values, len(alphabet)),
        class_uniformity_test(token, char_classes),
        runs_test(values, len(alphabet)),
        serial_correlation_test(values, len(alphabet)),
    ]
    return 1 - (1 - min(p_values)) ** INDEPENDENT_TESTS


def symbol_uniformity_test(values: list[int], size: int) -> float:
    """Return the p-value of a chi-squared test for uniform symbol frequencies.

    The statistic is linear in the number of equal pairs. Tokens are too short for the asymptotic distribution, so
    the tail is approximated by a gamma distribution with the exact first three moments, using the Wilson-Hilferty
    cube-root transformation.
    """
    n, match_prob = len(values), 1 / size
    equal_pairs = sum(comb(count, 2) for count in Counter(values).values())
    variance = comb(n, 2) * match_prob * (1 - match_prob)
    third_moment = variance * (1 - 2 * match_prob) + 6 * comb(
        n, 3
    ) * match_prob**2 * (1 - match_prob)
    shape = 4 * variance**3 / third_moment**2
    ratio = 1 + (equal_pairs - comb(n, 2) * match_prob) / sqrt(variance * shape)
    return erfc((cbrt(ratio) - 1 + 1 / (9 * shape)) * sqrt(9 * shape / 2)) / 2


def class_uniformity_test(token: str, char_classes: tuple[str, ...]) -> float:
    """Return the chi-squared p-value for two or three character classes occurring in proportion to their sizes."""
    expected_per_symbol = len(token) / sum(map(len, char_classes))
    counts = [
        (sum(map(token.count, chars)), expected_per_symbol * len(chars))
        for chars in char_classes
    ]
    statistic = sum(
        (observed - expected) ** 2 / expected for observed, expected in counts
    )
    return (
        exp(-statistic / 2)
        if len(char_classes) == 3
        else _two_sided_p_value(sqrt(statistic))
    )


def runs_test(values: list[int], size: int) -> float:
    """Return the p-value of a runs test on the alphabet's lower and upper halves (transition probability 1/2)."""
    n_pairs = len(values) - 1
    n_transitions = sum(
        (2 * prev < size) != (2 * curr < size) for prev, curr in pairwise(values)
    )
    return _two_sided_p_value((2 * n_transitions - n_pairs) / sqrt(n_pairs))


def serial_correlation_test(values: list[int], size: int) -> float:
    """Return the p-value of a test for lag-1 autocorrelation between symbols."""
    centred = [value - (size - 1) / 2 for value in values]
    correlation = sum(prev * curr for prev, curr in pairwise(centred)) / sum(
        value**2 for value in centred
    )
    return _two_sided_p_value(correlation * len(values) / sqrt(len(values) - 1))


def _two_sided_p_value(z: float) -> float:
    return erfc(abs(z) / sqrt(2))
